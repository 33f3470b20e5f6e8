"""pantry: Spark jobs that turn raw food-product catalogues into clean, split,
imputed and class-balanced training data, train environmental-grade models with
MLlib, and report on data and prediction quality.

Layout:
    functions/  Column -> Column expressions (text cleaning, number parsing, grade codes)
    operators/  DataFrame -> DataFrame steps (filters, country lookups, sampling, imputation,
                profiling, lookups, evaluation, models)
    sources/    readers and writers (JSON Lines dumps, saved lookup responses, scan lists,
                JSON exports)
    plans/      whole jobs composed from the operators, each taking (spark, data_dir)
    streaming/  Structured Streaming versions of the ingest, merge and lookup jobs
"""

__version__ = "0.1.0"
