"""Features, regression models, model selection and scoring with Spark MLlib.

Text becomes a fixed-width vector by hashing its first tokens (no vocabulary to
collect, so nothing grows on the driver) and weighing the counts by how few rows have
them; numeric features are assembled unscaled.
Models are MLlib pipelines, trained data-parallel, saved and reloaded as a whole.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from pantry.functions.text import col_
from pantry.operators.evaluate import mean_squared_error

log = logging.getLogger(__name__)

# Letters and digits of any script form a token.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
MAX_TOKENS = 128
TEXT_FEATURES = 1 << 10


def tokens(text, max_tokens: int = MAX_TOKENS) -> Column:
    """The first ``max_tokens`` lower-cased tokens of a text."""
    return F.slice(F.regexp_extract_all(F.lower(col_(text)), F.lit(TOKEN_PATTERN), 0), 1, max_tokens)


def word_weights(texts: DataFrame, text: str = "text", max_words: int = MAX_TOKENS) -> DataFrame:
    """(word, n_rows, weight) for every word among the first ``max_words`` of a text, in lower case:
    how many rows have it, and ln((N + 1) / (n_rows + 1)) over all N rows. Combining marks belong
    to a word. Words stay in Spark, however many there are."""
    found = F.regexp_extract_all(F.lower(col_(text)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    words = texts.select(F.explode(F.array_distinct(F.slice(found, 1, max_words))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n_rows"))
    return counts.withColumn("weight", F.log((F.lit(texts.count()) + 1.0) / (F.col("n_rows") + 1.0)))


def text_hasher(tokens_col: str, out: str, num_features: int = TEXT_FEATURES) -> HashingTF:
    """Term counts hashed into ``num_features`` buckets."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features)


def text_stages(tokens_col: str, out: str, num_features: int = TEXT_FEATURES) -> list:
    """Hashed term counts, weighed by rarity: a term that n of N rows have counts ln((N + 1) / (n + 1)).
    The weights are fitted in one pass and saved with the model."""
    return [text_hasher(tokens_col, f"{out}_counts", num_features), IDF(inputCol=f"{out}_counts", outputCol=out)]


def _pipeline(estimator, numeric: Sequence[str], tokens_col: str, num_features: int) -> Pipeline:
    assembler = VectorAssembler(inputCols=[*numeric, "_text_vec"], outputCol="_features", handleInvalid="keep")
    return Pipeline(stages=[*text_stages(tokens_col, "_text_vec", num_features), assembler, estimator])


def regression_pipeline(numeric: Sequence[str], tokens_col: str, label: str, num_features: int = TEXT_FEATURES) -> tuple[Pipeline, LinearRegression]:
    """Weighed text plus unscaled numeric features into a squared-error linear model. The normal
    equations are aggregated in one pass over the rows and solved on the driver, a matrix of
    features squared, whatever the number of rows; MLlib allows 4,096 features for that."""
    lr = LinearRegression(featuresCol="_features", labelCol=label, predictionCol="prediction", loss="squaredError", solver="normal")
    return _pipeline(lr, numeric, tokens_col, num_features), lr


def tree_pipeline(numeric: Sequence[str], tokens_col: str, label: str, num_features: int = TEXT_FEATURES) -> tuple[Pipeline, GBTRegressor]:
    """The same features into boosted regression trees, which can combine them."""
    trees = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction", maxIter=20, stepSize=0.2, seed=1)
    return _pipeline(trees, numeric, tokens_col, num_features), trees


@dataclass
class Selection:
    model: PipelineModel
    candidates: DataFrame
    best_index: int
    best_loss: float | None


def select_best(
    pipeline: Pipeline,
    grid: list,
    train: DataFrame,
    valid: DataFrame,
    label: str,
    prediction: str = "prediction",
) -> Selection:
    """Fits one model per parameter map on ``train`` and keeps the one with the lowest mean
    squared error on ``valid``; the earliest wins a tie, or if ``valid`` has no rows.

    The feature stages (all but the last, which is the estimator) are applied once and
    their output persisted; only the estimator is fitted per candidate. The selected
    model is the feature stages followed by the best fitted estimator.
    """
    spark = train.sparkSession
    *feature_stages, estimator = pipeline.getStages()
    features = Pipeline(stages=feature_stages).fit(train)
    train_x = features.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    valid_x = features.transform(valid).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, best, best_loss, best_model, first_model = [], -1, None, None, None
        for i, params in enumerate(grid):
            model = estimator.fit(train_x, params)
            first_model = first_model or model
            loss = mean_squared_error(model.transform(valid_x), label, prediction).first()["mse"]
            described = {p.name: v for p, v in params.items()}
            rows.append((i, str(described), float(loss) if loss is not None else None))
            log.info("candidate %d %s validation loss %s", i, described, loss)
            if loss is not None and (best_loss is None or loss < best_loss):
                best, best_loss, best_model = i, loss, model
        if best_model is None:
            # An empty validation split scores every candidate alike: the earliest wins.
            log.warning("the validation split has no usable rows; keeping the first candidate")
            best, best_model = 0, first_model
    finally:
        train_x.unpersist()
        valid_x.unpersist()
    candidates = spark.createDataFrame(rows, "candidate int, params string, validation_mse double").withColumn(
        "selected", F.col("candidate") == F.lit(best)
    )
    loss = float(best_loss) if best_loss is not None else None
    return Selection(PipelineModel(stages=[*features.stages, best_model]), candidates, best, loss)


def default_grid(lr: LinearRegression) -> list:
    """Penalties from strong to weak, lasso before ridge, so that a tie keeps the simpler model. A
    lasso of 1.0 is left out: it drops every feature of a grade from 0 to 4 and predicts the mean,
    which a validation split of a few rows cannot tell from a good model."""
    return [{lr.regParam: penalty, lr.elasticNetParam: lasso} for penalty in (1.0, 0.1, 0.01) for lasso in (1.0, 0.0) if (penalty, lasso) != (1.0, 1.0)]


def tree_grid(trees: GBTRegressor) -> list:
    """Shallow trees before deep ones."""
    return [{trees.maxDepth: depth} for depth in (3, 5)]


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Saves a fitted pipeline and loads it back."""
    model.write().save(path)
    return PipelineModel.load(path)


def same_predictions(a: PipelineModel, b: PipelineModel, df: DataFrame, prediction: str = "prediction", tol: float = 1e-9) -> bool:
    """True when two fitted pipelines predict the same for every row of ``df``. Both
    score the rows in one pass (no join): the first model's prediction is kept aside and
    its intermediate columns dropped before the second model runs."""
    first = a.transform(df)
    added = [c for c in first.columns if c not in df.columns]
    both = b.transform(first.withColumnRenamed(prediction, "_first").drop(*[c for c in added if c != prediction]))
    differ = F.col("_first").isNull() | F.col(prediction).isNull() | (F.abs(F.col("_first") - F.col(prediction)) > tol)
    return both.agg(F.count_if(differ)).first()[0] == 0
