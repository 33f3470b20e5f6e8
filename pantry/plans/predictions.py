"""Jobs over a file of score predictions: losses, residuals, miss rates, grade letter
mismatches, samples and previews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.grades import score_letter
from pantry.operators import evaluate
from pantry.operators.sampling import preview_rows, sample_rows
from pantry.plans import sqlparts as q
from pantry.plans.common import table
from pantry.session import new_run_dir
from pantry.sources.delimited import import_lines

log = logging.getLogger(__name__)

TRUTH, PRED, TAGS = "ecoscore_score", "predictions", "ecoscore_tags"
SAMPLE_SIZE = 500
PREVIEW_ROWS = 60
SEED = 42


def _predictions(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    return table(spark, data_dir, "score_predictions", with_row_id)


PREDICTION_FIELDS = {
    "code": "string",
    "last_modified_t": "timestamp",
    "product_name": "string",
    "stores": "string",
    "nova_group": "string",
    "ecoscore_score": "double",
    "predictions": "double",
}


def import_prediction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of a comma-separated prediction file, each made for one version of a product;
    the bad lines are written apart."""
    rows, bad = import_lines(table(spark, data_dir, "prediction_lines"), PREDICTION_FIELDS, "code", new_run_dir(spark, "prediction-file"))
    log.info("prediction file: %d bad lines", bad.count())
    return rows


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of predicted against true scores over usable rows."""
    return evaluate.mean_squared_error(_predictions(spark, data_dir), TRUTH, PRED)


_VALID = "ecoscore_score IS NOT NULL AND predictions IS NOT NULL AND NOT isnan(ecoscore_score) AND NOT isnan(predictions)"

MEAN_SQUARED_ERROR_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n, avg(pow(ecoscore_score - predictions, 2)) AS mse
FROM score_predictions WHERE {_VALID}
"""


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, min, max and share beyond 2 of truth minus prediction."""
    return evaluate.residual_summary(spark, _predictions(spark, data_dir), TRUTH, PRED)


RESIDUAL_SUMMARY_SQL = f"""
WITH r AS (SELECT ecoscore_score - predictions AS x FROM score_predictions WHERE {_VALID})
SELECT CAST(count(*) AS BIGINT) AS n, avg(x) AS mean_residual, median(x) AS median_residual,
       min(x) AS min_residual, max(x) AS max_residual,
       100.0 * count(*) FILTER (WHERE abs(x) > 2) / nullif(count(*), 0) AS pct_beyond_2
FROM r
"""


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the residuals from a mergeable sketch, with the exact count."""
    res = evaluate.residuals(_predictions(spark, data_dir), TRUTH, PRED)
    return evaluate.approx_quantiles(res, "residual", (0.25, 0.5, 0.75), accuracy=10_000)


def grade_miss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of rows whose half-to-even rounded prediction misses the truth."""
    return evaluate.grade_miss_rate(_predictions(spark, data_dir), TRUTH, PRED, margin=0.0)


GRADE_MISS_RATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {_VALID} AND abs(ecoscore_score - round_even(predictions, 0)) > 0) AS BIGINT) AS n_miss,
       100.0 * count(*) FILTER (WHERE {_VALID} AND abs(ecoscore_score - round_even(predictions, 0)) > 0)
             / nullif(count(*), 0) AS pct_miss
FROM score_predictions
"""


def _with_letters(df: DataFrame) -> DataFrame:
    return df.withColumn("predicted_tags", score_letter(PRED))


def evaluate_score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prediction row with its predicted letter and mismatch percent; the mean
    mismatch over all rows is logged."""
    df = evaluate.with_mismatch(_with_letters(_predictions(spark, data_dir)), TAGS, "predicted_tags")
    out = df.select("code", TRUTH, PRED, TAGS, "predicted_tags", "mismatch_pct")
    summary = evaluate.mismatch_rate(out).first()
    log.info("mean grade mismatch %s%% over %s compared rows", summary["mean_mismatch_pct"], summary["n_compared"])
    return out


def _mismatch_sql(a: str, b: str) -> str:
    n = f"CAST(greatest(length({a}), length({b})) AS INTEGER)"
    pa, pb = f"rpad({a}, {n}, ' ')", f"rpad({b}, {n}, ' ')"
    differ = f"len(list_filter(range(1, {n} + 1), lambda i: substr({pa}, i, 1) <> substr({pb}, i, 1)))"
    return f"(CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL WHEN {n} = 0 THEN 0.0 ELSE 100.0 * {differ} / {n} END)"


_LETTERS = f"SELECT *, {q.letter('predictions')} AS predicted_tags FROM score_predictions"
_MISMATCH = _mismatch_sql("ecoscore_tags", "predicted_tags")

EVALUATE_SCORE_PREDICTIONS_SQL = f"""
SELECT code, ecoscore_score, predictions, ecoscore_tags, predicted_tags, {_MISMATCH} AS mismatch_pct
FROM ({_LETTERS})
"""


def label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows whose predicted letter differs from the true letter."""
    df = evaluate.with_mismatch(_with_letters(_predictions(spark, data_dir)), TAGS, "predicted_tags")
    return df.filter(F.col("mismatch_pct") > 0).select("code", TAGS, "predicted_tags", "mismatch_pct")


LABEL_MISMATCHES_SQL = f"""
SELECT * FROM (SELECT code, ecoscore_tags, predicted_tags, {_MISMATCH} AS mismatch_pct FROM ({_LETTERS}))
WHERE mismatch_pct > 0
"""


def mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mismatch percent over all comparable prediction rows."""
    df = evaluate.with_mismatch(_with_letters(_predictions(spark, data_dir)), TAGS, "predicted_tags")
    return evaluate.mismatch_rate(df)


MISMATCH_RATE_SQL = f"""
SELECT CAST(count(m) AS BIGINT) AS n_compared, avg(m) AS mean_mismatch_pct
FROM (SELECT {_MISMATCH} AS m FROM ({_LETTERS}))
"""


def sample_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform random sample of exactly 500 prediction rows (all if fewer)."""
    df = _predictions(spark, data_dir, with_row_id=True)
    return sample_rows(df, SAMPLE_SIZE, SEED).select("code", TRUTH, PRED, TAGS)


def preview_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 60 prediction rows by barcode (a top-n report)."""
    order = [F.col(c).asc_nulls_first() for c in ("code", TRUTH, PRED, TAGS)]
    return preview_rows(_predictions(spark, data_dir), order, PREVIEW_ROWS).select("code", TRUTH, PRED, TAGS)


PREVIEW_PREDICTIONS_SQL = """
SELECT code, ecoscore_score, predictions, ecoscore_tags FROM score_predictions
ORDER BY code ASC NULLS FIRST, ecoscore_score ASC NULLS FIRST, predictions ASC NULLS FIRST, ecoscore_tags ASC NULLS FIRST
LIMIT 60
"""
