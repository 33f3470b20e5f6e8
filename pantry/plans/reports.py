"""Counts and profiles of the product table, each one aggregation pass.

Every report is a grouped count with map-side partial aggregation: a task sends one
partial row per group it saw, so a grade or value that covers a third of all rows
costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.grades import backfill_grade, first_tag, grade_code
from pantry.functions.numeric import clamp, clamp_score, parse_number
from pantry.operators import profile
from pantry.plans import sqlparts as q
from pantry.plans.cleaning import clean_product_rows, country_tables
from pantry.plans.common import products
from pantry.schema import FEATURES, SENTINELS

PROFILED_TEXT = (
    "pnns_groups_1",
    "countries",
    "stores",
    "compared_to_category",
    "lang",
    "nova_group",
    "additives_old_n",
    "ingredients_from_or_that_may_be_from_palm_oil_n",
)
PROFILED_FIRST_TAG = ("ecoscore_tags", "nutriscore_tags")


def _backfilled():
    return backfill_grade(grade_code("ecoscore_tags"), clamp_score("ecoscore_score"))


def grade_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per back-filled grade code with its share, most frequent first."""
    df = products(spark, data_dir).select(_backfilled().alias("ecoscore_tags"))
    return profile.class_counts(df, "ecoscore_tags")


GRADE_CLASS_COUNTS_SQL = f"""
WITH g AS (SELECT {q.backfilled('ecoscore_tags', 'ecoscore_score')} AS ecoscore_tags FROM products),
c AS (SELECT ecoscore_tags, CAST(count(*) AS BIGINT) AS count FROM g WHERE ecoscore_tags IS NOT NULL GROUP BY 1)
SELECT ecoscore_tags, count, count / sum(count) OVER () AS share FROM c ORDER BY count DESC, ecoscore_tags
"""


def grade_counts_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per back-filled grade code, NULL as its own row."""
    df = products(spark, data_dir).select(_backfilled().alias("ecoscore_tags"))
    return profile.value_counts(df, "ecoscore_tags", "n")


GRADE_COUNTS_AFTER_BACKFILL_SQL = f"""
SELECT {q.backfilled('ecoscore_tags', 'ecoscore_score')} AS ecoscore_tags, CAST(count(*) AS BIGINT) AS n
FROM products GROUP BY 1
"""


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored, unscored, and unscored-or-in-range product counts."""
    df = products(spark, data_dir).select(parse_number("ecoscore_score").alias("_score"))
    return profile.score_coverage(df, F.col("_score"))


SCORE_COVERAGE_SQL = f"""
WITH s AS (SELECT {q.number('ecoscore_score')} AS x FROM products)
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE x IS NULL) AS BIGINT) AS n_unscored,
       CAST(count(x) AS BIGINT) AS n_scored,
       CAST(count(*) FILTER (WHERE x IS NULL OR (x >= 0 AND x <= 100)) AS BIGINT) AS n_null_or_in_range
FROM s
"""


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of the catalogue's categorical fields over all rows."""
    columns = {c: F.col(c) for c in PROFILED_TEXT}
    columns.update({c: first_tag(c) for c in PROFILED_FIRST_TAG})
    return profile.profile_values(products(spark, data_dir), columns)


PROFILE_VALUES_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT {q.sql_str(c)} AS \"column\", {expr} AS value, CAST(count(*) AS BIGINT) AS count FROM products "
        f"WHERE {expr} IS NOT NULL AND {expr} <> 'empty' GROUP BY 2"
        for c, expr in [(c, c) for c in PROFILED_TEXT] + [(c, f"{c}[1]") for c in PROFILED_FIRST_TAG]
    ]
)


def _plain_number(c: str):
    """A number as decimal text without an exponent or a fraction of zeros."""
    text = F.col(c).try_cast("decimal(38,15)").cast("string")
    return F.coalesce(F.regexp_replace(text, r"\.?0+$", ""), F.col(c).cast("string"))


CLEAN_TEXTS = ("stores", "food_group", "nutrient_level", "categories", "main_category")
CLEAN_NUMBERS = ("ecoscore_tags", "ecoscore_score", *FEATURES)


def profile_clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value frequencies of the clean product table, with scores clamped to 0 to 100."""
    clean = clean_product_rows(products(spark, data_dir), *country_tables(spark, data_dir), keep=())
    clean = clean.withColumn("ecoscore_score", clamp("ecoscore_score"))
    return profile.profile_values(clean, {c: F.col(c) for c in CLEAN_TEXTS} | {c: _plain_number(c) for c in CLEAN_NUMBERS})


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column but the barcode: percent of rows NULL and percent holding a placeholder."""
    df = products(spark, data_dir)
    return profile.profile_missing(df, [c for c in df.columns if c != "code"])


def _profile_missing_sql() -> str:
    from pantry.schema import PRODUCT_SCHEMA

    sentinel_list = "(" + ", ".join(q.sql_str(s) for s in SENTINELS) + ")"
    parts = []
    for f in PRODUCT_SCHEMA.fields:
        if f.name == "code":
            continue
        kind = f.dataType.typeName()
        if kind == "string":
            ph = f"{f.name} IN {sentinel_list}"
        elif kind == "array":
            ph = f"len({f.name}) = 0"
        else:
            ph = "false"
        parts.append(
            f"SELECT {q.sql_str(f.name)} AS \"column\", CAST(count(*) AS BIGINT) AS n_rows, "
            f"100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / nullif(count(*), 0) AS pct_null, "
            f"100.0 * count(*) FILTER (WHERE {f.name} IS NOT NULL AND {ph}) / nullif(count(*), 0) AS pct_placeholder "
            f"FROM products"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_MISSING_SQL = _profile_missing_sql()


STREAM_GRADE_COUNTS_SQL = f"""
SELECT ecoscore_tags, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {q.backfilled('ecoscore_tags', 'ecoscore_score')} AS ecoscore_tags FROM products)
WHERE ecoscore_tags IS NOT NULL GROUP BY 1
"""
