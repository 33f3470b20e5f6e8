"""Building the training dataset: shuffle, stratified split, audit, thinning, median
imputation and class balancing, and the whole build from raw rows to balanced splits.

Every random choice goes by a hash of (seed, step, row identity), so quotas are exact and
results do not depend on partitioning. The row identity is a hash of a row's values and one
of its place in the files, so exact repeated rows stay separate rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.grades import backfill_grade, grade_code
from pantry.functions.numeric import clamp, clamp_score, parse_number
from pantry.operators.impute import fit_medians as fit
from pantry.operators.impute import impute_medians as impute
from pantry.operators.profile import audit_split as audit
from pantry.operators.sampling import UNASSIGNED, balance_classes as balance
from pantry.operators.sampling import class_counts_by, shuffle_rows, stratified_split as split_rows, thin_rows
from pantry.plans.cleaning import clean_product_rows, country_tables, encode_products
from pantry.plans.common import products, table
from pantry.schema import FEATURES, KEPT_FIELDS, LABEL, PRODUCT_COLUMNS, ROW_ID
from pantry.plans import sqlparts as q
from pantry.session import new_run_dir, save_rows
from pantry.sources import dump
from pantry.sources.tables import with_row_identity

log = logging.getLogger(__name__)

SEED = 42
SCORED, UNSCORED = "scored", "unscored"


def stratum_of(score: Column) -> Column:
    """'scored' when the score is a number, else 'unscored'."""
    return F.when(score.isNotNull(), F.lit(SCORED)).otherwise(F.lit(UNSCORED))


def with_split(df: DataFrame, score: Column, seed: int = SEED) -> DataFrame:
    """Adds ``stratum`` and ``split`` (train, test, valid or unassigned) with exact
    per-stratum quotas."""
    return split_rows(df.withColumn("stratum", stratum_of(score)), "stratum", seed=seed)


def _split_products(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    return with_split(products(spark, data_dir, with_row_id=True), parse_number("ecoscore_score"), seed)


def _split_keys(spark: SparkSession, data_dir: str, extra=(), seed: int = SEED) -> DataFrame:
    """Row identity, code, stratum, split and ``extra`` columns of every product row,
    materialized: the steps after the split (thinning, balancing, audits) rank and count
    these narrow rows instead of recomputing the split."""
    df = products(spark, data_dir, with_row_id=True).select(*ROW_ID, "code", "ecoscore_score", "ecoscore_tags", *extra)
    split = with_split(df, parse_number("ecoscore_score"), seed)
    return save_rows(split.select(*ROW_ID, "code", "stratum", "split", "ecoscore_score", "ecoscore_tags", *extra), "split-keys")


def shuffle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product rows with a distinct random position 1..n."""
    df = products(spark, data_dir, with_row_id=True).select(*ROW_ID, "code", "last_modified_t")
    return shuffle_rows(df, SEED).select("position", "code", "last_modified_t")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row with its stratum and split; each split is written to its own
    folder in one pass, and the split shares are audited."""
    split = _split_products(spark, data_dir)
    out = new_run_dir(spark, "stratified_split")
    split.drop(*ROW_ID).write.mode("errorifexists").partitionBy("split").parquet(out)
    written = spark.read.parquet(out)
    for row in audit(written).collect():
        log.info("split audit %s", row.asDict())
    return written.select("code", "stratum", "split")


def audit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum, split shares and whether they add up to 100 within a point."""
    return audit(_split_products(spark, data_dir))


def thin_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned rows with nine in ten unscored rows of train and test dropped."""
    assigned = _split_keys(spark, data_dir).filter(F.col("split") != UNASSIGNED)
    thinned = thin_rows(assigned, "split", F.col("stratum") == UNSCORED, ("train", "test"), 9, SEED)
    return thinned.select("code", "split", "stratum")


def _encoded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases, dim = country_tables(spark, data_dir)
    encoded = encode_products(products(spark, data_dir, with_row_id=True), aliases, dim, keep=ROW_ID)
    numeric = encoded.select(*ROW_ID, "code", LABEL, "ecoscore_score", *FEATURES)
    return save_rows(with_split(numeric, F.col("ecoscore_score")), "encoded-split")


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of the six features over the train split, before thinning."""
    train = _encoded_split(spark, data_dir).filter(F.col("split") == "train")
    return fit(train, FEATURES)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned rows of every split with missing features filled by the train medians."""
    df = _encoded_split(spark, data_dir).filter(F.col("split") != UNASSIGNED)
    medians = fit(df.filter(F.col("split") == "train"), FEATURES)
    return impute(df, medians, FEATURES).select("code", "split", *FEATURES)


def assemble_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed rows as a six-number feature array and the back-filled grade as label."""
    df = _encoded_split(spark, data_dir).filter(F.col("split") != UNASSIGNED)
    medians = fit(df.filter(F.col("split") == "train"), FEATURES)
    label = backfill_grade(F.col(LABEL), clamp(F.col("ecoscore_score"))).cast("double")
    imputed = impute(df.withColumn("_label", label), medians, FEATURES)
    return imputed.select("code", "split", F.array(*[F.col(c) for c in FEATURES]).alias("features"), F.col("_label").alias("label"))


def _graded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    grade = backfill_grade(grade_code("ecoscore_tags"), clamp_score("ecoscore_score"))
    return _split_keys(spark, data_dir).withColumn(LABEL, grade).filter(F.col("split") != UNASSIGNED)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split undersampled to its smallest grade class; class counts are logged."""
    graded = _graded_split(spark, data_dir)
    balanced = balance(graded, LABEL, ("split",), SEED)
    # Every present class of a split keeps as many rows as the split's smallest class.
    before = class_counts_by(graded, ["split"], LABEL)
    smallest = before.groupBy("split").agg(F.min("n").alias("m"))
    for row in before.join(smallest, "split").select("split", LABEL, F.col("m").alias("n")).collect():
        log.info("balanced class count %s", row.asDict())
    return balanced.select("code", "split", LABEL)


def class_counts_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per grade in each balanced split."""
    balanced = balance(_graded_split(spark, data_dir), LABEL, ("split",), SEED)
    return class_counts_by(balanced, ["split"], LABEL).select("split", LABEL, F.col("n").cast("long"))


def prepare(clean: DataFrame, seed: int = SEED, medians_path: str | None = None) -> DataFrame:
    """Split clean rows and make them ready for training.

    The clean rows are saved first, since the split keys, the medians, the thinning keys and
    the output all read them, each its own columns. Medians are fitted on train before thinning. Train and
    test rows get clamped scores, nine in ten unscored rows dropped, imputed features
    and grades back-filled from the score; valid rows are only imputed. Unassigned rows
    are dropped. The fitted medians are saved to ``medians_path``, if given.
    """
    clean = save_rows(clean, "clean-products")
    split = with_split(clean, F.col("ecoscore_score"), seed).filter(F.col("split") != UNASSIGNED)
    medians = fit(split.filter(F.col("split") == "train"), FEATURES)
    if medians_path:
        medians.write.parquet(medians_path)
        medians = medians.sparkSession.read.parquet(medians_path)
    train_test = F.col("split").isin("train", "test")
    clamped = split.withColumn("ecoscore_score", F.when(train_test, clamp(F.col("ecoscore_score"))).otherwise(F.col("ecoscore_score")))
    thinned = thin_rows(clamped, "split", F.col("stratum") == UNSCORED, ("train", "test"), 9, seed)
    imputed = impute(thinned, medians, FEATURES)
    filled = F.when(train_test, backfill_grade(F.col(LABEL), F.col("ecoscore_score"))).otherwise(F.col(LABEL))
    return imputed.withColumn(LABEL, filled)


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean products split, imputed, thinned and back-filled, ready for training."""
    aliases, dim = country_tables(spark, data_dir)
    clean = clean_product_rows(products(spark, data_dir, with_row_id=True), aliases, dim, keep=ROW_ID)
    return prepare(clean).drop(*ROW_ID)


def raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product rows of the typed table and of the good raw dump lines, by column
    name, each with its row identity. Lines are parsed once, into a typed table."""
    typed = products(spark, data_dir, with_row_id=True).select(*ROW_ID, *PRODUCT_COLUMNS)
    ingested = dump.ingest_dump(table(spark, data_dir, "dump_lines"), new_run_dir(spark, "ingested-lines"))
    parsed = with_row_identity(spark.read.parquet(ingested.products_path)).select(*ROW_ID, *KEPT_FIELDS, "last_modified_t", "lang")
    return typed.unionByName(parsed)


def build_dataset(raw: DataFrame, aliases: DataFrame, dim: DataFrame, out_dir: str, seed: int = SEED) -> DataFrame:
    """Raw rows to balanced train, test and valid rows written per split under
    ``out_dir``, beside the medians of train. The prepared rows are written first (cutting the lineage of the
    cleaning, splitting and imputing plans), then balanced and written partitioned by
    split; returns the balanced rows read back."""
    prepared = prepare(clean_product_rows(raw, aliases, dim, keep=ROW_ID), seed, f"{out_dir}/medians")
    spark = raw.sparkSession
    prepared.write.mode("errorifexists").parquet(f"{out_dir}/prepared")
    staged = spark.read.parquet(f"{out_dir}/prepared")
    balanced = balance(staged, LABEL, ("split",), seed)
    balanced.drop(*ROW_ID).write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/balanced")
    written = spark.read.parquet(f"{out_dir}/balanced")
    for row in class_counts_by(written, ["split"], LABEL).collect():
        log.info("balanced class count %s", row.asDict())
    return written


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build, from the typed products and the raw dump lines to balanced
    train, test and valid tables written per split."""
    aliases, dim = country_tables(spark, data_dir)
    out = new_run_dir(spark, "build_training_dataset")
    return build_dataset(raw_sources(spark, data_dir), aliases, dim, out)


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean product row routed to its train, test or valid folder in one pass;
    returns the per-split row counts read back from the folders."""
    aliases, dim = country_tables(spark, data_dir)
    clean = clean_product_rows(products(spark, data_dir, with_row_id=True), aliases, dim, keep=ROW_ID)
    split = with_split(clean, F.col("ecoscore_score")).filter(F.col("split") != UNASSIGNED)
    out = new_run_dir(spark, "write_splits")
    split.drop(*ROW_ID).write.mode("errorifexists").partitionBy("split").parquet(out)
    written = spark.read.parquet(out)
    return written.groupBy("split", "stratum").agg(F.count(F.lit(1)).alias("n"))


def _quota_sql(n: str, stratum: str, split: str) -> str:
    from pantry.schema import SPLIT_ORDER, SPLIT_QUOTAS

    cases = " ".join(
        f"WHEN {stratum} = '{name}' THEN {quota[SPLIT_ORDER.index(split)]}" for name, quota in SPLIT_QUOTAS.items()
    )
    return f"CAST(floor({n} * (CASE {cases} ELSE 0 END) / 1000) AS BIGINT)"


AUDIT_SPLIT_SQL = f"""
WITH s AS (
  SELECT CASE WHEN {q.number('ecoscore_score')} IS NOT NULL THEN 'scored' ELSE 'unscored' END AS stratum FROM products
),
k AS (SELECT * FROM (VALUES ('scored'), ('unscored')) v(stratum)),
n AS (SELECT k.stratum, CAST(count(s.stratum) AS BIGINT) AS n FROM k LEFT JOIN s ON s.stratum = k.stratum GROUP BY k.stratum),
c AS (
  SELECT stratum, n, {_quota_sql('n', 'stratum', 'train')} AS tr, {_quota_sql('n', 'stratum', 'test')} AS te,
         {_quota_sql('n', 'stratum', 'valid')} AS va
  FROM n
)
SELECT stratum, n, 100.0 * tr / nullif(n, 0) AS pct_train, 100.0 * te / nullif(n, 0) AS pct_test,
       100.0 * va / nullif(n, 0) AS pct_valid, 100.0 * (tr + te + va) / nullif(n, 0) AS pct_sum,
       100.0 * (tr + te + va) / nullif(n, 0) > 99 AND 100.0 * (tr + te + va) / nullif(n, 0) < 101 AS ok
FROM c
UNION ALL
SELECT 'all', CAST(count(*) AS BIGINT), NULL, NULL, NULL, 100.0 * count(*) / nullif(count(*), 0),
       100.0 * count(*) / nullif(count(*), 0) > 99 AND 100.0 * count(*) / nullif(count(*), 0) < 101
FROM products
"""


def _write_splits_sql() -> str:
    from pantry.plans.filters import DROP_UNINFORMATIVE_PRODUCTS_SQL, DROP_UNNAMED_PRODUCTS_SQL, EXCLUDE_NOT_APPLICABLE_SQL

    def where(sql: str) -> str:
        return sql.split("WHERE", 1)[1].strip()

    kept = " AND ".join(f"({where(s)})" for s in (DROP_UNNAMED_PRODUCTS_SQL, DROP_UNINFORMATIVE_PRODUCTS_SQL, EXCLUDE_NOT_APPLICABLE_SQL))
    parts = [
        f"SELECT '{split}' AS split, stratum, {_quota_sql('n', 'stratum', split)} AS n FROM n" for split in ("train", "test", "valid")
    ]
    return f"""
WITH s AS (
  SELECT CASE WHEN {q.number('ecoscore_score')} IS NOT NULL THEN 'scored' ELSE 'unscored' END AS stratum
  FROM products WHERE {kept}
),
n AS (SELECT stratum, count(*) AS n FROM s GROUP BY stratum)
SELECT split, stratum, n FROM ({' UNION ALL '.join(parts)}) WHERE n > 0
"""


WRITE_SPLITS_SQL = _write_splits_sql()
