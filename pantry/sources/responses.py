"""Saved barcode-lookup responses: one pretty-printed JSON envelope per body."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.sources.records import parse_object, typed_record, value_text

ENVELOPE = "_env"
PRODUCT = "_product"

# Shape of a saved response read straight from .json files.
ENVELOPE_SCHEMA = "code string, status string, status_verbose string, product string"


def read_json_documents(spark: SparkSession, folder: str, schema: str | T.StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Reads a folder of multi-line .json files, one row per file; absent keys are NULL."""
    return spark.read.schema(schema).option("multiLine", True).option("pathGlobFilter", "*.json").json(folder)


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, body): every .json file of a folder with its whole text. Spark's scans pass over
    empty files, so these are added from the list of names that the scan itself is planned with."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    names = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in files.inputFiles()], "file_name string")
    texts = files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("content").cast("string").alias("body"))
    return names.join(texts, "file_name", "left").fillna("", ["body"])


def describe_responses(bodies: DataFrame) -> DataFrame:
    """Per saved body whether it is one JSON object, its envelope, and the number of distinct fields
    in its product object. What a body lacks, and all of a damaged one, is NULL."""
    parsed = with_envelope(bodies)
    env, kept = F.col(ENVELOPE), [c for c in bodies.columns if c != "body"]
    return parsed.select(
        *kept,
        env.isNotNull().alias("is_valid"),
        value_text(env, "code").alias("code"),
        value_text(env, "status").try_cast("int").alias("status"),
        value_text(env, "status_verbose").alias("status_verbose"),
        F.when(F.col(PRODUCT).isNotNull(), F.size(F.array_distinct(F.map_keys(PRODUCT)))).alias("n_product_fields"),
    )


def with_envelope(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds the parsed envelope (NULL for an empty or cut body) and its product object
    (NULL when there is none)."""
    env = parse_object(F.col(body_col))
    return bodies.withColumn(ENVELOPE, env).withColumn(PRODUCT, parse_object(F.try_element_at(F.col(ENVELOPE), F.lit("product"))))


def _envelope_columns(keep=("response_id", "fetched_at")) -> list:
    env, prod = F.col(ENVELOPE), F.col(PRODUCT)
    return [
        *[F.col(k) for k in keep],
        value_text(env, "code").alias("code"),
        value_text(env, "status").try_cast("int").alias("status"),
        value_text(env, "status_verbose").alias("status_verbose"),
        prod.isNotNull().alias("has_product"),
        *typed_record(prod, ("product_name", "ecoscore_score", "ecoscore_tags", "last_modified_t")),
    ]


def envelopes(parsed: DataFrame, keep=("response_id", "fetched_at")) -> DataFrame:
    """One row per usable body with the envelope and the main product fields."""
    return parsed.filter(F.col(ENVELOPE).isNotNull()).select(*_envelope_columns(keep))


def rejected_bodies(parsed: DataFrame, keep=("response_id", "body")) -> DataFrame:
    return parsed.filter(F.col(ENVELOPE).isNull()).select(*keep)


def found_products(parsed: DataFrame, keep=("response_id",)) -> DataFrame:
    """Typed product rows of the bodies that hold a product object."""
    return parsed.filter(F.col(PRODUCT).isNotNull()).select(*keep, *typed_record(F.col(PRODUCT)))


@dataclass
class ConsolidateResult:
    envelopes: DataFrame
    rejected: DataFrame
    n_good: int
    n_bad: int


def consolidate(parsed: DataFrame, out_dir: str, key: str = "response_id", body_col: str = "body") -> ConsolidateResult:
    """Writes the envelopes of usable bodies and the rejected bodies (with ``key``) in
    one pass, as ``<out_dir>/_table=envelopes`` and ``<out_dir>/_table=rejected``."""
    spark = parsed.sparkSession
    bad = F.col(ENVELOPE).isNull()
    env = envelopes(parsed)
    combined = parsed.select(
        "*",
        F.when(bad, F.col(body_col)).alias("_rejected_body"),
        F.when(bad, F.lit("rejected")).otherwise(F.lit("envelopes")).alias("_table"),
    )
    cols = env.columns
    rows = combined.select(*_envelope_columns(), "_rejected_body", "_table")
    rows.write.mode("errorifexists").partitionBy("_table").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    good = written.filter(F.col("_table") == "envelopes").select(*cols)
    rejected = written.filter(F.col("_table") == "rejected").select(key, F.col("_rejected_body").alias(body_col))
    counts = {r["_table"]: r["n"] for r in written.groupBy("_table").agg(F.count(F.lit(1)).alias("n")).collect()}
    return ConsolidateResult(good, rejected, counts.get("envelopes", 0), counts.get("rejected", 0))
