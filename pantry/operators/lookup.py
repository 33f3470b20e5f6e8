"""Barcode lookups against the product table, re-expressed as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.operators.joins import lookup_join

FOUND, MISSING = "product found", "product not found"


def product_code_counts(products: DataFrame, code_col: str = "code") -> DataFrame:
    """Rows per code, pre-aggregated map-side so a code carrying many rows costs one
    partial row per task."""
    return products.groupBy(F.col(code_col).alias("code")).agg(F.count(F.lit(1)).alias("n_records"))


def lookup_report(scanned: DataFrame, products: DataFrame, list_col: str = "list_id") -> DataFrame:
    """Per distinct scanned code: found or not, lists holding it, product rows with it."""
    per_code = scanned.groupBy("code").agg(F.count_distinct(list_col).alias("n_lists"))
    joined = per_code.join(product_code_counts(products), "code", "left")
    found = F.col("n_records").isNotNull()
    return joined.select(
        "code",
        F.when(found, 1).otherwise(0).cast("int").alias("status"),
        F.when(found, F.lit(FOUND)).otherwise(F.lit(MISSING)).alias("status_verbose"),
        F.col("n_lists").cast("long"),
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
    )


def lookup_products(codes: DataFrame, products: DataFrame, fields=("product_name", "last_modified_t")) -> DataFrame:
    """One row per (requested code, matching product row) with status 1, and one
    not-found envelope (status 0, NULL fields) per code with no match.

    Found rows come from a size-checked lookup join of the products against the distinct
    requested codes (broadcast when bounded, else salted so a code carrying a large share
    of the products is spread over many tasks); missing codes come from an anti join
    between the distinct requested and the distinct product codes.
    """
    codes = codes.select("code").distinct()
    found = lookup_join(products, codes, "code", "code", "inner").select(
        "code", F.lit(1).alias("status"), F.lit(FOUND).alias("status_verbose"), *fields
    )
    known = products.select("code").distinct()
    missing = codes.join(known, "code", "left_anti").select(
        "code",
        F.lit(0).alias("status"),
        F.lit(MISSING).alias("status_verbose"),
        *[F.lit(None).cast(products.schema[f].dataType).alias(f) for f in fields],
    )
    return found.unionByName(missing).withColumn("status", F.col("status").cast("int"))
