"""Barcode lookups against the product table, and one current row per barcode."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.operators.lookup import lookup_products, lookup_report
from pantry.operators.versions import latest_versions
from pantry.plans.common import products, table
from pantry.session import new_run_dir
from pantry.sources.scans import scanned_codes
from pantry.sources.tables import publish_version, table_root

log = logging.getLogger(__name__)


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return scanned_codes(table(spark, data_dir, "scan_lists"))


def lookup_scanned_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct scanned code: found or not, lists holding it, product rows with it.

    Found codes are written with their product rows and missing codes apart, in one
    pass partitioned by status.
    """
    scanned = _scanned(spark, data_dir)
    prods = products(spark, data_dir)
    out = new_run_dir(spark, "lookup_scanned_barcodes")
    answers = lookup_products(scanned, prods, fields=tuple(c for c in prods.columns if c != "code"))
    answers.write.mode("errorifexists").partitionBy("status").parquet(out)
    log.info("scan lookups written to %s (status=1 found rows, status=0 missing codes)", out)
    return lookup_report(scanned, prods)


LOOKUP_SCANNED_BARCODES_SQL = """
WITH lists AS (
  SELECT list_id, json_transform(body, '["VARCHAR"]') AS codes FROM scan_lists
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
pairs AS (SELECT DISTINCT list_id, unnest(codes) AS code FROM lists),
per AS (SELECT code, count(DISTINCT list_id) AS n_lists FROM pairs WHERE code IS NOT NULL GROUP BY code),
pc AS (SELECT code, count(*) AS n FROM products GROUP BY code)
SELECT per.code, CAST(CASE WHEN pc.n IS NULL THEN 0 ELSE 1 END AS INTEGER) AS status,
       CASE WHEN pc.n IS NULL THEN 'product not found' ELSE 'product found' END AS status_verbose,
       CAST(per.n_lists AS BIGINT) AS n_lists, CAST(coalesce(pc.n, 0) AS BIGINT) AS n_records
FROM per LEFT JOIN pc ON per.code = pc.code
"""


def lookup_products_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct requested code: its product rows (status 1), or one not-found
    envelope (status 0)."""
    return lookup_products(_scanned(spark, data_dir), products(spark, data_dir))


LOOKUP_PRODUCTS_BY_CODE_SQL = """
WITH lists AS (
  SELECT list_id, json_transform(body, '["VARCHAR"]') AS codes FROM scan_lists
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
req AS (SELECT DISTINCT code FROM (SELECT unnest(codes) AS code FROM lists) WHERE code IS NOT NULL)
SELECT req.code, CAST(1 AS INTEGER) AS status, 'product found' AS status_verbose, p.product_name, p.last_modified_t
FROM req JOIN products p ON p.code = req.code
UNION ALL
SELECT req.code, CAST(0 AS INTEGER), 'product not found', NULL, NULL
FROM req WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.code = req.code)
"""


def latest_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per barcode, the latest edit winning; published as a new version
    of the current-product table, which replaces the earlier version for readers."""
    prods = products(spark, data_dir)
    current = latest_versions(prods, "code", "last_modified_t").select(*prods.columns)
    return publish_version(current, table_root(spark, "current_products"))


STREAM_BARCODE_LOOKUPS_SQL = """
WITH lists AS (
  SELECT list_id, user_id, uploaded_at, json_transform(body, '["VARCHAR"]') AS codes FROM scan_lists
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
pairs AS (SELECT DISTINCT list_id, user_id, uploaded_at, unnest(codes) AS code FROM lists),
known AS (SELECT DISTINCT code FROM products)
SELECT p.list_id, p.user_id, p.uploaded_at, p.code,
       CAST(CASE WHEN k.code IS NULL THEN 0 ELSE 1 END AS INTEGER) AS status,
       CASE WHEN k.code IS NULL THEN 'product not found' ELSE 'product found' END AS status_verbose
FROM pairs p LEFT JOIN known k ON p.code = k.code
WHERE p.code IS NOT NULL
"""
