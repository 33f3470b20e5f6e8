"""Exports of the product table: JSON Lines with NULLs kept, and JSON array documents
in bounded shards."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pantry.plans.common import products
from pantry.schema import PRODUCT_SCHEMA
from pantry.session import new_run_dir
from pantry.sources.documents import read_documents, shard_documents, write_documents
from pantry.sources.jsonl import read_jsonl, write_jsonl

log = logging.getLogger(__name__)

EXPORT_COLUMNS = ("code", "product_name", "countries", "ecoscore_score", "ecoscore_tags", "ingredients_tags", "last_modified_t")
SHARD_SIZE = 10_000


def export_products_jsonl(spark: SparkSession, data_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Writes the products as JSON Lines (every column present, NULL as null) and
    returns the rows read back with the product schema."""
    out = new_run_dir(spark, "export_products_jsonl") + "/products"
    write_jsonl(products(spark, data_dir), out, mode=mode)
    return read_jsonl(spark, out, PRODUCT_SCHEMA).select(*EXPORT_COLUMNS)


def export_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products as JSON array documents of at most 10,000 records, one file per shard, listed
    in a manifest."""
    out = new_run_dir(spark, "export_product_documents")
    manifest = write_documents(shard_documents(products(spark, data_dir), SHARD_SIZE), out)
    log.info("product documents written to %s", out)
    return read_documents(manifest, out)


EXPORT_PRODUCTS_JSONL_SQL = "SELECT " + ", ".join(EXPORT_COLUMNS) + " FROM products"
