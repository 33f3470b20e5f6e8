"""Reading the catalogue tables inside jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.sources.tables import read_table


def products(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "products", with_row_id)


def table(spark: SparkSession, data_dir: str, name: str, with_row_id: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, with_row_id)


def lookup_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A small lookup table (aliases, dimension), read without spreading its scan."""
    return read_table(spark, data_dir, name, spread_scan=False)
