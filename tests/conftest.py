"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("products", "dump_lines", "api_responses", "scan_lists", "score_predictions", "country_dim", "country_aliases")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pantry-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pantry-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_views(odd_dir)
