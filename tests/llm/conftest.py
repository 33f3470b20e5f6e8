from __future__ import annotations

import pytest

# Texts made up for the tests: null, empty, short, repeated and long ones.
LONG = " ".join(f"word{k * k % 97} and{k % 13}" for k in range(300))


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [None, "", " ", "a", "a b", LONG, LONG, "Start. " + LONG + " End", LONG[:900] + " changed " + LONG[900:], "z" * 1200, "\n\n", "é" * 500 + "è" * 500, "é" * 500]
    rows = [(k * 3, t, None, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, first string").repartition(4)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def corpus(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/documents.parquet")
