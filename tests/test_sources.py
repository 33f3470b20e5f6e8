"""Readers and writers: CSV, gzip JSON Lines dumps and folders of JSON documents."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from pantry.session import new_run_dir
from pantry.sources import responses
from pantry.sources.delimited import read_csv, write_csv


def test_prediction_csv_round_trip(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/score_predictions.parquet")
    out = new_run_dir(spark, "csv-test")
    write_csv(df, out)
    back = read_csv(spark, out)
    assert back.schema == df.schema
    assert _rows(back) == _rows(df)


def _rows(df):
    return Counter(tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in df.collect())


def _is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_folder_of_response_documents(spark, sf_dir):
    bodies = spark.read.parquet(f"{sf_dir}/api_responses.parquet").collect()
    folder = tempfile.mkdtemp(prefix="pantry-docs-")
    usable = 0
    for r in bodies:
        if _is_object(r["body"]):
            usable += 1
            with open(os.path.join(folder, f"response_{r['response_id']}.json"), "w", encoding="utf-8") as fh:
                fh.write(r["body"])
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a response")
    docs = responses.read_json_documents(spark, folder)
    assert docs.count() == usable
    found = docs.filter(F.col("product").isNotNull()).count()
    assert found == sum(1 for r in bodies if _is_object(r["body"]) and isinstance(json.loads(r["body"]).get("product"), dict))
