"""The paths that only large inputs take: shuffled lookup joins and multi-bucket ranks,
forced here on small rows built by the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pantry.operators.joins import lookup_join
from pantry.operators.ranking import HASH, rank_in_groups, with_random_key


@pytest.fixture(scope="module")
def sides(spark):
    # One hot key carries most probe rows; NULL keys and keys with no match included.
    big = [("hot", i) for i in range(300)] + [("cold", 1), ("none", 2), (None, 3), ("cold", 4)]
    small = [("hot", "H"), ("cold", "C"), ("unused", "U")]
    return (
        spark.createDataFrame(big, "k string, v long"),
        spark.createDataFrame(small, "k2 string, label string"),
        spark.createDataFrame(small, "k string, label string"),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("shared_name", [False, True])
def test_shuffled_join_equals_broadcast_join(spark, sides, how, shared_name):
    big, renamed, same = sides
    small, key = (same, "k") if shared_name else (renamed, "k2")
    cols = sorted(lookup_join(big, small, "k", key, how).columns)
    found = []
    for limit in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            found.append(Counter(tuple(r) for r in lookup_join(big, small, "k", key, how).select(*cols).collect()))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found[0] == found[1]
    assert sum(found[0].values()) == {"left": 304, "inner": 302, "left_semi": 302, "left_anti": 2}[how]


def test_multi_bucket_rank_equals_plain_row_number(spark):
    rows = [(i * 7, i, "a" if i % 3 else "b") for i in range(2000)]
    df = spark.createDataFrame(rows, "_row_content long, _row_place long, g string")
    ranked = rank_in_groups(df, ["g"], 5, "t", target_bucket_rows=16)
    plain = with_random_key(df, 5, "t").withColumn(
        "want", F.row_number().over(Window.partitionBy("g").orderBy(HASH, "_row_content", "_row_place"))
    )
    got = {(r["_row_place"]): (r["rank"], r["group_size"]) for r in ranked.collect()}
    sizes = Counter(r[2] for r in rows)
    for r in plain.collect():
        assert got[r["_row_place"]] == (r["want"], sizes[r["g"]])


def test_split_survives_rewritten_files(spark, sf_dir, tmp_path):
    from pantry.plans import dataset

    spark.read.parquet(f"{sf_dir}/products.parquet").repartition(5).write.parquet(f"{tmp_path}/products.parquet")
    first, second = (Counter(map(str, dataset.stratified_split(spark, str(folder)).collect())) for folder in (sf_dir, tmp_path))
    assert first == second


def test_only_string_elements_are_codes(spark):
    from pantry.sources.scans import parse_code_list

    bodies = ['["a",1,null,true,"1.50",["b"]]', "[]", "[1]", '{"a":1}', '["a"', None]
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    assert [r[0] for r in rows.orderBy("k").select(parse_code_list(F.col("body"))).collect()] == [["a", "1.50"], [], [], None, None, None]
