"""Exact random parts: sizes, repeats, and the keys they are cut at."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantry.operators.cutoffs import GROUP, HIGH, LOW, kth_keys, with_part
from pantry.operators.sampling import stratified_split


def test_kth_keys_match_a_sort(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias(GROUP),
        # Two thirds of the rows share one first half, as exact repeats do.
        F.when(F.col("id") % 3 == 1, F.lit(-7)).otherwise(F.xxhash64("id")).cast("long").alias(HIGH),
        F.xxhash64(F.lit(1), "id").alias(LOW),
    )
    ordered = {g: sorted((r[HIGH], r[LOW]) for r in rows.collect() if r[GROUP] == g) for g in "ab"}
    ranks = [(g, k) for g in "ab" for k in (1, 2, 500, len(ordered[g]) - 1, len(ordered[g]))]
    assert kth_keys(rows, ranks) == {(g, k): ordered[g][k - 1] for g, k in ranks}


def test_parts_have_exact_sizes_in_every_group(spark):
    df = spark.range(1000).select(F.lit("same").alias("_row_content"), F.col("id").alias("_row_place"), F.when(F.col("id") < 900, F.col("id") % 2).alias("g"))
    limits = {0: [10, 10, 300], 1: [0, 450, 9999], None: [1]}
    parts = with_part(df, ["g"], lambda values, n: limits[values["g"]], "part", 1, "t")
    assert Counter((r.g, r.part) for r in parts.collect()) == {(0, 0): 10, (0, 2): 290, (0, 3): 150, (1, 1): 450, (None, 0): 1, (None, 1): 99}


def test_rows_are_marked_without_a_shuffle(spark, capsys):
    df = spark.range(5000).select(F.col("id").alias("_row_content"), F.col("id").alias("_row_place"), F.lit("scored").alias("s"), F.lit("long text").alias("text"))
    split = stratified_split(df, "s")
    split.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("seed", [1, 2])
def test_parts_are_random_and_repeatable(spark, seed):
    df = spark.range(4000).select(F.col("id").alias("_row_content"), F.col("id").alias("_row_place"))
    first, again = ({r["_row_place"] for r in with_part(df.repartition(n), [], lambda v, n: [1000], "part", seed, "t").where("part = 0").collect()} for n in (1, 7))
    assert first == again and len(first) == 1000
    assert 1700 < sum(first) / len(first) < 2300
