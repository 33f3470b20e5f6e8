"""Counts and profiles over whole tables, each computed in one aggregation pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.text import col_
from pantry.schema import PLACEHOLDER, SENTINELS


def class_counts(df: DataFrame, col: str, share_col: str | None = "share") -> DataFrame:
    """Rows per non-NULL value with its share of the non-NULL rows, most frequent first."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if share_col:
        # One row per class: the total is a sum over that small table.
        counts = counts.withColumn(share_col, F.col("count") / F.sum("count").over(Window.partitionBy()))
    return counts.orderBy(F.desc("count"), F.asc(col))


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Rows per value, NULL included as its own value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def profile_values(df: DataFrame, columns: Mapping[str, Column], skip: Sequence[str] = (PLACEHOLDER,)) -> DataFrame:
    """(column, value, count) for every distinct non-NULL value of each named expression,
    leaving out ``skip`` values. One unpivot, one map-side combined aggregation."""
    wide = df.select(*[col_(e).cast("string").alias(name) for name, e in columns.items()])
    long = wide.unpivot([], list(columns), "column", "value")
    kept = long.filter(F.col("value").isNotNull() & ~F.col("value").isin(*skip))
    return kept.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def profile_missing(df: DataFrame, columns: Sequence[str] | None = None, sentinels=SENTINELS) -> DataFrame:
    """Per column: all rows, percent NULL, percent holding a placeholder (text: a sentinel;
    list: an empty list; other types: never). One pass over the table."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    columns = list(columns or fields)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        dt = fields[c]
        if isinstance(dt, T.StringType):
            placeholder = F.col(c).isin(*sentinels)
        elif isinstance(dt, T.ArrayType):
            placeholder = F.size(F.col(c)) == 0
        else:
            placeholder = F.lit(False)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}"), F.count_if(placeholder).alias(f"_ph_{c}")]
    wide = df.agg(*aggs)

    def pct(x: str) -> Column:
        return 100.0 * F.try_divide(F.col(x), F.col("_rows"))

    stacked = F.array(
        *[
            F.struct(F.lit(c).alias("column"), pct(f"_null_{c}").alias("pct_null"), pct(f"_ph_{c}").alias("pct_placeholder"))
            for c in columns
        ]
    )
    return wide.select(F.col("_rows").alias("n_rows"), F.explode(stacked).alias("_s")).select(
        "_s.column", "n_rows", "_s.pct_null", "_s.pct_placeholder"
    )


def score_coverage(df: DataFrame, score: Column, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """One row: all rows, unscored, scored, and rows unscored or within [low, high]."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(score.isNull()).alias("n_unscored"),
        F.count_if(score.isNotNull()).alias("n_scored"),
        F.count_if(score.isNull() | score.between(low, high)).alias("n_null_or_in_range"),
    )


def audit_split(
    df: DataFrame,
    stratum_col: str = "stratum",
    split_col: str = "split",
    strata: Sequence[str] = ("scored", "unscored"),
    splits: Sequence[str] = ("train", "test", "valid"),
    low: float = 99.0,
    high: float = 101.0,
) -> DataFrame:
    """Per stratum: rows and the percent of them in each split, their sum and whether it
    lies strictly between ``low`` and ``high``; an 'all' row checks the strata cover
    every row. Empty strata give NULL percents and a NULL verdict."""
    counts = df.groupBy(stratum_col).pivot(split_col, list(splits) + ["unassigned"]).agg(F.count(F.lit(1)))
    counts = counts.fillna(0)
    known = df.sparkSession.createDataFrame([(s,) for s in strata], T.StructType([T.StructField(stratum_col, T.StringType())]))
    per = known.join(counts, stratum_col, "left").fillna(0)
    n = sum((F.col(s) for s in list(splits) + ["unassigned"]), F.lit(0)).cast("long")
    pcts = {s: 100.0 * F.try_divide(F.col(s), n) for s in splits}
    pct_sum = sum((100.0 * F.try_divide(F.col(s), n) for s in splits), F.lit(0.0))
    pct_sum = F.when(n > 0, pct_sum)
    rows = per.select(
        F.col(stratum_col).alias("stratum"),
        n.alias("n"),
        *[pcts[s].alias(f"pct_{s}") for s in ("train", "test", "valid")],
        pct_sum.alias("pct_sum"),
    ).withColumn("ok", (F.col("pct_sum") > low) & (F.col("pct_sum") < high))
    total = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(stratum_col).isin(*strata)).alias("_covered"),
    ).select(
        F.lit("all").alias("stratum"),
        F.col("n").cast("long"),
        F.lit(None).cast("double").alias("pct_train"),
        F.lit(None).cast("double").alias("pct_test"),
        F.lit(None).cast("double").alias("pct_valid"),
        (100.0 * F.try_divide(F.col("_covered"), F.col("n"))).alias("pct_sum"),
    ).withColumn("ok", (F.col("pct_sum") > low) & (F.col("pct_sum") < high))
    return rows.unionByName(total)
