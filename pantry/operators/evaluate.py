"""Losses, residual summaries, miss rates and label mismatches of predictions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.functions.compare import mismatch_pct
from pantry.functions.text import col_

# A band of at most this many values is sorted by one Spark job to finish an exact rank
# search; larger bands are narrowed further with distributed histograms.
EXACT_BAND_ROWS = 100_000
HISTOGRAM_BUCKETS = 1000


def valid_pair(truth, pred) -> Column:
    """Both values present and not NaN."""
    t, p = col_(truth), col_(pred)
    return t.isNotNull() & p.isNotNull() & ~F.isnan(t) & ~F.isnan(p)


def mean_squared_error(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: n usable rows and the true mean of squared errors over them."""
    ok = valid_pair(truth, pred)
    err = F.pow(F.col(truth) - F.col(pred), 2)
    return df.agg(F.count_if(ok).alias("n"), F.avg(F.when(ok, err)).alias("mse"))


def kth_smallest(df: DataFrame, col: str, k: int) -> float | None:
    """The exact k-th smallest (1-based) non-NULL value of ``col``.

    Narrows a value band with approximate splitters and per-bucket counts until the band
    holds at most EXACT_BAND_ROWS values, then sorts only that band. Each round is one
    distributed aggregation; nothing proportional to the data reaches the driver.
    """
    x = F.col("_x")
    vals = df.select(F.col(col).cast("double").alias("_x")).filter(x.isNotNull())
    conds: list[Column] = []
    below = 0
    last_count = None
    while True:
        band = vals
        for cond in conds:
            band = band.filter(cond)
        stats = band.agg(F.count(F.lit(1)).alias("c"), F.min("_x").alias("mn"), F.max("_x").alias("mx")).first()
        c, mn, mx = stats["c"], stats["mn"], stats["mx"]
        j = k - below
        if c == 0 or j < 1 or j > c:
            return None
        if mn == mx:
            return float(mn)
        if c <= EXACT_BAND_ROWS:
            return float(band.orderBy("_x").offset(j - 1).limit(1).first()["_x"])
        if c == last_count:
            # The splitters did not cut the band (many equal values): peel off the minimum.
            eq = band.filter(x == F.lit(mn)).count()
            if j <= eq:
                return float(mn)
            below += eq
            conds.append(x > F.lit(mn))
            last_count = None
            continue
        last_count = c
        probs = [i / HISTOGRAM_BUCKETS for i in range(1, HISTOGRAM_BUCKETS)]
        splits = band.agg(F.percentile_approx("_x", probs, 10 * HISTOGRAM_BUCKETS).alias("s")).first()["s"]
        edges = sorted({float(v) for v in splits if v is not None and v > mn}) or [float(mx)]
        # Bucket b holds the values with exactly b edges at or below them (a binary
        # search per value).
        bucketizer = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="_x", outputCol="_b")
        hist = (
            bucketizer.transform(band)
            .groupBy(F.col("_b").cast("int").alias("b"))
            .agg(F.count(F.lit(1)).alias("c"))
            .collect()
        )
        run = 0
        for b, cnt in sorted((r["b"], r["c"]) for r in hist):
            if run + cnt >= j:
                below += run
                if b > 0:
                    conds.append(x >= F.lit(edges[b - 1]))
                if b < len(edges):
                    conds.append(x < F.lit(edges[b]))
                break
            run += cnt


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-NULL values (mean of the two middle values when even)."""
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    if n % 2:
        return kth_smallest(df, col, n // 2 + 1)
    a = kth_smallest(df, col, n // 2)
    b = kth_smallest(df, col, n // 2 + 1)
    return (a + b) / 2.0


def residuals(df: DataFrame, truth: str, pred: str, name: str = "residual") -> DataFrame:
    """Signed residual truth - prediction over usable rows."""
    return df.filter(valid_pair(truth, pred)).select((F.col(truth) - F.col(pred)).alias(name))


def residual_summary(spark: SparkSession, df: DataFrame, truth: str, pred: str, beyond: float = 2.0) -> DataFrame:
    """One row: n, mean, exact median, min, max and percent of |residual| > ``beyond``."""
    res = residuals(df, truth, pred)
    agg = res.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("residual").alias("mean_residual"),
        F.min("residual").alias("min_residual"),
        F.max("residual").alias("max_residual"),
        (100.0 * F.try_divide(F.count_if(F.abs("residual") > beyond), F.count(F.lit(1)))).alias("pct_beyond_2"),
    )
    median = exact_median(res, "residual")
    return agg.withColumn("median_residual", F.lit(median).cast("double")).select(
        "n", "mean_residual", "median_residual", "min_residual", "max_residual", "pct_beyond_2"
    )


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """One row per probability with a value whose rank error is at most n/accuracy
    (a mergeable sketch, combined map-side), plus the exact count n."""
    agg = df.agg(
        F.percentile_approx(col, list(probs), accuracy).alias("_v"), F.count(F.col(col)).alias("n")
    )
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_i", "_z"), "n").select(
        F.col("_z.q").alias("q"), F.col("_z.value").cast("double").alias("value"), F.col("n").cast("long")
    )


def grade_miss_rate(df: DataFrame, truth: str, pred: str, margin: float = 0.0) -> DataFrame:
    """Percent of rows whose prediction, rounded half to even, misses the truth by more
    than ``margin``. Rows with NULL or NaN stay in the denominator and are not misses."""
    miss = valid_pair(truth, pred) & (F.abs(F.col(truth) - F.bround(F.col(pred), 0)) > margin)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(miss).alias("n_miss")).withColumn(
        "pct_miss", 100.0 * F.try_divide(F.col("n_miss"), F.col("n_rows"))
    )


def with_mismatch(df: DataFrame, truth: str, pred: str, out: str = "mismatch_pct") -> DataFrame:
    return df.withColumn(out, mismatch_pct(F.col(truth), F.col(pred)))


def mismatch_rate(df: DataFrame, pct_col: str = "mismatch_pct") -> DataFrame:
    """One row: rows with a mismatch percent, and its mean."""
    return df.agg(F.count(F.col(pct_col)).alias("n_compared"), F.avg(pct_col).alias("mean_mismatch_pct"))
