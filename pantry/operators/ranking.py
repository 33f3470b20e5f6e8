"""Exact, repeatable random ranks within groups, computed without a global window.

A plain ``row_number()`` over a whole group puts the group in one task. Here each row
gets a 64-bit hash of (seed, stage, row identity); the hash's top bits cut every group
into buckets that are ranges of the hash order, as many as the largest group needs. Rows are counted per (group, bucket),
running offsets are taken over that small table, and ``row_number`` runs inside each
(group, bucket) only. offset + row number equals the rank in the whole group, with the
work spread over as many tasks as there are buckets, however skewed the groups are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.schema import ROW_ID, ROW_PLACE

HASH = "_h"
BUCKET = "_bucket"
# Rows one window task sorts, at most about; and the most hash bits used for buckets.
TARGET_BUCKET_ROWS = 1 << 20
MAX_BUCKET_BITS = 20


def with_random_key(df: DataFrame, seed: int, stage: str, id_cols: Sequence[str] = ROW_ID) -> DataFrame:
    """Adds a repeatable random 64-bit key from the seed, a per-step salt and the row's
    values. The place of a row only breaks ties between exact repeats, which can stand for
    each other."""
    return df.withColumn(HASH, F.xxhash64(F.lit(int(seed)), F.lit(stage), *[F.col(c) for c in id_cols if c != ROW_PLACE]))


def bucket_bits_for(largest_group: int, target_rows: int = TARGET_BUCKET_ROWS, max_bits: int = MAX_BUCKET_BITS) -> int:
    """Hash bits that cut the largest group into buckets of about ``target_rows`` rows."""
    if largest_group <= target_rows:
        return 0
    return min(max_bits, math.ceil(math.log2(largest_group / target_rows)))


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    seed: int,
    stage: str,
    rank_col: str = "rank",
    size_col: str | None = "group_size",
    id_cols: Sequence[str] = ROW_ID,
    target_bucket_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Adds a 1-based random rank within each group (and optionally the group's size).

    The order is fixed by (seed, stage, row identity), so it is the same at any
    partition count. ``group_cols`` may be empty for one global ranking. The number of
    hash buckets follows the largest group (one small aggregation finds it), so each
    window task sorts about ``target_bucket_rows`` rows however large a group grows.
    """
    group_cols = list(group_cols)
    keyed = with_random_key(df, seed, stage, id_cols)
    largest = keyed.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    bits = bucket_bits_for(largest, target_bucket_rows)
    bucket = F.shiftright(F.col(HASH), 64 - bits) if bits else F.lit(0).cast("long")
    keyed = keyed.withColumn(BUCKET, bucket)
    counts = keyed.groupBy(*group_cols, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    offsets = counts.select(
        *group_cols,
        BUCKET,
        (F.sum("_n").over(by_group.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(by_group).alias("_size"),
    ).fillna(0, subset=["_offset"])
    # The count table has at most (groups x buckets) rows. Joining it on (group, bucket)
    # shuffles the rows by the same keys the window needs, so the join and the window
    # share one exchange.
    offsets = offsets.select(*[F.col(c).alias("_k_" + c) for c in [*group_cols, BUCKET]], "_offset", "_size")
    cond = [keyed[c].eqNullSafe(offsets["_k_" + c]) for c in [*group_cols, BUCKET]]
    within = Window.partitionBy(*group_cols, BUCKET).orderBy(HASH, *id_cols)
    ranked = (
        keyed.join(offsets, on=cond, how="inner")
        .drop(*["_k_" + c for c in [*group_cols, BUCKET]])
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
    )
    if size_col:
        ranked = ranked.withColumnRenamed("_size", size_col)
    return ranked.drop(HASH, BUCKET, "_offset", "_size")
