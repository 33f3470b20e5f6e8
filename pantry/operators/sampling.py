"""Shuffles, exact stratified splits, thinning, class balancing and samples.

Every random choice goes by a repeatable hash of (seed, step, row identity), so results are
exact (quotas met to the row) and the same at any partition count. Splits, thinning and
balancing mark rows by cut-off keys and move none of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.operators.cutoffs import with_part
from pantry.operators.ranking import HASH, rank_in_groups, with_random_key
from pantry.schema import ROW_ID, SPLIT_ORDER, SPLIT_QUOTAS

UNASSIGNED = "unassigned"


def shuffle_rows(df: DataFrame, seed: int = 42, position_col: str = "position", id_cols=ROW_ID) -> DataFrame:
    """All rows with a distinct random position 1..n."""
    return rank_in_groups(df, [], seed, "shuffle", rank_col=position_col, size_col=None, id_cols=id_cols)


def stratified_split(
    df: DataFrame,
    stratum_col: str,
    quotas: Mapping[str, Sequence[int]] = SPLIT_QUOTAS,
    seed: int = 42,
    split_col: str = "split",
    order: Sequence[str] = SPLIT_ORDER,
    id_cols=ROW_ID,
) -> DataFrame:
    """Assigns each row of a stratum of n rows to a split with exact quotas.

    ``quotas[stratum]`` gives per-mille shares in ``order``; split i receives
    floor(n * share_i / 1000) rows, filled in that order over a random ranking. The few
    rows left by the flooring are labelled 'unassigned'. Unknown strata are unassigned.
    """

    def limits(values: Mapping, n: int) -> list[int]:
        shares = quotas.get(values[stratum_col], [0] * len(order))
        return list(accumulate(n * share // 1000 for share in shares))

    names = F.array(*map(F.lit, [*order, UNASSIGNED]))
    dealt = with_part(df, [stratum_col], limits, "_part", seed, "split", id_cols)
    return dealt.withColumn(split_col, F.get(names, F.col("_part"))).drop("_part")


def thin_rows(
    df: DataFrame,
    split_col: str,
    target: Column,
    splits: Sequence[str] = ("train", "test"),
    drop_tenths: int = 9,
    seed: int = 42,
    id_cols=ROW_ID,
) -> DataFrame:
    """Within each listed split, drops exactly floor(drop_tenths/10 * n) of the n rows
    where ``target`` holds, chosen at random. Other rows are kept."""
    flagged = df.withColumn("_target", F.coalesce(F.col(split_col).isin(*splits) & target, F.lit(False)))

    def limits(values: Mapping, n: int) -> list[int]:
        return [n * drop_tenths // 10 if values["_target"] else 0]

    return with_part(flagged, [split_col, "_target"], limits, "_part", seed, "thin", id_cols).where("_part = 1").drop("_target", "_part")


def class_counts_by(df: DataFrame, group_cols: Sequence[str], label_col: str) -> DataFrame:
    """Rows per (group, non-null label)."""
    return df.filter(F.col(label_col).isNotNull()).groupBy(*group_cols, label_col).agg(F.count(F.lit(1)).alias("n"))


def balance_classes(
    df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = ("split",),
    seed: int = 42,
    id_cols=ROW_ID,
) -> DataFrame:
    """Undersamples each group so every present label keeps as many rows as the group's
    smallest class, chosen at random without replacement. NULL labels are dropped."""
    group_cols = list(group_cols)
    labelled = df.filter(F.col(label_col).isNotNull())
    # One row per group and label: a bounded table.
    smallest: dict = {}
    for row in class_counts_by(labelled, group_cols, label_col).collect():
        group = tuple(row[c] for c in group_cols)
        smallest[group] = min(row["n"], smallest.get(group, row["n"]))

    def limits(values: Mapping, n: int) -> list[int]:
        return [smallest[tuple(values[c] for c in group_cols)]]

    return with_part(labelled, [*group_cols, label_col], limits, "_part", seed, "balance", id_cols).where("_part = 0").drop("_part")


def sample_rows(df: DataFrame, k: int = 500, seed: int = 42, id_cols=ROW_ID) -> DataFrame:
    """Exactly min(k, n) rows, each subset equally likely; planned as a per-partition
    top-k (TakeOrderedAndProject), so only k rows per task reach the final merge."""
    keyed = with_random_key(df, seed, "sample", id_cols)
    return keyed.orderBy(HASH, *id_cols).limit(int(k)).drop(HASH)


def preview_rows(df: DataFrame, order: Sequence[Column], n: int = 60) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n report)."""
    return df.orderBy(*order).limit(int(n))
