"""Exact random parts of groups by cut-off keys, without sorting or moving the rows.

Every row has a random 128-bit key. Its first k rows in key order are a random sample of k rows of
a group, and they are told apart from the others by one key, the k-th smallest. Counting narrow
keys by their leading bits finds it: each pass looks only into the range that holds it. The rows
themselves are then marked where they lie, by comparing keys, whatever else they carry.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.schema import ROW_ID, ROW_PLACE
from pantry.session import save_rows

# Key bits that one counting pass resolves.
STEP_BITS = 12
HIGH, LOW, GROUP = "_high", "_low", "_group"


def random_keys(seed: int, stage: str, id_cols: Sequence[str] = ROW_ID) -> tuple[Column, Column]:
    """Two random 64-bit halves of a row's key. The first depends on the row's values only, so
    a choice stays the same however rows are laid out in files; the second tells repeats apart."""
    salt = [F.lit(int(seed)), F.lit(stage)]
    return F.xxhash64(*salt, *[F.col(c) for c in id_cols if c != ROW_PLACE]), F.xxhash64(*salt, *[F.col(c) for c in id_cols])


def group_name(cols: Sequence[str]) -> Column:
    """One text for the values of the group columns, NULLs told apart."""
    return F.to_json(F.struct(F.lit(0).alias("_"), *cols), {"ignoreNullFields": "false"})


def kth_keys(keys: DataFrame, ranks: Sequence[tuple[str, int]]) -> dict[tuple[str, int], tuple[int, int]]:
    """The key with each wanted rank (from 1) in its group. ``keys`` has GROUP, HIGH and LOW.

    The driver gets counts only, 4096 a pass for each rank at most; the number of passes depends on
    the length of a key, not on the number of rows or on how often one is repeated."""
    found = {r: (None, None) for r in ranks}
    left = {r: r[1] for r in ranks}
    for half, column in enumerate((HIGH, LOW)):
        inside = {r: (F.col(GROUP) == r[0]) & (F.col(HIGH) == found[r][0] if half else F.lit(True)) for r in ranks}
        prefix: dict = {}
        shift = 64
        while shift and ranks:
            before, shift = shift, max(0, shift - STEP_BITS)
            marks = [
                F.when(inside[r] & (F.shiftright(column, before) == prefix[r] if prefix else F.lit(True)), F.lit(k)) for k, r in enumerate(ranks)
            ]
            hits = keys.select(F.explode(F.array_compact(F.array(*marks))).alias("at"), F.shiftright(column, shift).alias("digits"))
            counts: dict[int, list] = {}
            for row in hits.groupBy("at", "digits").count().collect():
                counts.setdefault(row["at"], []).append((row["digits"], row["count"]))
            now = {}
            for k, r in enumerate(ranks):
                for digits, n in sorted(counts[k]):
                    if left[r] <= n:
                        now[r] = digits
                        break
                    left[r] -= n
            prefix = now
        found = {r: (found[r][0], prefix[r]) if half else (prefix[r], None) for r in ranks}
    return found


def with_part(
    df: DataFrame,
    group_cols: Sequence[str],
    limits: Callable[[Mapping, int], Sequence[int]],
    part_col: str,
    seed: int,
    stage: str,
    id_cols: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Deals the rows of each group at random into parts of exact size.

    ``limits(values, n)`` gives, for a group with these column values and n rows, the growing number
    of rows in the first part, the first two parts and so on. ``part_col`` is the part's number, from
    0; rows beyond the last limit have the number of limits given. Groups are few, such as strata and
    classes. Only narrow keys are saved and counted; ``df`` itself gets a column and no shuffle.
    """
    high, low = random_keys(seed, stage, id_cols)
    group = group_name(group_cols)
    keys = save_rows(df.select(*group_cols, group.alias(GROUP), high.alias(HIGH), low.alias(LOW)), "random-keys")
    sizes = keys.groupBy(GROUP, *group_cols).count().collect()
    wanted = {row[GROUP]: [min(int(k), row["count"]) for k in limits(row.asDict(), row["count"])] for row in sizes}
    found = kth_keys(keys, sorted({(name, k) for name, ks in wanted.items() for k in ks if k > 0}))
    part = F.lit(None).cast("int")
    for name, ks in wanted.items():
        inner = F.lit(len(ks))
        for k, rank in reversed(list(enumerate(ks))):
            if rank > 0:
                last_high, last_low = found[name, rank]
                inner = F.when((high < last_high) | ((high == last_high) & (low <= last_low)), k).otherwise(inner)
        part = F.when(group == name, inner).otherwise(part)
    return df.withColumn(part_col, part)
