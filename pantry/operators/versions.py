"""One current row per key from a table of record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "code", time_col: str = "last_modified_t", cols: Sequence[str] | None = None) -> DataFrame:
    """Keeps, per key, a whole row with the largest ``time_col``.

    ``max(struct(time, row...))`` is an ordinary aggregate with map-side partial
    aggregation, so a key that carries a large share of rows is reduced inside each task
    before the shuffle. Ties on the time keep the largest row, so the choice is
    repeatable, and rows arriving late with older times never win.
    """
    cols = [c for c in (cols or df.columns) if c not in (key, time_col)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(time_col), *[F.col(c) for c in cols])).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in cols], F.col("_best")[time_col].alias(time_col))
