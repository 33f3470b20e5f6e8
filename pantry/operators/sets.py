"""Appending tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_records(tables: Iterable[DataFrame], label_col: str | None = None, labels: Iterable[str] | None = None) -> DataFrame:
    """Appends tables by column name, keeping repeats; a column a table lacks is NULL.
    With ``label_col`` each row also carries its table's label."""
    tables = list(tables)
    labels = list(labels) if labels is not None else [None] * len(tables)
    out = None
    for df, label in zip(tables, labels):
        if label_col:
            df = df.select(F.lit(label).alias(label_col), *df.columns)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError("no tables to append")
    return out
