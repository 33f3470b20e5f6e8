"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_df, con, sql: str, show: int = 5) -> str:
    """Empty when equal; else a short description of rows only on one side."""
    a, b = spark_rows(spark_df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark-only {sum(only_a.values())} rows, sql-only {sum(only_b.values())} rows"]
    lines += ["  spark: " + repr(r)[:400] for r in list(only_a)[:show]]
    lines += ["  sql:   " + repr(r)[:400] for r in list(only_b)[:show]]
    return "\n".join(lines)
