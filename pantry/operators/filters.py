"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.grades import first_tag
from pantry.functions.text import english_tags, is_missing


def select_fields(df: DataFrame, fields: Sequence[str], types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Keeps ``fields`` in order; a field the input lacks becomes a typed NULL column."""
    types = types or {}
    present = set(df.columns)
    cols = [
        F.col(f) if f in present else F.lit(None).cast(types.get(f, T.StringType())).alias(f) for f in fields
    ]
    return df.select(*cols)


def rename_columns(df: DataFrame, renames: Mapping[str, str], drop: Sequence[str] = ()) -> DataFrame:
    """Applies the renames whose source column exists, then drops ``drop`` columns."""
    present = set(df.columns)
    out = df.withColumnsRenamed({k: v for k, v in renames.items() if k in present})
    return out.drop(*[c for c in drop if c in out.columns])


def drop_unnamed(df: DataFrame, name_col: str = "product_name") -> DataFrame:
    """Drops rows whose lower-cased name is NULL or a sentinel. Blank names are kept."""
    return df.filter(~is_missing(F.lower(F.col(name_col))))


def drop_uninformative(
    df: DataFrame,
    record_col: str = "ecoscore_data",
    ingredients_col: str = "ingredients_tags",
    groups_col: str = "food_groups_tags",
) -> DataFrame:
    """Drops rows whose calculation record is missing and whose English ingredients or
    food groups are missing too."""
    record_missing = is_missing(F.col(record_col))
    ingredients_missing = is_missing(english_tags(F.col(ingredients_col)))
    groups_missing = is_missing(F.array_join(F.col(groups_col), ", "))
    return df.filter(~(record_missing & (ingredients_missing | groups_missing)))


def exclude_label(df: DataFrame, tags_col: str = "ecoscore_tags", value: str = "not-applicable") -> DataFrame:
    """Drops rows whose first tag is exactly ``value``; NULL and empty lists are kept."""
    return df.filter(~F.coalesce(first_tag(F.col(tags_col)) == F.lit(value), F.lit(False)))
