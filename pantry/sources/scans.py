"""Barcode lists uploaded from the scanner app: a bare JSON array of code strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions.text import col_
from pantry.sources.records import STRICT_JSON


def parse_code_list(body) -> Column:
    """The string elements of a body that is exactly one JSON array, as written (no trimming
    or padding); NULL when the body is not one array. Elements of other types are no codes."""
    wrapped = F.from_json(F.concat(F.lit("["), col_(body), F.lit("]")), "array<array<string>>", STRICT_JSON)
    elements = F.try_variant_get(F.try_parse_json(col_(body)), "$", "array<variant>")
    typed = F.arrays_zip(wrapped[0].alias("code"), F.transform(elements, F.schema_of_variant).alias("kind"))
    codes = F.transform(F.filter(typed, lambda e: e["kind"] == "STRING"), lambda e: e["code"])
    return F.when(F.size(wrapped) == 1, codes)


def scanned_codes(lists: DataFrame, keep=("list_id",), body_col: str = "body") -> DataFrame:
    """One row per (list, distinct code) of the parseable lists; a list holds at most a
    bounded number of codes, so the explode stays per row."""
    parsed = lists.withColumn("_codes", parse_code_list(F.col(body_col)))
    exploded = parsed.filter(F.col("_codes").isNotNull()).select(*keep, F.explode(F.array_distinct("_codes")).alias("code"))
    return exploded.filter(F.col("code").isNotNull())


def unparseable_lists(lists: DataFrame, keep=("list_id",), body_col: str = "body") -> DataFrame:
    return lists.filter(parse_code_list(F.col(body_col)).isNull()).select(*keep, body_col)
