"""Delimited text: files with a header line, and single lines of unreliable files, both read
with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.functions.numeric import parse_number
from pantry.functions.text import col_
from pantry.schema import PREDICTION_SCHEMA
from pantry.session import write_mode


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str = PREDICTION_SCHEMA) -> DataFrame:
    """Reads CSV files with a header line; the schema is declared, never inferred, and
    an empty field reads as NULL. Codes stay text, so leading zeros are kept."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes CSV files with a header line; 'overwrite' replaces only a folder this run
    created."""
    df.write.mode(write_mode(path, mode)).option("header", True).csv(path)


# A field in quotes, where two quotes stand for one, or text that does not begin with a quote.
FIELD = r'(?:"(?:[^"]|"")*+"|[^",][^,]*+|)'
DATE_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?$"
BAD = "_bad"


def split_fields(line, count: int) -> Column:
    """The fields of a comma-separated line as text, empty ones as NULL. NULL when a quote stays
    open or the line does not have exactly ``count`` fields."""
    line = col_(line)
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f"(?s),({FIELD})(?=,|$)"), 1)
    plain = F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    whole = line.rlike(f"(?s)^{FIELD}(?:,{FIELD}){{{count - 1}}}$")
    return F.when(whole, F.transform(plain, lambda f: F.nullif(f, F.lit(""))))


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """A field as a value of its type, and whether it is none."""
    if kind == "timestamp":
        zoned = F.when(text.rlike("(?:Z|[+-]\\d\\d:\\d\\d)$"), text).otherwise(F.concat(text, F.lit("Z")))
        value = F.when(text.rlike(DATE_TIME), zoned.try_cast("timestamp"))
    elif kind == "double":
        text = F.when(F.lower(F.trim(text)) != "nan", text)
        value = parse_number(text)
    else:
        return text, F.lit(False)
    return value, text.isNotNull() & value.isNull()


def import_lines(lines: DataFrame, fields: Mapping[str, str], required: str, path: str, key: str = "line_no", text: str = "line") -> tuple[DataFrame, DataFrame]:
    """Reads single lines of a comma-separated file with the given ``fields`` (names and types:
    string, double or timestamp, which is UTC unless a zone is written).

    Returns the typed rows (``key`` and the fields) and the bad lines (``key`` and the line as it
    is), both written below ``path`` in one pass. Header lines are skipped wherever they stand. A
    line is bad if it cannot be split into the fields, lacks the ``required`` one, or has text
    that is no number or time where one belongs; nan is a missing number."""
    parsed = lines.where(F.col(text) != ",".join(fields)).withColumn("_fields", split_fields(text, len(fields)))
    typed = {name: _typed(F.get("_fields", F.lit(k)), kind) for k, (name, kind) in enumerate(fields.items())}
    bad = F.col("_fields").isNull() | F.get("_fields", F.lit(list(fields).index(required))).isNull()
    for _, unusable in typed.values():
        bad = bad | unusable
    marked = parsed.withColumn(BAD, F.coalesce(bad, F.lit(True)))
    rows = marked.select(key, F.when(F.col(BAD), F.col(text)).alias("_line"), *[value.alias(name) for name, (value, _) in typed.items()], BAD)
    rows.write.mode("errorifexists").partitionBy(BAD).parquet(path)
    written = lines.sparkSession.read.schema(rows.schema).parquet(path)
    return written.where(~F.col(BAD)).select(key, *fields), written.where(BAD).select(key, F.col("_line").alias(text))
