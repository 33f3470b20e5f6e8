"""JSON Lines files with every column present and NULLs written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.session import write_mode

# Timestamps keep their microseconds on the way out and back in.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RECORD_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}
JSON_OPTIONS = {**RECORD_OPTIONS, "encoding": "UTF-8"}


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL, so files never hold a bare NaN."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=()) -> None:
    """One JSON object per row, UTF-8. 'append' adds files; 'overwrite' replaces only a
    folder this run created."""
    writer = nan_to_null(df).write.mode(write_mode(path, mode)).options(**JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads JSON Lines with a declared schema (never inferred); bare NaN is accepted."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("allowNonNumericNumbers", True).json(path)


def record_json(df: DataFrame, cols=None):
    """Each row as one JSON object text with NULLs kept."""
    cols = list(cols or df.columns)
    return F.to_json(F.struct(*[F.col(c) for c in cols]), RECORD_OPTIONS)
