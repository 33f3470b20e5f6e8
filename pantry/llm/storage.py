"""Single files in any storage that Spark reaches, and removal of intermediate data."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.session import created_here

ROW_KEY = "row_key"


def _located(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Writes a new file; an existing one is an error."""
    system, target = _located(spark, path)
    stream = system.create(target, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def _with_places(docs: DataFrame) -> DataFrame | None:
    """``docs`` with the file and the place in it that each row was read from, or None where rows
    do not come straight from files, or one row of a file gives several."""
    try:
        origin = docs.metadataColumn("_metadata")
        placed = docs.select("*", origin["file_path"].alias("row_file"), origin["row_index"].alias("row_place"))
    except AnalysisException:
        return None
    # Only file names and numbers are read and shuffled here.
    repeated = placed.groupBy("row_file", "row_place").count().where("count > 1 or row_place is null")
    return placed if repeated.isEmpty() else None


def with_row_keys(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with a column ROW_KEY that tells all rows apart, repeated ones and those without an
    id too. A row keeps its key however often it is read.

    Rows of Parquet files are numbered by file and place, so no copy of them is needed. Others are
    saved at ``path`` with their keys and read back."""
    placed = _with_places(docs)
    if placed is None:
        docs.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
        return docs.sparkSession.read.parquet(path)
    # One row per file, as many as Spark's driver lists to plan the scan.
    number = F.row_number().over(Window.orderBy("row_file")).cast("long")
    placed.select("row_file").distinct().withColumn("row_number", number).write.parquet(path)
    files = docs.sparkSession.read.parquet(path)
    key = F.shiftleft("row_number", 40) + F.col("row_place")
    return placed.join(F.broadcast(files), "row_file").select(*[F.col(f"`{c}`") for c in docs.columns], key.alias(ROW_KEY))


def with_own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all columns but doc_id and text that no working column can have."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"given_{k}" for k, c in enumerate(docs.columns)])


def discard(spark: SparkSession, path: str) -> None:
    """Removes an intermediate table that this run wrote and no later step reads."""
    if not created_here(path):
        raise ValueError(f"{path} was not created by this run")
    system, target = _located(spark, path)
    system.delete(target, True)


def release_shuffles(spark: SparkSession) -> None:
    """Frees the disks of finished steps. Spark removes the shuffle files of a plan once garbage
    collection finds it unused, which on a quiet driver can take longer than the whole job."""
    spark.sparkContext._jvm.System.gc()
