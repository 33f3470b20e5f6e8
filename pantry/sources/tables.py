"""Reading the catalogue's parquet tables with a stable row identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.schema import ROW_CONTENT, ROW_PLACE


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, with_row_id: bool = False, spread_scan: bool = True) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``.

    ``spread_scan`` spreads a scan of a single file over the cores (see :func:`spread`);
    lookup tables of fixed small size are read as they are.

    With ``with_row_id`` two columns identify each row: a hash of its values and, to tell
    exact repeats apart, one of its place in the files. Random choices are keyed on the
    values alone, so they stay the same when files are copied, split or merged.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if with_row_id:
        df = with_row_identity(df)
    return spread(df) if spread_scan else df


# A spread small scan gets at most this many partitions, however many cores there are.
MAX_SPREAD_PARTITIONS = 64


def spread(df: DataFrame, max_partitions: int = MAX_SPREAD_PARTITIONS) -> DataFrame:
    """Spreads a scan that yields fewer partitions than the session has cores (a small
    table in one file or row group) over the cores, up to ``max_partitions``, so per-row
    work runs in parallel. Large tables already scan as many partitions and are left as
    they are."""
    target = min(df.sparkSession.sparkContext.defaultParallelism, max_partitions)
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def with_row_identity(df: DataFrame) -> DataFrame:
    """Adds the row identity of a parquet scan (see :func:`read_table`)."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return df.withColumns({ROW_CONTENT: F.xxhash64(*df.columns), ROW_PLACE: place})


def drop_row_identity(df: DataFrame) -> DataFrame:
    return df.drop(ROW_CONTENT, ROW_PLACE)


def table_root(spark: SparkSession, name: str) -> str:
    """The stable folder of a published table below the shared storage root."""
    from pantry.session import storage_root

    return f"{storage_root(spark)}/tables/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder (``v=...`` holding ``_SUCCESS``) of a table."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v=")),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            return f"{root}/{name}"
    return None


def publish_version(df: DataFrame, root: str) -> DataFrame:
    """Writes ``df`` as a new version of the table at ``root`` and returns the current
    version read back. Versions are only added, never rewritten: a reader always sees
    the newest complete version, so a failed write leaves the previous one current."""
    import time
    import uuid

    version = f"{root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return df.sparkSession.read.parquet(current_version(df.sparkSession, root))
