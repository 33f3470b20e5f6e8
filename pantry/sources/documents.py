"""Exporting rows as whole JSON documents: arrays of records in bounded shards."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pantry.sources.jsonl import record_json


def shard_documents(df: DataFrame, shard_size: int = 10_000, cols=None) -> DataFrame:
    """(document): JSON arrays of at most ``shard_size`` records with NULLs kept. Shards are
    formed where the rows lie, so nothing is ranked or moved, and a task holds one shard at a
    time; the last one of each partition may be shorter."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[str] = []

        def document() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"document": [f"[{','.join(held)}]"]})

        for batch in batches:
            for record in batch[0].to_pylist():
                held.append(record)
                if len(held) == shard_size:
                    yield document()
                    held = []
        if held:
            yield document()

    return df.select(record_json(df, cols).alias("record")).mapInArrow(join, "document string")


def write_documents(docs: DataFrame, path: str) -> DataFrame:
    """Writes each document to a file of its own in ``<path>/documents``, and beside them a
    manifest (shard, file, n_records), which is returned."""
    spark = docs.sparkSession
    docs.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(f"{path}/documents")
    files = spark.read.text(f"{path}/documents").select(
        F.col("_metadata.file_name").alias("file"), F.json_array_length("value").cast("long").alias("n_records")
    )
    # One narrow row per file, so numbering them in one place stays cheap.
    files.select(F.row_number().over(Window.orderBy("file")).cast("long").alias("shard"), "file", "n_records").write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_documents(manifest: DataFrame, path: str) -> DataFrame:
    """(shard, n_records, document) of all files that a manifest lists."""
    texts = manifest.sparkSession.read.text(f"{path}/documents").select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("document"))
    return texts.join(manifest, "file").select("shard", "n_records", "document")
