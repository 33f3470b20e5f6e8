"""Chooses documents that read like a target collection, by importance weights of hashed n-grams.

Each run of one or more neighbouring words is a feature, hashed into a bucket. A bucket's gain
tells how much more frequent it is in the target than in the corpus, a document's weight is its
mean gain, and the draw adds Gumbel noise to the weights, which samples without replacement in
proportion to them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantry.llm.batches import text_slices
from pantry.session import new_run_dir

MAX_BUCKETS = 1 << 16
# ASCII letters in lower case; every other ASCII character but digits is a separator. Words
# outside ASCII consist of bytes from 128 up, which stay.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


@cache
def _spans(words: int) -> regex.Pattern:
    """Runs of so many words. A run starts behind a space and ends in front of one."""
    return regex.compile(rb" ([^ ]++(?: [^ ]++){%d})(?= )" % (words - 1))


def ngram_hashes(text: bytes, sizes: Sequence[int]) -> tuple[int, np.ndarray]:
    """The number of words in a UTF-8 text and the CRC-32 of every run of each size of words.
    Separators collapse to single spaces first, so overlapping matches are the runs themselves."""
    words = text.translate(WORD_BYTES).split()
    line = b" %b " % b" ".join(words)
    found = (crc32(match[1]) for size in sizes for match in _spans(size).finditer(line, overlapped=True))
    return len(words), np.fromiter(found, np.uint32)


def hashed_ngrams(texts: DataFrame, sizes: Sequence[int], buckets: int) -> DataFrame:
    """``texts`` (any columns, text) with n_words and the bucket of each feature in place of the text."""
    kept = [c for c in texts.columns if c != "text"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [ngram_hashes(t or b"", sizes) for t in batch["text"].cast(pa.binary()).to_pylist()]
            columns = [
                *(batch[c] for c in kept),
                pa.array([n for n, _ in found], pa.int64()),
                pa.array([(hashes % buckets).astype("<u2").tobytes() for _, hashes in found], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "buckets"])

    return texts.mapInArrow(scan, ", ".join([*(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept), "n_words long, buckets binary"]))


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket. Each task sends one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for raw in batch["buckets"]:
                total += np.bincount(np.frombuffer(raw.as_buffer(), "<u2"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in hashed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the corpus, with one
    feature added to each bucket on both sides."""
    inside = (target + 1.0) * (corpus.sum() + len(corpus))
    return np.floor(1000 * np.log(inside / ((corpus + 1.0) * (target.sum() + len(target))))).astype(np.int64)


def _weighed(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["buckets"]).to_numpy() // 2
            sums = np.array([gains[np.frombuffer(raw.as_buffer(), "<u2")].sum() for raw in batch["buckets"]], np.int64)
            columns = [batch["doc_id"], batch["n_words"], pa.array(sizes.astype(np.int64)), pa.array(sums // np.maximum(sizes, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> F.Column:
    """Thousandths of Gumbel noise, the same for a doc_id in every run with the same seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, sizes: Sequence[int] = (1, 2), buckets: int = 10000, least_words: int = 20, seed: int = 7
) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, those that resemble
    the texts of ``target`` most, with noise.

    Returns one row per document: doc_id, n_features, weight, score and rank, which is null for
    documents not drawn. Ranks start at 1 for the highest score, ties go to the smaller doc_id.
    Null and empty texts have no features and weight 0. A repeated row is drawn like any other, a
    row without doc_id too; other columns are ignored. With an empty target all buckets gain alike.

    Scores are whole numbers between limits that the logarithms set, some ten thousands of values,
    and the noise spreads even equal texts over them. So ranks need no sort of all rows in one
    place: rows are counted per score, and numbered only among those of the same score.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must lie between 1 and {MAX_BUCKETS}")
    spark = docs.sparkSession
    path = new_run_dir(spark, "resampling")
    hashed_ngrams(docs.select(F.col("doc_id").cast("long"), "text"), sizes, buckets).write.parquet(f"{path}/features")
    hashed = spark.read.parquet(f"{path}/features")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_ngrams(target.select("text"), sizes, buckets), buckets))

    _weighed(hashed, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores").withColumn("drawable", F.col("n_words") >= least_words)
    per_score = scores.where("drawable").groupBy("score").agg(F.count("*").alias("n"))
    wanted = (per_score.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = per_score.select("score", F.lit(True).alias("drawable"), (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("higher"))
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score", "drawable").orderBy("doc_id"))
    ranked = scores.join(F.broadcast(higher), ["score", "drawable"], "left").withColumn("place", place)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= wanted, F.col("place")).cast("long").alias("rank"))
