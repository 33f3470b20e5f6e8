"""The corpus jobs: each applies one operator to a whole table of a data folder.

Every job takes ``(spark, data_dir)`` and returns one row per document, piece, query or
conversation, with digests that stand for long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm import lexicon, near_vectors, neighbours, packing, passages, resampling, simhash, suffixes, token_files, toxicity
from pantry.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur again are removed."""
    found = suffixes.remove_repeated_strings(_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as compressed token files, reads them back and tells where each
    document's tokens lie."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2, path=path)
    return token_files.read_token_files(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = neighbours.nearest(vectors, vectors.where("id % 50 = 0"), count=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a near-duplicate passage of 50 words or more with another one."""
    return passages.near_duplicate_passages(_table(spark, data_dir, "documents"), least_words=50, similarity=0.8)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    found = lexicon.encode_and_decode(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


def held_out() -> F.Column:
    """Whether a document's label stays out of training: one in five, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document, by a model that never saw held-out labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by fingerprints of four-word shingles."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=25)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each one belongs to, and whether it stands for it."""
    vectors = _table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    groups = near_vectors.near_vector_groups(vectors, cosine=0.95)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
