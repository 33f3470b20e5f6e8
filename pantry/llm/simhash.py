"""Near-duplicate documents by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import text_slices, whole_groups
from pantry.llm.components import connected_components
from pantry.llm.storage import ROW_KEY, with_own_names, with_row_keys
from pantry.session import new_run_dir

SEED = 42
BYTES = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text: lower-cased ASCII letters, words between ASCII
    white space, one XXH64 per run of ``shingle_words`` words (repeats count). A bit is set
    if more than half the hashes have it. A shorter text is one run; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:runs].tolist(), ends[len(words) - runs :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64)
    for k in range(0, runs, 65536):
        part = np.unpackbits(hashes[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.ones(len(part), np.float32) @ part.astype(np.float32)
    return int(np.packbits(counts * 2 > runs, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) per document; the fingerprint is a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            prints = [fingerprint(t or b"", shingle_words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            values = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _links_in_lists(max_bits: int):
    """Compares the members of each posting list and yields links that join them.

    Pairs are compared by their distance in the list, all lists at once, and only those
    whose ends are not yet joined are emitted, so a dense list of n members yields about
    n links, not n * n / 2."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "posting"):
            posting, prints = table["posting"].to_numpy(), table["fingerprint"].to_numpy()
            root = np.arange(len(prints))
            at = np.flatnonzero(posting[1:] == posting[:-1])
            step = 1
            while len(at):
                near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
                near = near[root[near] != root[near + step]]
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(prints[near]), pa.array(prints[near + step])], ["a", "b"])
                    low, high = np.minimum(root[near], root[near + step]), np.maximum(root[near], root[near + step])
                    np.minimum.at(root, high, low)
                    while not np.array_equal(root, jumped := root[root]):
                        root = jumped
                step += 1
                at = at[at + step < len(prints)]
                at = at[posting[at] == posting[at + step]]

    return compare


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most ``max_bits`` bits,
    enough of them to keep everything connected that is connected.

    Fingerprints at most ``max_bits`` apart share at least ``8 - max_bits`` of their eight
    bytes in place. The inverted index therefore has one posting list for every choice of
    that many positions and their bytes: two fingerprints meet in a list exactly when their
    tally of shared bytes reaches the guaranteed minimum, and no list of a single common
    byte is ever walked. Members are then verified by their exact bit distance. With four
    bytes to a list, its length stays near constant up to billions of fingerprints; even
    around one much-copied text there are only some ten thousand different fingerprints
    within reach that share four bytes.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must lie between 0 and 7")
    masks = [
        int(np.array([sum(0xFF << (8 * p) for p in chosen)], np.uint64).view(np.int64)[0])
        for chosen in combinations(range(BYTES), BYTES - max_bits)
    ]
    index = (
        prints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .select(F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("posting"), "fingerprint")
    )
    listed = index.repartition("posting").sortWithinPartitions("posting", "fingerprint")
    return listed.mapInArrow(_links_in_lists(max_bits), "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked at ``max_bits`` or fewer
    differing bits.

    Returns one row per document: doc_id, fingerprint (signed 64-bit) and component_id, the
    smallest doc_id that can be reached over links. Null and empty texts and texts without
    words have fingerprint 0 and are linked like any other. Equal texts share a fingerprint
    and so one entry in the index, however many copies there are. Other columns of ``docs``
    are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    with_fingerprint(docs, shingle_words).write.parquet(path)
    prints = spark.read.parquet(path)
    roots = connected_components(near_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = (
        prints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
        .join(roots, "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    members = groups.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest doc_id. A
    repeated row counts as a duplicate, and a row without doc_id stays only if no other row of
    its group has one. All columns are kept."""
    named = with_own_names(docs)
    rows = with_row_keys(named, new_run_dir(docs.sparkSession, "near-duplicates"))
    groups = simhash_groups(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), shingle_words, max_bits)
    ids = rows.select(ROW_KEY, F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY).alias("rank"))
    first = ids.join(groups.withColumnRenamed("doc_id", ROW_KEY), ROW_KEY).groupBy("component_id").agg(F.min("rank").alias("rank"))
    return rows.join(first.select(f"rank.{ROW_KEY}"), ROW_KEY, "left_semi").select(*named.columns).toDF(*docs.columns)
