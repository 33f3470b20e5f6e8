"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one, where a high cosine is a small distance. Each table projects them
on random normal directions and cuts the projections into steps; vectors with equal steps share a
bucket. Vectors that prove to have no near one in their buckets are cleared first, by short sketches;
all pairs of the others within a bucket are then compared by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import whole_groups
from pantry.llm.components import connected_components
from pantry.llm.storage import ROW_KEY, with_row_keys
from pantry.session import new_run_dir

STEP = 2.0
# Unrelated vectors that a bucket holds on average, at most.
CROWD = 64
# Rows of a bucket that one comparison takes on each side; larger buckets are divided.
BLOCK = 2048
# Components of a sketch and the whole numbers that one unit is cut into.
SKETCH, GRAIN = 24, 127
# Rows of a table that is sent to every executor, at most.
SMALL_TABLE = 100_000


def _same_step(distance: float) -> float:
    """How likely two vectors at this distance fall into the same step of one direction."""
    ratio = STEP / distance
    outside = math.erfc(ratio / math.sqrt(2))
    return 1 - outside - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))


def table_shape(vectors: int, cosine: float, missed: float) -> tuple[int, int]:
    """Directions per table and tables, for so many vectors. Directions grow with the logarithm of
    the number of vectors, so that buckets stay small, and tables grow with them, so that a pair
    just at ``cosine`` shares no bucket with probability ``missed`` at most, at every size."""
    unrelated, near = _same_step(math.sqrt(2)), _same_step(math.sqrt(2 - 2 * cosine))
    directions = max(4, math.ceil(math.log(max(vectors, 1) / CROWD) / -math.log(unrelated)))
    return directions, math.ceil(math.log(missed) / math.log1p(-(near**directions)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _hashed(directions: int, tables: int, seed: int, whole: bool):
    """One row per vector and table: its bucket with either a sketch or, if ``whole``, what the exact
    comparison needs. The hashes of all tables belong to that, since a pair that meets in several
    tables counts only in the first.

    A sketch is the vector's projection on a few perpendicular directions, in single bytes. Sketches
    are never farther apart than their vectors, but for the rounding."""

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple] = {}
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                widths = part["width"].to_numpy()
                for width in np.unique(widths).tolist():
                    rows = part.filter(pa.array(widths == width))
                    if width not in drawn:
                        rng = np.random.default_rng([seed, width])
                        drawn[width] = (
                            rng.normal(size=(width, tables * directions)),
                            rng.uniform(0, 1, tables * directions),
                            rng.integers(1, 1 << 62, directions) | 1,
                            np.linalg.qr(rng.normal(size=(width, min(width, SKETCH))))[0],
                        )
                    lines, offsets, mix, axes = drawn[width]
                    vectors = _unit(_matrix(rows["vector"]))
                    steps = np.floor(vectors @ lines / STEP + offsets).astype(np.int64)
                    mixed = steps.reshape(len(rows), tables, directions) @ mix + width
                    hashes = (mixed ^ (mixed >> 31)).astype(np.uint32)
                    if whole:
                        extra = {"n": rows["n"], "width": rows["width"], "hashes": pa.array([h.tobytes() for h in hashes]), "vector": rows["vector"]}
                    else:
                        sketch = np.zeros((len(rows), SKETCH), np.int8)
                        sketch[:, : axes.shape[1]] = np.rint(vectors @ axes * GRAIN)
                        extra = {"sketch": pa.array([s.tobytes() for s in sketch])}
                    for table in range(tables):
                        bucket = pa.array(hashes[:, table].astype(np.int64) | (table << 32))
                        yield pa.RecordBatch.from_pydict({"bucket": bucket, ROW_KEY: rows[ROW_KEY], **extra})

    return buckets


def _runs(*ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of two or more rows that agree in all ``ids``."""
    changed = np.logical_or.reduce([i[1:] != i[:-1] for i in ids])
    cuts = np.concatenate([[0], np.flatnonzero(changed) + 1, [len(ids[0])]])
    several = np.diff(cuts) > 1
    return zip(cuts[:-1][several].tolist(), cuts[1:][several].tolist())


def _with_partner(cosine: float):
    """The rows whose sketch leaves room for a near vector in the same bucket."""
    limit = (GRAIN * math.sqrt(2 - 2 * cosine) + math.sqrt(SKETCH)) ** 2 + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.int8).reshape(-1, SKETCH).astype(np.float32)
            sizes, found = (sketches**2).sum(axis=1), np.zeros(len(sketches), bool)
            for start, end in _runs(table["bucket"].to_numpy()):
                some, size = sketches[start:end], sizes[start:end]
                near = size[:, None] + size - 2 * (some @ some.T) <= limit
                found[start:end] = near.sum(axis=1) > 1
            yield pa.RecordBatch.from_arrays([pa.array(table[ROW_KEY].to_numpy()[found])], [ROW_KEY])

    return search


def _links(group: pa.RecordBatch, cosine: float) -> pa.RecordBatch | None:
    """Compares both sides of one pairing. For every row with links: to how many vectors it is
    linked here and in no earlier table, and a row that it is connected with."""
    keys, copies, second = (group[name].to_numpy(zero_copy_only=False) for name in (ROW_KEY, "n", "second"))
    vectors, own = _unit(_matrix(group["vector"])), group["own"][0].as_py()
    left, right = (np.arange(len(keys)),) * 2 if own else (np.flatnonzero(~second), np.flatnonzero(second))
    near = vectors[left] @ vectors[right].T >= cosine
    if own:
        np.fill_diagonal(near, False)
    if not near.any():
        return None
    linked = np.zeros(len(keys), bool)
    linked[left] |= near.any(axis=1)
    linked[right] |= near.any(axis=0)
    root, before = keys.copy(), None
    while not np.array_equal(root, before):
        before = root.copy()
        for a, b, links in ((left, right, near), (right, left, near.T)):
            root[a] = np.minimum(root[a], np.where(links, root[b], np.iinfo(np.int64).max).min(axis=1))
    hashes = np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint32).reshape(len(keys), -1)
    for earlier in range(group["bucket"][0].as_py() >> 32):
        near &= hashes[left, earlier][:, None] != hashes[right, earlier]
    links = np.zeros(len(keys), np.int64)
    links[left] = near @ copies[right]
    if not own:
        links[right] = copies[left] @ near
    return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (keys, links, root)], [ROW_KEY, "links", "root"])


def _compared(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pairing"):
            rows = table.combine_chunks().to_batches()[0]
            for start, end in _runs(*(rows[name].to_numpy() for name in ("pairing", "bucket", "width"))):
                if found := _links(rows.slice(start, end - start), cosine):
                    yield found

    return compare


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95, missed: float = 0.001, seed: int = 13) -> DataFrame:
    """Groups vectors that are linked by a cosine of at least ``cosine``, in double precision.

    ``vectors`` has id (long) and vector (array of numbers). Returns one row for each of its rows:
    id, n_links (how many other vectors it is linked to directly) and component_id, the smallest id
    that can be reached over links. Vectors that are null, empty, all zero, or hold a null, NaN or
    infinite component have no links, and vectors of different widths have none with each other. A
    repeated row is another vector. Other columns are ignored; an empty table gives an empty result.

    No link below ``cosine`` is made. A pair just at it is missed with probability ``missed`` at
    most, and much less often above it. Equal vectors are hashed once, with their number. A bucket
    with more than a block of different vectors is divided into blocks, and each pair of blocks is
    compared in a task of its own, so a large group of near copies costs many small comparisons.
    Only sums and one connection per row leave a comparison, never its pairs.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "near-vectors")
    rows = vectors.select(F.col("id").cast("long"), "vector")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.size(F.first("vector")).alias("width"))
    distinct = with_row_keys(distinct, f"{path}/distinct")
    shape = table_shape(distinct.count(), cosine, missed)

    sketches = distinct.mapInArrow(_hashed(*shape, seed, False), f"bucket long, {ROW_KEY} long, sketch binary")
    sizes = sketches.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    sizes.write.parquet(f"{path}/crowded")
    crowded = spark.read.parquet(f"{path}/crowded")
    if crowded.count() <= SMALL_TABLE:
        crowded = F.broadcast(crowded)
    # A bucket that large holds near copies, so all of its vectors go on.
    others = sketches.join(crowded, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket")
    going_on = others.mapInArrow(_with_partner(cosine), f"{ROW_KEY} long").union(sketches.join(crowded, "bucket", "left_semi").select(ROW_KEY))
    distinct.join(going_on.distinct(), ROW_KEY, "left_semi").write.parquet(f"{path}/compared")

    kind = distinct.schema["vector"].dataType.simpleString()
    hashed = spark.read.parquet(f"{path}/compared").mapInArrow(
        _hashed(*shape, seed, True), f"bucket long, {ROW_KEY} long, n long, width int, hashes binary, vector {kind}"
    )
    placed = hashed.join(crowded, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64(ROW_KEY), "parts").cast("int"))
    each = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    sides = each.withColumns(
        {"pairing": F.xxhash64("bucket", low, high), "own": F.col("part") == F.col("other"), "second": F.col("part") > F.col("other")}
    ).drop("parts", "part", "other")
    ordered = sides.repartition("pairing").sortWithinPartitions("pairing", "bucket", "width")
    found = ordered.mapInArrow(_compared(cosine), f"{ROW_KEY} long, links long, root long")
    found.write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    links = found.groupBy(ROW_KEY).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col(ROW_KEY).alias("a"), F.col("root").alias("b"))).toDF(ROW_KEY, "root")
    members = distinct.join(links, ROW_KEY, "left").join(roots, ROW_KEY, "left").withColumn("root", F.coalesce("root", ROW_KEY))
    smallest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = members.join(smallest, "root").select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return rows.join(groups, "vector", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
