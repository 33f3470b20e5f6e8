"""Nearest neighbours by cosine, found with multiprobe p-stable hashing.

Vectors are scaled to length one, where the nearest by cosine is also the nearest by distance.
Each table projects them on random normal directions and cuts the projections into steps; the
steps are the vector's bucket. A query looks into its own bucket and into buckets a step away in
some directions, in the order of how likely they are to hold its neighbours: the closer the query
lies to a border, the sooner its other side is visited. Candidates of all tables are merged and
ranked by their exact cosine on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantry.llm.batches import whole_groups
from pantry.session import new_run_dir

TABLES = 16
DIRECTIONS = 8
STEP = 2.5
PROBES = 16


def probe_order(scores: np.ndarray, probes: int) -> list[tuple[int, ...]]:
    """The ``probes`` sets of perturbations with the smallest total score, best first. Entry k
    of ``scores`` is the squared distance of a query to a border; entries 2d and 2d + 1 are both
    sides of direction d, of which a set takes one at most."""
    order = np.argsort(scores)
    found: list[tuple[int, ...]] = [()]
    heap = [(scores[order[0]], (0,))]
    while heap and len(found) < probes:
        total, chosen = heapq.heappop(heap)
        moves = tuple(int(order[k]) for k in chosen)
        if len({m // 2 for m in moves}) == len(moves):
            found.append(moves)
        after = chosen[-1] + 1
        if after < len(order):
            heapq.heappush(heap, (total - scores[order[chosen[-1]]] + scores[order[after]], (*chosen[:-1], after)))
            heapq.heappush(heap, (total + scores[order[after]], (*chosen, after)))
    return found


def _hashed(width: int, probes: int, step: float, seed: int):
    """Rows (bucket, asked, id, vector): one bucket per table for a vector, ``probes`` of them for
    a query. The bucket's number also tells its table."""

    def buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(TABLES, width, DIRECTIONS))
        offsets = rng.uniform(0, step, (TABLES, 1, DIRECTIONS))
        mix = rng.integers(1, 1 << 62, (TABLES, DIRECTIONS)) | 1
        for frame in frames:
            for begin in range(0, len(frame), 1024):
                part = frame.iloc[begin : begin + 1024]
                vectors = np.stack(part["vector"].to_numpy())
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                place = (vectors @ directions + offsets) / step
                cell, sent = np.floor(place).astype(np.int64), list(vectors.astype(np.float32))
                for table in range(TABLES):
                    code, row = cell[table] @ mix[table], np.arange(len(part))
                    if probes > 1:
                        inside = place[table] - cell[table]
                        scores = np.stack([inside, 1 - inside], axis=2).reshape(len(part), -1) ** 2
                        turns = np.stack([-mix[table], mix[table]], axis=1).reshape(-1)
                        moves = [[turns[list(m)].sum() for m in probe_order(s, probes)] for s in scores]
                        row = np.repeat(row, list(map(len, moves)))
                        code = code[row] + np.concatenate(moves).astype(np.int64)
                    yield pd.DataFrame({"bucket": code, "asked": probes > 1, "id": part["id"].to_numpy()[row], "vector": [sent[r] for r in row]})

    return buckets


def _best_in_buckets(count: int):
    """The ``count`` nearest vectors of each bucket for each query that visits it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, asked, ids = (table[name].to_numpy() for name in ("bucket", "asked", "id"))
            vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
            queries, found = [], []
            for start, end in zip(cuts, cuts[1:]):
                middle = start + int(np.count_nonzero(~asked[start:end]))
                for k in range(middle, end if middle > start else middle, 256):
                    near = vectors[k : min(k + 256, end)] @ vectors[start:middle].T
                    best = np.argpartition(-near, min(count, near.shape[1]) - 1, axis=1)[:, :count]
                    queries.append(np.repeat(ids[k : min(k + 256, end)], best.shape[1]))
                    found.append(ids[start:middle][best].reshape(-1))
            if queries:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(queries)), pa.array(np.concatenate(found))], ["query_id", "id"])

    return compare


def _cosine(a, b):
    """The cosine in double precision."""

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def nearest(vectors: DataFrame, queries: DataFrame, count: int, step: float = STEP, probes: int = PROBES, seed: int = 4) -> DataFrame:
    """The ``count`` nearest vectors found for each query, by cosine.

    ``vectors`` and ``queries`` have id (long) and vector (array of numbers of one width); a
    query's own id is never its neighbour. Returns query_id, rank (from 1), id and score, nearest
    first, ties to the smaller id. Vectors that are null, all zero, or hold a null, NaN or infinite
    component take no part on either side.

    Equal vectors are indexed once, with the ``count`` + 1 smallest ids, which are all that a
    result can need. A query that finds fewer than ``count`` candidates is compared with all
    vectors.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "neighbours")

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0))

    usable(vectors).write.parquet(f"{path}/vectors")
    usable(queries).write.parquet(f"{path}/queries")
    all_rows, asked = spark.read.parquet(f"{path}/vectors"), spark.read.parquet(f"{path}/queries")
    first = all_rows.select(F.size("vector")).first()
    width = first[0] if first else 1
    # The smallest ids of each distinct vector, merged task by task, never a list of all copies.
    salted = all_rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["vector", "salt"], ["vector"]):
        salted = salted.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("id"))).where(F.col("place") <= count + 1)
    distinct = salted.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids"))
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    kind = "bucket long, asked boolean, id long, vector array<float>"
    index = distinct.select("id", "vector").mapInPandas(_hashed(width, 1, step, seed), kind)
    visits = asked.mapInPandas(_hashed(width, probes, step, seed), kind)
    meeting = index.unionByName(visits).repartition("bucket").sortWithinPartitions("bucket", "asked")
    # Twice as many as asked for: single precision chooses here, the exact measure ranks later.
    pairs = meeting.mapInArrow(_best_in_buckets(2 * count), "query_id long, id long").distinct()

    def ranked(pairs: DataFrame) -> DataFrame:
        scored = pairs.join(asked.toDF("query_id", "query"), "query_id").join(distinct, "id")
        scored = scored.select("query_id", F.explode("ids").alias("id"), _cosine(F.col("query"), F.col("vector")).alias("score")).where("id <> query_id")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    ranked(pairs).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    enough = found.where(F.col("rank") == count).select("query_id")
    few = asked.select(F.col("id").alias("query_id")).join(enough, "query_id", "left_anti")
    rest = ranked(few.crossJoin(distinct.select("id")))
    return found.join(enough, "query_id", "left_semi").unionByName(rest).select("query_id", "rank", "id", "score")
