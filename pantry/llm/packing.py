"""Packing of tokenized documents into training sequences of a fixed capacity.

Pieces are dealt at random into shards, and each shard is packed by a grouping genetic
algorithm: the genes are whole sequences, so crossover hands on well-filled sequences as they
are. Several islands evolve each shard's packing apart, in tasks of their own; between rounds
every island receives the best packing of its neighbour.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantry.llm.batches import text_slices
from pantry.llm.lexicon import SLICE, word_encoder
from pantry.session import new_run_dir

# About as many pieces share a shard. One sequence in a shard may stay part empty, so larger
# shards waste less; a shard's lengths must fit one task with ease.
SHARD_PIECES = 1 << 15
ISLANDS = 2
ROUNDS = 2
GENERATIONS = 12
POPULATION = 4


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenizes every text, appends ``end_id`` and cuts what is longer than ``capacity``.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length and
    ids_crc32 of its ids as little-endian unsigned 32-bit integers. A null or empty text is
    one piece that holds the end alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches, "text", SLICE):
            ids, at = encoder.encode(batch["text"])
            raw, end = ids.astype("<u4"), np.array([end_id], "<u4").tobytes()
            rows = []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), at.tolist(), at[1:].tolist()):
                content = raw[a:b].tobytes() + end
                for piece, start in enumerate(range(0, b - a + 1, capacity)):
                    part = content[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], free: list[int], capacity: int) -> None:
    """Adds items, largest first, each to the bin that it leaves fullest, or to a new one.

    Bit k of ``open_`` says that some bin has k places free, so the tightest fit is the lowest
    bit from the item's size on."""
    by_free: dict[int, list[int]] = {}
    open_ = 0
    for b, space in enumerate(free):
        if space:
            by_free.setdefault(space, []).append(b)
            open_ |= 1 << space
    for item in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = open_ >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            b = by_free[space].pop()
            if not by_free[space]:
                open_ &= ~(1 << space)
            bins[b].append(item)
        else:
            space, b = capacity, len(bins)
            bins.append([item])
            free.append(0)
        free[b] = space - size
        if free[b]:
            by_free.setdefault(free[b], []).append(b)
            open_ |= 1 << free[b]


def _fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones: space gathered in few bins can be used up."""
    return len(bins), -sum((sum(map(sizes.__getitem__, b)) / capacity) ** 2 for b in bins)


def crossover(first: list[list[int]], second: list[list[int]], sizes: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """Injects well-filled bins of ``second`` into ``first``. Bins of ``first`` that hold any
    of their items go; what is displaced is added again by best fit."""
    filled = [b for b in second if sum(map(sizes.__getitem__, b)) == capacity]
    injected = [list(b) for b in rng.sample(filled, len(filled) // 2)]
    taken = {item for b in injected for item in b}
    bins, displaced = injected, []
    for b in first:
        if taken.isdisjoint(b) and rng.random() > 0.02:
            bins.append(list(b))
        else:
            displaced += [item for item in b if item not in taken]
    free = [capacity - sum(map(sizes.__getitem__, b)) for b in bins]
    best_fit(sizes, displaced, bins, free, capacity)
    return bins


def evolve(sizes: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """The best packing of one island after some generations, starting from ``elites``. Stops
    as soon as no packing can have fewer bins."""
    rng, least = random.Random(seed), -(-sum(sizes) // capacity)
    population = list(elites)
    while len(population) < POPULATION and (not population or min(map(len, population)) > least):
        bins: list[list[int]] = []
        # All but the first packing see sizes that vary a little, and so another order.
        seen = sizes if not population else [max(1, min(capacity, s + rng.randint(0, s // 16))) for s in sizes]
        order = sorted(range(len(sizes)), key=seen.__getitem__, reverse=True)
        free: list[int] = []
        for k in range(0, len(order), max(1, len(order) // 8)) if population else [0]:
            best_fit(sizes, order[k : k + max(1, len(order) // 8)] if population else order, bins, free, capacity)
        population.append(bins)
    population.sort(key=lambda p: _fitness(p, sizes, capacity))
    for _ in range(GENERATIONS):
        if len(population[0]) <= least or len(population) < 2:
            break
        first, second = rng.sample(population, 2)
        population.append(crossover(first, second, sizes, capacity, rng))
        population = sorted(population, key=lambda p: _fitness(p, sizes, capacity))[:POPULATION]
    return population[0]


def _flat(bins: list[list[int]]) -> tuple[list[int], list[int]]:
    return [item for b in bins for item in b], list(map(len, bins))


def _bins(items, counts) -> list[list[int]]:
    cuts = np.concatenate([[0], np.cumsum(counts)]).tolist()
    items = np.asarray(items).tolist()
    return [items[a:b] for a, b in zip(cuts, cuts[1:])]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Packs pieces (doc_id, piece, length and any other columns) into as few sequences of at
    most ``capacity`` tokens as it can; adds sequence_id (long) and offset (long), the place
    in the sequence, gapless from 0. Lengths must lie between 1 and ``capacity``.

    ``pieces`` is read several times; pass a saved table."""
    spark = pieces.sparkSession
    path = new_run_dir(spark, "packing")
    shards = max(1, round(pieces.count() / SHARD_PIECES))
    by_size = Window.partitionBy("shard").orderBy(F.desc("length"), "doc_id", "piece")
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).cast("int")).withColumn("item", F.row_number().over(by_size) - 1)

    # Packing needs the sizes alone: item k of a shard is its k-th largest piece.
    sizes = dealt.groupBy("shard").agg(F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias("sizes"))
    sizes.write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    kind = "shard int, island int, items array<int>, counts array<int>"

    def run(round_: int):
        def island(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.itertuples():
                    elites = [_bins(*e) for e in ((row.items, row.counts), (row.other_items, row.other_counts)) if e[0] is not None] if round_ else []
                    best = evolve(row.sizes.tolist(), elites, capacity, hash((row.shard, row.island, round_)))
                    items, counts = _flat(best)
                    yield pd.DataFrame({"shard": [row.shard], "island": [row.island], "items": [items], "counts": [counts]})

        return island

    for round_ in range(ROUNDS):
        state = sizes
        if round_:
            own = spark.read.parquet(f"{path}/round-{round_ - 1}")
            other = own.select("shard", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("items").alias("other_items"), F.col("counts").alias("other_counts"))
            state = sizes.join(own, ["shard", "island"]).join(other, ["shard", "island"])
        state.repartition(shards * ISLANDS, "shard", "island").mapInPandas(run(round_), kind).write.parquet(f"{path}/round-{round_}")

    best = spark.read.parquet(f"{path}/round-{ROUNDS - 1}").groupBy("shard").agg(F.min_by(F.struct("items", "counts"), F.struct(F.size("counts"), "island")).alias("best"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, items, counts, lengths in zip(frame["shard"], frame["items"], frame["counts"], frame["sizes"]):
                size, counts = lengths[items].astype(np.int64), np.asarray(counts)
                before = np.cumsum(size) - size
                first = np.repeat(before[np.cumsum(counts) - counts], counts)
                sequence = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
                yield pd.DataFrame({"shard": shard, "item": items, "sequence_id": (int(shard) << 32) + sequence, "offset": before - first})

    placed = (
        best.select("shard", "best.*")
        .join(spark.read.parquet(f"{path}/sizes"), "shard")
        .mapInPandas(place, "shard int, item int, sequence_id long, offset long")
    )
    return dealt.join(placed, ["shard", "item"]).drop("shard", "item")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenizes documents and packs them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (see
    :func:`token_pieces`), sequence_id and offset (see :func:`pack`). Columns other than
    doc_id and text are ignored; an empty table gives an empty result."""
    path = new_run_dir(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer, capacity, end_id).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)
