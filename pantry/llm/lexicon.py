"""Encoding with a memory-mapped lexicon of frequent words, and decoding.

The lexicon is a minimal acyclic automaton: words that end alike share the states of their
common suffixes. Each transition carries the number of words that come before it, so the sum
along a path is the word's place in the alphabet, which points to its token ids. Words that
the lexicon lacks are merged pair by pair, with the same result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import flat_bytes, text_slices
from pantry.llm.bpe import WordEncoder, split_words
from pantry.llm.storage import write_file
from pantry.session import new_run_dir, save_rows

# The most words that the lexicon takes, and the most bytes of one: some megabytes in all,
# whatever the corpus. Other words are merged pair by pair.
LEXICON_WORDS = 1 << 16
WORD_BYTES = 64
# Classes of counts for each doubling.
CLASSES = 16
SLICE = 32 << 20


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python process and tokenizer file."""
    return WordEncoder(path)


def build_automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal automaton of distinct, non-empty, sorted words: ``key`` (state * 256 +
    byte, ascending), ``target`` and ``before`` of each transition and ``final`` of each state."""
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    states: list[tuple] = []
    # Open states of the last word: whether a word ends there, and transitions.
    path: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, moves = path.pop()
            state = (final, tuple(moves))
            if state not in known:
                known[state] = len(states)
                states.append(state)
                sizes.append(final + sum(sizes[target] for _, target in moves))
            path[-1][1][-1] = (path[-1][1][-1][0], known[state])

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    rows = []
    for state, (final, moves) in enumerate(states):
        before = int(final)
        for byte, target in moves:
            rows.append((state * 256 + byte, target, before))
            before += sizes[target]
    table = np.array(rows, np.int64).reshape(-1, 3)
    return {"key": table[:, 0], "target": table[:, 1], "before": table[:, 2], "final": np.array([s[0] for s in states])}


class Lexicon:
    """A read-only lexicon over memory-mapped arrays, which processes on one machine share."""

    PARTS = ("key", "target", "before", "final", "starts", "ids")

    def __init__(self, path: str):
        sizes = np.fromfile(path, np.int64, len(self.PARTS))
        cuts = np.concatenate([[0], np.cumsum(sizes)]) + len(self.PARTS)
        data = np.memmap(path, np.int64, "r")
        for name, start, end in zip(self.PARTS, cuts, cuts[1:]):
            setattr(self, name, data[start:end])

    @classmethod
    def compile(cls, words: list[str], encoder: WordEncoder) -> bytes:
        """The content of a lexicon file for these words."""
        raw = sorted({w.encode() for w in words if w})
        parts = build_automaton(raw)
        ids, counts = encoder.merge(pa.array([w.decode() for w in raw], pa.string()))
        parts |= {"starts": np.concatenate([[0], np.cumsum(counts)]), "ids": ids}
        arrays = [np.array([len(parts[name]) for name in cls.PARTS]), *(parts[name] for name in cls.PARTS)]
        return b"".join(array.astype(np.int64).tobytes() for array in arrays)

    def find(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the lexicon, -1 where it is missing. All words take
        their next step through the automaton together."""
        data, at = flat_bytes(words)
        place, alive = np.full(len(words), -1), np.flatnonzero(np.diff(at) > 0)
        if not len(self.key):
            return place
        state, seen = np.full(len(alive), len(self.final) - 1), np.zeros(len(alive), np.int64)
        step = 0
        while len(alive):
            key = state * 256 + data[at[alive] + step]
            move = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            known = self.key[move] == key
            alive, move = alive[known], move[known]
            state, seen = self.target[move], seen[known] + self.before[move]
            step += 1
            ended = at[alive] + step == at[alive + 1]
            found = ended & (self.final[state] == 1)
            place[alive[found]] = seen[found]
            alive, state, seen = alive[~ended], state[~ended], seen[~ended]
        return place

    def encode_pieces(self, pieces: pa.Array, encoder: WordEncoder) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number per piece: from the lexicon, else by exact merging."""
        place = self.find(pieces)
        missing = place < 0
        merged, merged_counts = encoder.encode_pieces(pieces.filter(pa.array(missing)))
        known = place[~missing]
        counts = np.empty(len(pieces), np.int64)
        counts[missing], counts[~missing] = merged_counts, self.starts[known + 1] - self.starts[known]
        ids, own = np.empty(counts.sum(), np.int64), np.repeat(missing, counts)
        ids[own] = merged
        sizes = counts[~missing]
        ids[~own] = self.ids[np.repeat(self.starts[known] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        return ids, counts


@cache
def _mapped(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def frequent_words(docs: DataFrame, tokenizer: str, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, in the form that the vocabulary splits.

    Words are chosen by classes of counts, as many whole classes as hold ``limit`` words or fewer,
    so only a small table of classes and then the chosen words leave the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches, "text", SLICE):
            found = split_words(batch["text"])[0].value_counts()
            parts = [encoder.split(w) for w in found.field("values").to_pylist()]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            words = pa.table({"word": pa.array([p for part in parts for p in part], pa.string()), "n": np.repeat(found.field("counts").to_numpy(), sizes)})
            total = words.group_by("word").aggregate([("n", "sum")]).select(["word", "n_sum"]).rename_columns(["word", "n"])
            yield from total.to_batches()

    found = docs.select("text").mapInArrow(count, "word string, n long").where(f"word not like '\0%' and octet_length(word) <= {WORD_BYTES}")
    words = save_rows(found.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    level = F.floor(F.log2("n") * CLASSES)
    least, total = None, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row.level
    return [] if least is None else [row.word for row in words.where(level >= least).select("word").collect()]


def encode_and_decode(docs: DataFrame, tokenizer: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encodes every text and decodes the ids again.

    Returns doc_id, ids (binary: little-endian unsigned 32-bit integers), n_tokens and decoded
    (binary: UTF-8), which joins the vocabulary's own names of the tokens by single spaces.
    ``tokenizer`` is the path of a tokenizer file that every executor has. The lexicon holds
    up to ``lexicon_words`` of the most frequent words of all documents; Spark ships its file to each
    executor once. It only saves work: the ids are the same with any lexicon. Null and empty
    texts have no ids. Other columns are ignored.
    """
    spark = docs.sparkSession
    words = frequent_words(docs, tokenizer, lexicon_words)
    path = new_run_dir(spark, "lexicons")
    write_file(spark, path, Lexicon.compile(words, word_encoder(tokenizer)))
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lexicon = word_encoder(tokenizer), _mapped(name)
        for batch in text_slices(batches, "text", SLICE):
            ids, at = encoder.encode(batch["text"], lambda pieces: lexicon.encode_pieces(pieces, encoder))
            raw = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([raw[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                    pa.array(np.diff(at)),
                    pa.array(encoder.decode(ids, at), pa.binary()),
                ],
                ["doc_id", "ids", "n_tokens", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, n_tokens long, decoded binary")
