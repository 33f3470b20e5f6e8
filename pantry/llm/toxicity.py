"""A toxicity classifier that does not react to the mere mention of a group of people.

Labelled texts that name a group are copied with the name swapped for others of its kind.
Training fits the labels and, beside that, penalises any change of score between a text and its
copies, so weight goes to abusive words and not to group names that happen to stand near them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import text_slices
from pantry.session import materialize

# Names of groups; those of one line can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["female", "male"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives"],
    ["old", "young"],
    ["deaf", "blind", "disabled"],
    ["frauen", "männer"],
    ["muslime", "christen", "juden"],
    ["femmes", "hommes"],
    ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"],
    ["musulmanes", "cristianos", "judíos"],
]
SWAPS = {term: [other for other in line if other != term] for line in IDENTITY_TERMS for term in line}
# Labelled documents that training reads at most, and words that it weighs at most.
TRAINING_ROWS = 20_000
VOCABULARY = 4096
SWAP_LIST = pa.list_(pa.struct([("lost", pa.list_(pa.string())), ("gained", pa.list_(pa.string()))]))
MARKS = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum() and chr(c) != "'"})


def word_set(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, without punctuation, and the stems that longer
    ones begin with (marked by a dash), since many languages inflect abusive words."""
    return with_stems(set((text or "").translate(MARKS).lower().split()))


def with_stems(words: set[str]) -> set[str]:
    return words | {w[:4] + "-" for w in words if len(w) > 4} | {w[:5] + "-" for w in words if len(w) > 5}


def swapped(features: set[str]) -> list[tuple[list[str], list[str]]]:
    """What a text's word set loses and gains, stems included, by each swap of a group name for
    another one that the text does not hold."""
    words = {w for w in features if not w.endswith("-")}
    copies = [with_stems(words - {w} | {other}) for w in sorted(words & SWAPS.keys()) for other in SWAPS[w] if other not in words]
    return [(sorted(features - copy), sorted(copy - features)) for copy in copies]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        """The probability of label 1, from 0 to 1; a text without known words gets the
        score of an unremarkable one."""
        total = self.intercept + sum(self.weights[w] for w in word_set(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _descend(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, swaps: Counter, width: int, swap_penalty: float, decay: float, steps: int):
    """Weights and intercept that minimise the logistic loss over rows of present words, both
    labels counting alike, plus
    ``swap_penalty`` times the squared change of log-odds over all swaps, plus weight decay.
    ``swaps`` counts pairs of the columns that a swap takes away and those that it adds."""
    weights, bias = np.zeros(width), 0.0
    parts = [(k, column, sign) for k, sides in enumerate(swaps) for sign, side in zip((-1.0, 1.0), sides) for column in side]
    swap, moved, sign = (np.array(part, kind) for part, kind in zip(zip(*parts) if parts else ((),) * 3, (np.int64, np.int64, float)))
    times = np.array(list(swaps.values()), float)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(rows, weights[columns], len(labels)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - labels)
        slope = np.bincount(columns, error[rows], width) / len(labels) + decay * weights
        change = 2 * swap_penalty * times * np.bincount(swap, sign * weights[moved], len(times)) / len(labels)
        slope += np.bincount(moved, sign * change[swap], width)
        slope = np.append(slope, error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, vocabulary: int = VOCABULARY, swap_penalty: float = 10.0, departure: float = 4.0, decay: float = 1e-4, steps: int = 400
) -> ToxicityModel:
    """Fits a classifier of documents (doc_id, text) to labels (doc_id, toxic).

    Reads at most ``rows`` labelled documents, chosen by a hash of doc_id, so that training
    takes the same time for a corpus of any size. Labels other than 0 and 1 are ignored.
    Words are kept if their share of toxic texts departs from the average by ``departure``
    standard deviations, at most
    ``vocabulary`` of them besides group names. Without labels of both kinds, every text gets
    the same score."""
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [word_set(t) for t in batch["text"].to_pylist()]
            words = pa.array(list(map(sorted, found)), pa.list_(pa.string()))
            swaps = pa.array([[{"lost": lost, "gained": gained} for lost, gained in swapped(f)] for f in found], SWAP_LIST)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], words, swaps], ["doc_id", "toxic", "words", "swaps"])

    sample = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(words, "doc_id long, toxic int, words array<string>, swaps array<struct<lost:array<string>,gained:array<string>>>")
    )
    count, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < count:
        return ToxicityModel({}, float(np.log((toxic + 0.5) / (count - toxic + 0.5))))
    share = toxic / count
    seen = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    apart = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    kept = seen.where((F.col("n") >= 3) & (apart >= departure)).orderBy(apart.desc(), "word").limit(vocabulary)
    names = sorted({r.word for r in kept.select("word").collect()} | SWAPS.keys())
    place = {w: k for k, w in enumerate(names)}
    known = sample.select("toxic", F.array_intersect("words", F.array(*map(F.lit, names))).alias("words"), "swaps").collect()
    found = [(k, place[w]) for k, r in enumerate(known) for w in r.words]
    swaps = Counter(tuple(tuple(place[w] for w in side if w in place) for side in swap) for r in known for swap in r.swaps)
    at, columns = (np.array(side, np.int64) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    weights, bias = _descend(at, columns, np.array([r.toxic for r in known], float), swaps, len(names), swap_penalty, decay, steps)
    return ToxicityModel(dict(zip(names, weights.tolist())), float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document; only the text is read. Null is an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = [model.score(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; all columns are kept."""
    schema = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array([model.score(t) < threshold for t in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, schema)
