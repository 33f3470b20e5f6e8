"""Importance resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pytest

from pantry.llm import jobs
from pantry.llm.resampling import ngram_hashes, resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))
    return len(words), [crc32(w.encode()) % 10000 for w in words + [" ".join(p) for p in zip(words, words[1:])]]


def drawn_by_force(docs: list, target: list) -> dict:
    found = {i: features(t) for i, t in docs}
    own, other = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    gains = {b: math.floor(1000 * math.log((other[b] + 1) * (own.total() + 10000) / ((n + 1) * (other.total() + 10000)))) for b, n in own.items()}
    rows = {}
    for i, (_, f) in found.items():
        weight = sum(gains[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    ranks = {i: k + 1 for k, i in enumerate(order[: 25 * len(order) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("table", ["odd_docs", "corpus"])
def test_draw_matches_brute_force(request, spark, sf_dir, table):
    docs, target = request.getfixturevalue(table), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    expected = drawn_by_force([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert {r.doc_id: tuple(r) for r in resample(docs, target, percent=25).collect()} == expected


def test_job_returns_every_document(spark, sf_dir, corpus):
    found = jobs.importance_sample(spark, sf_dir)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert found.count() == corpus.count()


@pytest.mark.parametrize("text", ["", "One", "a,b;c", "É-é 9z\x7f", "x " * 50])
def test_overlapping_runs_of_three_sizes(text):
    words = WORD.findall(text.lower() if text.isascii() else text)
    runs = [" ".join(words[k : k + size]) for size in (1, 2, 3) for k in range(len(words) - size + 1)]
    assert ngram_hashes(text.encode(), (1, 2, 3))[1].tolist() == [crc32(r.encode()) for r in runs]


def test_repeated_rows_missing_ids_and_empty_tables(spark, odd_docs, no_docs):
    text = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text)] * 4 + [(None, text)] * 4, "doc_id long, text string")
    ranks = sorted(r["rank"] for r in resample(docs, odd_docs, percent=50).collect() if r["rank"])
    assert ranks == [1, 2, 3, 4]
    assert resample(no_docs, odd_docs, percent=25).count() == 0
    assert resample(odd_docs, no_docs, percent=25).count() == odd_docs.count()


def test_documents_like_the_target_are_preferred(spark):
    docs = [(k, " ".join(f"{'cook' if k % 4 == 0 else 'tax'}{(k * j) % 50}" for j in range(1, 60))) for k in range(400)]
    target = [(" ".join(f"cook{(7 * j) % 50}" for j in range(60)),)] * 20
    found = resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "text string"), percent=25)
    drawn = [r.doc_id for r in found.where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(i % 4 == 0 for i in drawn) > 60
