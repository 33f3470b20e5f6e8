"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from pantry.llm.spellings import count_words, group_variants, letter_runs


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def grouped_by_force(counts: dict[str, int], ratio: int) -> dict:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: best[w] if w in best and counts[best[w]] >= ratio * counts[w] else None for w in counts}
    rows = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None)
    return rows


@pytest.mark.parametrize("letters, longest", [("ab", 6), ("abé", 4), ("abcdefgh", 3)])
def test_groups_match_brute_force(spark, letters, longest):
    rng = random.Random(longest)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))): 10 ** rng.randint(0, 5) for _ in range(150)}
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), ratio=10)
    assert {r.word: tuple(r) for r in found.collect()} == grouped_by_force(words, 10)


def test_long_chains_lead_to_their_end(spark):
    words = {"a" * k: 2**k for k in range(1, 40)}
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), ratio=2)
    assert {r.root for r in found.collect()} == {"a" * 39}


def test_words_of_documents(spark, odd_docs):
    docs = spark.createDataFrame([(1, "Straße, NAÏVE naÏve x9straw", 0), (2, None, 0), (None, "straw", 0)], "doc_id long, text string, word int")
    words = letter_runs(docs, 5)
    assert sorted(r.word for r in words.collect()) == ["naÏve", "naÏve", "straw", "straw", "straße"]
    assert {tuple(r) for r in count_words(words, 5, 2).collect()} == {("naÏve", 2), ("straw", 2)}


def test_missing_words_and_empty_tables(spark):
    words = spark.createDataFrame([(None, 5), ("", 1), ("a", 50)], "word string, n long")
    assert {r.word: r.form for r in group_variants(words).collect()} == {"": "a", "a": None}
    assert group_variants(words.where("n < 0")).count() == 0
