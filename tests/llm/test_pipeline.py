"""Stages of the corpus pipeline on short passages, repeated rows and rows without an id."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words of one to six letters."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(1, 7))) for _ in range(words))


def table(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(k, t, "en", len(t or "")) for k, t in texts], COLUMNS)


def test_repeated_passages_of_over_fifty_short_words_are_removed(spark):
    long, short = prose(1, 51), prose(2, 50)
    assert len(long) < 400
    own = [prose(k, 80) for k in range(10, 16)]
    texts = [f"{own[0]} {long} {own[1]}", f"{own[2]}\n{long.replace(' ', '  ')}", f"{own[3]} {short}", f"{short} {own[4]}", "ü" * 250 + own[5], "ü" * 250, "", None]
    found = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, table(spark, list(enumerate(texts))), "").collect()}
    kept = [f"{own[0]}  {own[1]}", f"{own[2]}\n", texts[2], texts[3], own[5], "", "", None]
    assert [found[k].text for k in range(len(texts))] == kept
    assert [found[k].n_chars for k in range(len(texts))] == [len(t or "") for t in kept]


def test_cut_texts_return_to_their_own_rows(spark):
    shared, own = prose(3, 90), [prose(k, 60) for k in range(20, 24)]
    texts = [(7, f"{own[0]} {shared}"), (7, f"{own[1]} {shared}"), (None, f"{own[2]} {shared}"), (None, own[3])]
    found = corpus_pipeline.remove_repeated_passages(spark, table(spark, texts), "").collect()
    assert sorted((str(r.doc_id), r.text.strip()) for r in found) == sorted([("7", own[0]), ("7", own[1]), ("None", own[2]), ("None", own[3])])


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    a, b, c, d = (prose(k, 120) for k in range(30, 34))
    texts = [(5, a), (5, a), (2, b), (None, b), (None, c), (None, c), (5, d)]
    found = corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted([("5", a), ("2", b), ("None", c), ("5", d)])


def test_given_columns_never_clash_with_working_ones(spark):
    shared, own = prose(3, 90), [prose(k, 60) for k in range(40, 42)]
    rows = [(k, f"{text} {shared}", "mine", "own", k, 0) for k, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string, strings string, passages long, n_chars long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.remove_repeated_passages):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert sorted((r.row_key, r.strings, r.passages) for r in found.collect()) == [("mine", "own", 0), ("mine", "own", 1)]
