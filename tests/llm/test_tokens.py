"""Encoding, token files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pantry.llm import lexicon, packing, token_files
from pantry.llm.bpe import WordEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up: mixed scripts, spacing and marks, special tokens and combining letters.
PARTS = ["The", "word's", " ", "  ", "\n", "\t ", "\x1c", "　", "é", "é", "Σας", "İx", "aaaa", "12", "½", "日本", "<|endoftext|>", "!?", "\0", "😀"]


def mixed_texts() -> list[str]:
    rng = np.random.default_rng(7)
    return ["".join(rng.choice(PARTS, rng.integers(0, 12))) for _ in range(3000)]


def test_word_encoder_equals_the_library():
    texts, library = mixed_texts(), Tokenizer.from_file(WORDS)
    ids, at = WordEncoder(WORDS).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_word_encoder_equals_the_library_on_rare_characters():
    # Made up: letters and marks of all scripts, some unknown to older versions of Unicode.
    rng, codes = np.random.default_rng(5), np.array([c for c in range(1, 0x323B0) if not 0xD800 <= c < 0xE000])
    texts = ["a" + chr(c) + "b" for c in codes[::7].tolist()]
    texts += ["".join(map(chr, rng.choice(codes, rng.integers(1, 9)))) for _ in range(20000)]
    ids, at = WordEncoder(WORDS).encode(pa.array(texts))
    expected = Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in expected]


def test_frequent_words_are_chosen_by_count_up_to_a_limit(spark):
    texts = ["the cat the dog", "the cat " + "x" * 100, None, "the <|endoftext|> bird"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert set(lexicon.frequent_words(docs, WORDS, 2)) == {"the", "cat"}
    assert set(lexicon.frequent_words(docs, WORDS, 3)) == {"the", "cat"}  # dog and bird tie, and only one has room
    assert set(lexicon.frequent_words(docs, WORDS, 9)) == {"the", "cat", "dog", "bird"}
    assert lexicon.frequent_words(docs, WORDS, 0) == []


def test_byte_encoding_equals_the_library():
    texts, library = mixed_texts(), Tokenizer.from_file(BYTES)
    ids, sizes = token_files.encode_texts(pa.array(texts), BYTES)
    at = np.concatenate([[0], np.cumsum(sizes)])
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_byte_encoding_equals_the_library_beside_any_character():
    # Made up: characters of many scripts beside a letter, a space, a digit, a line end and a mark.
    texts, library = [f"a{c}b {c} 1{c}\n{c}.{c}'s" for c in map(chr, range(1, 0x3100))], Tokenizer.from_file(BYTES)
    ids, sizes = token_files.encode_texts(pa.array(texts), BYTES)
    at = np.concatenate([[0], np.cumsum(sizes)])
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_words_are_encoded_once_whatever_marks_follow():
    token_files._known.clear()
    token_files.encode_texts(pa.array(["so word, word. word; word\nword: 12word", "(word) word!"]), BYTES)
    assert set(token_files._known[BYTES]) == {"so", " word", "word", ",", ".", ";", "\n", ":", " 12", "(", ")", "!"}


@pytest.mark.parametrize("table", ["odd_docs", "corpus"])
def test_lexicon_encodes_and_decodes_like_the_library(request, table):
    docs, library = request.getfixturevalue(table), Tokenizer.from_file(WORDS)
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    for row in lexicon.encode_and_decode(docs, WORDS, lexicon_words=500).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded.decode() == library.decode(ids, skip_special_tokens=False)


def test_automaton_finds_its_words_and_no_others(tmp_path):
    words = ["a", "ab", "abc", "bc", "running", "walking", "é"]
    path = tmp_path / "lexicon"
    path.write_bytes(lexicon.Lexicon.compile(words, WordEncoder(WORDS)))
    found = lexicon.Lexicon(str(path)).find(pa.array([*sorted(words, key=str.encode), "", "b", "abcd", "runnin"]))
    assert found.tolist() == [*range(len(words)), -1, -1, -1, -1]


@pytest.mark.parametrize("count", [1, 2047, 2048, 5000])
@pytest.mark.parametrize("symbols", [1, 3, 3000])
def test_blocks_decode_to_what_was_encoded(count, symbols):
    values = np.random.default_rng(count).zipf(1.3, count) % symbols
    _, numbers, counts = np.unique(values, return_inverse=True, return_counts=True)
    frequencies = token_files.scaled(counts)
    assert np.array_equal(token_files.decode_block(count, *token_files.encode_block(numbers, frequencies), frequencies), numbers)


@pytest.mark.parametrize("table", ["odd_docs", "corpus"])
def test_token_files_round_trip(request, spark, tmp_path, table):
    docs, library = request.getfixturevalue(table), Tokenizer.from_file(BYTES)
    token_files.write_token_files(docs, BYTES, 2, f"{tmp_path}/files")
    found = {r.doc_id: r for r in token_files.read_token_files(spark.read.parquet(f"{tmp_path}/files")).collect()}
    start = 0
    for row in docs.select("doc_id", "text").orderBy("doc_id").collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 2]
        got = found.pop(row.doc_id)
        assert (got.start, got.n_tokens, np.frombuffer(got.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert not found


@pytest.mark.parametrize("table", ["odd_docs", "corpus"])
def test_packing_places_every_token_once(request, table):
    docs, library = request.getfixturevalue(table), Tokenizer.from_file(WORDS)
    found = packing.pack_documents(docs, WORDS, 256, 0).toPandas().sort_values(["sequence_id", "offset"])
    ends = found.groupby("sequence_id")["length"].cumsum()
    assert (ends - found["length"] == found["offset"]).all() and ends.max() <= 256
    assert found["sequence_id"].nunique() <= -(-found["length"].sum() // 256) * 1.01 + 1
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found.itertuples()}
    for row in docs.select("doc_id", "text").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            assert pieces.pop((row.doc_id, piece)) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces


def test_empty_tables_give_empty_results(spark, no_docs, tmp_path):
    assert packing.pack_documents(no_docs, WORDS).count() == 0
    assert lexicon.encode_and_decode(no_docs, WORDS).count() == 0
    token_files.write_token_files(no_docs, BYTES, 2, f"{tmp_path}/files")
    assert token_files.read_token_files(spark.read.parquet(f"{tmp_path}/files")).count() == 0
