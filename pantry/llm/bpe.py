"""Byte-pair encoding of many words at once, from a tokenizer file."""

from __future__ import annotations

import json
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from pantry.llm.batches import flat_bytes

# Pieces merged at once, few enough for their arrays to stay in the processor's cache.
PIECES = 8192
# Marks that often follow a word.
MARKS = ".,;:!?)*#$%&"
NO_RANK = np.iinfo(np.int32).max
# White space as Unicode defines it; Python's own notion has four control characters more.
SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Characters outside these blocks (Latin, Greek, Cyrillic, punctuation, kana, common ideographs and
# Hangul) may be letters in one version of Unicode and unknown in another.
RARE = regex.compile("[^\\x00-\\u052f\\u2010-\\u2027\\u2030-\\u205e\\u3001-\\u303f\\u3041-\\u3096\\u30a1-\\u30fe\\u4e00-\\u9fa5\\uac00-\\ud7a3\\uff01-\\uff5e]")


@cache
def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte: itself where it
    is printable in Latin-1, else the next free code point from 256 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace() and b != 0xAD]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _lower(word: str) -> str:
    """Lower case letter by letter, without the special form of a final sigma."""
    return word.lower() if "Σ" not in word else "".join(c.lower() for c in word)


class WordEncoder:
    """Encodes words with a vocabulary of lower-case words that mark their last byte.

    Gives the ids that the tokenizer file describes: canonical composition, lower case, white
    space dropped, words split into letters, single digits and runs of other characters, and
    special tokens kept whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split.replace(r"\s", SPACE))
        # Slower than Python's own functions, but with the tables of Unicode that ids are defined by.
        self.rare_form = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.rare_pieces = pre_tokenizers.Split(Regex(split), "removed", invert=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

    def _split_rare(self, word: str) -> list[str]:
        return [piece for piece, _ in self.rare_pieces.pre_tokenize_str(self.rare_form.normalize_str(word))]

    def split(self, word: str) -> list[str]:
        """The pieces of a text without white space; a special token starts with a NUL mark."""
        if "<|" not in word and "Σ" not in word:
            if not word.isascii() and RARE.search(word):
                return self._split_rare(word)
            word = unicodedata.normalize("NFC", word).lower()
            letters = word.rstrip(MARKS)
            if letters.isalpha():
                return [letters, word[len(letters) :]] if len(letters) < len(word) else [letters]
            return self.pieces.findall(word)
        out = []
        for part in self.specials.split(word):
            if part in self.special:
                out.append("\0" + part)
            elif RARE.search(part):
                out += self._split_rare(part)
            elif part:
                out += self.pieces.findall(_lower(unicodedata.normalize("NFC", part)))
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Merges the pair of lowest rank in every piece, until no piece has a pair left that can merge."""
        data, at = flat_bytes(pieces)
        symbols = self.inner[data]
        symbols[at[1:] - 1] = self.final[data[at[1:] - 1]]
        piece = np.repeat(np.arange(len(pieces)), np.diff(at))
        joined = np.concatenate([piece[1:] == piece[:-1], [False]])
        rank = np.full(len(symbols), NO_RANK, np.int32)
        pairs = np.flatnonzero(joined)
        rank[pairs] = self._rank(symbols[pairs], symbols[pairs + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1]]))
            sizes = np.diff(np.concatenate([starts, [len(piece)]]))
            least = np.minimum.reduceat(rank, starts)
            live = np.repeat(least != NO_RANK, sizes)
            if not live.all():
                done.append((piece[~live], symbols[~live]))
                piece, symbols, rank = piece[live], symbols[live], rank[live]
                sizes, least = sizes[least != NO_RANK], least[least != NO_RANK]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == np.repeat(least, sizes))
            follows = np.concatenate([[False], np.diff(hit) == 1])
            if follows.any():  # of pairs that overlap, such as in "aaa", the first one merges
                run = np.arange(len(hit)) - np.maximum.accumulate(np.where(follows, 0, np.arange(len(hit))))
                hit = hit[run % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            new = hit - np.arange(len(hit))
            piece, symbols, rank = piece[keep], symbols[keep], rank[keep]
            again = np.concatenate([new, new[new > 0] - 1])
            ends = (again + 1 == len(piece)) | (piece[again] != piece[np.minimum(again + 1, len(piece) - 1)])
            rank[again[ends]] = NO_RANK
            again = again[~ends]
            rank[again] = self._rank(symbols[again], symbols[again + 1])
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(pieces), np.int64)
        piece, symbols = (np.concatenate(part) for part in zip(*done))
        return symbols[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after another, and how many each has."""
        parts = [self._merge(pieces.slice(k, PIECES)) for k in range(0, max(1, len(pieces)), PIECES)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([counts for _, counts in parts])

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`merge`, for pieces among which there may be special tokens."""
        special = pc.is_in(pieces, value_set=pa.array(["\0" + t for t in self.special])).to_numpy(zero_copy_only=False)
        if not special.any():
            return self.merge(pieces)
        ids, counts = self.merge(pc.if_else(pa.array(special), "a", pieces))
        ids[(np.cumsum(counts) - counts)[special]] = [self.special[p[1:]] for p in pieces.filter(pa.array(special)).to_pylist()]
        return ids, counts

    def encode(self, texts: pa.Array, encode_pieces=None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the offset of each text (one more than
        there are texts). Each distinct word of the batch is encoded once.
        ``encode_pieces`` may replace the merging of pieces."""
        words, at = split_words(texts)
        words = words.dictionary_encode()
        split = [self.split(w) for w in words.dictionary.to_pylist()]
        pieces = pa.array([p for part in split for p in part], pa.string()).dictionary_encode()
        ids, counts = (encode_pieces or self.encode_pieces)(pieces.dictionary)
        ids, counts = spread(ids, counts, pieces.indices.to_numpy())
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        sums = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]
        ids, counts = spread(ids, np.diff(sums), words.indices.to_numpy())
        return ids, np.concatenate([[0], np.cumsum(counts)])[at]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[bytes]:
        """The token names of each text joined by single spaces, as UTF-8."""
        lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), self.names.take(pa.array(ids)))
        return pc.binary_join(lists, " ").cast(pa.binary()).to_pylist()


def spread(values: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the chosen groups, one group after another, and how many each has."""
    starts, sizes = np.cumsum(counts) - counts, counts[chosen]
    where = np.repeat(starts[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return values[where], sizes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The stretches of each text between white space, and where each text's begin."""
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
        between = regex.compile(f"[{SPACE}]+")
        lists = pa.array([between.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
    else:
        lists = pc.utf8_split_whitespace(texts)
    return lists.flatten(), lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
