"""Compressed token files: ids coded by a range asymmetric numeral system with static tables.

A table of token files is a Parquet table whose rows are segments, written and committed by
Spark like any other. A segment holds the tokens of whole documents in ascending doc_id order:

- ``symbols`` and ``frequencies``: the shared static table, scaled to 2^SCALE_BITS, from the
  counts of all tokens in the segment;
- ``blocks``: independent blocks of up to BLOCK_TOKENS tokens. Token k of a block belongs to
  lane k mod LANES; all lanes take a step together, which makes a step one array operation.
  A block has its number of tokens, its words, and as checkpoint the final state of each lane,
  from which decoding starts, so blocks decode in any order or in parallel; ``crc32`` of its
  ids tells a damaged block;
- ``doc_ids`` and ``lengths``: the documents, in order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantry.llm.batches import flat_bytes, text_slices
from pantry.llm.bpe import byte_letters, spread

SCALE_BITS = 18
LANES = 2048
BLOCK_TOKENS = 1 << 20
SEGMENT_TOKENS = 1 << 22
# A lane's state stays from LOWEST on and below 2^63; it gives and takes words of 32 bits.
LOWEST, WORD = np.uint64(1 << 31), np.uint64(32)
SCHEMA = """part int, segment int, doc_ids array<long>, lengths array<long>, symbols binary, frequencies binary,
    blocks array<struct<n:int,states:binary,words:binary,crc32:long>>"""


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that sum to 2^SCALE_BITS, in proportion to the counts."""
    total = 1 << SCALE_BITS
    share = np.maximum(1, counts * (total - len(counts)) // counts.sum())
    share[np.argmax(share)] += total - share.sum()
    return share


def encode_block(symbols: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes]:
    """The final lane states and the words of one block of symbol numbers."""
    starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    sizes, scale = frequencies.astype(np.uint64), np.uint64(SCALE_BITS)
    state, words = np.full(LANES, LOWEST), []
    for begin in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
        chosen = symbols[begin : begin + LANES]
        live, size = state[: len(chosen)], sizes[chosen]
        full = live >= size << np.uint64(63 - SCALE_BITS)
        words.append(live[full].astype("<u4")[::-1])
        live = np.where(full, live >> WORD, live)
        state[: len(chosen)] = (live // size << scale) + live % size + starts[chosen]
    return state.astype("<u8").tobytes(), np.concatenate(words)[::-1].tobytes() if words else b""


def decode_block(count: int, states: bytes, words: bytes, frequencies: np.ndarray) -> np.ndarray:
    """The symbol numbers of a block."""
    starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    slots = np.repeat(np.arange(len(frequencies)), frequencies)
    sizes, scale, mask = frequencies.astype(np.uint64), np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    state, stream = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4").astype(np.uint64)
    symbols, at = np.empty(count, np.int64), 0
    for begin in range(0, count, LANES):
        live = state[: min(LANES, count - begin)]
        slot = live & mask
        chosen = slots[slot]
        symbols[begin : begin + len(live)] = chosen
        live = sizes[chosen] * (live >> scale) + slot - starts[chosen]
        low = np.flatnonzero(live < LOWEST)
        live[low] = live[low] << WORD | stream[at : at + len(low)]
        at += len(low)
        state[: len(live)] = live
    return symbols


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return Tokenizer.from_file(path)


_known: dict[str, dict[str, bytes]] = {}
KNOWN_PIECES = 800_000

# Kinds of characters, told by their first byte. OTHER ones are no white space; of UNSURE ones not even that is known.
LETTER, DIGIT, MARK, QUOTE, BLANK, BREAK, OTHER, UNSURE, INNER = range(9)
SOLID = np.isin(np.arange(8), [LETTER, DIGIT, MARK, QUOTE, OTHER])
# A piece of one kind, with or without a space before it, is merged as it stands.
PLAIN = r"^ ?(?:[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{27f}\x{400}-\x{47f}]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)$"


def _kinds() -> np.ndarray:
    kinds = np.full(256, UNSURE, np.uint8)
    for byte in range(33, 127):
        kinds[byte] = LETTER if chr(byte).isalpha() else DIGIT if chr(byte).isdigit() else MARK
    kinds[ord("'")], kinds[ord(" ")], kinds[list(b"\t\n\r")] = QUOTE, BLANK, BREAK
    kinds[0x80:0xC0], kinds[0xCA:0xE1], kinds[0xE4:0xF5] = INNER, OTHER, OTHER
    kinds[0xC3:0xCA] = kinds[0xD0:0xD2] = LETTER  # U+00C0 to U+027F but for two signs, U+0400 to U+047F
    return kinds


def _parted() -> np.ndarray:
    """Whether a byte-level tokenizer always splits between two kinds, at 8 * first + second."""
    parted = np.zeros((8, 8), bool)
    parted[np.ix_(SOLID, [BLANK, BREAK])] = True
    for kind in (LETTER, DIGIT, MARK):
        parted[kind, [other for other in (LETTER, DIGIT, MARK) if other != kind]] = True
    parted[[LETTER, DIGIT], QUOTE] = True
    return parted.ravel()


KINDS, PARTED = _kinds(), _parted()


def cut_pieces(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where pieces begin in the bytes of texts that begin at ``at``. Cuts lie only where a byte-level
    tokenizer splits too, whatever stands around them, so pieces can be encoded one by one."""
    kinds = KINDS[data]
    inner = np.flatnonzero(kinds == INNER)
    for _ in range(3):
        kinds[inner] = kinds[inner - 1]
    signs = inner[np.isin(data[inner], [0x97, 0xB7]) & (data[inner - 1] == 0xC3)]  # the signs for times and divided by
    kinds[signs] = kinds[signs - 1] = OTHER
    cut = np.zeros(len(data), bool)
    cut[1:] = PARTED[kinds[:-1] << 3 | kinds[1:]]
    breaks = np.flatnonzero(kinds[1:-1] == BREAK) + 1
    cut[breaks[SOLID[kinds[breaks - 1]] & SOLID[kinds[breaks + 1]]] + 1] = True
    cut[at[at < len(data)]] = True
    return np.flatnonzero(cut)


def _encode_pieces(pieces: list[str], tokenizer) -> dict[str, bytes]:
    """The ids of each piece. Plain ones need no more than the merges of the tokenizer's model."""
    plain = pc.match_substring_regex(pa.array(pieces, pa.string()), PLAIN).to_pylist()
    merged, others = [p for p, is_plain in zip(pieces, plain) if is_plain], [p for p, is_plain in zip(pieces, plain) if not is_plain]
    letters = {byte: letter for byte, letter in enumerate(byte_letters()) if byte != 10}
    merge = tokenizer.model.tokenize
    ids = [[t.id for t in merge(p)] for p in "\n".join(merged).encode().decode("latin-1").translate(letters).split("\n")] if merged else []
    for k in range(0, len(others), 10_000):
        ids += [e.ids for e in tokenizer.encode_batch_fast(others[k : k + 10_000], add_special_tokens=False)]
    raw, ends = np.fromiter(chain.from_iterable(ids), "<u4").tobytes(), np.cumsum([4 * len(i) for i in ids]).tolist()
    return {p: raw[a:b] for p, a, b in zip(merged + others, [0, *ends], ends)}


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts with a byte-level tokenizer, and the number of each text.

    Texts are cut into pieces and each distinct piece is encoded once. Texts with special tokens,
    which may stand across cuts, are encoded whole."""
    tokenizer = _tokenizer(path)
    texts = pc.fill_null(texts, "")
    whole = np.zeros(len(texts), bool)
    for token in tokenizer.get_added_tokens_decoder().values():
        whole |= pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
    data, at = flat_bytes(pc.if_else(pa.array(whole), "", texts))
    starts = cut_pieces(data, at)
    offsets = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    known = _known.setdefault(path, {})
    listed = pieces.dictionary.to_pylist()
    new = [p for p in listed if p not in known]
    if len(known) + len(new) > KNOWN_PIECES:
        known.clear()
        new = listed
    known.update(_encode_pieces(new, tokenizer))
    raw = [known[p] for p in listed]
    counts = np.fromiter(map(len, raw), np.int64, len(raw)) // 4
    ids, counts = spread(np.frombuffer(b"".join(raw), "<u4"), counts, pieces.indices.to_numpy())
    sizes = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, at)])
    if not whole.any():
        return ids, sizes
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    for k in np.flatnonzero(whole).tolist():
        parts[k] = np.array(tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, "<u4")
    return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def _segment(part: int, number: int, doc_ids: list, lengths: list, ids: np.ndarray) -> dict:
    counts = np.bincount(ids)
    symbols, numbers = np.flatnonzero(counts), (np.cumsum(counts > 0) - 1)[ids]
    frequencies, blocks = scaled(counts[symbols]), []
    for k in range(0, len(ids), BLOCK_TOKENS):
        states, words = encode_block(numbers[k : k + BLOCK_TOKENS], frequencies)
        block = ids[k : k + BLOCK_TOKENS].astype("<u4")
        blocks.append({"n": len(block), "states": states, "words": words, "crc32": zlib.crc32(block.tobytes())})
    table = {"symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes()}
    return {"part": part, "segment": number, "doc_ids": doc_ids, "lengths": lengths, "blocks": blocks, **table}


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encodes every text with a byte-level tokenizer file, appends ``end_id`` and writes token
    files to the new folder ``path``. Null is an empty text: its one token is the end."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        kind = None
        doc_ids: list = []
        lengths: list = []
        parts: list = []

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_segment(part, number, doc_ids, lengths, np.concatenate(parts))], kind)

        kind = pa.schema(
            [
                ("part", pa.int32()),
                ("segment", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())),
                ("symbols", pa.binary()),
                ("frequencies", pa.binary()),
                ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())]))),
            ]
        )
        for batch in text_slices(batches, "text", 8 << 20):
            ids, sizes = encode_texts(batch["text"], tokenizer)
            parts.append(np.insert(ids, np.cumsum(sizes), end_id))
            doc_ids += batch["doc_id"].to_pylist()
            lengths += (sizes + 1).tolist()
            if sum(map(len, parts)) >= SEGMENT_TOKENS:
                yield closed()
                number, doc_ids, lengths, parts = number + 1, [], [], []
        if doc_ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """Decodes token files. Returns doc_id, start (tokens of all documents before it), n_tokens
    and ids (binary: little-endian unsigned 32-bit integers). A damaged block raises an error."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                symbols, frequencies = (np.frombuffer(row[name], "<u4") for name in ("symbols", "frequencies"))
                parts = []
                for block in row["blocks"]:
                    ids = symbols[decode_block(block["n"], block["states"], block["words"], frequencies.astype(np.int64))].astype("<u4")
                    if zlib.crc32(ids.tobytes()) != block["crc32"]:
                        raise ValueError(f"damaged block in segment {row['segment']} of part {row['part']}")
                    parts.append(ids)
                raw, ends = np.concatenate(parts), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [raw[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"]), pa.array(row["before"] + starts), pa.array(row["lengths"]), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = files.select("part", "segment", size.alias("size"))
    # One row per file first, then per segment of a file, so no task sees all segments.
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    earlier = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("earlier"))
    inside = sizes.withColumn("inside", F.sum("size").over(Window.partitionBy("part").orderBy("segment")) - F.col("size"))
    before = inside.join(earlier, "part").select("part", "segment", (F.col("earlier") + F.col("inside")).alias("before"))
    return files.join(before, ["part", "segment"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
