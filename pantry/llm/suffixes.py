"""Removal of long strings that occur more than once in a corpus, by sorting suffixes.

A suffix array of every byte position would be many times the size of the text, so the
sort works on few suffixes first and on single positions only where it must:

1. Every window of ``length`` bytes names an anchor inside it, the stretch with the smallest
   fingerprint. Equal windows name equal anchors, wherever they lie, so it is enough to sort
   the suffixes at anchors, about one in 130 bytes. A suffix is compared by two tokens: the
   fingerprint of its anchor, then that of the extent, the bytes of all windows that name it.
   Equal extents repeat as a whole.
2. Where one anchor has different extents (at the edges of copied passages and around edits),
   the suffixes at each of their windows are sorted too, again by two tokens that cover the
   window.

Both sorts deal suffixes out by ranges of their leading tokens, between splitters that Spark
samples; each bucket is sorted locally by multikey quicksort and its neighbours are compared.
Ranges may end inside a run of equal suffixes, so one passage that fills a third of the corpus
is spread over many buckets; suffixes at the ends of buckets are compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.llm.batches import flat_bytes, text_slices
from pantry.llm.rolling import RollingHash
from pantry.llm.storage import ROW_KEY, discard, release_shuffles, with_own_names, with_row_keys
from pantry.session import new_run_dir

# Windows that may name the same anchor.
REACH = 256
# Bytes that stand for a word where passages are measured in words.
CODE = 4
WHITE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
SLICE = 1 << 20


def multikey_order(*words: np.ndarray) -> np.ndarray:
    """The order of rows by their words. Sorts by the first word, then only rows that tie
    by the next one."""
    order = np.argsort(words[0])
    groups = np.cumsum(np.concatenate([[0], np.diff(words[0][order]) != 0]))
    for word in words[1:]:
        same = groups[1:] == groups[:-1]
        tied = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((word[order[tied]], groups[tied]))]
        groups = np.cumsum(np.concatenate([[0], (np.diff(groups) != 0) | (np.diff(word[order]) != 0)]))
    return order


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, from running minima of blocks."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _anchored(length: int, reach: int):
    """Rows (anchor, extent, doc_id, first, last): windows first to last of a document name
    the same anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            data, at = flat_bytes(batch["text"])
            ends = np.maximum(at[1:] - length + 1, at[:-1])
            counts = ends - at[:-1]
            if not counts.any():
                continue
            hashes, stretch = RollingHash(data), length - reach + 1
            shift = np.uint64(len(data).bit_length())
            place = np.arange(len(data) - stretch + 1, dtype=np.uint64)
            least = _window_minima((hashes.of_all(stretch) >> shift << shift) | place, reach)
            doc = np.repeat(np.arange(len(counts)), counts)
            window = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts - at[:-1], counts)
            anchor = (least[window] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
            new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(doc) != 0)) + 1
            begin, end = np.concatenate([[0], new]), np.concatenate([new, [len(doc)]]) - 1
            first, last, doc = window[begin], window[end], doc[begin]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes.of(anchor[begin], stretch).view(np.int64)),
                    pa.array(hashes.of(first, last + length - first).view(np.int64)),
                    batch["doc_id"].take(pa.array(doc)),
                    pa.array((first - at[doc]).astype(np.int32)),
                    pa.array((last - at[doc]).astype(np.int32)),
                ],
                ["anchor", "extent", "doc_id", "first", "last"],
            )

    return cut


def _runs(*words: np.ndarray) -> np.ndarray:
    """The number of the run of equal sorted words that each row lies in."""
    return np.cumsum(np.concatenate([[0], np.any([np.diff(w) != 0 for w in words], axis=0)]))


def _compare_extents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts one bucket of anchored suffixes. ``repeated``: the whole extent occurs again.
    ``open``: its windows must be compared with other extents of the anchor."""
    bucket = [b for b in batches if b.num_rows]
    if not bucket:
        return
    rows = pa.Table.from_batches(bucket)
    anchor, extent = rows["anchor"].to_numpy(), rows["extent"].to_numpy()
    order = multikey_order(anchor, extent)
    anchor, extent = anchor[order], extent[order]
    anchors, extents = _runs(anchor), _runs(anchor, extent)
    leads = np.concatenate([[True], np.diff(extents) != 0])
    repeated = np.bincount(extents)[extents] > 1
    # Runs at the ends of a bucket may go on in the next one, with other extents.
    varied = (np.bincount(anchors[leads])[anchors] > 1) | (anchors == 0) | (anchors == anchors[-1])
    wanted = np.flatnonzero(repeated | varied)
    found = rows.select(["doc_id", "first", "last"]).take(pa.array(order[wanted]))
    found = found.append_column("repeated", pa.array(repeated[wanted])).append_column("open", pa.array((varied & leads)[wanted]))
    yield from found.to_batches()


def _window_suffixes(length: int, step: int):
    """Rows (head, tail, doc_id, first) for every window of the open extents of a document that
    starts at a multiple of ``step``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = length // 2
        for batch in text_slices(batches, "text", SLICE):
            data, at = flat_bytes(batch["text"])
            hashes, spans = RollingHash(data), batch["spans"]
            doc = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
            first, last = (spans.flatten().field(k).to_numpy() for k in (0, 1))
            first = -(-first.astype(np.int64) // step) * step
            count = (last - first) // step + 1
            start = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * step + np.repeat(first + at[doc], count)
            doc = np.repeat(doc, count)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes.of(start, half).view(np.int64)),
                    pa.array(hashes.of(start + half, length - half).view(np.int64)),
                    batch["doc_id"].take(pa.array(doc)),
                    pa.array((start - at[doc]).astype(np.int32)),
                ],
                ["head", "tail", "doc_id", "first"],
            )

    return cut


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts one bucket of window suffixes; returns those that occur again, and the first and
    last one of the bucket, to be compared across buckets."""
    bucket = [b for b in batches if b.num_rows]
    if not bucket:
        return
    rows = pa.Table.from_batches(bucket)
    head, tail = rows["head"].to_numpy(), rows["tail"].to_numpy()
    order = multikey_order(head, tail)
    runs = _runs(head[order], tail[order])
    repeated = np.bincount(runs)[runs] > 1
    end = np.zeros(len(runs), bool)
    end[[0, -1]] = True
    wanted = np.flatnonzero(repeated | end)
    found = rows.take(pa.array(order[wanted]))
    found = found.append_column("repeated", pa.array(repeated[wanted])).append_column("end", pa.array(end[wanted]))
    yield from found.to_batches()


def _cut_out(text: bytes, starts: np.ndarray, ends: np.ndarray, whole_characters: bool) -> tuple[bytes, list[dict]]:
    """The text without the bytes of any span, and the maximal runs removed."""
    change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
    covered = np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)
    edges = np.flatnonzero(np.diff(covered)).tolist()
    runs, parts, done = [], [], 0
    for start, end in zip(edges[::2], edges[1::2]):
        if whole_characters:
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while end < len(text) and end > start and text[end] & 0xC0 == 0x80:
                end -= 1
        runs.append({"start": start, "end": end})
        parts.append(text[done:start])
        done = end
    return b"".join([*parts, text[done:]]), runs


def _without_spans(length: int, whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            kept, removed, sizes = [], [], []
            for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"]):
                text = text or b""
                sizes.append(len(text))
                runs: list[dict] = []
                if spans.is_valid and len(spans):
                    first, last = (spans.values.field(k).to_numpy() for k in (0, 1))
                    text, runs = _cut_out(text, first, last + length, whole_characters)
                kept.append(text)
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(kept, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                ["doc_id", "kept", "n_bytes", "removed"],
            )

    return cut


def _compare_anchors(texts: DataFrame, anchored, path: str) -> None:
    """Saves the extents that occur again or must be compared window by window."""
    # Range partitioning reads its input twice, once to sample splitters, so anchors are saved.
    texts.mapInArrow(anchored, "anchor long, extent long, doc_id long, first int, last int").write.parquet(f"{path}/anchors")
    buckets = texts.sparkSession.read.parquet(f"{path}/anchors").repartitionByRange("anchor", "extent", "doc_id", "first")
    buckets.mapInArrow(_compare_extents, "doc_id long, first int, last int, repeated boolean, open boolean").write.parquet(f"{path}/extents")


def _compare_open(texts: DataFrame, suffixes, path: str) -> None:
    """Saves the windows of open extents that occur again, and with them all repeats there are."""
    spark = texts.sparkSession
    extents = spark.read.parquet(f"{path}/extents")
    opened = extents.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    # These rows outnumber all others, so they are cut twice, for splitters and sorting, not saved.
    singles = texts.join(opened, "doc_id").mapInArrow(suffixes, "head long, tail long, doc_id long, first int")
    buckets = singles.repartitionByRange("head", "tail", "doc_id", "first")
    buckets.mapInArrow(_compare_windows, "head long, tail long, doc_id long, first int, repeated boolean, end boolean").write.parquet(f"{path}/repeats")
    windows = spark.read.parquet(f"{path}/repeats")
    ends = windows.where("end").select("head", "tail", "doc_id", "first").distinct()
    across = ends.join(ends.groupBy("head", "tail").count().where("count > 1"), ["head", "tail"], "left_semi")
    single = windows.where("repeated").select("doc_id", "first").unionByName(across.select("doc_id", "first"))
    spans = extents.where("repeated").select("doc_id", "first", "last").unionByName(single.withColumn("last", F.col("first")))
    spans.write.parquet(f"{path}/spans")


def _repeats(texts: DataFrame, length: int, reach: int, path: str, coded: bool = False) -> DataFrame:
    """(doc_id, first, last): all strings of ``length`` bytes that start at positions first to
    last of a text (doc_id, text) occur again. With ``coded``, bytes are those of word codes.
    Only this result stays below ``path``."""
    spark = texts.sparkSession
    release_shuffles(spark)
    # Words are coded in the process that cuts them, so a task needs one Python process only.
    anchored, suffixes = _anchored(length, reach), _window_suffixes(length, CODE if coded else 1)
    if coded:
        anchored, suffixes = _on_codes(anchored), _on_codes(suffixes)
    _compare_anchors(texts, anchored, path)
    discard(spark, f"{path}/anchors")
    release_shuffles(spark)
    _compare_open(texts, suffixes, path)
    for name in ("extents", "repeats"):
        discard(spark, f"{path}/{name}")
    release_shuffles(spark)
    return spark.read.parquet(f"{path}/spans")


def remove_repeated_strings(docs: DataFrame, length: int, whole_characters: bool = False) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus, in the same document or another.

    Texts are taken as UTF-8 bytes. Overlapping occurrences count, strings never cross
    documents, and all occurrences go, judged on the text as given. Returns one row per
    document: doc_id, kept (binary), n_bytes (before) and removed, the maximal removed runs
    as byte positions. With ``whole_characters``, runs that begin or end inside a character
    leave it whole, so ``kept`` is valid UTF-8. A null or empty text gives an empty one; texts
    shorter than ``length`` stay as they are; other columns are ignored. A repeated doc_id, or
    none, makes no difference: every row is a document of its own.

    Strings are compared by fingerprints of 128 bits in all. ``length`` must exceed 256.
    """
    if length <= REACH:
        raise ValueError(f"length must exceed {REACH}")
    path = new_run_dir(docs.sparkSession, "repeated-strings")
    rows = with_row_keys(docs.select(F.col("doc_id").cast("long"), "text"), f"{path}/rows")
    found = _repeats(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), length, REACH, path)
    spans = found.groupBy(F.col("doc_id").alias(ROW_KEY)).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return rows.join(spans, ROW_KEY, "left").mapInArrow(
        _without_spans(length, whole_characters), "doc_id long, kept binary, n_bytes long, removed array<struct<start:int,end:int>>"
    )


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts start and end, and the first word of each text (one more
    than there are texts). Words stand between ASCII white space."""
    word = np.concatenate([[False], ~WHITE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    return starts, ends, np.searchsorted(starts, at)


def _on_codes(cut):
    """``cut``, applied to texts with CODE bytes in place of each word and nothing between them."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE):
            data, at = flat_bytes(batch["text"])
            starts, ends, first = _words(data, at)
            codes = RollingHash(data).of(starts, ends - starts).astype(f"<u{CODE}")
            buffers = [None, pa.py_buffer((first * CODE).astype(np.int32)), pa.py_buffer(codes)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, buffers))

    return lambda batches: cut(coded(batches))


def _without_passages(length: int, words: int, columns: list[str]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for k, by_kind in enumerate(zip(batch["strings"], batch["passages"])):
                if not any(spans.is_valid and len(spans) for spans in by_kind):
                    continue
                text, (strings, passages) = texts[k], ([s.values.field(n).to_numpy() if s.is_valid else np.zeros(0, np.int32) for n in (0, 1)] for s in by_kind)
                starts, ends, _ = _words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                # Strings of codes that begin inside a word stand for no passage.
                first, last = -(-passages[0] // CODE), passages[1] // CODE
                whole = first <= last
                starts, ends = starts[first[whole]], ends[last[whole] + words - 1]
                texts[k] = _cut_out(text, np.concatenate([strings[0], starts]), np.concatenate([strings[1] + length, ends]), True)[0]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).view(pa.string()) if name == "text" else batch[name] for name in columns], columns)

    return cut


def remove_repeated_passages(docs: DataFrame, length: int, words: int) -> DataFrame:
    """``docs`` with the texts left once all passages of ``words`` words and all strings of
    ``length`` bytes that occur more than once are removed, judged on the texts as given.

    Words are compared as they are written, whatever white space parts them; strings also cover
    text without spaces. Each row gives one row, with all its columns, whether or not its doc_id
    is null or occurs again; characters stay whole. ``length`` must exceed 256 and ``words`` 32.
    """
    if length <= REACH or words * CODE <= REACH // 2:
        raise ValueError(f"length must exceed {REACH} and words {REACH // 2 // CODE}")
    path = new_run_dir(docs.sparkSession, "repeated-passages")
    named = with_own_names(docs)
    rows = with_row_keys(named, f"{path}/rows")
    texts = rows.select(F.col(ROW_KEY).alias("doc_id"), "text")
    strings = _repeats(texts, length, REACH, f"{path}/strings").withColumn("kind", F.lit("strings"))
    passages = _repeats(texts, words * CODE, REACH // 2, f"{path}/words", coded=True).withColumn("kind", F.lit("passages"))
    spans = [F.collect_list(F.when(F.col("kind") == kind, F.struct("first", "last"))).alias(kind) for kind in ("strings", "passages")]
    found = strings.unionByName(passages).groupBy(F.col("doc_id").alias(ROW_KEY)).agg(*spans)
    marked = rows.join(found, ROW_KEY, "left").select(*named.columns, "strings", "passages")
    return marked.mapInArrow(_without_passages(length, words, named.columns), named.schema).toDF(*docs.columns)


def count_repeated_passages(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_passages) for the documents that hold passages of ``words`` words which occur more
    than once: how many words such a passage starts at. ``words`` must exceed 32."""
    path = new_run_dir(docs.sparkSession, "repeated-passages")
    found = _repeats(docs.select(F.col("doc_id").cast("long"), "text"), words * CODE, REACH // 2, path, coded=True)
    # Strings of codes that begin inside a word stand for no passage.
    starts = F.floor(F.col("last") / CODE) - F.ceil(F.col("first") / CODE) + 1
    return found.groupBy("doc_id").agg(F.sum(starts).alias("n_passages")).where("n_passages > 0")
