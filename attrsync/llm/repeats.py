"""Cut passages out of documents that an earlier document already has.

A window is a run of ``window`` consecutive words.  Windows that follow each
other and share their smallest word triple (the minimiser) travel as one packed
run of words to that minimiser's bucket, so equal windows always meet while
each word is sent about three times instead of once per window.  In its bucket
a window is compared exactly with its equals, and the words under every window
that also starts in a document with a smaller id are marked.  Windows of a
crowded bucket, such as those around a passage that very many documents share,
travel one by one as 128-bit hashes instead, and Spark finds the smallest
document of each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrsync.llm.text import binary_texts, flat_words, slice_hashes, slices_by_size, small_batches

MINIMISER_WORDS = 3

BUCKET_BYTES = 1 << 20
"""Text whose windows share a bucket, on average; buckets grow in number, not in size."""

CROWDED_BYTES = 8 << 20
"""Text from which on the windows of a bucket are sent one by one."""

CHUNK_BYTES = 4 << 20
"""Text that a task packs at a time; a passage repeated within it is sent once."""

PART_BYTES = 1 << 20
"""Text that is split into words at a time."""

_SPAN = "doc_id long, check long, first int, stop int"


def _runs(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last+1 positions of runs, ``same[i]`` telling whether i continues the run of i-1."""
    starts = np.flatnonzero(~same)
    return starts, np.append(starts[1:], len(same))


def _minimisers(codes: np.ndarray, window: int) -> np.ndarray:
    """The smallest mixed word-triple code of the window that starts at each position."""
    with np.errstate(over="ignore"):
        padded = np.concatenate([codes, np.zeros(window, np.uint64)])
        mixed = np.zeros(len(codes) + window - MINIMISER_WORDS + 1, np.uint64)
        for k in range(MINIMISER_WORDS):
            mixed = (mixed ^ padded[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
    low, covered, wanted = mixed, 1, window - MINIMISER_WORDS + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    return low[: len(codes)]


def _pack(arrays: list[np.ndarray]) -> bytes:
    return zstandard.compress(np.concatenate(arrays).astype("<i8").tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<i8").reshape(columns, -1)


class Runs(NamedTuple):
    """The runs of a chunk of documents: bucket, document, first word, number of windows, and the run that has its words first."""

    doc_ids: np.ndarray
    checks: np.ndarray
    pieces: list[bytes]
    bucket: np.ndarray
    doc: np.ndarray
    at: np.ndarray
    n: np.ndarray
    repeated: np.ndarray
    """Whether a smaller document of the chunk has the same run."""


def _chunk_runs(texts: list[bytes], ids: list[int], window: int, buckets: int) -> Runs | None:
    order = sorted(range(len(ids)), key=ids.__getitem__)
    doc_ids = np.array(ids, np.int64)[order]
    texts = [texts[i] for i in order]
    checks = np.array([zlib.crc32(t) for t in texts], np.int64)
    pieces, owner, columns = [], {}, []
    for first, last in slices_by_size(texts, PART_BYTES):
        data, starts, stops, bounds = flat_words(texts[first:last])
        sizes = np.maximum(np.diff(bounds) - window + 1, 0)
        doc = np.repeat(np.arange(last - first), sizes)
        if not len(doc):
            continue
        at = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = bounds[doc] + at
        low = _minimisers(slice_hashes(data, starts, stops), window)[place]
        lo, hi = _runs(np.concatenate([[False], (low[1:] == low[:-1]) & (doc[1:] == doc[:-1])]))
        joined, doc = data.tobytes(), doc[lo] + first
        begin, end = starts[place[lo]].tolist(), stops[place[hi - 1] + window - 1].tolist()
        new = [joined[b:e] for b, e in zip(begin, end)]
        source = np.fromiter(map(owner.setdefault, new, doc.tolist()), np.int64, len(new))
        pieces += new
        columns.append(np.array([(low[lo] % np.uint64(buckets)).astype(np.int64), doc, at[lo], hi - lo, source]))
    if not pieces:
        return None
    bucket, doc, at, n, source = np.concatenate(columns, axis=1)
    return Runs(doc_ids, checks, pieces, bucket, doc, at, n, doc_ids[doc] != doc_ids[source])


def _each_chunk(documents: DataFrame, window: int, buckets: int, rows: Callable[[Iterator[Runs]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``rows`` makes of the runs of each task, about ``CHUNK_BYTES`` of text at a time."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
        texts: list[bytes] = []
        ids: list[int] = []
        held = 0
        for batch in small_batches(batches):
            for key, text in zip(batch.column(0).to_pylist(), binary_texts(batch.column(1))):
                ids.append(key)
                texts.append(text)
                held += len(text)
                if held >= CHUNK_BYTES:
                    if found := _chunk_runs(texts, ids, window, buckets):
                        yield found
                    found, texts, ids, held = None, [], [], 0
        if texts and (found := _chunk_runs(texts, ids, window, buckets)):
            yield found

    rows_with_id = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null and text is not null"
    )
    return rows_with_id.mapInArrow(lambda batches: rows(chunks(batches)), schema)


def crowded_buckets(documents: DataFrame, window: int, buckets: int, limit: int) -> np.ndarray:
    """The buckets, ascending, that would get more than ``limit`` bytes of text."""

    def sizes(chunks: Iterator[Runs]) -> Iterator[pa.RecordBatch]:
        for runs in chunks:
            size = np.fromiter(map(len, runs.pieces), np.int64, len(runs.pieces))
            found, where = np.unique(runs.bucket, return_inverse=True)
            total = np.bincount(where, size * ~runs.repeated).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total)], ["bucket", "size"])

    found = _each_chunk(documents, window, buckets, sizes, "bucket long, size long").groupBy("bucket").agg(F.sum("size").alias("size"))
    return np.sort(found.where(F.col("size") > limit).toArrow().column("bucket").to_numpy())


def pack_windows(documents: DataFrame, window: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """Rows of packed runs per bucket: doc_id, check, first word and window count of each, and their words.

    ``words`` is NULL in rows that hold finished spans instead: runs whose every
    window starts in a smaller document of the same chunk.  Runs of ``crowded`` buckets are left to ``single_windows``.
    """

    def pack(runs: Runs) -> Iterator[tuple]:
        doc_ids, checks, pieces, bucket, doc, at, n, repeated = runs
        sent = np.flatnonzero(~repeated & ~np.isin(bucket, crowded))
        sent = sent[np.argsort(bucket[sent], kind="stable")]
        for lo, hi in zip(*_runs(np.concatenate([[False], np.diff(bucket[sent]) == 0])[: len(sent)])):
            rows = sent[lo:hi]
            words = b" ".join([pieces[i] for i in rows.tolist()])
            keys = _pack([doc_ids[doc[rows]], checks[doc[rows]], at[rows], n[rows]])
            yield int(bucket[rows[0]]), keys, zstandard.compress(words, 3)
        if repeated.any():
            doc, at, stop = doc[repeated], at[repeated], (at + n)[repeated] + window - 1
            lo, hi = _runs(np.concatenate([[False], (doc[1:] == doc[:-1]) & (at[1:] <= stop[:-1])]))
            spans = [doc_ids[doc[lo]], checks[doc[lo]], at[lo], stop[hi - 1]]
            yield int(doc_ids[doc[0]] % buckets), _pack(spans), None

    def rows(chunks: Iterator[Runs]) -> Iterator[pa.RecordBatch]:
        for runs in chunks:
            columns = list(zip(*pack(runs))) or [()] * 3
            types = (pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "keys", "words"]
            )

    return _each_chunk(documents, window, buckets, rows, "bucket int, keys binary, words binary")


def single_windows(documents: DataFrame, window: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """The windows of ``crowded`` buckets as rows: a 128-bit hash, and the span of each.

    The hash is NULL for finished spans, whose windows start in a smaller document of the same chunk.
    """

    def rows(chunks: Iterator[Runs]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for runs in chunks:
            chosen = np.flatnonzero(~runs.repeated & np.isin(runs.bucket, crowded))
            first_doc: dict[bytes, int] = {}
            hashes: list[bytes | None] = []
            spans: list[tuple[int, int, int]] = []
            for doc, at, i in zip(runs.doc[chosen].tolist(), runs.at[chosen].tolist(), chosen.tolist()):
                words = runs.pieces[i].split(b" ")
                for k in range(len(words) - window + 1):
                    mixed = xxh3_128_digest(b" ".join(words[k : k + window]))
                    if runs.doc_ids[first_doc.setdefault(mixed, doc)] == runs.doc_ids[doc]:
                        hashes.append(mixed)
                        spans.append((doc, at + k, at + k + window))
                    elif hashes and hashes[-1] is None and spans[-1][0] == doc and spans[-1][1] <= at + k <= spans[-1][2]:
                        spans[-1] = (doc, spans[-1][1], at + k + window)
                    else:
                        hashes.append(None)
                        spans.append((doc, at + k, at + k + window))
            doc, first, stop = np.array(spans, np.int64).reshape(-1, 3).T
            columns = [pa.array(hashes, pa.binary()), *map(pa.array, (runs.doc_ids[doc], runs.checks[doc], first.astype(np.int32), stop.astype(np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "check", "first", "stop"])

    return _each_chunk(documents, window, buckets, rows, f"hash binary, {_SPAN}")


def _crowded_spans(documents: DataFrame, window: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """The repeated spans of ``crowded`` buckets."""
    windows = single_windows(documents, window, buckets, crowded).checkpoint()
    lowest = windows.where("hash is not null").groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    later = windows.join(lowest.where("low < high"), "hash").where("doc_id > low")
    columns = ["doc_id", "check", "first", "stop"]
    return later.select(columns).union(windows.where("hash is null").select(columns))


def later_windows(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether each window, the bytes from ``starts`` to ``stops``, also starts in a smaller document.

    ``documents`` (ascending) has the document of each.  Windows are grouped by
    a hash and then compared byte by byte; should different windows share a
    hash, another one is drawn.
    """
    text, seed = data.tobytes(), 0
    while True:
        mixed = slice_hashes(data, starts, stops, seed)
        order = np.argsort(mixed, kind="stable")
        hashes = mixed[order]
        lo, hi = _runs(np.concatenate([[False], hashes[1:] == hashes[:-1]]))
        leader = np.empty(len(order), np.int64)
        leader[order] = np.repeat(order[lo], hi - lo)
        later = documents > documents[leader]
        rows, to = np.flatnonzero(later), leader[later]
        own, other = ([text[b:e] for b, e in zip(starts[i].tolist(), stops[i].tolist())] for i in (rows, to))
        if own == other:
            return later
        seed += 1


def repeated_spans(documents: DataFrame, window: int = 13, crowded_bytes: int = CROWDED_BYTES) -> DataFrame:
    """Spans of words [first, stop) that other documents with smaller ids have too.

    ``check`` is the CRC-32 of the text a span belongs to, which tells apart
    different texts stored under one doc_id.  Spans may touch or overlap.
    """
    size = documents.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    buckets = 16 + size // BUCKET_BYTES

    def judge(batch: pa.Table) -> pa.Table:
        spans, runs, words = [], [], []
        for keys, text in zip(batch.column("keys").to_pylist(), batch.column("words").to_pylist()):
            if text is None:
                spans.append(_unpack(keys, 4))
            else:
                runs.append(_unpack(keys, 4))
                words.append(zstandard.decompress(text))
        if runs:
            keys = np.concatenate(runs, axis=1)
            data, starts, stops, _ = flat_words(words)
            begins = np.cumsum(keys[3] + window - 1) - (keys[3] + window - 1)
            order = np.argsort(keys[0], kind="stable")
            keys, begins = keys[:, order], begins[order]
            run = np.repeat(np.arange(len(begins)), keys[3])
            within = np.arange(len(run)) - np.repeat(np.cumsum(keys[3]) - keys[3], keys[3])
            place = begins[run] + within
            later = np.flatnonzero(later_windows(data, starts[place], stops[place + window - 1], keys[0][run]))
            if len(later):
                run, at = run[later], (keys[2][run] + within)[later]
                lo, hi = _runs(np.concatenate([[False], (run[1:] == run[:-1]) & (at[1:] == at[:-1] + 1)]))
                spans.append(np.array([keys[0][run[lo]], keys[1][run[lo]], at[lo], at[hi - 1] + window]))
        found = np.concatenate(spans, axis=1) if spans else np.zeros((4, 0), np.int64)
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.table([pa.array(c).cast(t) for c, t in zip(found, types)], ["doc_id", "check", "first", "stop"])

    crowded = crowded_buckets(documents, window, buckets, crowded_bytes)
    spans = pack_windows(documents, window, buckets, crowded).groupBy("bucket").applyInArrow(judge, _SPAN)
    return spans.union(_crowded_spans(documents, window, buckets, crowded)) if len(crowded) else spans


def _cut(text: bytes, firsts: list[int], stops: list[int]) -> tuple[bytes, int, int]:
    """The text without the words of the spans, its word count before, and how many were cut."""
    parts = re.split(rb"([\x20\x09-\x0D]+)", text)
    lead = 2 if not parts[0] else 0
    count = (len(parts) - lead + 1) // 2 - (len(parts) > 1 and not parts[-1])
    gone = np.zeros(count + 1, np.int64)
    np.add.at(gone, firsts, 1)
    np.add.at(gone, stops, -1)
    keep = np.cumsum(gone[:-1]) == 0
    kept = b"".join([parts[lead + 2 * i] + b"".join(parts[lead + 2 * i + 1 : lead + 2 * i + 2]) for i in np.flatnonzero(keep)])
    return kept.rstrip(), count, int(count - keep.sum())


def without_repeats(documents: DataFrame, window: int = 13, counts: bool = False) -> DataFrame:
    """``documents`` with each passage kept only in the document with the smallest id that has it.

    Every word is cut that lies under a window of ``window`` words which also
    starts in a document with a smaller id, judged on the texts as given.  Texts
    that lose nothing are unchanged, NULL included.  Rows without an id neither
    lose words nor count as the source of a passage, and of equal rows with one
    id all keep their words.  ``counts`` adds ``n_words`` (before) and
    ``n_removed``, in place of any columns of those names.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            *_, firsts, stops = (c.to_pylist() if k >= batch.num_columns - 2 else None for k, c in enumerate(batch.columns))
            texts, before, gone = [], [], []
            for text, first, stop in zip(batch.column(text_at).cast(pa.binary()).to_pylist(), firsts, stops):
                n = k = 0
                if first:
                    text, n, k = _cut(text, first, stop)
                elif counts and text is not None:
                    n = len(text.split())
                texts.append(text)
                before.append(n)
                gone.append(k)
            kept = batch.columns[:-2]
            kept[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            added = [pa.array(before, pa.int64()), pa.array(gone, pa.int64())] if counts else []
            yield pa.RecordBatch.from_arrays([*kept, *added], schema.names)

    spans = (
        repeated_spans(documents, window)
        .groupBy("doc_id", "check")
        .agg(F.collect_list("first").alias("first"), F.collect_list("stop").alias("stop"))
        .select(F.col("doc_id").alias("span_doc"), "check", "first", "stop")
    )
    base = documents.drop("n_words", "n_removed") if counts else documents
    base = base.withColumn("text", F.col("text").cast("string"))
    own = [F.col(f"d.`{c}`").alias(f"own_{k}") for k, c in enumerate(base.columns)]
    joined = base.alias("d").join(
        spans.alias("s"),
        (F.col("d.doc_id") == F.col("s.span_doc")) & (F.crc32(F.col("d.text").cast("binary")) == F.col("s.check")),
        "left",
    )
    schema, text_at = StructType(list(base.schema)), base.columns.index("text")
    if counts:
        schema = schema.add("n_words", "long").add("n_removed", "long")
    return joined.select(*own, "s.first", "s.stop").mapInArrow(cut, schema)
