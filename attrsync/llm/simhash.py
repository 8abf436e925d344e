"""Near-duplicate documents by SimHash fingerprints, compared at anchor points.

Two fingerprints that differ in at most ``DISTANCE`` = 4 of 64 bits differ in
at most one bit of at least one of three segments.  In each segment the words of a
covering code serve as anchors: every value lies within one bit of one of them.
A fingerprint is at home at its nearest anchor and is copied to every anchor
within covering radius plus one bit, so a close pair always meets at the home
of either; only fingerprints at the same anchor are compared.  A crowded anchor
is compared in pairs of blocks, which different tasks can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from attrsync.llm.components import component_roots, spanning_links
from attrsync.llm.groups import block_pairs, crowded_keys, pairs_in_groups, whole_groups
from attrsync.llm.text import binary_texts, small_batches, word_chunks

SEGMENTS = ((0, 21), (21, 21), (42, 22))
"""First bit and width of each segment of a fingerprint."""

CODED_BITS = 15
"""Bits of a segment that the perfect one-error-correcting code covers; the others are free."""

DISTANCE = 4
"""The largest distance that the three segments are made for."""

PAIRS_AT_ONCE = 500_000

BLOCK_ROWS = 8192
"""Fingerprints of an anchor, on average, that are compared with as many others in one group."""

COPIES_AT_ONCE = 100_000


def fingerprints(documents: DataFrame, shingle_words: int = 4, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint) of every text, the fingerprint as a signed 64-bit integer, and the columns ``carried``.

    A bit is set when it is set in more than half of the XXH64 hashes (seed 42)
    of the text's runs of ``shingle_words`` lower-cased words.  A shorter text is one
    run; a text without words has fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in small_batches(batches):
            found = np.zeros(batch.num_rows, np.uint64)
            for first, last, words, bounds in word_chunks(binary_texts(batch.column(1)), lower=True):
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                joined = b" ".join(words)
                for i in range(first, last):
                    at, to = bounds[i - first], bounds[i - first + 1]
                    if at == to:
                        continue
                    stops = ends[min(at + shingle_words, to) - 1 : to].tolist()
                    begin = int(ends[at - 1]) + 1 if at else 0
                    starts = [begin, *(ends[at : at + len(stops) - 1] + 1).tolist()]
                    hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, stops)], ">u8")
                    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
                    found[i] = np.packbits(set_bits * 2 > len(hashes)).view(">u8")[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]], schema.names
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carried)
    schema = StructType().add("doc_id", "long").add("fingerprint", "long")
    for field in rows.schema.fields[2:]:
        schema = schema.add(field)
    return rows.mapInArrow(compute, schema)


def anchor_steps(free_bits: int) -> list[np.ndarray]:
    """Per syndrome of the code: the bits to flip to reach each anchor within two bits, the nearest anchor first."""
    positions = [(bit + 1, 1 << bit) for bit in range(CODED_BITS)] + [
        (0, 1 << bit) for bit in range(CODED_BITS, CODED_BITS + free_bits)
    ]
    steps: list[list[int]] = [[] for _ in range(CODED_BITS + 1)]
    for flips in range(3):
        for chosen in combinations(positions, flips):
            syndrome = flip = 0
            for check, bit in chosen:
                syndrome, flip = syndrome ^ check, flip | bit
            steps[syndrome].append(flip)
    return [np.array(s, np.int64) for s in steps]


def _anchors(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Row numbers of fingerprints, an anchor of each, and whether it is the nearest one."""
    for segment, (first, width) in enumerate(SEGMENTS):
        part = (values >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        syndrome = np.zeros(len(part), np.int64)
        for bit in range(CODED_BITS):
            syndrome ^= (part >> bit & 1) * (bit + 1)
        for s, steps in enumerate(anchor_steps(width - CODED_BITS)):
            rows = np.flatnonzero(syndrome == s)
            for k, flip in enumerate(steps):
                yield rows, (part[rows] ^ flip) * len(SEGMENTS) + segment, k == 0


def _at_anchors(distinct: DataFrame, block_rows: int) -> DataFrame:
    """Copy each (rep, fingerprint) to every block that it meets at its anchors; ``home`` tells the nearest anchor."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            anchors = np.concatenate([anchor for _, anchor, _ in _anchors(values)])
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(anchors, return_counts=True))], ["key", "n"])

    crowded = crowded_keys(distinct.mapInArrow(count, "key long, n long"), block_rows)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reps = batch.column(0).to_numpy(zero_copy_only=False)
            prints = batch.column(1).to_numpy(zero_copy_only=False)
            for rows, anchor, home in _anchors(prints.view(np.uint64)):
                for row, part, _ in block_pairs(anchor, reps[rows], crowded.blocks_of(anchor), COPIES_AT_ONCE):
                    columns = [part, np.full(len(row), home), reps[rows[row]], prints[rows[row]]]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["part", "home", "rep", "fingerprint"])

    return distinct.mapInArrow(copy, "part long, home boolean, rep long, fingerprint long")


def close_links(distinct: DataFrame, distance: int = DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) between the ``rep`` ids of fingerprints that differ in at most ``distance`` bits.

    ``distinct`` holds each fingerprint once.  Enough links are returned to
    join everything that is joined by close pairs, never all pairs of a group.
    """
    if distance > DISTANCE:
        raise ValueError(f"the segments find distances up to {DISTANCE}, not {distance}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "part"):
            part, home, rep, bits = (c.to_numpy() for c in group.columns)
            bits = bits.view(np.uint64)
            for i, j in pairs_in_groups(part, home, PAIRS_AT_ONCE):
                near = (np.bitwise_count(bits[i] ^ bits[j]) <= distance) & (i != j)
                a, b = spanning_links(rep[i[near]], rep[j[near]])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        _at_anchors(distinct, block_rows)
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, distance: int = DISTANCE, carried: tuple[str, ...] = ()
) -> DataFrame:
    """(doc_id, fingerprint, component_id, lowest_fingerprint) per row of ``documents``, and its columns ``carried``.

    ``component_id`` is the smallest doc_id that the document reaches over
    fingerprints at most ``distance`` bits apart, ``lowest_fingerprint`` the smallest of
    these.  Documents with equal fingerprints are one node of the graph however many
    there are.  Texts without words all have fingerprint 0 and are linked to each
    other; a row without an id is returned with a NULL component and links nothing.
    Rows that share an id are linked by their own texts only: groups can then have
    one ``component_id``, but not one ``lowest_fingerprint``.
    """
    marked = fingerprints(documents, shingle_words, carried).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).where("low is not null").checkpoint()
    roots = component_roots(close_links(distinct.select(F.col("fingerprint").alias("rep"), "fingerprint"), distance))
    nodes = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("lowest_fingerprint")
    )
    lowest = nodes.groupBy("lowest_fingerprint").agg(F.min("low").alias("component_id"))
    component = nodes.drop("low").join(lowest, "lowest_fingerprint")
    own = [F.when(F.col("doc_id").isNotNull(), F.col(name)).alias(name) for name in ("component_id", "lowest_fingerprint")]
    return marked.join(component, "fingerprint", "left").select("doc_id", "fingerprint", *own, *carried)
