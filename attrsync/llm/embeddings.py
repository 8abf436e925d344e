"""Near-duplicate embeddings by Euclidean locality-sensitive hashing, confirmed by exact cosines.

Every normalised vector is projected on a few random directions, and the
quantised projections name its bucket; this is repeated in independent tables.
The more vectors there are, the more projections make a bucket, so that buckets
keep their size; the number of tables grows with them, so that no links are lost.  Vectors that share a bucket in any table are compared exactly; a crowded
bucket is compared in pairs of blocks, which different tasks can take.  Two
vectors of cosine 0.9 share one with a probability of about 0.95, and closer
ones almost surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.llm.components import component_roots, spanning_links
from attrsync.llm.groups import block_pairs, crowded_keys, pairs_in_groups, whole_groups

WIDTH = 1.2
"""Quantisation step of a projection, in units of a normalised vector's length."""

CLOSE_SHARE = 0.7034
"""Share of projections that put two vectors of cosine 0.9 in one step of ``WIDTH``."""

FAR_SHARE = 0.32
"""The same for two unrelated vectors."""

FEWEST_PROJECTIONS = 6

BUCKET_ROWS = 200
"""Unrelated vectors that share a bucket, on average, when there are too many for the fewest projections."""

EXPECTED_MEETINGS = 2.9
"""Tables in which two vectors of cosine 0.9 share a bucket, on average; 5 in 100 such pairs share none."""

PAIRS_AT_ONCE = 200_000

BLOCK_ROWS = 4096
"""Vectors of a bucket, on average, that are compared with as many others in one group."""

COPIES_AT_ONCE = 10_000


def unit_vectors_of(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; the largest component goes first, so that no square over- or underflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Tables(NamedTuple):
    """Hash tables, and projections that name a bucket in each."""

    tables: int
    projections: int


def tables_for(vectors: int) -> Tables:
    """Enough projections for buckets of bounded size, and enough tables for them."""
    needed = math.log(max(vectors, 1) / BUCKET_ROWS) / -math.log(FAR_SHARE)
    projections = max(FEWEST_PROJECTIONS, math.ceil(needed))
    return Tables(math.ceil(EXPECTED_MEETINGS / CLOSE_SHARE**projections), projections)


def bucket_codes(unit_vectors: np.ndarray, shape: Tables) -> np.ndarray:
    """A 32-bit bucket code per vector and table; vectors of other lengths use other directions."""
    width, count = unit_vectors.shape[1], shape.tables * shape.projections
    random = np.random.default_rng(width)
    directions = random.standard_normal((width, count))
    shifts = random.uniform(0, WIDTH, count)
    steps = np.floor((unit_vectors @ directions + shifts) / WIDTH).astype(np.int64).reshape(-1, *shape)
    mixed = (steps.view(np.uint64) * random.integers(0, 2**63, shape.projections, np.uint64)).sum(axis=2, dtype=np.uint64)
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def _coded(batches: Iterator[pa.RecordBatch], shape: Tables) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of one vector length at a time: their other columns, vectors, codes, and bucket in each table."""
    for batch in batches:
        vectors = batch.column("embedding").to_pylist()
        lengths = np.array([len(v) for v in vectors])
        for width in np.unique(lengths):
            rows = np.flatnonzero(lengths == width)
            values = np.array([vectors[i] for i in rows], np.float64)
            codes = bucket_codes(unit_vectors_of(values), shape)
            buckets = (codes.astype(np.int64) * shape.tables + np.arange(shape.tables)) * 65_536 + width % 65_536
            yield batch.select(["rep", "size"]).take(pa.array(rows)), values, codes, buckets


def _in_buckets(distinct: DataFrame, shape: Tables, block_rows: int) -> DataFrame:
    """A row per vector, table and block that it meets there: bucket, ``part`` and ``side``, codes in all tables, and the vector."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, buckets in _coded(batches, shape):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(buckets, return_counts=True))], ["key", "n"])

    crowded = crowded_keys(distinct.mapInArrow(count, "key long, n long"), block_rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fixed, values, codes, buckets in _coded(batches, shape):
            packed = [pa.array([row.tobytes() for row in matrix], pa.binary()) for matrix in (codes, values)]
            whole = pa.RecordBatch.from_arrays([*fixed.columns, *packed], ["rep", "size", "codes", "vector"])
            for bucket in np.ascontiguousarray(buckets.T):
                for row, part, side in block_pairs(bucket, fixed.column("rep").to_numpy(), crowded.blocks_of(bucket), COPIES_AT_ONCE):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part), pa.array(side.astype(np.int8)), pa.array(bucket[row]), *whole.take(pa.array(row)).columns],
                        ["part", "side", "bucket", *whole.schema.names],
                    )

    return distinct.mapInArrow(
        spread, "part long, side byte, bucket long, rep long, size long, codes binary, vector binary"
    )


def close_vectors(distinct: DataFrame, cosine: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per compared group: ``links`` that each ``rep`` gains, and a smaller one (``root``) it is linked with.

    A pair counts in the first table where it meets and nowhere else, so the
    links of a vector can be added up without listing pairs.
    """
    shape = tables_for(distinct.count())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "part"):
            part, side, bucket, rep, size = (group.column(c).to_numpy() for c in ("part", "side", "bucket", "rep", "size"))
            alone = np.concatenate([[True], part[1:] != part[:-1]]) & np.concatenate([part[1:] != part[:-1], [True]])
            if alone.all():
                continue
            group = group.filter(pa.array(~alone))
            part, side, bucket, rep, size = (c[~alone] for c in (part, side, bucket, rep, size))
            codes = np.frombuffer(b"".join(group.column("codes").to_pylist()), np.uint32).reshape(-1, shape.tables)
            table = bucket // 65_536 % shape.tables
            raw = group.column("vector").to_pylist()
            lengths = np.array([len(v) for v in raw])
            vectors = np.zeros((len(raw), lengths.max() // 8))
            for i, value in enumerate(raw):
                vectors[i, : lengths[i] // 8] = np.frombuffer(value)
            vectors = unit_vectors_of(vectors)
            for i, j in pairs_in_groups(part, np.ones(len(part), bool), PAIRS_AT_ONCE):
                other = (i != j) & (lengths[i] == lengths[j]) & (bucket[i] == bucket[j]) & ((side[i] == 0) | (side[i] != side[j]))
                i, j = i[other], j[other]
                close = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= cosine
                i, j = i[close], j[close]
                first_meeting = (codes[i] == codes[j]).argmax(axis=1) == table[i]
                i, j = i[first_meeting], j[first_meeting]
                if not len(i):
                    continue
                node, where = np.unique(np.concatenate([rep[i], rep[j]]), return_inverse=True)
                links = np.bincount(where[: len(i)], weights=size[j], minlength=len(node)).astype(np.int64)
                root = node.copy()
                linked, lowest = spanning_links(rep[i], rep[j])
                root[np.searchsorted(node, linked)] = lowest
                yield pa.RecordBatch.from_arrays([*map(pa.array, (node, links, root))], ["rep", "links", "root"])

    return (
        _in_buckets(distinct, shape, block_rows)
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(compare, "rep long, links long, root long")
    )


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found at ``cosine`` or above, and
    ``component_id`` is the smallest id reachable over such links; only the row
    with that id is ``kept``.  Equal vectors are compared once.  Vectors that are
    NULL, empty or zero, or hold NULL or non-finite components, link with
    nothing and are their own component.
    """
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    key = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("embedding"))
    rows = rows.withColumn("key", key)
    distinct = rows.where("key is not null").groupBy("key", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("size"))
    distinct = distinct.checkpoint()
    found = close_vectors(distinct, cosine).checkpoint()
    roots = component_roots(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "rep", "left")
        .join(roots, F.col("rep") == F.col("node"), "left")
        .select(
            F.col("key").alias("class_key"),
            F.col("embedding").alias("class_embedding"),
            (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "rep").alias("root"),
        )
    )
    same = (F.col("key") == F.col("class_key")) & (F.col("embedding") == F.col("class_embedding"))
    component = F.coalesce("root", "vec_id")
    return rows.join(classes, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
