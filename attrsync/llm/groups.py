"""Compare rows within groups of sorted Arrow batches, a bounded number of pairs at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pairs_in_groups(keys: np.ndarray, left: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j) of each ``left`` row with every row of its key, about ``limit`` pairs at once.

    ``keys`` must be sorted.
    """
    rows = np.flatnonzero(left)
    first = np.searchsorted(keys, keys[rows])
    size = np.searchsorted(keys, keys[rows], side="right") - first
    total = np.cumsum(size)
    at = 0
    while at < len(rows):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
        n = size[at:to]
        start = np.repeat(first[at:to] - (np.cumsum(n) - n), n)
        yield np.repeat(rows[at:to], n), start + np.arange(n.sum())
        at = to


class Crowded(NamedTuple):
    """Keys with more rows than one block holds, ascending, and the number of blocks of each."""

    keys: np.ndarray
    blocks: np.ndarray

    def blocks_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.blocks[at], 1)


def crowded_keys(counts: DataFrame, block_rows: int) -> Crowded:
    """The keys whose counts (key, n) add up to more than ``block_rows``; only these reach the driver."""
    sizes = counts.groupBy("key").agg(F.sum("n").alias("n"))
    found = sizes.where(F.col("n") > block_rows).toArrow().sort_by("key")
    return Crowded(found.column("key").to_numpy(), -(-found.column("n").to_numpy() // block_rows))


def block_pairs(keys: np.ndarray, ids: np.ndarray, blocks: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Spread the rows of each key over groups of two blocks, about ``limit`` copies at once: (row, part, side).

    A key has ``blocks`` blocks, and ``ids`` decide on a row's own.  Each row is
    copied once per block of its key, to the ``part`` in which the two blocks meet;
    ``side`` is 0 where a block meets itself, else 1 or 2.  Two rows of one key meet with
    ``side`` 0 or with different sides exactly once.  Parts of different keys
    can have one number, those of one key cannot.
    """
    mixed = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    own = ((mixed ^ mixed >> np.uint64(32)) % blocks.astype(np.uint64)).astype(np.int64)
    start = keys.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    total = np.cumsum(blocks)
    at = 0
    while at < len(keys):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
        n = blocks[at:to]
        row = np.repeat(np.arange(at, to), n)
        other = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        low, high = np.minimum(own[row], other), np.maximum(own[row], other)
        part = start[row] + (low * blocks[row] + high).astype(np.uint64)
        yield row, part.view(np.int64), np.sign(own[row] - other) % 3
        at = to
