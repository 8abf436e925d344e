"""Cut a corpus into shards of nearly equal size that keep equal texts together.

Texts are ordered by hash and summed up in ``CELLS`` cells, so equal texts
always share a cell and the sums stay small at any corpus size.  The smallest
shard capacity that is enough for the ordered cells is found by bisection, and the
cells are cut there.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from attrsync.llm.text import text_or_empty

CELLS = 1 << 17


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """First positions of shards 1, 2, ... so that the largest sum of consecutive ``sizes`` is as small as can be."""
    totals = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int] | None:
        """Fill each shard as far as it goes; None when more than ``shards`` are needed."""
        found, at = [], 0
        while at < len(sizes):
            if len(found) == shards:
                return None
            at = bisect_right(totals, totals[at] + capacity) - 1
            found.append(at)
        return found[:-1]

    low, high = max(sizes, default=0), totals[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle) is not None else (middle + 1, high)
    return cuts(low) or []


def shard_by_bytes(documents: DataFrame, shards: int = 24, row_bytes: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row, shards sized by UTF-8 bytes plus ``row_bytes`` a row.

    Equal texts lie in one shard, NULL with empty ones; ``slot`` counts the
    rows of a shard from 0.  With fewer cells than shards the last ones stay empty.
    """
    text = text_or_empty()
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + F.lit(row_bytes).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(CELLS)).alias("cell"),
    )
    cells = sorted((r.cell, r.size) for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect())
    first_cells = [cells[at][0] for at in smallest_cuts([size for _, size in cells], shards)]
    shard = sum(((F.col("cell") >= first).cast("int") for first in first_cells), F.lit(0))
    placed = (
        rows.withColumn("shard", shard)
        .drop("cell")
        .sortWithinPartitions("shard")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("at", 33))
        .checkpoint()
    )
    runs = placed.groupBy("shard", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = runs.select("shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("shift")).alias("slot")
    )
