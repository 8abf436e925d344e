"""Change detection that compares digests first, and rows only where the digests differ.

Customers are dealt over a fixed number of ranges by a hash of their key.  Per range, both sides are
summed up in a few numbers that do not depend on the order of rows, which costs a scan and almost no shuffle.
Equal sums mean equal rows, so only ranges with a change go through the full comparison.  This pays when
few customers change between runs and there are many more ranges than changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync import PROFILE_COLUMNS, PROFILE_KEY
from attrsync.plans.changes import detect_changes

RANGES = 1 << 16


def _key_range(key: str, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges)).alias("_range")


def range_digests(rows: DataFrame, key: str, columns: Sequence[str], ranges: int) -> DataFrame:
    """Per key range: the row count and two sums of row hashes, equal for equal multisets of rows."""
    missing = [F.col(c).isNull() for c in columns]  # the hash itself skips NULLs
    sums = [F.sum(F.xxhash64(*columns, *missing, F.lit(salt)).cast("decimal(20,0)")).alias(f"_sum{salt}") for salt in (1, 2)]
    return rows.groupBy(_key_range(key, ranges)).agg(F.count("*").alias("_n"), *sums)


def differing_ranges(
    current: DataFrame, stored: DataFrame, key: str = PROFILE_KEY, columns: Sequence[str] = PROFILE_COLUMNS, ranges: int = RANGES
) -> DataFrame:
    """Key ranges in which the two sides differ; at most ``ranges`` rows of one number each."""
    both = range_digests(current, key, columns, ranges).unionByName(range_digests(stored, key, columns, ranges))
    same = (F.count("*") == 2) & (F.count_distinct("_n", "_sum1", "_sum2") == 1)
    return both.groupBy("_range").agg(same.alias("_same")).where("NOT _same").select("_range")


def detect_changes_by_digest(current: DataFrame, stored: DataFrame, ranges: int = RANGES) -> DataFrame:
    """The rows of :func:`attrsync.plans.changes.detect_changes`, shuffling only key ranges that differ.

    ``current`` is read twice; pass a stored or checkpointed frame.
    """
    differ = F.broadcast(differing_ranges(current, stored, ranges=ranges).checkpoint())
    kept = [
        rows.select(*PROFILE_COLUMNS, _key_range(PROFILE_KEY, ranges)).join(differ, "_range", "left_semi").drop("_range")
        for rows in (current, stored)
    ]
    return detect_changes(*kept)
