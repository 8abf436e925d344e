"""Row-set operators: duplicates, latest row per key, keyed replace, tagging.

All of them are single shuffles (or none) with map-side partial aggregation,
so a value or key repeated millions of times is collapsed before it reaches
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_all_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose full value occurs exactly once; every copy of a repeat is removed.

    Values compare with NULL equal to NULL (grouping equality).  Unlike
    ``dropDuplicates`` no copy of a repeated row survives.
    """
    cols = list(columns or df.columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") == 1)
        .select(*cols)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, NULL equal to NULL."""
    return df.distinct()


def tag_source(df: DataFrame, label: str, column: str = "source") -> DataFrame:
    """Add a constant column naming where the rows came from."""
    return df.withColumn(column, F.lit(label))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns missing on one side become NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def rename_fields(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; columns not in ``mapping`` keep their names."""
    return df.withColumnsRenamed(mapping)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (give ``desc_nulls_last`` etc. explicitly).

    Planned as a top-1 window: Spark inserts a partial per-partition limit
    before the shuffle, so a key with a huge history sends at most one row per
    input partition across the network.  Rows with a NULL key form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no ``key`` of ``keys``; NULL keys always stay.

    NULL-key rows bypass the join, so a mass of NULL keys never lands in one
    join partition.  ``keys`` is deduplicated first (map-side), so repeated
    keys cost nothing.
    """
    distinct_keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    present = df.where(F.col(key).isNotNull()).join(distinct_keys, key, "left_anti")
    return df.where(F.col(key).isNull()).unionByName(present)


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals some non-NULL key of ``keys``, never multiplied."""
    other = other_key or key
    distinct_keys = (
        keys.select(F.col(other).alias(key)).where(F.col(key).isNotNull()).distinct()
    )
    return df.join(distinct_keys, key, "left_semi")


def upsert_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Replace stored rows whole by key and insert new keys; nothing is deleted.

    A key present in ``incoming`` loses all its stored rows and gets all its
    incoming rows; stored rows with a NULL key are always kept.
    """
    kept = anti_join_keys(stored, incoming, key)
    return kept.unionByName(incoming.select(*stored.columns))


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))
