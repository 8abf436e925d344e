"""Unclaimed active bonus counts, maintained over the bonus ledger as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from attrsync.plans.profile import active_bonus_rows
from attrsync.sources import schemas
from attrsync.sources.store import Table
from attrsync.streaming.state import append_updates, current_state, file_stream, open_state, run_to_end

GRANT_KEYS = ("username", "tag_name", "insert_date")
STATE_KEYS = (*GRANT_KEYS, "expiration_date")
GRANTS = StructType(
    [StructField(c, StringType(), True) for c in STATE_KEYS]
    + [StructField("claimed", IntegerType(), True)]
)


def grant_state(bonuses: DataFrame) -> DataFrame:
    """Streaming aggregation: one state row per grant and expiration text, 1 once a claim was seen.

    No row depends on the time, so the same state answers for any instant.

    ``max`` is idempotent, so repeats and claims arriving long after their
    grant change nothing but the flag.
    """
    return (
        bonuses.groupBy(*STATE_KEYS)
        .agg(F.max(F.when(F.col("is_bonus_claimed") == 1, 1).otherwise(0)).alias("claimed"))
    )


def active_grants(state: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Grants active at ``as_of``, claimed if any row active then is a claim."""
    return active_bonus_rows(state, as_of).groupBy(*GRANT_KEYS).agg(F.max("claimed").alias("claimed"))


def unclaimed_from_grants(grants: DataFrame) -> DataFrame:
    """Per username: its grants without a claim."""
    return grants.groupBy("username").agg(
        F.count_if(F.col("claimed") == 0).alias("number_of_unclaimed_active_bonuses")
    )


def stream_grants(
    spark: SparkSession,
    source: str,
    as_of: dt.datetime,
    grants: Table,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the ledger files under ``source`` into the per-grant state and return the grants active at ``as_of``.

    ``grants`` is the update log of the per-grant state (see
    :mod:`attrsync.streaming.state`); its stored schema is set here.
    """
    log = open_state(spark, grants, GRANTS)
    state = grant_state(file_stream(spark, source, schemas.BONUS_LEDGER, max_files_per_trigger))
    writer = state.writeStream.outputMode("update").foreachBatch(append_updates(log, lambda batch: batch, checkpoint))
    run_to_end(writer, checkpoint)
    return active_grants(current_state(log, STATE_KEYS), as_of)


def stream_unclaimed_bonus_counts(
    spark: SparkSession,
    source: str,
    as_of: dt.datetime,
    grants: Table,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the ledger stream and return unclaimed active counts per username."""
    return unclaimed_from_grants(
        stream_grants(spark, source, as_of, grants, checkpoint, max_files_per_trigger)
    )
