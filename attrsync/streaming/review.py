"""Latest review per brand user, maintained over the review history as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from attrsync.plans.profile import filter_brand
from attrsync.sources import schemas
from attrsync.sources.store import Table
from attrsync.streaming.state import append_updates, current_state, file_stream, open_state, run_to_end

LATEST_REVIEW = StructType(
    [StructField(c, StringType(), True) for c in ("username", "group_type", "email_type")]
)


def review_rank(df: DataFrame) -> Column:
    """A struct whose minimum is the latest review: newest first (NULL time last),
    then smallest group and e-mail type (NULL last).

    ``min`` is associative, so the state store can fold rows in any arrival
    order and late rows are never lost.
    """
    ts = F.col("dwh_insert_timestamp")
    return F.struct(
        ts.isNull().alias("no_time"),
        (-F.unix_micros(ts)).alias("newest"),
        F.col("group_type").isNull().alias("no_group"),
        F.col("group_type").alias("group_type"),
        F.col("email_type").isNull().alias("no_email"),
        F.col("email_type").alias("email_type"),
    )


def latest_review_state(reviews: DataFrame, brand: str) -> DataFrame:
    """Streaming aggregation: one state row per brand username holding its best review."""
    brand_rows = filter_brand(reviews, brand)
    return brand_rows.groupBy("username").agg(F.min(review_rank(brand_rows)).alias("best"))


def stream_latest_review(
    spark: SparkSession,
    source: str,
    brand: str,
    state: Table,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the review files under ``source`` and return the maintained latest reviews.

    ``state`` is the update log of the latest reviews (see
    :mod:`attrsync.streaming.state`); its stored schema is set here.
    """
    log = open_state(spark, state, LATEST_REVIEW)
    best = latest_review_state(file_stream(spark, source, schemas.REVIEW_HISTORY, max_files_per_trigger), brand)

    def project(batch: DataFrame) -> DataFrame:
        return batch.select("username", "best.group_type", "best.email_type")

    writer = best.writeStream.outputMode("update").foreachBatch(append_updates(log, project, checkpoint))
    run_to_end(writer, checkpoint)
    return current_state(log, ["username"])
