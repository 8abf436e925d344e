"""Appending change rows to the audit log as a streaming sink, exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from attrsync.plans.changes import audit_rows
from attrsync.sources import schemas
from attrsync.sources.store import Table
from attrsync.streaming.state import file_stream, run_to_end, stream_id


def stream_audit_append(
    spark: SparkSession,
    changes: Table,
    log: Table,
    as_of: dt.datetime,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the change table's rows into ``log`` stamped with ``as_of``; return the log.

    Each micro-batch is appended under a tag made of the stream's identity and
    the batch id.  Spark replays a batch whose commit it did not record; the
    tag makes that replay a no-op when the append had completed, so no row is
    appended twice and none is lost across restarts.  Rows appended to the change table
    since the last start are streamed by the next.
    """
    commits = changes.live_commits()
    if not commits:
        raise ValueError(f"{changes.location}: change table has no committed rows")
    name = stream_id(checkpoint)
    # One source over all complete versions: a restart may find more of them, but never another number of sources.
    folders = ",".join(commit.location.rsplit("/", 1)[1] for commit in commits)
    rows = file_stream(spark, f"{changes.location}/{{{folders}}}", schemas.PROFILE, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        log.append(audit_rows(batch, as_of), tag=f"stream-{name}-{batch_id}")

    run_to_end(rows.writeStream.foreachBatch(append), checkpoint)
    return log.read()
