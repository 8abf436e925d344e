"""Keyed state kept by streams in folder tables, as an append-only update log.

Each micro-batch appends the rows it updated, tagged with its stream and batch
id (a replayed batch is applied once).  The current state is the latest row per
key, one top-1 window over the log; :func:`compact` folds the log back to one
row per key when it grows long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from attrsync.operators.rows import latest_per_key
from attrsync.sources.store import Table


BATCH_COLUMN = "_batch"


def state_schema(schema: StructType) -> StructType:
    """The stored form of a keyed state: its columns plus the micro-batch id."""
    return StructType(schema.fields + [StructField(BATCH_COLUMN, LongType(), False)])


def append_updates(table: Table, project: Callable[[DataFrame], DataFrame], checkpoint: str):
    """A ``foreachBatch`` function appending ``project(batch)`` to ``table`` once per stream and batch id.

    Only the rows a micro-batch updated are written, so a batch costs its own
    size, not the size of the whole state.  A batch that Spark replays because
    it did not record its end is evaluated again, which commits the stream's
    own state, but not appended again.
    """
    name = stream_id(checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{name}-{batch_id}"
        if table.has_tag(tag):
            batch.write.format("noop").mode("overwrite").save()
            return
        order = F.lit(table.next_commit()).cast("bigint")
        table.append(project(batch).withColumn(BATCH_COLUMN, order), tag=tag)

    return apply


def current_state(table: Table, keys: Sequence[str]) -> DataFrame:
    """The latest row per key (NULL equal to NULL) across all appended updates."""
    latest = latest_per_key(table.read(), list(keys), [F.col(BATCH_COLUMN).desc()])
    return latest.drop(BATCH_COLUMN)


def compact(table: Table, keys: Sequence[str]) -> DataFrame:
    """Replace the update history by the current state (one row per key); batches appended before stay known."""
    latest = latest_per_key(table.read(), list(keys), [F.col(BATCH_COLUMN).desc()])
    return table.compact(latest)


def open_state(spark: SparkSession, table: Table, schema: StructType) -> Table:
    """The state table with its stored schema, created empty if it does not exist."""
    stored = table.with_schema(state_schema(schema))
    if not stored.exists():
        stored.replace(spark.createDataFrame([], stored.schema))
    return stored


def stream_id(checkpoint: str) -> str:
    """A stable name for a stream, derived from its checkpoint location."""
    return hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:16]


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream that consumes everything available now, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as a stream source location.

    A file stream watches a folder (or a glob).  A table stored as a single
    file is turned into a glob that matches exactly that file, by writing its
    last character as a one-character class.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (folder, glob or single file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))
