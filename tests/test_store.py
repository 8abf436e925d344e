"""Folder-backed tables: atomic replace, exactly-once appends, unreadable partial writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from attrsync.sources.store import Table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_from_itself_and_append_once(spark, scratch_dir):
    table = Table(spark, scratch_dir, spark.createDataFrame([], "k string, v long").schema)
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"))
    table.replace(table.read().withColumn("v", F.col("v") * 10))
    assert _rows(table.read()) == [("a", 10), ("b", 20)]
    extra = spark.createDataFrame([(3, "c")], "v long, k string")
    table.append(extra, tag="run-1")
    table.append(extra, tag="run-1")
    assert _rows(table.read()) == [("a", 10), ("b", 20), ("c", 3)]


def test_unknown_mode_writes_nothing(spark, scratch_dir):
    table = Table(spark, scratch_dir, spark.createDataFrame([], "k string").schema)
    table.replace(spark.createDataFrame([("a",)], "k string"))
    before = sorted(os.listdir(scratch_dir))
    with pytest.raises(ValueError):
        table.write(spark.createDataFrame([("b",)], "k string"), "merge")
    assert sorted(os.listdir(scratch_dir)) == before


def test_partial_write_is_never_read(spark, scratch_dir):
    table = Table(spark, scratch_dir, spark.createDataFrame([], "k string").schema)
    table.replace(spark.createDataFrame([("a",)], "k string"))
    # A later version that stopped before its commit marker was written.
    spark.createDataFrame([("half",)], "k string").write.parquet(f"{scratch_dir}/c00000009-replace")
    assert _rows(table.read()) == [("a",)]
    table.replace(spark.createDataFrame([("b",)], "k string"))
    assert _rows(table.read()) == [("b",)]
    assert any(name.startswith("c00000010") for name in os.listdir(scratch_dir))


def test_columns_are_matched_by_name(spark, scratch_dir):
    table = Table(spark, scratch_dir, spark.createDataFrame([], "a string, b long").schema)
    table.replace(spark.createDataFrame([(1, "x")], "b long, a string"))
    assert _rows(table.read()) == [("x", 1)]
    with pytest.raises(ValueError):
        table.append(spark.createDataFrame([("y", 2, 3)], "a string, b long, c long"))


def test_compaction_keeps_rows_and_applied_appends(spark, scratch_dir):
    schema = spark.createDataFrame([], "k string, v long").schema
    table = Table(spark, scratch_dir, schema)
    table.replace(spark.createDataFrame([("a", 1), ("a", 1), (None, 7)], schema))
    more = spark.createDataFrame([("b", 2)], schema)
    table.append(more, tag="run-1")
    want = sorted(table.read().collect(), key=repr)
    for _ in range(2):
        table.compact()
        assert len(table.live_commits()) == 1
        table.append(more, tag="run-1")
        assert sorted(table.read().collect(), key=repr) == want
    table.replace(more)
    table.append(more, tag="run-1")
    assert table.read().count() == 2


def test_a_history_of_appends_is_loaded_once_and_survives_compaction(spark, scratch_dir):
    schema = "k string, v long"
    table = Table(spark, scratch_dir, spark.createDataFrame([], schema).schema)
    table.replace(spark.createDataFrame([], schema))
    runs = spark.createDataFrame([("a", 1, "r1"), ("a", 1, "r1"), ("b", 2, "r2"), ("c", None, "r3")], schema + ", run string")
    for _ in range(2):
        table.append_each(runs, "run")
        assert [c.tag for c in table.live_commits()] == [None, "r1", "r2", "r3"]
    assert table.compact().count() == 4 and len(table.live_commits()) == 1
    assert table.append(runs.where("run = 'r2'").drop("run"), tag="r2").count() == 4


def test_purge_leaves_no_older_rows_of_its_own_and_names_the_rest(spark, scratch_dir):
    schema = "k string"
    earlier = Table(spark, scratch_dir, spark.createDataFrame([], schema).schema)
    earlier.replace(spark.createDataFrame([("erased",), ("a",)], schema))
    table = Table(spark, scratch_dir, earlier.schema)
    table.append(spark.createDataFrame([("erased",)], schema), tag="run-1")
    left = table.purge(table.read().where("k <> 'erased'"))
    assert _rows(table.read()) == [("a",)] and table.has_tag("run-1")
    assert left == [f"{scratch_dir}/c00000001-replace"]
    assert _rows(spark.read.parquet(*left)) == [("a",), ("erased",)]
    assert not [f for f in os.listdir(f"{scratch_dir}/c00000002-append-run-1".removeprefix("file:")) if f.endswith(".parquet")]
