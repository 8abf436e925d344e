"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "player_accounts",
    "crm_customers",
    "review_history",
    "bonus_ledger",
    "attribute_snapshot",
    "attribute_daily",
    "change_log",
)


def data_folder(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="attrsync-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("attrsync-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir(spark):
    """A fresh folder under the session's checkpoint folder."""
    from attrsync.sources.store import work_dir

    return work_dir(spark, "test")
