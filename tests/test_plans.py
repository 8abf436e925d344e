"""Plan shape: pushdown, pruning, partial aggregation and no Python on the row path."""

from __future__ import annotations

import re

from attrsync import catalog
from tests.conftest import data_folder


def _plan(df) -> str:
    """The formatted physical plan, with scan metadata untruncated."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        jvm = spark.sparkContext._jvm
        return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_profile_plan(spark):
    plan = _plan(catalog.detect_changes(spark, data_folder("odd")))
    assert "StringContains(username,ACME)" in plan
    assert "LessThan(signup_date" in plan
    assert "Partial" in plan and "WindowGroupLimit" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<username:string,wallet_username")]
    assert schemas and all("updated_at" not in line for line in schemas)


def test_payload_plan_has_no_python_and_no_global_window(spark):
    plan = _plan(catalog.build_payloads(spark, data_folder("odd")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan
    # The only single-partition step is the per-partition offsets table of batch assignment.
    for block in plan.split("\n\n"):
        if "Arguments: SinglePartition" in block:
            inputs = [line for line in block.splitlines() if line.startswith("Input")]
            assert inputs and "_part" in inputs[0] and "wallet_username" not in inputs[0]


def test_intake_deals_rows_out_before_counting_them(spark):
    """A reading task must not gather its rows in a hash table that grows with its file."""
    plan = _plan(catalog.source_intake_validation(spark, data_folder("odd")))
    steps = re.findall(r"^\(\d+\) (Scan|Exchange|HashAggregate)", plan, re.MULTILINE)
    behind_scans = [then for step, then in zip(steps, steps[1:]) if step == "Scan"]
    assert behind_scans == ["Exchange"] * 4
