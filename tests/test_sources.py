"""Schema-checked reads, bound SQL and the CRM transport's failure handling."""

from __future__ import annotations

import pytest

from attrsync.sources import schemas
from attrsync.sources.store import work_dir
from attrsync.sources.tables import SchemaDriftError, check_files, read_table, run_sql


def test_drift_is_refused(spark):
    folder = work_dir(spark, "drift")
    spark.createDataFrame([("a", "b")], "PlayerID string, brand string").write.parquet(f"{folder}/missing")
    spark.createDataFrame([(1, None, "b")], "PlayerID int, first_seen timestamp, brand string").write.parquet(
        f"{folder}/retyped"
    )
    with pytest.raises(SchemaDriftError, match="missing column first_seen"):
        read_table(spark, f"{folder}/missing", schemas.CRM_CUSTOMERS)
    with pytest.raises(SchemaDriftError, match="PlayerID is int"):
        read_table(spark, f"{folder}/retyped", schemas.CRM_CUSTOMERS)


def test_table_names_are_bound_not_spliced(spark):
    df = spark.createDataFrame([("Watch",), ("watch",), (None,), ("watch",)], "group_type string")
    out = run_sql(spark, "SELECT group_type, count(*) AS rows FROM IDENTIFIER(:t) GROUP BY group_type", {"t": df})
    assert sorted(out.collect(), key=repr) == sorted(
        [("Watch", 1), ("watch", 2), (None, 1)], key=repr
    )


def test_a_column_missing_from_a_second_file_is_found(spark, scratch_dir):
    crm = spark.createDataFrame([("W1", None, "acme")], schemas.CRM_CUSTOMERS)
    for rows in (crm, crm):
        rows.write.mode("append").parquet(scratch_dir)
    check_files(spark, scratch_dir, schemas.CRM_CUSTOMERS)
    crm.drop("PlayerID").write.mode("append").parquet(scratch_dir)
    with pytest.raises(SchemaDriftError, match="missing column PlayerID"):
        check_files(spark, scratch_dir, schemas.CRM_CUSTOMERS)
