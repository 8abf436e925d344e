"""Each query against the SQL statement that states its result, on two data sets.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.01`` is larger.
"""

from __future__ import annotations

import math

import pytest

from attrsync import catalog
from attrsync import catalog_sql as cs
from attrsync.plans import changes, exclusions, history, profile, reports
from tests.conftest import data_folder
from tests.sql_check import assert_same, duck

CASES = {
    "eligible_users": (catalog.eligible_users, profile.ELIGIBLE_USERS_SQL),
    "latest_review": (catalog.latest_review, profile.LATEST_REVIEW_SQL),
    "filter_active": (catalog.filter_active, profile.FILTER_ACTIVE_SQL),
    "count_if_grouped": (catalog.count_if_grouped, profile.COUNT_IF_GROUPED_SQL),
    "unclaimed_bonus_counts": (catalog.unclaimed_bonus_counts, profile.UNCLAIMED_BONUS_COUNTS_SQL),
    "build_profile": (catalog.build_profile, profile.BUILD_PROFILE_SQL),
    "left_enrich": (catalog.left_enrich, profile.LEFT_ENRICH_SQL),
    "detect_changes": (catalog.detect_changes, changes.DETECT_CHANGES_SQL),
    "detect_changes_by_digest": (catalog.detect_changes_by_digest, changes.DETECT_CHANGES_SQL),
    "detect_changes_full": (catalog.detect_changes_full, changes.DETECT_CHANGES_FULL_SQL),
    "anti_join_keys": (catalog.anti_join_keys, changes.ANTI_JOIN_KEYS_SQL),
    "upsert_snapshot": (catalog.upsert_snapshot, changes.UPSERT_SNAPSHOT_SQL),
    "reconcile_daily": (catalog.reconcile_daily, changes.RECONCILE_DAILY_SQL),
    "attribute_history": (catalog.attribute_history, history.ATTRIBUTE_HISTORY_SQL),
    "flapping_attributes": (catalog.flapping_attributes, history.FLAPPING_ATTRIBUTES_SQL),
    "trace_crm_discrepancies": (catalog.trace_crm_discrepancies, history.TRACE_CRM_DISCREPANCIES_SQL),
    "sync_exclusion_reasons": (catalog.sync_exclusion_reasons, exclusions.SYNC_EXCLUSION_REASONS_SQL),
    "crm_id_near_misses": (catalog.crm_id_near_misses, exclusions.CRM_ID_NEAR_MISSES_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request):
    folder = data_folder(request.param)
    con = duck(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, dataset, name):
    folder, con = dataset
    query, sql = CASES[name]
    n = assert_same(query(spark, folder), con, sql)
    assert n > 0


MORE_CASES = {
    "scan_table": (catalog.scan_table, cs.SCAN_TABLE_SQL),
    "run_sql": (catalog.run_sql, cs.GROUP_TYPE_COUNTS_SQL),
    "project_columns": (catalog.project_columns, cs.PROJECT_COLUMNS_SQL),
    "project_except": (catalog.project_except, cs.PROJECT_EXCEPT_SQL),
    "filter_like": (catalog.filter_like, cs.FILTER_LIKE_SQL),
    "filter_tombstone": (catalog.filter_tombstone, cs.FILTER_TOMBSTONE_SQL),
    "filter_before_today": (catalog.filter_before_today, cs.FILTER_BEFORE_TODAY_SQL),
    "tag_source": (catalog.tag_source, cs.TAG_SOURCE_SQL),
    "filter_equals": (catalog.filter_equals, cs.FILTER_EQUALS_SQL),
    "rename_fields": (catalog.rename_fields, cs.RENAME_FIELDS_SQL),
    "bool_to_text": (catalog.bool_to_text_counts, cs.BOOL_TO_TEXT_SQL),
    "safe_timestamp": (catalog.safe_timestamp, cs.SAFE_TIMESTAMP_SQL),
    "semi_join_known": (catalog.semi_join_known, cs.SEMI_JOIN_KNOWN_SQL),
    "distinct_rows": (catalog.distinct_rows, cs.DISTINCT_ROWS_SQL),
    "drop_all_duplicates": (catalog.drop_all_duplicates, cs.DROP_ALL_DUPLICATES_SQL),
    "row_counts": (catalog.row_counts, cs.ROW_COUNTS_SQL),
    "count_distinct_keys": (catalog.count_distinct_keys, cs.COUNT_DISTINCT_KEYS_SQL),
    "latest_per_key": (catalog.latest_per_key, cs.LATEST_PER_KEY_SQL),
    "union_by_name": (catalog.union_by_name, cs.UNION_BY_NAME_SQL),
    "assign_batches": (catalog.assign_batches, cs.ASSIGN_BATCHES_SQL),
    "join_batch_members": (catalog.join_batch_members, cs.JOIN_BATCH_MEMBERS_SQL),
    "order_customers": (catalog.order_customers, cs.ORDER_CUSTOMERS_SQL),
    "unpivot_attributes": (catalog.unpivot_attributes, cs.UNPIVOT_ATTRIBUTES_SQL),
    "nest_attributes": (catalog.nest_attributes, cs.NEST_ATTRIBUTES_SQL),
    "build_payloads": (catalog.build_payloads, cs.BUILD_PAYLOADS_SQL),
}
JSON_COLUMNS = ("Value", "attributes", "body")


@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_job_matches_sql(spark, dataset, name):
    folder, con = dataset
    query, sql = MORE_CASES[name]
    n = assert_same(query(spark, folder), con, sql, JSON_COLUMNS)
    assert n > 0


def test_payload_sizes_match_sql(spark, dataset):
    folder, con = dataset
    sizes = catalog.payload_size_report(spark, folder)
    assert_same(sizes.select("batch_id", "n_customers", "n_attributes"), con, cs.PAYLOAD_SIZE_CHECK_SQL)
    assert sizes.where("body_bytes <= 0").count() == 0


REPORT_CASES = {
    "run_report_counts": (catalog.run_report_counts, reports.RUN_REPORT_COUNTS_SQL),
    "conflicting_key_report": (catalog.conflicting_key_report, reports.CONFLICTING_KEY_REPORT_SQL),
    "stale_snapshot_keys": (catalog.stale_snapshot_keys, reports.STALE_SNAPSHOT_KEYS_SQL),
    "attribute_change_breakdown": (catalog.attribute_change_breakdown, reports.ATTRIBUTE_CHANGE_BREAKDOWN_SQL),
    "audit_changes_per_run": (catalog.audit_changes_per_run, reports.AUDIT_CHANGES_PER_RUN_SQL),
    "source_intake_validation": (catalog.source_intake_validation, reports.SOURCE_INTAKE_VALIDATION_SQL),
    "bonus_date_quarantine": (catalog.bonus_date_quarantine, reports.BONUS_DATE_QUARANTINE_SQL),
    "snapshot_daily_drift": (catalog.snapshot_daily_drift, reports.SNAPSHOT_DAILY_DRIFT_SQL),
    "stream_latest_review": (catalog.stream_latest_review, profile.LATEST_REVIEW_SQL),
    "stream_unclaimed_bonus_counts": (catalog.stream_unclaimed_bonus_counts, profile.UNCLAIMED_BONUS_COUNTS_SQL),
    "stream_profile_changes": (catalog.stream_profile_changes, changes.DETECT_CHANGES_SQL),
    "csv_load": (catalog.csv_load, cs.CSV_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_report_matches_sql(spark, dataset, name):
    folder, con = dataset
    query, sql = REPORT_CASES[name]
    assert assert_same(query(spark, folder), con, sql) > 0


def test_estimates_are_within_bounds(spark, dataset):
    folder, _ = dataset
    exact = catalog.count_distinct_keys(spark, folder).first()[0]
    estimate = catalog.approx_changed_customers(spark, folder).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
    values = sorted(r[0] for r in catalog.build_profile(spark, folder).select("number_of_unclaimed_active_bonuses").collect())
    n = len(values)
    for row in catalog.approx_unclaimed_quantiles(spark, folder).collect():
        target = math.ceil(row["quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
