"""Ready-made jobs over a folder of the source tables, one function per query.

Each function takes a session and a folder holding ``<table>.parquet`` files
and returns a DataFrame.  They pin the parameters the stored tables were
built around: run instant 2024-06-15 12:00:00 UTC, brand ``ACME``, tombstone
``deleted:gdpr``, batches of at most 1000 customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync import PROFILE_COLUMNS
from attrsync.functions import bool_to_text, parse_bound
from attrsync.operators import batches as batching
from attrsync.operators import reshape, rows
from attrsync.plans import changes as ch
from attrsync.plans import profile as pf
from attrsync.plans import digests, exclusions, history, reports, sync
from attrsync.sources import schemas
from attrsync.sources.crm import DryRunTransport
from attrsync.sources.csv import csv_round_trip
from attrsync.sources.store import Table, work_dir
from attrsync.sources.tables import check_files, load_sources, load_table, run_sql as bound_sql, scan_table as scan, table_path
from attrsync.streaming import bonus as bonus_stream
from attrsync.streaming import profile as profile_stream
from attrsync.streaming import review as review_stream
from attrsync.streaming.profile import StreamState

RUN_INSTANT = dt.datetime(2024, 6, 15, 12, 0, tzinfo=dt.timezone.utc)
"""The run instant the stored tables describe."""

RULES = pf.ProfileRules(as_of=RUN_INSTANT, brand="ACME", tombstone="deleted:gdpr")
MAX_KEYS = 1000
CALLBACK_URL = "https://example.invalid/callback"
OUTBOUND_NAMES = {
    "wallet_username": "CustomerID",
    "bonuses_not_allowed": "DO_NOT_ALLOW_BONUS",
    "has_reached_any_limit": "HAS_REACHED_ANY_LIMIT",
    "number_of_unclaimed_active_bonuses": "NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES",
    "group_type": "UR_PLAYERS",
}
"""Profile column to the CRM's field name."""

QUARANTINE_SCHEMA = schemas.StructType(
    schemas.BONUS_LEDGER.fields + [schemas.StructField("bad_field", schemas.StringType(), True)]
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return pf.build_profile(load_sources(spark, folder), RULES)


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return ch.detect_changes(_profile(spark, folder), _table(spark, folder, "attribute_snapshot"))


def _stored_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change rows, checkpointed: for jobs that read them several times."""
    return _changes(spark, folder).checkpoint()


# -- scans and SQL -----------------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored snapshot, every row and column as stored."""
    return scan(spark, f"{folder.rstrip('/')}/attribute_snapshot.parquet")


GROUP_TYPE_COUNTS_STATEMENT = (
    "SELECT group_type, count(*) AS rows FROM IDENTIFIER(:daily) GROUP BY group_type"
)


def run_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per review group of the daily export, from SQL with a bound table name."""
    daily = _table(spark, folder, "attribute_daily")
    return bound_sql(spark, GROUP_TYPE_COUNTS_STATEMENT, {"daily": daily})


# -- projections and filters -------------------------------------------------

def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Account columns the profile uses, with the bonus flag as text."""
    return pf.project_accounts(_table(spark, folder, "player_accounts"))


def project_except(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log without its legacy source tag column."""
    return _table(spark, folder, "change_log").drop("status")


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose username contains the brand token (case-sensitive)."""
    return pf.filter_brand(_table(spark, folder, "player_accounts"), RULES.brand)


def filter_tombstone(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that are not erased; NULL names dropped too."""
    return pf.filter_tombstone(_table(spark, folder, "player_accounts"), RULES.tombstone)


def filter_before_today(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose UTC signup date is before the run date."""
    return pf.filter_signed_up_before(_table(spark, folder, "player_accounts"), RUN_INSTANT)


def filter_active(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose validity interval strictly contains the run instant."""
    return pf.active_bonus_rows(_table(spark, folder, "bonus_ledger"), RUN_INSTANT)


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows with a constant ``source`` column."""
    return rows.tag_source(_table(spark, folder, "attribute_snapshot"), "snapshot")


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows written by the old job (status ``database``)."""
    log = _table(spark, folder, "change_log")
    return log.where(F.col("status") == "database")


def rename_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The changes under the CRM's field names."""
    return rows.rename_fields(_changes(spark, folder), OUTBOUND_NAMES)


def bool_to_text_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each bonus-flag value, its text for the CRM and its number of accounts."""
    accounts = _table(spark, folder, "player_accounts")
    return accounts.groupBy("bonuses_not_allowed").agg(
        bool_to_text(F.col("bonuses_not_allowed")).alias("as_text"),
        F.count(F.lit(1)).alias("rows"),
    ).select("bonuses_not_allowed", "as_text", "rows")


def safe_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct validity-bound text with the instant it denotes, NULL if unreadable."""
    ledger = _table(spark, folder, "bonus_ledger")
    texts = ledger.select(F.explode(F.array("insert_date", "expiration_date")).alias("text"))
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_bound(F.col("text")).alias("parsed"))


# -- joins -------------------------------------------------------------------

def left_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible accounts with their latest review, NULLs when they have none."""
    users = pf.eligible_users(
        _table(spark, folder, "player_accounts"), _table(spark, folder, "crm_customers"), RULES
    ).select("username", "wallet_username")
    review = pf.latest_review(_table(spark, folder, "review_history"), RULES.brand)
    return pf.enrich_with_review(users, review).select(
        "username", "wallet_username", "group_type", "email_type"
    )


def semi_join_known(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose wallet the CRM knows, never multiplied by repeated ids."""
    return rows.semi_join_keys(
        _table(spark, folder, "player_accounts"),
        _table(spark, folder, "crm_customers"),
        "wallet_username",
        "PlayerID",
    )


def anti_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose customer has no change; NULL keys kept."""
    return ch.unchanged_rows(_table(spark, folder, "attribute_snapshot"), _changes(spark, folder))


# -- aggregations ------------------------------------------------------------

def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The daily export with repeated rows collapsed."""
    return rows.distinct_rows(_table(spark, folder, "attribute_daily"))


def drop_all_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-export rows that occur exactly once."""
    return rows.drop_all_duplicates(_table(spark, folder, "attribute_daily"))


def count_if_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Claim rows per active bonus grant."""
    return pf.grant_claims(_table(spark, folder, "bonus_ledger"), RUN_INSTANT)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot, profile and change row counts."""
    snapshot = _table(spark, folder, "attribute_snapshot")
    counts = ch.value_counts(_profile(spark, folder), snapshot)
    changed = (F.col("_n_current") == 1) & (F.col("_n_stored") == 0)
    return counts.agg(
        F.coalesce(F.sum("_n_stored"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        F.coalesce(F.sum("_n_current"), F.lit(0)).cast("bigint").alias("profile_rows"),
        F.count_if(changed).alias("change_rows"),
    )


def count_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of changed customers."""
    return _changes(spark, folder).agg(
        F.count_distinct(F.col("wallet_username")).alias("changed_customers")
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The last audit-log row per customer."""
    return history.last_sent(_table(spark, folder, "change_log"))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot and audit log stacked by column name."""
    return rows.union_by_name(
        _table(spark, folder, "attribute_snapshot"), _table(spark, folder, "change_log")
    )


# -- profile and changes -----------------------------------------------------

def eligible_users(spark: SparkSession, folder: str) -> DataFrame:
    """Brand accounts eligible for the sync, bonus flag as text."""
    return pf.eligible_users(
        _table(spark, folder, "player_accounts"), _table(spark, folder, "crm_customers"), RULES
    )


def latest_review(spark: SparkSession, folder: str) -> DataFrame:
    """Latest review group and e-mail type per brand username."""
    return pf.latest_review(_table(spark, folder, "review_history"), RULES.brand)


def unclaimed_bonus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Active grants without an active claim, per username."""
    return pf.unclaimed_bonus_counts(_table(spark, folder, "bonus_ledger"), RUN_INSTANT)


def build_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per eligible account."""
    return _profile(spark, folder)


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows that are new or differ from every stored row."""
    return _changes(spark, folder)


def detect_changes_by_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The same changes, found by comparing digests of key ranges before rows."""
    return digests.detect_changes_by_digest(_profile(spark, folder).checkpoint(), _table(spark, folder, "attribute_snapshot"))


def detect_changes_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile row that occurs exactly once."""
    return ch.detect_changes_full(_profile(spark, folder))


def upsert_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot with changed customers' rows replaced and new customers added."""
    return ch.upsert_snapshot(_table(spark, folder, "attribute_snapshot"), _stored_changes(spark, folder))


def reconcile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot with the CRM's daily export folded in, cell by cell."""
    return ch.reconcile_daily(
        _table(spark, folder, "attribute_snapshot"), _table(spark, folder, "attribute_daily")
    )


# -- batches and payloads ----------------------------------------------------

_FIELDS = {c: OUTBOUND_NAMES[c] for c in PROFILE_COLUMNS[1:]}


def _batches(changes: DataFrame) -> DataFrame:
    return batching.assign_batches(changes, "wallet_username", MAX_KEYS)


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each changed customer's delivery batch."""
    return _batches(_changes(spark, folder)).select("wallet_username", "batch_id")


def join_batch_members(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows labelled with their customer's batch."""
    changes = _stored_changes(spark, folder)
    return batching.join_batch_members(changes, _batches(changes), "wallet_username")


def order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each changed customer's position inside its batch."""
    return reshape.customer_order(_batches(_changes(spark, folder)), "wallet_username")


def unpivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The changes in long form, values as typed JSON."""
    return reshape.unpivot_attributes(_changes(spark, folder), "wallet_username", _FIELDS)


def nest_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each changed customer's attributes as one ordered JSON list."""
    return reshape.nest_attributes(_changes(spark, folder), "wallet_username", _FIELDS)


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.build_payloads(
        _stored_changes(spark, folder), "wallet_username", _FIELDS, CALLBACK_URL, MAX_KEYS
    )


def build_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON request body per delivery batch."""
    return _payloads(spark, folder).select("batch_id", "n_customers", "body")


def payload_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, attribute entries and body bytes per request."""
    return reshape.payload_sizes(_payloads(spark, folder), len(_FIELDS))


# -- reports -----------------------------------------------------------------

def run_report_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The figures an hourly run reports."""
    return reports.run_report_counts(
        _profile(spark, folder),
        _table(spark, folder, "attribute_snapshot"),
        _table(spark, folder, "attribute_daily"),
    )


def conflicting_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several different rows, per source."""
    return reports.conflicting_key_report(
        {
            "attribute_snapshot": _table(spark, folder, "attribute_snapshot"),
            "attribute_daily": _table(spark, folder, "attribute_daily"),
            "build_profile": _profile(spark, folder),
        }
    )


def stale_snapshot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers that are no longer eligible, with their stored rows."""
    return reports.stale_snapshot_keys(
        _table(spark, folder, "attribute_snapshot"), eligible_users(spark, folder)
    )


def attribute_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """New customers and differing values per attribute among the changes."""
    return reports.attribute_change_breakdown(
        _stored_changes(spark, folder), _table(spark, folder, "attribute_snapshot")
    )


def snapshot_daily_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute, stored rows that differ from the CRM's daily export."""
    return reports.snapshot_daily_drift(
        _table(spark, folder, "attribute_snapshot"), _table(spark, folder, "attribute_daily")
    )


def audit_changes_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, customers and double appends per past run."""
    return reports.audit_changes_per_run(_table(spark, folder, "change_log"))


def bonus_date_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with unreadable bounds, written to a table of their own."""
    quarantine = Table(spark, work_dir(spark, "bonus_quarantine"), QUARANTINE_SCHEMA)
    return reports.quarantine_bonus_rows(_table(spark, folder, "bonus_ledger"), quarantine)


def approx_changed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """A quick estimate of the number of changed customers."""
    return reports.approx_changed_customers(_changes(spark, folder))


def approx_unclaimed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the unclaimed active bonus counts."""
    return reports.approx_quantiles(_profile(spark, folder), "number_of_unclaimed_active_bonuses")


def source_intake_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, distinct rows and NULL keys per source, refusing schema drift in any file."""
    for name in reports.SOURCE_KEYS:
        check_files(spark, table_path(folder, name), schemas.SOURCES[name])
    return reports.source_intake_validation(
        {name: _table(spark, folder, name) for name in reports.SOURCE_KEYS}
    )


# -- history and exclusions ---------------------------------------------------

def attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the CRM had been told about each customer at any time, as validity intervals."""
    return history.attribute_history(_table(spark, folder, "change_log"))


def flapping_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose attribute keeps switching between the same two values."""
    return history.flapping_attributes(_table(spark, folder, "change_log"))


def trace_crm_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Where snapshot and CRM export disagree, what was last sent, and which side departs from it."""
    return history.trace_crm_discrepancies(
        *[_table(spark, folder, name) for name in ("attribute_snapshot", "attribute_daily", "change_log")]
    )


def sync_exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every account row that is not eligible, with each condition it fails."""
    return exclusions.exclusion_reasons(_table(spark, folder, "player_accounts"), _table(spark, folder, "crm_customers"), RULES)


def crm_id_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts unknown to the CRM only because it spells their id with other case or white space."""
    return exclusions.crm_id_near_misses(_table(spark, folder, "player_accounts"), _table(spark, folder, "crm_customers"))


# -- loads and delivery ------------------------------------------------------

def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts loaded through headerless CSV and back."""
    accounts = _table(spark, folder, "player_accounts")
    return csv_round_trip(accounts, work_dir(spark, "csv_load"))


def _stored_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The request bodies, written once for the several steps of a delivery."""
    return Table(spark, work_dir(spark, "payloads"), sync.PAYLOADS).replace(_payloads(spark, folder))


def push_batches(spark: SparkSession, folder: str, transport=None) -> DataFrame:
    """Send every body (a dry run answering 200 unless a transport is given)."""
    receipts = Table(spark, work_dir(spark, "receipts"), schemas.RECEIPTS)
    receipts.replace(spark.createDataFrame([], schemas.RECEIPTS))
    sent = sync.deliver_payloads(
        receipts, _stored_payloads(spark, folder), transport or DryRunTransport(200), "push_batches"
    )
    return sent.select("batch_id", "status_code", "response")


def deliver_change_batches(spark: SparkSession, folder: str, transport=None) -> DataFrame:
    """Deliver the changes in capped batches (a dry run unless a transport is given)."""
    receipts = Table(spark, work_dir(spark, "receipts"), schemas.RECEIPTS)
    receipts.replace(spark.createDataFrame([], schemas.RECEIPTS))
    sent = sync.deliver_payloads(
        receipts, _stored_payloads(spark, folder), transport or DryRunTransport(200), "deliver"
    )
    return sent.select("batch_id", "n_customers", "status_code", "outcome")


# -- streams -----------------------------------------------------------------

def stream_latest_review(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reviews maintained over the review history read as a stream."""
    state = StreamState(work_dir(spark, "stream_state"))
    return review_stream.stream_latest_review(
        spark, table_path(folder, "review_history"), RULES.brand, state.reviews(spark), state.review_checkpoint
    )


def stream_unclaimed_bonus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unclaimed active bonus counts maintained over the ledger read as a stream."""
    state = StreamState(work_dir(spark, "stream_state"))
    return bonus_stream.stream_unclaimed_bonus_counts(
        spark, table_path(folder, "bonus_ledger"), RUN_INSTANT, state.grants(spark), state.bonus_checkpoint
    )


def stream_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes detected from the review and bonus streams against static tables."""
    return profile_stream.stream_profile_changes(
        spark,
        table_path(folder, "review_history"),
        table_path(folder, "bonus_ledger"),
        _table(spark, folder, "player_accounts"),
        _table(spark, folder, "crm_customers"),
        _table(spark, folder, "attribute_snapshot"),
        RULES,
        StreamState(work_dir(spark, "stream_state")),
    )
