"""Declared schemas of the source, state and output tables.

Sources are always read with these schemas: a missing column or a column of
another type is refused instead of silently read as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PLAYER_ACCOUNTS = _schema(
    ("username", StringType()),
    ("wallet_username", StringType()),
    ("name", StringType()),
    ("signup_date", TimestampType()),
    ("bonuses_not_allowed", BooleanType()),
    ("has_reached_any_limit", BooleanType()),
    ("updated_at", TimestampType()),
)

CRM_CUSTOMERS = _schema(
    ("PlayerID", StringType()),
    ("first_seen", TimestampType()),
    ("brand", StringType()),
)

REVIEW_HISTORY = _schema(
    ("username", StringType()),
    ("group_type", StringType()),
    ("email_type", StringType()),
    ("dwh_insert_timestamp", TimestampType()),
)

BONUS_LEDGER = _schema(
    ("username", StringType()),
    ("tag_name", StringType()),
    ("insert_date", StringType()),
    ("expiration_date", StringType()),
    ("is_bonus_claimed", IntegerType()),
    ("loaded_at", TimestampType()),
)

PROFILE = _schema(
    ("wallet_username", StringType()),
    ("bonuses_not_allowed", StringType()),
    ("has_reached_any_limit", BooleanType()),
    ("number_of_unclaimed_active_bonuses", LongType()),
    ("group_type", StringType()),
)
"""Snapshot, change table and the profile itself."""

ATTRIBUTE_DAILY = _schema(
    ("wallet_username", StringType()),
    ("group_type", StringType()),
    ("bonuses_not_allowed", StringType()),
    ("number_of_unclaimed_active_bonuses", LongType()),
    ("has_reached_any_limit", BooleanType()),
)
"""The CRM's daily export: the profile columns in the CRM's own order."""

AUDIT_LOG = StructType(
    PROFILE.fields
    + [StructField("status", StringType(), True), StructField("update_time", TimestampType(), True)]
)

RECEIPTS = _schema(
    ("run", StringType()),
    ("batch_id", IntegerType()),
    ("n_customers", LongType()),
    ("body_sha256", StringType()),
    ("status_code", IntegerType()),
    ("outcome", StringType()),
    ("response", StringType()),
)

DELIVERIES = StructType(RECEIPTS.fields + [StructField("customers", ArrayType(StringType()), True)])
"""Receipts that name the customers of their request."""

REFUSED_CHANGES = StructType(
    PROFILE.fields + [StructField("status_code", IntegerType(), True), StructField("response", StringType(), True)]
)
"""Change rows that the CRM refused, with its answer."""

SOURCES = {
    "player_accounts": PLAYER_ACCOUNTS,
    "crm_customers": CRM_CUSTOMERS,
    "review_history": REVIEW_HISTORY,
    "bonus_ledger": BONUS_LEDGER,
    "attribute_snapshot": PROFILE,
    "attribute_daily": ATTRIBUTE_DAILY,
    "change_log": AUDIT_LOG,
}
"""Every table the jobs read, by name."""
