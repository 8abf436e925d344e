"""The customer profile: eligible accounts, latest review, unclaimed active bonuses.

``build_profile`` is one lazy plan: two aggregations over the large logs
(each with map-side partial aggregation), joined on ``username`` to the
eligible accounts.  Every join key on the right is unique after aggregation,
so no join fans out, and a hot account is reduced before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync import PROFILE_COLUMNS
from attrsync.functions import bool_to_text, day_start, instant, parse_bound
from attrsync.operators.rows import latest_per_key, semi_join_keys
from attrsync.plans.sql import duck_bound, with_ctes
from attrsync.sources.tables import Sources


@dataclass(frozen=True)
class ProfileRules:
    """Parameters of eligibility.

    ``as_of`` is the run instant (UTC); ``brand`` a case-sensitive substring
    of brand usernames; ``tombstone`` the name that marks an erased account.
    """

    as_of: dt.datetime
    brand: str = "ACME"
    tombstone: str = "deleted:gdpr"


def project_accounts(accounts: DataFrame) -> DataFrame:
    """The account columns the profile uses, with the bonus flag as text."""
    return accounts.select(
        "username",
        "wallet_username",
        bool_to_text(F.col("bonuses_not_allowed")).alias("bonuses_not_allowed"),
        "has_reached_any_limit",
    )


def filter_brand(df: DataFrame, brand: str) -> DataFrame:
    """Rows whose username contains ``brand``, case-sensitively (pushed to the scan)."""
    return df.where(F.col("username").contains(brand))


def filter_tombstone(accounts: DataFrame, tombstone: str) -> DataFrame:
    """Accounts that are not erased; NULL names are dropped as well."""
    return accounts.where(F.col("name").isNotNull() & (F.col("name") != tombstone))


def filter_signed_up_before(accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accounts whose UTC signup date is at most the day before ``as_of``'s date.

    Expressed as ``signup_date < midnight UTC of as_of``, a plain timestamp
    comparison that is pushed to the Parquet scan and does not depend on the
    session time zone.  NULL signups are dropped.
    """
    return accounts.where(F.col("signup_date") < instant(day_start(as_of)))


def eligible_users(accounts: DataFrame, crm: DataFrame, rules: ProfileRules) -> DataFrame:
    """Brand accounts that are not erased, signed up before today and known to the CRM.

    Known means the wallet equals some non-NULL ``PlayerID``; repeated ids are
    collapsed before the semi-join, so a hot id costs one row per partition.
    Repeated account rows stay repeated.
    """
    candidates = filter_signed_up_before(
        filter_tombstone(filter_brand(accounts, rules.brand), rules.tombstone), rules.as_of
    )
    known = semi_join_keys(candidates, crm, "wallet_username", "PlayerID")
    return project_accounts(known)


def review_order() -> list:
    """Latest first; ties to the smallest group, then e-mail type; NULLs last."""
    return [
        F.col("dwh_insert_timestamp").desc_nulls_last(),
        F.col("group_type").asc_nulls_last(),
        F.col("email_type").asc_nulls_last(),
    ]


def latest_review(reviews: DataFrame, brand: str) -> DataFrame:
    """Latest review group and e-mail type per brand username."""
    latest = latest_per_key(filter_brand(reviews, brand), "username", review_order())
    return latest.select("username", "group_type", "email_type")


def active_bonus_rows(bonuses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger rows whose validity interval strictly contains ``as_of``.

    Rows with a NULL, empty or unparsable bound are dropped; raw text is kept.
    """
    now = instant(as_of)
    return bonuses.where(
        (parse_bound(F.col("insert_date")) < now) & (parse_bound(F.col("expiration_date")) > now)
    )


def grant_claims(bonuses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Claim rows per grant (username, tag, raw insert text) among active rows."""
    return (
        active_bonus_rows(bonuses, as_of)
        .groupBy("username", "tag_name", "insert_date")
        .agg(F.count_if(F.col("is_bonus_claimed") == 1).alias("claimed_count"))
    )


def unclaimed_bonus_counts(bonuses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per username with an active row: active grants with no active claim row.

    Two aggregations, both partial before their shuffle: per grant, then per
    username.  The time filter runs first, so an expired claim row does not
    hide its grant.
    """
    return (
        grant_claims(bonuses, as_of)
        .groupBy("username")
        .agg(F.count_if(F.col("claimed_count") == 0).alias("number_of_unclaimed_active_bonuses"))
    )


def enrich_with_review(users: DataFrame, review: DataFrame) -> DataFrame:
    """Left-join the latest review onto users; users without one get NULLs."""
    return users.join(review, "username", "left")


def build_profile(sources: Sources, rules: ProfileRules) -> DataFrame:
    """One profile row per eligible account row, in :data:`PROFILE_COLUMNS` order.

    The count defaults to 0 and the group to ``-``.  Usernames match exactly.
    Bonus rows are cut to the brand before aggregating, which cannot change
    the result (only brand usernames are joined) and keeps other brands out
    of the shuffle.
    """
    users = eligible_users(sources.accounts, sources.crm, rules)
    review = latest_review(sources.reviews, rules.brand)
    counts = unclaimed_bonus_counts(filter_brand(sources.bonuses, rules.brand), rules.as_of)
    return assemble_profile(users, review, counts)


def assemble_profile(users: DataFrame, review: DataFrame, counts: DataFrame) -> DataFrame:
    """Eligible users with their latest review group and unclaimed count, defaults filled.

    ``review`` and ``counts`` must hold one row per username.
    """
    review = review.select("username", "group_type")
    counts = counts.select("username", "number_of_unclaimed_active_bonuses")
    joined = enrich_with_review(users, review).join(counts, "username", "left")
    return joined.select(
        "wallet_username",
        "bonuses_not_allowed",
        "has_reached_any_limit",
        F.coalesce(F.col("number_of_unclaimed_active_bonuses"), F.lit(0).cast("bigint")).alias(
            "number_of_unclaimed_active_bonuses"
        ),
        F.coalesce(F.col("group_type"), F.lit("-")).alias("group_type"),
    ).select(*PROFILE_COLUMNS)


# ---------------------------------------------------------------------------
# What the profile queries return, stated in SQL (DuckDB dialect).

ELIGIBLE_USERS_SQL = """
SELECT a.username, a.wallet_username,
       CASE WHEN a.bonuses_not_allowed THEN 'TRUE' ELSE 'FALSE' END AS bonuses_not_allowed,
       a.has_reached_any_limit
FROM player_accounts a
WHERE contains(a.username, 'ACME') AND a.name <> 'deleted:gdpr'
  AND a.signup_date < TIMESTAMPTZ '2024-06-15 00:00:00+00'
  AND a.wallet_username IN (SELECT PlayerID FROM crm_customers WHERE PlayerID IS NOT NULL)
"""

LATEST_REVIEW_SQL = """
SELECT username, group_type, email_type FROM (
  SELECT username, group_type, email_type,
         row_number() OVER (PARTITION BY username ORDER BY dwh_insert_timestamp DESC NULLS LAST,
                            group_type ASC NULLS LAST, email_type ASC NULLS LAST) AS rn
  FROM review_history WHERE contains(username, 'ACME')
) WHERE rn = 1
"""

FILTER_ACTIVE_SQL = f"""
SELECT username, tag_name, insert_date, expiration_date, is_bonus_claimed, loaded_at FROM (
  SELECT *, {duck_bound('insert_date')} AS _start, {duck_bound('expiration_date')} AS _end
  FROM bonus_ledger
) WHERE _start < TIMESTAMP '2024-06-15 12:00:00' AND _end > TIMESTAMP '2024-06-15 12:00:00'
"""

COUNT_IF_GROUPED_SQL = with_ctes(
    {"active": FILTER_ACTIVE_SQL},
    """SELECT username, tag_name, insert_date,
       count(*) FILTER (WHERE is_bonus_claimed = 1) AS claimed_count
FROM active GROUP BY username, tag_name, insert_date""",
)

UNCLAIMED_BONUS_COUNTS_SQL = with_ctes(
    {"active": FILTER_ACTIVE_SQL},
    """SELECT username, count(*) FILTER (WHERE claimed_count = 0) AS number_of_unclaimed_active_bonuses
FROM (SELECT username, tag_name, insert_date,
             count(*) FILTER (WHERE is_bonus_claimed = 1) AS claimed_count
      FROM active GROUP BY username, tag_name, insert_date)
GROUP BY username""",
)

PROFILE_CTES = {
    "eligible": ELIGIBLE_USERS_SQL,
    "review": LATEST_REVIEW_SQL,
    "active": FILTER_ACTIVE_SQL,
    "bonus": """SELECT username, count(*) FILTER (WHERE claimed_count = 0) AS number_of_unclaimed_active_bonuses
FROM (SELECT username, tag_name, insert_date,
             count(*) FILTER (WHERE is_bonus_claimed = 1) AS claimed_count
      FROM active GROUP BY username, tag_name, insert_date)
GROUP BY username""",
    "profile": """SELECT e.wallet_username, e.bonuses_not_allowed, e.has_reached_any_limit,
       coalesce(b.number_of_unclaimed_active_bonuses, 0) AS number_of_unclaimed_active_bonuses,
       coalesce(r.group_type, '-') AS group_type
FROM eligible e
LEFT JOIN review r ON r.username = e.username
LEFT JOIN bonus b ON b.username = e.username""",
}
"""CTEs ending in ``profile``; later statements build on them."""

BUILD_PROFILE_SQL = with_ctes(PROFILE_CTES, "SELECT * FROM profile")

LEFT_ENRICH_SQL = with_ctes(
    {"eligible": ELIGIBLE_USERS_SQL, "review": LATEST_REVIEW_SQL},
    """SELECT e.username, e.wallet_username, r.group_type, r.email_type
FROM eligible e LEFT JOIN review r ON r.username = e.username""",
)
