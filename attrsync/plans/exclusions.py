"""Why accounts are not synced: failed conditions per account, and CRM ids that are only spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.functions import day_start, instant
from attrsync.plans.profile import ProfileRules
from attrsync.plans.sql import with_ctes

CONDITIONS = ("other_brand", "erased_or_unnamed", "signup_too_late", "unknown_to_crm")


def _mark_known(accounts: DataFrame, crm: DataFrame) -> DataFrame:
    """Accounts with ``known``, true if the CRM holds the wallet exactly; accounts without a wallet skip the join."""
    ids = crm.select(F.col("PlayerID").alias("wallet_username")).where("wallet_username IS NOT NULL").distinct()
    named = accounts.where(F.col("wallet_username").isNotNull()).join(ids.withColumn("known", F.lit(True)), "wallet_username", "left")
    nameless = accounts.where(F.col("wallet_username").isNull())
    return named.unionByName(nameless, allowMissingColumns=True)


def exclusion_reasons(accounts: DataFrame, crm: DataFrame, rules: ProfileRules) -> DataFrame:
    """Every account row that is not eligible, with a flag per condition that it fails.

    Each condition is judged whatever the others say.  Repeated account rows stay repeated; with the eligible
    rows these are all rows.
    """
    fails = {
        "other_brand": ~F.col("username").contains(rules.brand),
        "erased_or_unnamed": F.col("name") == rules.tombstone,
        "signup_too_late": F.col("signup_date") >= instant(day_start(rules.as_of)),
        "unknown_to_crm": ~F.col("known"),
    }
    narrow = accounts.select("username", "wallet_username", "name", "signup_date")
    flags = [F.coalesce(fails[c], F.lit(True)).alias(c) for c in CONDITIONS]
    return _mark_known(narrow, crm).select("username", "wallet_username", *flags).where(" OR ".join(CONDITIONS))


def same_spelling(identifier: Column) -> Column:
    """An id without white space and with A-Z in lower case; NULL if nothing is left."""
    plain = F.regexp_replace(identifier, r"\p{IsWhite_Space}+", "")
    lower = F.translate(plain, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(lower != "", lower)


def crm_id_near_misses(accounts: DataFrame, crm: DataFrame) -> DataFrame:
    """Wallets that the CRM does not hold exactly, with each spelling in which it does.

    Both sides are reduced to distinct ids with their row counts before they are compared.
    """
    wallets = accounts.groupBy("wallet_username").agg(F.count("*").alias("account_rows"))
    ids = crm.groupBy("PlayerID").agg(F.count("*").alias("crm_rows"))
    unknown = wallets.join(ids, F.col("wallet_username") == F.col("PlayerID"), "left_anti")
    left = unknown.withColumn("same", same_spelling(F.col("wallet_username"))).where("same IS NOT NULL")
    right = ids.withColumn("same", same_spelling(F.col("PlayerID"))).where("same IS NOT NULL")
    return left.join(right, "same").select("wallet_username", "PlayerID", "account_rows", "crm_rows")


# ---------------------------------------------------------------------------
# What these queries return, stated in SQL (DuckDB dialect).

SYNC_EXCLUSION_REASONS_SQL = """
SELECT * FROM (
  SELECT username, wallet_username,
         coalesce(NOT contains(username, 'ACME'), true) AS other_brand,
         name IS NULL OR name = 'deleted:gdpr' AS erased_or_unnamed,
         signup_date IS NULL OR signup_date >= TIMESTAMPTZ '2024-06-15 00:00:00+00' AS signup_too_late,
         wallet_username IS NULL
           OR NOT EXISTS (SELECT 1 FROM crm_customers c WHERE c.PlayerID = a.wallet_username) AS unknown_to_crm
  FROM player_accounts a
) WHERE other_brand OR erased_or_unnamed OR signup_too_late OR unknown_to_crm
"""

_WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _duck_same(column: str) -> str:
    return (
        f"nullif(translate(regexp_replace({column}, '{_WHITE_SPACE}', '', 'g'), "
        "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
    )


CRM_ID_NEAR_MISSES_SQL = with_ctes(
    {
        "wallets": f"""SELECT wallet_username, {_duck_same("wallet_username")} AS same, count(*) AS account_rows
FROM player_accounts GROUP BY ALL""",
        "ids": f"""SELECT PlayerID, {_duck_same("PlayerID")} AS same, count(*) AS crm_rows FROM crm_customers GROUP BY ALL""",
    },
    """SELECT w.wallet_username, i.PlayerID, w.account_rows, i.crm_rows FROM wallets w JOIN ids i ON i.same = w.same
WHERE NOT EXISTS (SELECT 1 FROM ids x WHERE x.PlayerID = w.wallet_username)""",
)
