"""What the ready-made jobs of :mod:`attrsync.catalog` return, stated in SQL.

DuckDB dialect, over views named like the tables.  The profile and change
statements live beside their plans; these cover the remaining jobs and build
on them.
"""

from __future__ import annotations

from attrsync import PROFILE_COLUMNS
from attrsync.plans.changes import CHANGE_CTES
from attrsync.plans.sql import duck_bound, with_ctes

_COLS = ", ".join(PROFILE_COLUMNS)

SCAN_TABLE_SQL = "SELECT * FROM attribute_snapshot"

GROUP_TYPE_COUNTS_SQL = "SELECT group_type, count(*) AS rows FROM attribute_daily GROUP BY group_type"

PROJECT_COLUMNS_SQL = """
SELECT username, wallet_username,
       CASE WHEN bonuses_not_allowed THEN 'TRUE' ELSE 'FALSE' END AS bonuses_not_allowed,
       has_reached_any_limit
FROM player_accounts
"""

PROJECT_EXCEPT_SQL = "SELECT * EXCLUDE (status) FROM change_log"

FILTER_LIKE_SQL = "SELECT * FROM player_accounts WHERE username LIKE '%ACME%'"

FILTER_TOMBSTONE_SQL = "SELECT * FROM player_accounts WHERE name <> 'deleted:gdpr'"

FILTER_BEFORE_TODAY_SQL = """
SELECT * FROM player_accounts
WHERE CAST(timezone('UTC', signup_date) AS DATE) <= DATE '2024-06-14'
"""

TAG_SOURCE_SQL = "SELECT *, 'snapshot' AS source FROM attribute_snapshot"

FILTER_EQUALS_SQL = "SELECT * FROM change_log WHERE status = 'database'"

RENAME_FIELDS_SQL = with_ctes(
    CHANGE_CTES,
    """SELECT wallet_username AS CustomerID, bonuses_not_allowed AS DO_NOT_ALLOW_BONUS,
       has_reached_any_limit AS HAS_REACHED_ANY_LIMIT,
       number_of_unclaimed_active_bonuses AS NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES,
       group_type AS UR_PLAYERS
FROM changes""",
)

BOOL_TO_TEXT_SQL = """
SELECT bonuses_not_allowed,
       CASE WHEN bonuses_not_allowed THEN 'TRUE' ELSE 'FALSE' END AS as_text,
       count(*) AS rows
FROM player_accounts GROUP BY bonuses_not_allowed
"""

SAFE_TIMESTAMP_SQL = f"""
SELECT text, timezone('UTC', {duck_bound('text')}) AS parsed FROM (
  SELECT insert_date AS text FROM bonus_ledger WHERE insert_date IS NOT NULL
  UNION SELECT expiration_date FROM bonus_ledger WHERE expiration_date IS NOT NULL
)
"""

SEMI_JOIN_KNOWN_SQL = """
SELECT * FROM player_accounts
WHERE wallet_username IN (SELECT PlayerID FROM crm_customers WHERE PlayerID IS NOT NULL)
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM attribute_daily"

DROP_ALL_DUPLICATES_SQL = """
SELECT wallet_username, group_type, bonuses_not_allowed, number_of_unclaimed_active_bonuses,
       has_reached_any_limit
FROM attribute_daily
GROUP BY ALL HAVING count(*) = 1
"""

ROW_COUNTS_SQL = with_ctes(
    CHANGE_CTES,
    """SELECT (SELECT count(*) FROM attribute_snapshot) AS snapshot_rows,
       (SELECT count(*) FROM profile) AS profile_rows,
       (SELECT count(*) FROM changes) AS change_rows""",
)

COUNT_DISTINCT_KEYS_SQL = with_ctes(
    CHANGE_CTES, "SELECT count(DISTINCT wallet_username) AS changed_customers FROM changes"
)

LATEST_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY wallet_username
    ORDER BY update_time DESC NULLS LAST, bonuses_not_allowed ASC NULLS LAST,
             has_reached_any_limit ASC NULLS LAST, number_of_unclaimed_active_bonuses ASC NULLS LAST,
             group_type ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM change_log
) WHERE rn = 1
"""

UNION_BY_NAME_SQL = "SELECT * FROM attribute_snapshot UNION ALL BY NAME SELECT * FROM change_log"

BATCH_CTES = {
    **CHANGE_CTES,
    "ranked": """SELECT wallet_username, row_number() OVER (ORDER BY wallet_username) - 1 AS i,
       count(*) OVER () AS n
FROM (SELECT DISTINCT wallet_username FROM changes WHERE wallet_username IS NOT NULL)""",
    "sized": """SELECT wallet_username, i, n,
       CASE WHEN n <= 1000 THEN 1 ELSE n // 1000 + 1 END AS k
FROM ranked""",
    "batches": """SELECT wallet_username, i,
       CAST(CASE WHEN i < (n % k) * (n // k + 1) THEN i // (n // k + 1)
                 ELSE (n % k) + (i - (n % k) * (n // k + 1)) // (n // k) END AS INTEGER) AS batch_id
FROM sized""",
}
"""CTEs ending in ``batches``: each changed key with its batch (ranked by ``row_number``)."""

ASSIGN_BATCHES_SQL = with_ctes(BATCH_CTES, "SELECT wallet_username, batch_id FROM batches")

JOIN_BATCH_MEMBERS_SQL = with_ctes(
    BATCH_CTES,
    "SELECT c.*, b.batch_id FROM changes c JOIN batches b USING (wallet_username)",
)

ORDER_CUSTOMERS_SQL = with_ctes(
    BATCH_CTES,
    """SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY wallet_username) - 1 AS INTEGER) AS position,
       wallet_username AS CustomerID
FROM batches""",
)

UNPIVOT_ATTRIBUTES_SQL = with_ctes(
    CHANGE_CTES,
    """SELECT wallet_username AS CustomerID, 'DO_NOT_ALLOW_BONUS' AS RealFieldName,
       coalesce(to_json(bonuses_not_allowed)::VARCHAR, 'null') AS Value FROM changes
UNION ALL SELECT wallet_username, 'HAS_REACHED_ANY_LIMIT', coalesce(to_json(has_reached_any_limit)::VARCHAR, 'null') FROM changes
UNION ALL SELECT wallet_username, 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', coalesce(to_json(number_of_unclaimed_active_bonuses)::VARCHAR, 'null') FROM changes
UNION ALL SELECT wallet_username, 'UR_PLAYERS', coalesce(to_json(group_type)::VARCHAR, 'null') FROM changes""",
)

_PAIRS = """list_concat(
         list(json_object('RealFieldName', 'DO_NOT_ALLOW_BONUS', 'Value', bonuses_not_allowed) ORDER BY {o}),
         list(json_object('RealFieldName', 'HAS_REACHED_ANY_LIMIT', 'Value', has_reached_any_limit) ORDER BY {o}),
         list(json_object('RealFieldName', 'NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES', 'Value', number_of_unclaimed_active_bonuses) ORDER BY {o}),
         list(json_object('RealFieldName', 'UR_PLAYERS', 'Value', group_type) ORDER BY {o}))"""

_ROW_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in PROFILE_COLUMNS[1:])

NEST_ATTRIBUTES_SQL = with_ctes(
    CHANGE_CTES,
    f"""SELECT wallet_username AS CustomerID,
       CAST(to_json({_PAIRS.format(o=_ROW_ORDER)}) AS VARCHAR) AS attributes
FROM changes GROUP BY wallet_username""",
)

BUILD_PAYLOADS_SQL = with_ctes(
    {
        **BATCH_CTES,
        "customers": f"""SELECT b.batch_id, c.wallet_username, count(*) AS n_rows,
       json_object('CustomerID', c.wallet_username, 'Attributes', {_PAIRS.format(o=_ROW_ORDER)}) AS customer
FROM changes c JOIN batches b USING (wallet_username)
GROUP BY b.batch_id, c.wallet_username""",
    },
    """SELECT batch_id, count(*) AS n_customers,
       CAST(json_object('CustomerNewAttributesValuesList', list(customer ORDER BY wallet_username),
                        'CallbackURL', 'https://example.invalid/callback') AS VARCHAR) AS body
FROM customers GROUP BY batch_id""",
)

PAYLOAD_SIZE_CHECK_SQL = with_ctes(
    {
        **BATCH_CTES,
        "members": "SELECT c.*, b.batch_id FROM changes c JOIN batches b USING (wallet_username)",
    },
    """SELECT batch_id, count(DISTINCT wallet_username) AS n_customers, 4 * count(*) AS n_attributes
FROM members GROUP BY batch_id""",
)
"""Batch sizes without body bytes, which depend on the encoder."""

CSV_LOAD_SQL = "SELECT * FROM player_accounts"
