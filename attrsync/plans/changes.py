"""Change detection, snapshot upsert, daily reconciliation and audit rows.

Three NULL rules live here on purpose, each in its own operator: change
detection compares whole rows with NULL equal to NULL (grouping equality),
keys never match on NULL (join equality), and reconciliation keeps the stored
value whenever either side is NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync import PROFILE_COLUMNS, PROFILE_KEY
from attrsync.functions import instant, override_if_different
from attrsync.operators.rows import anti_join_keys, upsert_by_key
from attrsync.plans.profile import PROFILE_CTES
from attrsync.plans.sql import with_ctes

CHANGE_MODES = ("changed", "full")


def value_counts(current: DataFrame, stored: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Per distinct row value: copies in ``current`` (``_n_current``) and in ``stored`` (``_n_stored``).

    One shuffle over both inputs, keyed on the whole row, with partial
    aggregation, so masses of identical rows are combined map-side.
    """
    cols = list(columns)
    tagged = current.select(*cols, F.lit(True).alias("_current")).unionByName(
        stored.select(*cols, F.lit(False).alias("_current"))
    )
    return tagged.groupBy(*cols).agg(
        F.count_if(F.col("_current")).alias("_n_current"),
        F.count_if(~F.col("_current")).alias("_n_stored"),
    )


def changes_from_counts(counts: DataFrame, mode: str = "changed", columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """The change rows of a :func:`value_counts` frame.

    ``changed``: values occurring exactly once in the current rows and never
    in the stored ones.  ``full``: every value occurring exactly once in the
    current rows, whatever is stored.  A value repeated in the current rows
    is never a change, in either mode.
    """
    if mode not in CHANGE_MODES:
        raise ValueError(f"unknown change mode {mode!r}; expected one of {CHANGE_MODES}")
    keep = F.col("_n_current") == 1
    if mode == "changed":
        keep = keep & (F.col("_n_stored") == 0)
    return counts.where(keep).select(*columns)


def detect_changes(
    current: DataFrame, stored: DataFrame, mode: str = "changed", columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Current rows to send: new or different (``changed``) or all non-repeated (``full``)."""
    return changes_from_counts(value_counts(current, stored, columns), mode, columns)


def detect_changes_full(current: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Every current row whose value occurs exactly once; the snapshot is not read."""
    cols = list(columns)
    return (
        current.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n_current"))
        .where(F.col("_n_current") == 1)
        .select(*cols)
    )


def upsert_snapshot(snapshot: DataFrame, changes: DataFrame, key: str = PROFILE_KEY) -> DataFrame:
    """Stored rows replaced whole by key with the changes; new keys inserted; nothing deleted.

    ``changes`` is read twice (its keys and its rows); pass a materialized frame.
    """
    return upsert_by_key(snapshot, changes, key)


def unchanged_rows(snapshot: DataFrame, changes: DataFrame, key: str = PROFILE_KEY) -> DataFrame:
    """Stored rows whose key has no change; NULL keys are always kept."""
    return anti_join_keys(snapshot, changes, key)


def reconcile_daily(
    snapshot: DataFrame,
    daily: DataFrame,
    key: str = PROFILE_KEY,
    columns: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Fold the CRM's daily export into the snapshot, cell by cell.

    Each stored row pairs with every distinct daily row of its (non-NULL) key
    and takes the daily value where both are non-NULL and differ.  Stored rows
    without a partner, NULL keys included, pass unchanged; daily keys that are
    not stored add nothing.  A key with k distinct daily rows is stored k
    times.  Output columns follow ``columns`` by name.
    """
    attrs = [c for c in columns if c != key]
    partners = (
        daily.select(key, *attrs)
        .where(F.col(key).isNotNull())
        .distinct()
        .select(F.col(key).alias("_daily_key"), *[F.col(c).alias(f"_daily_{c}") for c in attrs])
    )
    keyed = snapshot.where(F.col(key).isNotNull())
    paired = keyed.join(partners, keyed[key] == partners["_daily_key"], "left").select(
        *[
            F.col(key) if c == key else override_if_different(F.col(f"_daily_{c}"), F.col(c)).alias(c)
            for c in columns
        ]
    )
    return snapshot.where(F.col(key).isNull()).select(*columns).unionByName(paired)


def audit_rows(changes: DataFrame, as_of: dt.datetime, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Change rows as audit-log rows: original names, no status, stamped with the run instant."""
    return changes.select(
        *columns,
        F.lit(None).cast("string").alias("status"),
        instant(as_of).alias("update_time"),
    )


def conflicting_keys(changes: DataFrame, key: str = PROFILE_KEY) -> DataFrame:
    """Keys with two or more different change rows."""
    return changes.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


# ---------------------------------------------------------------------------
# What the change queries return, stated in SQL (DuckDB dialect).

_COLS = ", ".join(PROFILE_COLUMNS)

CHANGE_CTES = {
    **PROFILE_CTES,
    "counted": f"""SELECT {_COLS},
       count(*) FILTER (WHERE side = 0) AS n_current,
       count(*) FILTER (WHERE side = 1) AS n_stored
FROM (SELECT {_COLS}, 0 AS side FROM profile
      UNION ALL SELECT {_COLS}, 1 AS side FROM attribute_snapshot)
GROUP BY {_COLS}""",
    "changes": f"SELECT {_COLS} FROM counted WHERE n_current = 1 AND n_stored = 0",
}
"""CTEs ending in ``changes``, the detected change rows."""

DETECT_CHANGES_SQL = with_ctes(CHANGE_CTES, "SELECT * FROM changes")

DETECT_CHANGES_FULL_SQL = with_ctes(
    PROFILE_CTES,
    f"SELECT {_COLS} FROM profile GROUP BY {_COLS} HAVING count(*) = 1",
)

ANTI_JOIN_KEYS_SQL = with_ctes(
    CHANGE_CTES,
    f"""SELECT {_COLS} FROM attribute_snapshot s
WHERE s.wallet_username IS NULL
   OR NOT EXISTS (SELECT 1 FROM changes c WHERE c.wallet_username = s.wallet_username)""",
)

UPSERT_SNAPSHOT_SQL = with_ctes(
    CHANGE_CTES,
    f"""SELECT {_COLS} FROM attribute_snapshot s
WHERE s.wallet_username IS NULL
   OR NOT EXISTS (SELECT 1 FROM changes c WHERE c.wallet_username = s.wallet_username)
UNION ALL SELECT {_COLS} FROM changes""",
)

RECONCILE_DAILY_SQL = """
WITH e AS (SELECT DISTINCT wallet_username, group_type, bonuses_not_allowed,
                  number_of_unclaimed_active_bonuses, has_reached_any_limit
           FROM attribute_daily WHERE wallet_username IS NOT NULL)
SELECT s.wallet_username,
       CASE WHEN e.bonuses_not_allowed <> s.bonuses_not_allowed THEN e.bonuses_not_allowed ELSE s.bonuses_not_allowed END AS bonuses_not_allowed,
       CASE WHEN e.has_reached_any_limit <> s.has_reached_any_limit THEN e.has_reached_any_limit ELSE s.has_reached_any_limit END AS has_reached_any_limit,
       CASE WHEN e.number_of_unclaimed_active_bonuses <> s.number_of_unclaimed_active_bonuses THEN e.number_of_unclaimed_active_bonuses ELSE s.number_of_unclaimed_active_bonuses END AS number_of_unclaimed_active_bonuses,
       CASE WHEN e.group_type <> s.group_type THEN e.group_type ELSE s.group_type END AS group_type
FROM attribute_snapshot s LEFT JOIN e ON e.wallet_username = s.wallet_username
"""

APPEND_AUDIT_LOG_SQL = with_ctes(
    CHANGE_CTES,
    f"""SELECT * FROM change_log
UNION ALL SELECT {_COLS}, CAST(NULL AS VARCHAR) AS status, TIMESTAMPTZ '2024-06-15 12:00:00+00' AS update_time
FROM changes""",
)
