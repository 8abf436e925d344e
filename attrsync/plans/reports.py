"""Run figures and data-quality reports over the sources, snapshot and changes.

Every report is an aggregation with partial (map-side) combining; none
collects rows to the driver.  Single-row reports gather their figures as
(metric, value) rows and pivot them with one global aggregation instead of
joining one-row frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync import PROFILE_COLUMNS, PROFILE_KEY
from attrsync.functions import parse_bound
from attrsync.plans.changes import CHANGE_CTES, value_counts
from attrsync.plans.sql import duck_bound, with_ctes
from attrsync.sources.store import Table


def _figures(parts: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """Pivot (metric, value) rows into one row with a BIGINT column per name (0 if absent)."""
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    return long.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("metric") == n, F.col("value"))), F.lit(0))
            .cast("bigint")
            .alias(n)
            for n in names
        ]
    )


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(F.lit(name).alias("metric"), value.cast("bigint").alias("value"))


def distinct_key_rows(df: DataFrame, key: str = PROFILE_KEY, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Per non-NULL key: the number of distinct rows (NULL equal to NULL)."""
    return (
        df.where(F.col(key).isNotNull())
        .select(*columns)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )


def daily_conflict_keys(snapshot: DataFrame, daily: DataFrame, key: str = PROFILE_KEY) -> DataFrame:
    """Non-NULL stored keys matched by two or more distinct daily rows."""
    multi = distinct_key_rows(daily, key).where(F.col("distinct_rows") >= 2).select(key)
    stored = snapshot.select(key).where(F.col(key).isNotNull()).distinct()
    return stored.join(multi, key, "left_semi")


def run_report_counts(
    profile: DataFrame, snapshot: DataFrame, daily: DataFrame, key: str = PROFILE_KEY
) -> DataFrame:
    """One row of run figures: volumes, repeats, customers sent and conflicting keys.

    The profile is computed once: the whole-row value counts are folded per
    key, and every profile-side figure is a sum over those per-key rows.
    """
    counts = value_counts(profile, snapshot)
    changed = (F.col("_n_current") == 1) & (F.col("_n_stored") == 0)
    per_key = counts.groupBy(key).agg(
        F.sum("_n_stored").alias("_stored"),
        F.sum("_n_current").alias("_current"),
        F.sum(F.when(F.col("_n_current") >= 2, F.col("_n_current"))).alias("_repeated"),
        F.count_if(changed).alias("_changes"),
    )
    run = per_key.agg(
        F.sum("_stored").alias("snapshot_rows"),
        F.sum("_current").alias("profile_rows"),
        F.sum("_repeated").alias("repeated_profile_rows"),
        F.sum("_changes").alias("change_rows"),
        F.count_if((F.col("_changes") > 0) & F.col(key).isNotNull()).alias("changed_customers"),
        F.count_if(F.col("_changes") >= 2).alias("conflicting_change_keys"),
    )
    names = [
        "snapshot_rows",
        "profile_rows",
        "repeated_profile_rows",
        "change_rows",
        "changed_customers",
        "conflicting_change_keys",
        "daily_conflict_keys",
    ]
    as_metrics = run.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names[:-1]])
        ).alias("_m")
    ).select("_m.metric", "_m.value")
    daily_part = _metric(daily_conflict_keys(snapshot, daily, key), "daily_conflict_keys", F.count(F.lit(1)))
    return _figures([as_metrics, daily_part], names)


def conflicting_key_report(sources: dict[str, DataFrame], key: str = PROFILE_KEY) -> DataFrame:
    """Per source and non-NULL key with two or more distinct rows: their number."""
    frames = [
        distinct_key_rows(df, key).where(F.col("distinct_rows") >= 2).select(
            F.lit(name).alias("source"), key, "distinct_rows"
        )
        for name, df in sources.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stale_snapshot_keys(snapshot: DataFrame, eligible: DataFrame, key: str = PROFILE_KEY) -> DataFrame:
    """Stored non-NULL keys of no eligible account, with their number of stored rows."""
    live = eligible.select(key).where(F.col(key).isNotNull()).distinct()
    stale = snapshot.where(F.col(key).isNotNull()).join(live, key, "left_anti")
    return stale.groupBy(key).agg(F.count(F.lit(1)).alias("stored_rows"))


def attribute_change_breakdown(
    changes: DataFrame, snapshot: DataFrame, key: str = PROFILE_KEY, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Rows per field: new customers, and per attribute the changes that differ from
    at least one stored row of the same key (NULL differs from a value, equals NULL).

    The snapshot is first summarised per key (min, max and NULL count per
    attribute), so the join is one-to-one and no change row is paired with
    every stored row of a hot key.  A change differs from some stored value
    when the stored values are not all equal, or when it differs from the one
    they share.
    """
    attrs = [c for c in columns if c != key]
    summary = (
        snapshot.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_stored"),
            *[
                agg
                for c in attrs
                for agg in (
                    F.min(c).alias(f"_min_{c}"),
                    F.max(c).alias(f"_max_{c}"),
                    F.count(c).alias(f"_set_{c}"),
                )
            ],
        )
    )
    joined = changes.join(summary, key, "left")

    def differs(c: str) -> F.Column:
        mixed = ~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")) | (
            (F.col(f"_set_{c}") > 0) & (F.col(f"_set_{c}") < F.col("_stored"))
        )
        return mixed | ~F.col(c).eqNullSafe(F.col(f"_min_{c}"))

    stored = F.col("_stored").isNotNull()
    figures = joined.agg(
        F.count_if(~stored).alias("new_customer"),
        *[F.count_if(stored & differs(c)).alias(c) for c in attrs],
    )
    fields = ["new_customer", *attrs]
    return figures.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("bigint").alias("rows")) for f in fields])
        ).alias("_f")
    ).select("_f.field", "_f.rows")


def snapshot_daily_drift(
    snapshot: DataFrame, daily: DataFrame, key: str = PROFILE_KEY, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Per attribute: stored rows whose value differs from the CRM's daily export.

    Compares each stored row (non-NULL key) with the distinct daily rows of
    its key, NULL equal to NULL: a row counts for an attribute when some
    daily row of its key holds another value.  ``stored_rows`` counts the
    stored rows whose key has daily rows at all, so the figures read as a
    share.  This is the drift the daily reconciliation exists to fold back.

    The export is summarised per key first (min, max and NULL count of each
    attribute), so the join is one-to-one and a hot key is never paired row
    by row.
    """
    attrs = [c for c in columns if c != key]
    summary = (
        daily.where(F.col(key).isNotNull())
        .select(key, *attrs)
        .distinct()
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_daily"),
            *[
                agg
                for c in attrs
                for agg in (
                    F.min(c).alias(f"_min_{c}"),
                    F.max(c).alias(f"_max_{c}"),
                    F.count(c).alias(f"_set_{c}"),
                )
            ],
        )
    )
    paired = snapshot.where(F.col(key).isNotNull()).join(summary, key)

    def differs(c: str) -> F.Column:
        mixed = ~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}")) | (
            (F.col(f"_set_{c}") > 0) & (F.col(f"_set_{c}") < F.col("_daily"))
        )
        return mixed | ~F.col(c).eqNullSafe(F.col(f"_min_{c}"))

    figures = paired.agg(
        F.count(F.lit(1)).alias("_stored"), *[F.count_if(differs(c)).alias(c) for c in attrs]
    )
    return figures.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.col(c).cast("bigint").alias("drifted_rows"),
                        F.col("_stored").cast("bigint").alias("stored_rows"),
                    )
                    for c in attrs
                ]
            )
        ).alias("_f")
    ).select("_f.field", "_f.drifted_rows", "_f.stored_rows")


def audit_changes_per_run(log: DataFrame, time_column: str = "update_time", key: str = PROFILE_KEY) -> DataFrame:
    """Per run instant: rows appended, distinct customers, and rows beyond the distinct ones."""
    distinct = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.groupBy(time_column).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count_distinct(F.col(key)).alias("customers"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def unreadable_bounds(bonuses: DataFrame) -> DataFrame:
    """Ledger rows with a present but unparsable bound, plus ``bad_field``."""

    def bad(c: str) -> F.Column:
        return F.col(c).isNotNull() & parse_bound(F.col(c)).isNull()

    reason = (
        F.when(bad("insert_date") & bad("expiration_date"), F.lit("both"))
        .when(bad("insert_date"), F.lit("insert_date"))
        .when(bad("expiration_date"), F.lit("expiration_date"))
    )
    return bonuses.withColumn("bad_field", reason).where(F.col("bad_field").isNotNull())


def quarantine_bonus_rows(bonuses: DataFrame, quarantine: Table) -> DataFrame:
    """Write the unreadable-bound rows to their own table and return that table."""
    return quarantine.replace(unreadable_bounds(bonuses))


def approx_changed_customers(changes: DataFrame, key: str = PROFILE_KEY, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct changed keys (exact for small counts)."""
    return changes.agg(F.approx_count_distinct(F.col(key), rsd).cast("bigint").alias("changed_customers"))


def approx_quantiles(
    df: DataFrame, column: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """One row per quantile with an approximate value that occurs in ``column``.

    Greenwald-Khanna summaries merged across partitions; rank error at most
    ``1 / accuracy`` of the row count.  No rows for an empty input.
    """
    values = df.agg(
        F.percentile_approx(F.col(column), list(quantiles), accuracy).alias("_values")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_values").alias("value")
    )
    return (
        values.where(F.col("_values").isNotNull())
        .select(F.explode(pairs).alias("_q"))
        .select(F.col("_q.quantile").alias("quantile"), F.col("_q.value").cast("bigint").alias("value"))
    )


def intake_figures(name: str, df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and NULL keys of one source.

    Rows are dealt out by value before they are counted: nearly all are distinct, so a reading task
    that combined its own copies would hold all its rows in memory and shuffle as many.
    """
    distinct = df.repartition(*df.columns).groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(F.col(key).isNull()).alias("_null_keys"),
    )
    return distinct.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("_null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
    )


SOURCE_KEYS = {
    "player_accounts": "username",
    "crm_customers": "PlayerID",
    "review_history": "username",
    "bonus_ledger": "username",
}


def source_intake_validation(sources: dict[str, DataFrame]) -> DataFrame:
    """Volume and key damage per source (sources are read with declared schemas)."""
    frames = [intake_figures(name, df, SOURCE_KEYS[name]) for name, df in sources.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------------------
# What the exact reports return, stated in SQL (DuckDB dialect).

_COLS = ", ".join(PROFILE_COLUMNS)


def _distinct_key_rows_sql(table: str) -> str:
    return f"""SELECT wallet_username, count(*) AS distinct_rows
FROM (SELECT DISTINCT {_COLS} FROM {table} WHERE wallet_username IS NOT NULL)
GROUP BY wallet_username"""


RUN_REPORT_COUNTS_SQL = with_ctes(
    {
        **CHANGE_CTES,
        "per_key": "SELECT wallet_username, count(*) AS rows FROM changes GROUP BY wallet_username",
        "daily_multi": _distinct_key_rows_sql("attribute_daily"),
    },
    """SELECT (SELECT count(*) FROM attribute_snapshot) AS snapshot_rows,
       (SELECT count(*) FROM profile) AS profile_rows,
       (SELECT coalesce(sum(n_current), 0) FROM counted WHERE n_current >= 2) AS repeated_profile_rows,
       (SELECT count(*) FROM changes) AS change_rows,
       (SELECT count(DISTINCT wallet_username) FROM changes) AS changed_customers,
       (SELECT count(*) FROM per_key WHERE rows >= 2) AS conflicting_change_keys,
       (SELECT count(DISTINCT s.wallet_username) FROM attribute_snapshot s
          JOIN daily_multi d ON d.wallet_username = s.wallet_username WHERE d.distinct_rows >= 2)
         AS daily_conflict_keys""",
)

CONFLICTING_KEY_REPORT_SQL = with_ctes(
    CHANGE_CTES,
    f"""SELECT 'attribute_snapshot' AS source, * FROM ({_distinct_key_rows_sql('attribute_snapshot')}) WHERE distinct_rows >= 2
UNION ALL SELECT 'attribute_daily', * FROM ({_distinct_key_rows_sql('attribute_daily')}) WHERE distinct_rows >= 2
UNION ALL SELECT 'build_profile', * FROM ({_distinct_key_rows_sql('profile')}) WHERE distinct_rows >= 2""",
)

STALE_SNAPSHOT_KEYS_SQL = with_ctes(
    {"eligible": CHANGE_CTES["eligible"]},
    """SELECT wallet_username, count(*) AS stored_rows FROM attribute_snapshot
WHERE wallet_username IS NOT NULL
  AND wallet_username NOT IN (SELECT wallet_username FROM eligible WHERE wallet_username IS NOT NULL)
GROUP BY wallet_username""",
)

ATTRIBUTE_CHANGE_BREAKDOWN_SQL = with_ctes(
    CHANGE_CTES,
    """SELECT 'new_customer' AS field, count(*) AS rows FROM changes c
WHERE NOT EXISTS (SELECT 1 FROM attribute_snapshot s WHERE s.wallet_username = c.wallet_username)
UNION ALL
SELECT f.field, (SELECT count(*) FROM changes c
   WHERE EXISTS (SELECT 1 FROM attribute_snapshot s WHERE s.wallet_username = c.wallet_username)
     AND EXISTS (SELECT 1 FROM attribute_snapshot s WHERE s.wallet_username = c.wallet_username
                 AND CASE f.field
                       WHEN 'bonuses_not_allowed' THEN s.bonuses_not_allowed IS DISTINCT FROM c.bonuses_not_allowed
                       WHEN 'has_reached_any_limit' THEN s.has_reached_any_limit IS DISTINCT FROM c.has_reached_any_limit
                       WHEN 'number_of_unclaimed_active_bonuses' THEN s.number_of_unclaimed_active_bonuses IS DISTINCT FROM c.number_of_unclaimed_active_bonuses
                       ELSE s.group_type IS DISTINCT FROM c.group_type END)) AS rows
FROM (VALUES ('bonuses_not_allowed'), ('has_reached_any_limit'),
             ('number_of_unclaimed_active_bonuses'), ('group_type')) f(field)""",
)

AUDIT_CHANGES_PER_RUN_SQL = """
SELECT update_time, count(*) AS rows, count(DISTINCT wallet_username) AS customers,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM change_log d WHERE d.update_time = l.update_time)) AS repeated_rows
FROM change_log l GROUP BY update_time
"""

SOURCE_INTAKE_VALIDATION_SQL = """
SELECT 'player_accounts' AS "table", count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM player_accounts)) AS distinct_rows,
       count(*) FILTER (WHERE username IS NULL) AS null_keys FROM player_accounts
UNION ALL SELECT 'crm_customers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_customers)),
       count(*) FILTER (WHERE PlayerID IS NULL) FROM crm_customers
UNION ALL SELECT 'review_history', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM review_history)),
       count(*) FILTER (WHERE username IS NULL) FROM review_history
UNION ALL SELECT 'bonus_ledger', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM bonus_ledger)),
       count(*) FILTER (WHERE username IS NULL) FROM bonus_ledger
"""

BONUS_DATE_QUARANTINE_SQL = f"""
SELECT username, tag_name, insert_date, expiration_date, is_bonus_claimed, loaded_at,
       CASE WHEN bad_start AND bad_end THEN 'both' WHEN bad_start THEN 'insert_date'
            ELSE 'expiration_date' END AS bad_field
FROM (SELECT *,
             insert_date IS NOT NULL AND {duck_bound('insert_date')} IS NULL AS bad_start,
             expiration_date IS NOT NULL AND {duck_bound('expiration_date')} IS NULL AS bad_end
      FROM bonus_ledger)
WHERE bad_start OR bad_end
"""

SNAPSHOT_DAILY_DRIFT_SQL = """
WITH e AS (SELECT DISTINCT wallet_username, group_type, bonuses_not_allowed,
                  number_of_unclaimed_active_bonuses, has_reached_any_limit
           FROM attribute_daily WHERE wallet_username IS NOT NULL),
paired AS (
  SELECT s.*,
         EXISTS (SELECT 1 FROM e WHERE e.wallet_username = s.wallet_username
                 AND e.bonuses_not_allowed IS DISTINCT FROM s.bonuses_not_allowed) AS d1,
         EXISTS (SELECT 1 FROM e WHERE e.wallet_username = s.wallet_username
                 AND e.has_reached_any_limit IS DISTINCT FROM s.has_reached_any_limit) AS d2,
         EXISTS (SELECT 1 FROM e WHERE e.wallet_username = s.wallet_username
                 AND e.number_of_unclaimed_active_bonuses IS DISTINCT FROM s.number_of_unclaimed_active_bonuses) AS d3,
         EXISTS (SELECT 1 FROM e WHERE e.wallet_username = s.wallet_username
                 AND e.group_type IS DISTINCT FROM s.group_type) AS d4
  FROM attribute_snapshot s
  WHERE s.wallet_username IN (SELECT wallet_username FROM e)
)
SELECT 'bonuses_not_allowed' AS field, count(*) FILTER (WHERE d1) AS drifted_rows, count(*) AS stored_rows FROM paired
UNION ALL SELECT 'has_reached_any_limit', count(*) FILTER (WHERE d2), count(*) FROM paired
UNION ALL SELECT 'number_of_unclaimed_active_bonuses', count(*) FILTER (WHERE d3), count(*) FROM paired
UNION ALL SELECT 'group_type', count(*) FILTER (WHERE d4), count(*) FROM paired
"""
