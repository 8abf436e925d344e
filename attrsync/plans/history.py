"""What the audit log tells about a customer over time.

The log has one row per run and customer, with repeats.  It is first reduced to one row per
customer and run, so that even the busiest customer has no more rows than there were runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrsync import PROFILE_COLUMNS, PROFILE_KEY
from attrsync.operators.rows import latest_per_key
from attrsync.plans.sql import with_ctes

ATTRIBUTES = PROFILE_COLUMNS[1:]


def last_sent(log: DataFrame) -> DataFrame:
    """The newest log row per customer; of several, the one smallest in its attributes and status, NULL last."""
    order = [F.col("update_time").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in (*ATTRIBUTES, "status")]]
    return latest_per_key(log, PROFILE_KEY, order)


def sent_per_run(log: DataFrame) -> DataFrame:
    """One row per customer and run: the one smallest in its attributes, NULL last."""
    rows = log.select(*PROFILE_COLUMNS, "update_time")
    return latest_per_key(rows, [PROFILE_KEY, "update_time"], [F.col(c).asc_nulls_last() for c in ATTRIBUTES])


def _repeats_previous(columns: tuple[str, ...], window) -> Column:
    """Whether a row equals the one before it in ``window``, NULL equal to NULL; false for the first."""
    same = F.coalesce(F.lag(F.lit(True)).over(window), F.lit(False))
    for column in columns:
        same = same & F.col(column).eqNullSafe(F.lag(column).over(window))
    return same


def attribute_history(log: DataFrame) -> DataFrame:
    """Each customer's attributes as intervals ``[valid_from, valid_to)``, the last one open.

    Runs that sent the same values one after another are one interval; values that return later start another.
    """
    in_time = Window.partitionBy(PROFILE_KEY).orderBy("update_time")
    starts = sent_per_run(log).withColumn("repeats", _repeats_previous(ATTRIBUTES, in_time)).where(~F.col("repeats"))
    return starts.select(
        *PROFILE_COLUMNS,
        F.col("update_time").alias("valid_from"),
        F.lead("update_time").over(in_time).alias("valid_to"),
    )


def as_fields(rows: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Rows in long form: the columns ``keep``, the attribute's name as ``field``, and its value as text."""
    texts = rows.select(*keep, *[F.col(c).cast("string").alias(c) for c in ATTRIBUTES])
    return texts.unpivot(keep, list(ATTRIBUTES), "field", value)


def flapping_attributes(log: DataFrame, least_values: int = 4) -> DataFrame:
    """Stretches in which a customer's attribute alternated between two values, ``least_values`` of them or more.

    A value that equals the last but one goes on alternating, so a stretch is a run of such values with the two before it.
    """
    in_time = Window.partitionBy(PROFILE_KEY, "field").orderBy("update_time")
    values = as_fields(sent_per_run(log), [PROFILE_KEY, "update_time"])
    values = values.withColumn("repeats", _repeats_previous(("value",), in_time)).where(~F.col("repeats"))
    goes_on = F.lag(F.lit(True), 2).over(in_time).isNotNull() & F.col("value").eqNullSafe(F.lag("value", 2).over(in_time))
    marked = values.select(
        PROFILE_KEY,
        "field",
        "update_time",
        goes_on.alias("goes_on"),
        F.struct(
            "update_time",
            F.lag("value", 2).over(in_time).alias("first_value"),
            F.lag("value").over(in_time).alias("second_value"),
            F.lag("update_time", 2).over(in_time).alias("started_at"),
        ).alias("opening"),
    )
    stretch = F.sum((~F.col("goes_on")).cast("int")).over(in_time)
    return (
        marked.withColumn("stretch", stretch)
        .where("goes_on")
        .groupBy(PROFILE_KEY, "field", "stretch")
        .agg(F.min("opening").alias("opening"), F.count("*").alias("n"), F.max("update_time").alias("ended_at"))
        .where(F.col("n") + 2 >= least_values)
        .select(
            PROFILE_KEY,
            "field",
            "opening.first_value",
            "opening.second_value",
            (F.col("n") + 1).alias("switches"),
            "opening.started_at",
            "ended_at",
        )
    )


def trace_crm_discrepancies(snapshot: DataFrame, daily: DataFrame, log: DataFrame) -> DataFrame:
    """Fields in which the stored snapshot and the CRM's export differ, with what was last sent and who departs from it.

    Every stored row of a customer is paired with every exported one.  ``cause`` is ``crm_differs`` if the stored
    value was sent, ``snapshot_differs`` if the exported one was, else ``both_differ``; ``not_logged`` if nothing was.
    """
    pairs = None
    for rows, value in ((snapshot, "stored_value"), (daily, "crm_value")):
        known = as_fields(rows.where(F.col(PROFILE_KEY).isNotNull()), [PROFILE_KEY], value).distinct()
        pairs = known if pairs is None else pairs.join(known, [PROFILE_KEY, "field"])
    differing = pairs.where(~F.col("stored_value").eqNullSafe(F.col("crm_value")))
    sent = as_fields(last_sent(log), [PROFILE_KEY, "update_time"], "sent_value").withColumnRenamed("update_time", "sent_at")
    cause = (
        F.when(F.col("logged").isNull(), "not_logged")
        .when(F.col("sent_value").eqNullSafe(F.col("stored_value")), "crm_differs")
        .when(F.col("sent_value").eqNullSafe(F.col("crm_value")), "snapshot_differs")
        .otherwise("both_differ")
    )
    return differing.join(sent.withColumn("logged", F.lit(True)), [PROFILE_KEY, "field"], "left").select(
        PROFILE_KEY, "field", "stored_value", "crm_value", "sent_value", "sent_at", cause.alias("cause")
    )


# ---------------------------------------------------------------------------
# What these queries return, stated in SQL (DuckDB dialect).

_ATTRS = ", ".join(ATTRIBUTES)
_NULLS_LAST = ", ".join(f"{c} ASC NULLS LAST" for c in ATTRIBUTES)

HISTORY_CTES = {
    "per_run": f"""SELECT wallet_username, {_ATTRS}, update_time FROM (
  SELECT *, row_number() OVER (PARTITION BY wallet_username, update_time ORDER BY {_NULLS_LAST}) AS rn FROM change_log
) WHERE rn = 1""",
}

ATTRIBUTE_HISTORY_SQL = with_ctes(
    {
        **HISTORY_CTES,
        "marked": f"""SELECT *, lag(({_ATTRS})) OVER w IS NOT DISTINCT FROM ({_ATTRS}) AND lag(1) OVER w IS NOT NULL AS same
FROM per_run WINDOW w AS (PARTITION BY wallet_username ORDER BY update_time)""",
    },
    f"""SELECT wallet_username, {_ATTRS}, update_time AS valid_from,
       lead(update_time) OVER (PARTITION BY wallet_username ORDER BY update_time) AS valid_to
FROM marked WHERE NOT same""",
)

_FIELD_ROWS = " UNION ALL ".join(
    f"SELECT wallet_username, update_time, '{c}' AS field, CAST({c} AS VARCHAR) AS v FROM {{table}}" for c in ATTRIBUTES
)

FLAPPING_ATTRIBUTES_SQL = with_ctes(
    {
        **HISTORY_CTES,
        "long": _FIELD_ROWS.format(table="per_run"),
        "entries": """SELECT *, row_number() OVER (PARTITION BY wallet_username, field ORDER BY update_time) AS i FROM (
  SELECT *, lag(v) OVER w IS NOT DISTINCT FROM v AND lag(1) OVER w IS NOT NULL AS same
  FROM long WINDOW w AS (PARTITION BY wallet_username, field ORDER BY update_time)) WHERE NOT same""",
        "alternating": """SELECT e.*, e.i - row_number() OVER (PARTITION BY e.wallet_username, e.field ORDER BY e.i) AS stretch
FROM entries e JOIN entries p ON p.wallet_username = e.wallet_username AND p.field = e.field AND p.i = e.i - 2
WHERE p.v IS NOT DISTINCT FROM e.v""",
        "stretches": """SELECT wallet_username, field, min(i) - 2 AS a, max(i) AS b FROM alternating
GROUP BY wallet_username, field, stretch HAVING count(*) >= 2""",
    },
    """SELECT s.wallet_username, s.field, f.v AS first_value, n.v AS second_value, s.b - s.a AS switches,
       f.update_time AS started_at, l.update_time AS ended_at
FROM stretches s
JOIN entries f ON f.wallet_username = s.wallet_username AND f.field = s.field AND f.i = s.a
JOIN entries n ON n.wallet_username = s.wallet_username AND n.field = s.field AND n.i = s.a + 1
JOIN entries l ON l.wallet_username = s.wallet_username AND l.field = s.field AND l.i = s.b""",
)

TRACE_CRM_DISCREPANCIES_SQL = with_ctes(
    {
        "newest": f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wallet_username
  ORDER BY update_time DESC NULLS LAST, {_NULLS_LAST}, status ASC NULLS LAST) AS rn FROM change_log) WHERE rn = 1""",
        "pairs": " UNION ALL ".join(
            f"""SELECT s.wallet_username, '{c}' AS field, CAST(s.{c} AS VARCHAR) AS stored_value, CAST(d.{c} AS VARCHAR) AS crm_value,
  CAST(n.{c} AS VARCHAR) AS sent_value, n.update_time AS sent_at, n.rn IS NOT NULL AS logged
FROM attribute_snapshot s JOIN attribute_daily d ON d.wallet_username = s.wallet_username
LEFT JOIN newest n ON n.wallet_username = s.wallet_username
WHERE s.{c} IS DISTINCT FROM d.{c}"""
            for c in ATTRIBUTES
        ),
    },
    """SELECT DISTINCT wallet_username, field, stored_value, crm_value, sent_value, sent_at,
       CASE WHEN NOT logged THEN 'not_logged' WHEN sent_value IS NOT DISTINCT FROM stored_value THEN 'crm_differs'
            WHEN sent_value IS NOT DISTINCT FROM crm_value THEN 'snapshot_differs' ELSE 'both_differ' END AS cause
FROM pairs""",
)
