"""Unclaimed bonus counts that change as time passes, though no ledger row arrives.

Time is a stream of its own: every row of the clock is an instant at which counts are renewed, and a
micro-batch of instants writes a row for every username whose count differs from the one before.
In production the clock is Spark's ``rate`` source; a folder of instants replays or rehearses a period.

A grant counts during one interval: from its start, or from the end of its last claim, to the end of its
last row.  So it changes a count at most twice, however many instants pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from attrsync.functions import parse_bound
from attrsync.operators.rows import latest_per_key
from attrsync.plans.sql import duck_bound, with_ctes
from attrsync.sources.store import Table
from attrsync.streaming.bonus import GRANT_KEYS, GRANTS, STATE_KEYS
from attrsync.streaming.state import current_state, open_state, run_to_end, stream_id

COUNT = "number_of_unclaimed_active_bonuses"
COUNT_CHANGES = StructType(
    [StructField("username", StringType()), StructField("changed_at", TimestampType()), StructField(COUNT, LongType())]
)


def counted_intervals(grants: DataFrame) -> DataFrame:
    """(username, after, not_before, before) per grant: when it is active and none of its active rows is a claim.

    All rows of a grant start at once and differ in their end, so claims hide it until the last of them has ended.
    """
    start, end = parse_bound(F.col("insert_date")), parse_bound(F.col("expiration_date"))
    rows = grants.withColumn("start", start).withColumn("stop", end).where("start < stop")
    return (
        rows.groupBy(*GRANT_KEYS, "start")
        .agg(F.max(F.when(F.col("claimed") == 1, F.col("stop"))).alias("not_before"), F.max("stop").alias("before"))
        .select("username", F.col("start").alias("after"), "not_before", "before")
    )


def renewed_counts(grants: DataFrame, known: DataFrame, instants: list[dt.datetime]) -> DataFrame:
    """Counts that differ from the instant before; for the first, from the newest row in ``known``."""
    ticks = F.array(*[F.lit(t) for t in instants])
    early = F.filter(ticks, lambda t: (t <= F.col("after")) | F.coalesce(t < F.col("not_before"), F.lit(False)))
    first, end = F.size(early), F.size(F.filter(ticks, lambda t: t < F.col("before")))
    counted = counted_intervals(grants).select("username", first.alias("first"), end.alias("end")).where("first < end")
    step = F.explode(F.array(F.struct(F.col("first").alias("tick"), F.lit(1).alias("by")), F.struct(F.col("end").alias("tick"), F.lit(-1).alias("by"))))
    steps = counted.select("username", step.alias("s")).select("username", "s.tick", F.col("s.by").alias("by"), F.col("s.by").alias("differs"))
    newest = latest_per_key(known, "username", [F.col("changed_at").desc()])
    before = newest.select("username", F.lit(0).alias("tick"), F.lit(0).alias("by"), (-F.col(COUNT)).alias("differs"))
    sums = steps.where(F.col("tick") < len(instants)).unionByName(before).groupBy("username", "tick").agg(F.sum("by").alias("by"), F.sum("differs").alias("differs"))
    so_far = Window.partitionBy("username").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sums.withColumn(COUNT, F.sum("by").over(so_far))
        .where("differs <> 0")
        .select("username", F.get(ticks, F.col("tick")).alias("changed_at"), COUNT)
    )


def stream_count_changes(spark: SparkSession, clock: DataFrame, grants: Table, changes: Table, checkpoint: str) -> DataFrame:
    """Renew the counts at every ``instant`` that the stream ``clock`` brings; return all changes so far.

    ``grants`` is the state that :func:`attrsync.streaming.bonus.stream_grants` maintains; rows that arrived since the
    last instant count from the next one on.  A micro-batch appends its changes once, however often it is repeated.
    """
    if not changes.exists():
        changes.replace(spark.createDataFrame([], COUNT_CHANGES))
    state, name = open_state(spark, grants, GRANTS), stream_id(checkpoint)

    def renew(batch: DataFrame, batch_id: int) -> None:
        instants = sorted(r.instant.astimezone(dt.timezone.utc) for r in batch.select("instant").distinct().collect())
        if instants:
            counts = renewed_counts(current_state(state, STATE_KEYS), changes.read(), instants)
            changes.append(counts, tag=f"stream-{name}-{batch_id}")

    run_to_end(clock.writeStream.foreachBatch(renew), checkpoint)
    return changes.read()


# ---------------------------------------------------------------------------
# What the counts' changes over one day are, stated in SQL (DuckDB dialect).

_BOUNDS = f"SELECT *, {duck_bound('insert_date')} AS starts, {duck_bound('expiration_date')} AS ends FROM bonus_ledger"

BONUS_EXPIRY_SQL = with_ctes(
    {
        "ticks": "SELECT unnest(range(0, 25)) AS i, TIMESTAMP '2024-06-15 12:00:00' + i * INTERVAL 1 HOUR AS t",
        "bounds": _BOUNDS,
        "groups": """SELECT i, username, tag_name, insert_date, count(*) FILTER (WHERE is_bonus_claimed = 1) AS claims
FROM bounds JOIN ticks ON starts < t AND t < ends GROUP BY ALL""",
        "counts": "SELECT i, username, count(*) FILTER (WHERE claims = 0) AS n FROM groups GROUP BY ALL",
        "every": """SELECT u.username, t.i, t.t, coalesce(c.n, 0) AS n
FROM (SELECT DISTINCT username FROM counts) u CROSS JOIN ticks t LEFT JOIN counts c ON c.username = u.username AND c.i = t.i""",
    },
    """SELECT username, t AS changed_at, n AS number_of_unclaimed_active_bonuses FROM (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY username ORDER BY i), 0) AS earlier FROM every) WHERE n <> earlier""",
)
