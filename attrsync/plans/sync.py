"""The hourly sync, the resend-all variant, the daily reconciliation and replays.

State lives in a :class:`SyncStore`: folder-backed tables for the snapshot,
the change table, the audit log, the payloads and the receipts.  A run:

1. reads the latest complete snapshot and builds the profile;
2. counts every row value on both sides in one shuffle and checkpoints the
   counts (the change rows and all run figures come from them);
3. in ``changed`` mode refuses keys with two different change rows, before
   anything is written or sent;
4. replaces the change table and appends the changes to the audit log
   (tagged by run, so a restarted run appends once);
5. builds one body per balanced batch, sends the batches not yet accepted in
   this run, and writes their receipts in the same, single action;
6. writes the snapshot, with the changes of accepted batches folded in, as a
   complete new version, which readers see only once it is complete (a run
   with nothing accepted leaves the stored version).

Restarting a stopped run with the same instant ends in the state of one
uninterrupted run: the changes are recomputed against the latest complete
snapshot, accepted batches are skipped, the rest are sent again.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from attrsync import PROFILE_COLUMNS, PROFILE_KEY
from attrsync.functions import as_utc
from attrsync.operators.batches import assign_batches
from attrsync.operators.reshape import build_payloads
from attrsync.operators.rows import anti_join_keys, latest_per_key
from attrsync.plans.changes import (
    CHANGE_MODES,
    audit_rows,
    changes_from_counts,
    conflicting_keys,
    reconcile_daily,
    upsert_snapshot,
    value_counts,
)
from attrsync.plans.profile import ProfileRules, build_profile
from attrsync.plans.reports import daily_conflict_keys
from attrsync.sources import schemas
from attrsync.sources.crm import REFUSALS, push_around_refusals, push_batches
from attrsync.sources.store import Table
from attrsync.sources.tables import Sources

log = logging.getLogger(__name__)

PAYLOADS = StructType(
    [
        StructField("batch_id", IntegerType(), True),
        StructField("n_customers", LongType(), True),
        StructField("n_rows", LongType(), True),
        StructField("body", StringType(), True),
    ]
)

OUTBOUND_FIELDS = {
    "bonuses_not_allowed": "DO_NOT_ALLOW_BONUS",
    "has_reached_any_limit": "HAS_REACHED_ANY_LIMIT",
    "number_of_unclaimed_active_bonuses": "NUMBER_OF_UNCLAIMED_ACTIVE_BONUSES",
    "group_type": "UR_PLAYERS",
}
"""Attribute column to the CRM's field name, in body order."""


class ConflictingChangesError(RuntimeError):
    """A customer has two different change rows; they would displace each other every run.

    ``figures`` holds the run's volumes up to the refusal; nothing was written or sent.
    """

    def __init__(self, message: str, figures: dict[str, int] | None = None):
        super().__init__(message)
        self.figures = dict(figures or {})


class SyncStore:
    """The tables one sync job keeps under a root folder.

    Every run with accepted changes leaves one complete new version of the
    snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = Table(spark, f"{self.root}/snapshot", schemas.PROFILE)
        self.changes = Table(spark, f"{self.root}/changes", schemas.PROFILE)
        self.audit_log = Table(spark, f"{self.root}/audit_log", schemas.AUDIT_LOG)
        self.payloads = Table(spark, f"{self.root}/payloads", PAYLOADS)
        self.receipts = Table(spark, f"{self.root}/receipts", schemas.RECEIPTS)
        self.deliveries = Table(spark, f"{self.root}/deliveries", schemas.DELIVERIES)
        self.refused = Table(spark, f"{self.root}/refused", schemas.REFUSED_CHANGES)

    def compact(self) -> dict[str, int]:
        """Fold the audit log's hourly appends into one version; return its row counts before and after."""
        before = self.audit_log.read().count()
        return {"rows_before": before, "rows_after": self.audit_log.compact().count()}

    def initialise(self, snapshot: DataFrame, audit_log: DataFrame | None = None) -> SyncStore:
        """Start the store from existing snapshot and audit-log rows."""
        self.snapshot.replace(snapshot)
        self.audit_log.replace(audit_log if audit_log is not None else self.audit_log.read())
        self.receipts.replace(self.spark.createDataFrame([], schemas.RECEIPTS))
        return self


@dataclass
class RunReport:
    """What a run did: its figures, the receipts of its requests and the snapshot it left."""

    run: str
    figures: dict[str, int]
    receipts: DataFrame
    snapshot: DataFrame
    notes: list[str] = field(default_factory=list)


def run_tag(as_of: dt.datetime, mode: str) -> str:
    return f"run-{as_utc(as_of):%Y%m%dT%H%M%S%f}Z-{mode}"


def _accepted_outcome() -> F.Column:
    return F.col("outcome").isin("ok", "accepted")


def deliver_payloads(
    receipts: Table,
    payloads: DataFrame,
    transport,
    run: str,
    *,
    pause_s: float = 2.0,
    parallelism: int = 1,
    n_batches: int | None = None,
) -> DataFrame:
    """Send the payloads of ``run`` not yet accepted and return this run's receipts.

    Receipts are appended to ``receipts`` by the single action that sends,
    so reading them again sends nothing.  A batch whose identical body was
    answered 200 or 202 earlier in the same run is not sent again.  The
    pause applies only when the run has several batches.
    """
    done = (
        receipts.read()
        .where((F.col("run") == run) & _accepted_outcome())
        .select("batch_id", "body_sha256")
    )
    hashed = payloads.withColumn("body_sha256", F.sha2("body", 256))
    pending = hashed.join(done, ["batch_id", "body_sha256"], "left_anti").drop("body_sha256")
    several = (n_batches if n_batches is not None else payloads.limit(2).count()) > 1
    sent = push_batches(pending, transport, pause_s if several else 0.0, parallelism)
    receipts.append(sent.withColumn("run", F.lit(run)))
    current = hashed.select("batch_id", "body_sha256")
    own = receipts.read().where(F.col("run") == run).join(current, ["batch_id", "body_sha256"], "left_semi")
    # A batch is sent again only while no attempt was accepted, so an accepted receipt is its last.
    return latest_per_key(own, ["batch_id"], [_accepted_outcome().desc()])


def sync_run(
    store: SyncStore,
    sources: Sources,
    transport,
    as_of: dt.datetime,
    *,
    mode: str = "changed",
    rules: ProfileRules | None = None,
    max_keys: int = 1000,
    callback_url: str,
    fields: dict[str, str] = OUTBOUND_FIELDS,
    pause_s: float = 2.0,
    parallelism: int = 1,
) -> RunReport:
    """One hourly run; see the module documentation for the steps."""
    if mode not in CHANGE_MODES:
        raise ValueError(f"unknown change mode {mode!r}; expected one of {CHANGE_MODES}")
    spark = store.spark
    rules = replace(rules, as_of=as_of) if rules else ProfileRules(as_of=as_of)
    run = run_tag(as_of, mode)
    key = PROFILE_KEY

    snapshot = store.snapshot.read()
    profile = build_profile(sources, rules)
    counts = value_counts(profile, snapshot).checkpoint()
    changes = changes_from_counts(counts, mode)
    row = counts.agg(
        F.coalesce(F.sum("_n_stored"), F.lit(0)).alias("snapshot_rows"),
        F.coalesce(F.sum("_n_current"), F.lit(0)).alias("profile_rows"),
        F.coalesce(F.sum(F.when(F.col("_n_current") >= 2, F.col("_n_current"))), F.lit(0)).alias(
            "repeated_profile_rows"
        ),
    ).first()
    figures = {name: int(row[name]) for name in row.asDict()}
    if mode == "changed":
        clash = conflicting_keys(changes, key).limit(5).collect()
        if clash:
            raise ConflictingChangesError(
                f"{run}: customers with several different change rows, e.g. "
                + ", ".join(str(r[key]) for r in clash),
                figures,
            )

    changes = store.changes.replace(changes)
    store.audit_log.append(audit_rows(changes, as_of), tag=run)
    change_figures = changes.agg(
        F.count(F.lit(1)).alias("change_rows"), F.count_distinct(F.col(key)).alias("changed_customers")
    ).first()
    figures.update({k: int(v) for k, v in change_figures.asDict().items()})

    empty_receipts = spark.createDataFrame([], schemas.RECEIPTS)
    accepted_changes: DataFrame | None
    if figures["change_rows"] == 0:
        figures.update(batches=0, accepted_batches=0)
        store.payloads.replace(spark.createDataFrame([], PAYLOADS))
        receipts = empty_receipts
        accepted_changes = None
    else:
        batches = assign_batches(changes, key, max_keys)
        payloads = store.payloads.replace(
            build_payloads(changes, key, fields, callback_url, max_keys, batches=batches)
        )
        figures["batches"] = payloads.count()
        receipts = deliver_payloads(
            store.receipts,
            payloads,
            transport,
            run,
            pause_s=pause_s,
            parallelism=parallelism,
            n_batches=figures["batches"],
        )
        accepted = receipts.where(_accepted_outcome()).select("batch_id").distinct()
        figures["accepted_batches"] = accepted.count()
        accepted_keys = batches.join(accepted, "batch_id", "left_semi").select(key)
        accepted_changes = changes.join(accepted_keys, key, "left_semi")

    if figures["accepted_batches"] == 0:
        new_snapshot = store.snapshot.read()
    else:
        new_snapshot = store.snapshot.replace(upsert_snapshot(snapshot, accepted_changes, key))
    log.info("%s figures: %s", run, figures)
    return RunReport(run=run, figures=figures, receipts=receipts, snapshot=new_snapshot)


def deliver_around_refusals(
    store: SyncStore,
    changes: DataFrame,
    transport,
    as_of: dt.datetime,
    *,
    max_keys: int = 1000,
    callback_url: str,
    fields: dict[str, str] = OUTBOUND_FIELDS,
    pause_s: float = 2.0,
    parallelism: int = 1,
) -> DataFrame:
    """Deliver ``changes`` although the CRM refuses some customers; return (key, batch_id, accepted) per customer.

    Refused requests are halved until each refused customer stands alone.  Their change rows go to the table ``refused``
    with the CRM's answer, and the snapshot advances for all others.  A customer with several change rows is
    sent, accepted or refused with all of them.  Started again at the same instant, only customers not yet accepted are sent.
    """
    key, run = PROFILE_KEY, run_tag(as_of, "isolated")
    changes = store.changes.replace(changes)
    batches = assign_batches(changes, key, max_keys)
    if not store.deliveries.exists():
        store.deliveries.replace(store.spark.createDataFrame([], schemas.DELIVERIES))

    def answers() -> DataFrame:
        """The answer that settles each customer: an acceptance, or else the one for the smallest request."""
        own = store.deliveries.read().where(F.col("run") == run).withColumn(key, F.explode("customers"))
        return latest_per_key(own, key, [_accepted_outcome().desc(), F.col("n_customers")])

    done = answers().where(_accepted_outcome())
    pending = anti_join_keys(changes, done, key)
    payloads = store.payloads.replace(build_payloads(pending, key, fields, callback_url, max_keys, batches=batches))
    pause = pause_s if payloads.limit(2).count() > 1 else 0.0
    sent = push_around_refusals(payloads, transport, pause, parallelism)
    store.deliveries.append(sent.withColumn("run", F.lit(run)))

    settled = batches.select(key, "batch_id").join(
        answers().select(key, "n_customers", "status_code", "response", _accepted_outcome().alias("accepted")), key
    )
    alone = settled.where(~F.col("accepted") & (F.col("n_customers") == 1) & F.col("status_code").isin(*REFUSALS))
    store.refused.replace(changes.join(alone.select(key, "status_code", "response"), key))
    accepted = changes.join(settled.where("accepted").select(key), key, "left_semi")
    store.snapshot.replace(upsert_snapshot(store.snapshot.read(), accepted, key))
    return settled.select(key, "batch_id", "accepted")


def hourly_sync_run(store: SyncStore, sources: Sources, transport, as_of: dt.datetime, **options) -> RunReport:
    """The hourly run: send only new or differing rows; conflicting keys stop the run."""
    return sync_run(store, sources, transport, as_of, mode="changed", **options)


def full_resync_run(store: SyncStore, sources: Sources, transport, as_of: dt.datetime, **options) -> RunReport:
    """The hourly run in resend-all mode: every non-repeated profile row is sent and stored."""
    return sync_run(store, sources, transport, as_of, mode="full", **options)


def daily_reconcile_run(store: SyncStore, daily: DataFrame) -> RunReport:
    """Fold the CRM's daily export into the snapshot and store the result as a new version."""
    snapshot = store.snapshot.read()
    duplicated = daily_conflict_keys(snapshot, daily).count()
    if duplicated:
        log.warning("%d stored keys match two or more distinct daily rows; they are stored once per row", duplicated)
    new_snapshot = store.snapshot.replace(reconcile_daily(snapshot, daily, PROFILE_KEY, PROFILE_COLUMNS))
    return RunReport(
        run="daily-reconcile",
        figures={"daily_conflict_keys": duplicated},
        receipts=store.spark.createDataFrame([], schemas.RECEIPTS),
        snapshot=new_snapshot,
    )


def reconcile_then_sync_run(
    store: SyncStore, daily: DataFrame, sources: Sources, transport, as_of: dt.datetime, **options
) -> RunReport:
    """The early-morning run: store the reconciled snapshot, then run the hourly sync from it.

    A sync refused for conflicting changes leaves the reconciled snapshot stored.
    """
    reconciled = daily_reconcile_run(store, daily)
    report = hourly_sync_run(store, sources, transport, as_of, **options)
    report.figures.update(reconciled.figures)
    return report


@dataclass(frozen=True)
class PurgeReport:
    """Rows removed per table, and folders with older versions that the owner of the storage has to delete."""

    removed: dict[str, int]
    folders_left: list[str]


def erased_customers(accounts: DataFrame, tombstone: str) -> DataFrame:
    """Wallets all of whose accounts were erased; one that a living account shares is not among them."""
    erased = F.coalesce(F.col("name") == tombstone, F.lit(False))
    return (
        accounts.where(F.col("wallet_username").isNotNull())
        .groupBy(F.col("wallet_username").alias(PROFILE_KEY))
        .agg(F.bool_and(erased).alias("erased"))
        .where("erased")
        .select(PROFILE_KEY)
    )


def purge_erased_customers(store: SyncStore, accounts: DataFrame, tombstone: str) -> PurgeReport:
    """Remove erased customers from the stored snapshot and the audit log, older versions included.

    Both tables are written anew as complete versions.  Rows without a key, or whose key has no account, stay.
    A purge that stopped between the tables is simply run again.
    """
    erased = erased_customers(accounts, tombstone).checkpoint()
    removed, left = {}, []
    for name, table in (("attribute_snapshot", store.snapshot), ("change_log", store.audit_log)):
        before = table.read().count()
        left += table.purge(anti_join_keys(table.read(), erased, PROFILE_KEY))
        removed[name] = before - table.read().count()
    log.info("purged rows of erased customers: %s", removed)
    return PurgeReport(removed, left)


REPLAY_FIGURES = (
    "snapshot_rows",
    "profile_rows",
    "repeated_profile_rows",
    "change_rows",
    "changed_customers",
    "batches",
    "accepted_batches",
)
REPLAY_SCHEMA = StructType(
    [StructField("as_of", schemas.TimestampType(), False)]
    + [StructField(name, LongType(), True) for name in REPLAY_FIGURES]
    + [StructField("refused", schemas.BooleanType(), False)]
)


def replay_hourly_sync(
    store: SyncStore, sources: Sources, transport, instants: list[dt.datetime], **options
) -> DataFrame:
    """Run the hourly sync at each instant in order, each from the snapshot the previous left.

    Returns one row of figures per run.  A run refused for conflicting change
    rows changes nothing; it is recorded with ``refused`` set, the figures it
    reached and no batches, and the replay goes on.
    """
    rows = []
    for as_of in sorted(instants, key=as_utc):
        try:
            figures, refused = hourly_sync_run(store, sources, transport, as_of, **options).figures, False
        except ConflictingChangesError as error:
            figures, refused = {**error.figures, "batches": 0, "accepted_batches": 0}, True
        rows.append((as_utc(as_of), *[figures.get(name) for name in REPLAY_FIGURES], refused))
    return store.spark.createDataFrame(rows, REPLAY_SCHEMA)
