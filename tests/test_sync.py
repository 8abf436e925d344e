"""The hourly run against a fake endpoint: acceptance, failures, restarts and refusals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrsync.plans import sync
from attrsync.plans.profile import ProfileRules
from attrsync.sources.store import work_dir
from tests import scenario as sc

OPTIONS = dict(rules=ProfileRules(as_of=sc.AS_OF), callback_url="https://example.invalid/cb", pause_s=0.0)


class RefuseCustomer:
    """A fake endpoint answering 500 to any body that mentions one customer id."""

    def __init__(self, customer: str):
        self.customer = customer

    def send(self, body: str):
        if f'"{self.customer}"' in body:
            return 500, "refused"
        return 200, "ok"


def _store(spark):
    store = sync.SyncStore(spark, work_dir(spark, "sync-test"))
    return store.initialise(sc.snapshot(spark))


def test_no_changes_no_requests(spark):
    store = sync.SyncStore(spark, work_dir(spark, "sync-test")).initialise(
        spark.createDataFrame(sc.EXPECTED_PROFILE, sc.snapshot(spark).schema)
    )
    report = sync.hourly_sync_run(store, sc.sources(spark), RefuseCustomer("W1"), sc.AS_OF, **OPTIONS)
    assert report.figures["change_rows"] == 0 and report.figures["batches"] == 0
    assert store.receipts.read().count() == 0
    assert store.changes.read().count() == 0


def test_daily_reconcile_run_writes_a_new_version(spark):
    store = _store(spark)
    before = store.snapshot.live_commits()[-1].seq
    report = sync.daily_reconcile_run(store, sc.daily(spark))
    assert sc.rows(report.snapshot) == sorted(sc.EXPECTED_RECONCILED, key=repr)
    assert store.snapshot.live_commits()[-1].seq == before + 1


class StopAfter:
    """A fake endpoint that accepts ``n`` requests and then fails its task, stopping the run."""

    def __init__(self, n: int):
        self.n = n
        self.sent = 0

    def send(self, body: str):
        if self.sent >= self.n:
            raise RuntimeError("run stopped")
        self.sent += 1
        return 200, "ok"


class RefuseCustomers:
    """A fake endpoint that answers 400 to any request with one of some customers, and remembers nothing."""

    def __init__(self, *customers: str):
        self.customers = customers

    def send(self, body: str):
        return (400, "unknown customer") if any(f'"{c}"' in body for c in self.customers) else (200, "ok")


def test_purge_removes_wallets_without_a_living_account(spark):
    users = sc.USERS + [("OTHER_a", "W1", "deleted:gdpr", None, None, None)]
    store = sync.SyncStore(spark, work_dir(spark, "sync-test")).initialise(sc.snapshot(spark, [*sc.SNAPSHOT, (None, "TRUE", None, 1, "-"), ("W99", "TRUE", None, 1, "-")]))
    accounts = sc.sources(spark, users).accounts
    report = sync.purge_erased_customers(store, accounts, "deleted:gdpr")
    assert report.removed == {"attribute_snapshot": 1, "change_log": 0} and report.folders_left == []
    assert {r.wallet_username for r in store.snapshot.read().collect()} == {"W1", "W2", "W99", None}
    assert sync.purge_erased_customers(store, accounts, "deleted:gdpr").removed["attribute_snapshot"] == 0
