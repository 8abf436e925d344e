"""The hand-written scenario end to end, plus small edge cases."""

from __future__ import annotations

import json

import pytest

from attrsync import PROFILE_COLUMNS
from attrsync.plans import changes as ch
from attrsync.plans.profile import ProfileRules, build_profile, eligible_users, latest_review
from tests import scenario as sc

RULES = ProfileRules(as_of=sc.AS_OF)
CALLBACK = "https://example.invalid/callback"


@pytest.fixture(scope="module")
def profile(spark):
    return build_profile(sc.sources(spark), RULES).cache()


def test_eligibility(spark):
    users = eligible_users(sc.sources(spark).accounts, sc.sources(spark).crm, RULES)
    assert sorted(r.username for r in users.collect()) == ["ACME_a", "ACME_b", "ACME_c"]


def test_latest_review_takes_newest_even_when_its_group_is_null(spark):
    got = {r.username: r.group_type for r in latest_review(sc.sources(spark).reviews, "ACME").collect()}
    assert got == {"ACME_a": "cleared", "ACME_c": None}


def test_profile(profile):
    assert sc.rows(profile) == sorted(sc.EXPECTED_PROFILE, key=repr)


def test_changes_in_both_modes(spark, profile):
    changed = ch.detect_changes(profile, sc.snapshot(spark), "changed")
    assert [r.wallet_username for r in changed.orderBy("wallet_username").collect()] == ["W1", "W3"]
    full = ch.detect_changes(profile, sc.snapshot(spark), "full")
    assert sc.rows(full) == sorted(sc.EXPECTED_PROFILE, key=repr)
    assert sc.rows(ch.detect_changes_full(profile)) == sorted(sc.EXPECTED_PROFILE, key=repr)


def test_upsert_keeps_stale_keys(spark, profile):
    for mode in ("changed", "full"):
        changes = ch.detect_changes(profile, sc.snapshot(spark), mode)
        upserted = ch.upsert_snapshot(sc.snapshot(spark), changes)
        assert sc.rows(upserted) == sorted(sc.EXPECTED_PROFILE + [("W4", "FALSE", False, 0, "-")], key=repr)


def test_reconcile(spark):
    reconciled = ch.reconcile_daily(sc.snapshot(spark), sc.daily(spark))
    assert reconciled.columns == list(PROFILE_COLUMNS)
    assert sc.rows(reconciled) == sorted(sc.EXPECTED_RECONCILED, key=repr)


def test_repeated_current_row_is_never_a_change(spark, profile):
    doubled = profile.unionByName(profile.where("wallet_username = 'W3'"))
    for mode in ("changed", "full"):
        keys = {r.wallet_username for r in ch.detect_changes(doubled, sc.snapshot(spark), mode).collect()}
        assert "W3" not in keys


def test_conflicting_daily_rows_double_and_null_keys_stay(spark):
    stored = sc.snapshot(spark, sc.SNAPSHOT + [(None, "TRUE", True, 9, "x")])
    export = sc.daily(spark, sc.DAILY + [("W1", "cleared", "TRUE", 5, None), (None, "y", "FALSE", 1, False)])
    reconciled = ch.reconcile_daily(stored, export)
    assert reconciled.where("wallet_username = 'W1'").count() == 2
    assert sc.rows(reconciled.where("wallet_username IS NULL")) == [(None, "TRUE", True, 9, "x")]
    upserted = ch.upsert_snapshot(stored, sc.snapshot(spark, [("W1", "TRUE", True, 1, "-")]))
    assert upserted.where("wallet_username IS NULL").count() == 1
