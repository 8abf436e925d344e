"""Intervals, switching values and discrepancies from small hand-written audit logs; all ids and values are made up."""

from __future__ import annotations

import datetime as dt

from attrsync.plans import exclusions, history
from attrsync.plans.profile import ProfileRules, eligible_users
from attrsync.sources import schemas
from tests import scenario as sc


def _hour(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, n)


def _log(spark, rows):
    """Audit rows from (wallet, hour, count, group)."""
    utc = dt.timezone.utc
    return spark.createDataFrame(
        [(w, "TRUE", None, n, g, None, _hour(h).replace(tzinfo=utc)) for w, h, n, g in rows], schemas.AUDIT_LOG
    )


def test_history_joins_equal_neighbours_only(spark):
    log = _log(spark, [("W1", 1, 0, None), ("W1", 2, 0, None), ("W1", 3, 0, "watch"), ("W1", 3, 0, "watch"), ("W1", 5, 0, None),
                       ("W2", 4, 2, "b"), ("W2", 4, 1, "c"), ("W2", 4, None, "a")])
    got = sorted((r.wallet_username, r.valid_from, r.valid_to, r.number_of_unclaimed_active_bonuses, r.group_type)
                 for r in history.attribute_history(log).collect())
    assert got == [
        ("W1", _hour(1), _hour(3), 0, None),
        ("W1", _hour(3), _hour(5), 0, "watch"),
        ("W1", _hour(5), None, 0, None),
        ("W2", _hour(4), None, 1, "c"),  # of the rows at one time, the smallest with NULL last
    ]


def test_flapping_needs_four_values_and_shares_ends(spark):
    groups = ["a", "b", "b", "a", "b", "c", "b", "c"]  # a b a b, then b c b c from the last b on
    rows = [("W1", i, 1, g) for i, g in enumerate(groups)]
    rows += [("W2", i, 1, g) for i, g in enumerate(["a", "b", "a", "c"])] + [("W3", i, 1, g) for i, g in enumerate([None, "x", None, "x"])]
    got = sorted(tuple(r) for r in history.flapping_attributes(_log(spark, rows)).collect())
    assert got == [
        ("W1", "group_type", "a", "b", 3, _hour(0), _hour(4)),
        ("W1", "group_type", "b", "c", 3, _hour(4), _hour(7)),
        ("W3", "group_type", None, "x", 3, _hour(0), _hour(3)),
    ]


def test_discrepancies_name_the_side_that_departs(spark):
    stored = [("W1", "TRUE", None, 1, "old"), ("W2", "TRUE", None, 1, "sent"), ("W3", "TRUE", None, 1, "x"), ("W4", "TRUE", None, 1, "x"), (None, "TRUE", None, 1, "x")]
    daily = [("W1", "sent", "TRUE", 1, None), ("W2", None, "TRUE", 1, None), ("W3", "y", "TRUE", 1, None), ("W4", "y", "TRUE", 1, None), (None, "y", "TRUE", 1, None)]
    log = _log(spark, [("W1", 1, 1, "old"), ("W1", 2, 1, "sent"), ("W2", 1, 1, "sent"), ("W3", 1, 1, "z")])
    got = history.trace_crm_discrepancies(sc.snapshot(spark, stored), sc.daily(spark, daily + daily[:1]), log).collect()
    assert sorted((r.wallet_username, r.field, r.stored_value, r.crm_value, r.sent_value, r.cause) for r in got) == [
        ("W1", "group_type", "old", "sent", "sent", "snapshot_differs"),
        ("W2", "group_type", "sent", None, "sent", "crm_differs"),
        ("W3", "group_type", "x", "y", "z", "both_differ"),
        ("W4", "group_type", "x", "y", None, "not_logged"),
    ]


def test_exclusion_reasons_complete_the_eligible_accounts(spark):
    sources, rules = sc.sources(spark, sc.USERS + sc.USERS[3:4]), ProfileRules(as_of=sc.AS_OF)
    got = exclusions.exclusion_reasons(sources.accounts, sources.crm, rules)
    failed = sorted((r.username, "".join(c[0] for c in exclusions.CONDITIONS if r[c])) for r in got.collect())
    assert failed == [("ACME_d", "e"), ("ACME_d", "e"), ("ACME_e", "e"), ("ACME_f", "s"), ("ACME_h", "u"), ("ACME_i", "u"), ("acme_g", "o")]
    assert len(failed) + eligible_users(sources.accounts, sources.crm, rules).count() == len(sc.USERS) + 1


def test_near_misses_differ_in_case_and_white_space_only(spark):
    wallets = ["W01", "W01", "W02", "W03", " ", None, "WÉ"]
    ids = ["w 01 ", "W01\n", "W01\n", "W02", "w02", "W04", " \t", None, "wé"]
    accounts = spark.createDataFrame([(w,) for w in wallets], "wallet_username string")
    crm = spark.createDataFrame([(i,) for i in ids], "PlayerID string")
    got = sorted(tuple(r) for r in exclusions.crm_id_near_misses(accounts, crm).collect())
    assert got == [("W01", "W01\n", 2, 2), ("W01", "w 01 ", 2, 1)]
