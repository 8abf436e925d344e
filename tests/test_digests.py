"""Digests of key ranges find exactly the ranges with a change; all rows are made up."""

from __future__ import annotations

from attrsync.plans.changes import detect_changes
from attrsync.plans.digests import detect_changes_by_digest, differing_ranges
from tests import scenario as sc


def test_only_ranges_with_a_change_are_compared(spark):
    rows = [(f"W{i}", "TRUE", None if i % 3 else False, i % 5, None if i % 7 else "watch") for i in range(2000)]
    stored = sc.snapshot(spark, rows + rows[:5] + [(None, "TRUE", None, 0, None)])
    changed = {3: ("W3", "TRUE", None, 4, None), 8: ("W8", None, None, 3, "TRUE"), 9: ("W9", "TRUE", False, 4, "new")}
    current = [changed.get(i, row) for i, row in enumerate(rows)] + rows[:5] + [(None, "TRUE", None, 0, None)]
    current = sc.snapshot(spark, current[::-1])
    assert differing_ranges(stored, current, ranges=1 << 16).count() == 3
    got = sc.rows(detect_changes_by_digest(current, stored))
    assert got == sc.rows(detect_changes(current, stored)) == sorted(changed.values(), key=repr)
    assert differing_ranges(stored, stored).count() == 0
    assert sc.rows(detect_changes_by_digest(current, stored.limit(0), ranges=4)) == sc.rows(detect_changes(current, stored.limit(0)))
