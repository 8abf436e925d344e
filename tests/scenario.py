"""A small hand-written scenario: every filter, NULL rule and boundary of one run.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from attrsync.sources import schemas
from attrsync.sources.tables import Sources

AS_OF = dt.datetime(2024, 3, 10, 12, 0, tzinfo=dt.timezone.utc)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


USERS = [
    # username, wallet, name, signup, bonuses_not_allowed, has_reached_any_limit
    ("ACME_a", "W1", "a", "2024-01-01 00:00:00", True, False),  # changed
    ("ACME_b", "W2", "b", "2024-03-09 23:59:59", None, None),  # last eligible second, unchanged
    ("ACME_c", "W3", "c", "2024-01-01 00:00:00", False, True),  # new key
    ("ACME_d", "W4", "deleted:gdpr", "2024-01-01 00:00:00", False, False),  # erased
    ("ACME_e", "W5", None, "2024-01-01 00:00:00", False, False),  # NULL name
    ("ACME_f", "W6", "f", "2024-03-10 00:00:00", False, False),  # signed up today
    ("acme_g", "W7", "g", "2024-01-01 00:00:00", False, False),  # brand is case-sensitive
    ("ACME_h", "W8", "h", "2024-01-01 00:00:00", False, False),  # unknown to the CRM
    ("ACME_i", None, "i", "2024-01-01 00:00:00", False, False),  # NULL key
]
KNOWN = ["W1", "W1", "W2", "W3", "W4", "W5", "W6", "W7", None]
REVIEWS = [
    ("ACME_a", "watch", "auto", "2024-03-01 00:00:00"),
    ("ACME_a", "cleared", "manual", "2024-03-05 00:00:00"),
    ("ACME_a", "stale", "auto", None),
    ("ACME_c", "watch", "auto", "2024-03-01 00:00:00"),
    ("ACME_c", None, "auto", "2024-03-02 00:00:00"),
]
BONUSES = [
    ("ACME_a", "t1", "2024-03-01", "2024-04-01", 0),
    ("ACME_a", "t1", "2024-03-01", "2024-04-01", 1),  # claims the grant above
    ("ACME_a", "t1", "2024-03-02", "2024-04-01", 0),  # other date: another grant
    ("ACME_a", "t2", "2024-03-01", "2024-04-01", None),  # NULL is not a claim
    ("ACME_a", "t3", "n/a", "2024-04-01", 0),  # unparsable
    ("ACME_a", "t4", "2024-03-10 12:00:00", "2024-04-01", 0),  # starts at the instant
    ("ACME_a", "t5", "2024-03-01", "2024-03-10 12:00:00", 0),  # ends at the instant
    ("ACME_c", "t1", "2024-03-01", "2024-03-05", 1),  # expired claim row
    ("ACME_c", "t1", "2024-03-01", "2024-04-01", 0),  # so this grant counts
]
SNAPSHOT = [
    ("W1", "FALSE", False, 2, "watch"),
    ("W2", "FALSE", None, 0, "-"),
    ("W4", "FALSE", False, 0, "-"),
]
DAILY = [
    # wallet, group_type, bonuses_not_allowed, count, limit (the export's column order)
    ("W1", "watch", "TRUE", 5, None),
    ("W1", "watch", "TRUE", 5, None),
    ("W2", "-", "FALSE", 0, True),
    ("W9", "watch", "TRUE", 1, True),
]

EXPECTED_PROFILE = [
    ("W1", "TRUE", False, 2, "cleared"),
    ("W2", "FALSE", None, 0, "-"),
    ("W3", "FALSE", True, 1, "-"),
]
EXPECTED_RECONCILED = [
    ("W1", "TRUE", False, 5, "watch"),
    ("W2", "FALSE", None, 0, "-"),
    ("W4", "FALSE", False, 0, "-"),
]


def sources(spark, users=USERS) -> Sources:
    now = ts("2024-03-10 00:00:00")
    return Sources(
        accounts=spark.createDataFrame(
            [(u, w, n, ts(s), b, h, now) for u, w, n, s, b, h in users], schemas.PLAYER_ACCOUNTS
        ),
        crm=spark.createDataFrame([(k, now, "acme") for k in KNOWN], schemas.CRM_CUSTOMERS),
        reviews=spark.createDataFrame([(u, g, e, ts(t)) for u, g, e, t in REVIEWS], schemas.REVIEW_HISTORY),
        bonuses=spark.createDataFrame([(*row, now) for row in BONUSES], schemas.BONUS_LEDGER),
    )


def snapshot(spark, rows=SNAPSHOT):
    return spark.createDataFrame(rows, schemas.PROFILE)


def daily(spark, rows=DAILY):
    return spark.createDataFrame(rows, schemas.ATTRIBUTE_DAILY)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
