"""Column functions: validity-bound parsing, flag text and cell override."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attrsync.functions import bool_to_text, override_if_different, parse_bound

UTC = dt.timezone.utc

BOUNDS = [
    ("2024-06-15", dt.datetime(2024, 6, 15)),
    ("2024-6-5", dt.datetime(2024, 6, 5)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("2024-01-01 00:00:00+02:00", dt.datetime(2023, 12, 31, 22)),
    ("2024-01-01T00:00:00Z", dt.datetime(2024, 1, 1)),
    ("2024-01-01 7:05:09.25", dt.datetime(2024, 1, 1, 7, 5, 9, 250000)),
    ("2024-01-01 23:59:59.1234567", dt.datetime(2024, 1, 1, 23, 59, 59, 123456)),
    ("2024-01-01T10:00:00-18:00", dt.datetime(2024, 1, 2, 4)),
    ("2024-01-01Z", dt.datetime(2024, 1, 1)),
    ("2024-02-30", None),
    ("2023-02-29", None),
    ("2024-13-01", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-01 12:60:00", None),
    ("2024-01-01 12:00:60", None),
    ("2024-01-01T10:00:00+18:01", None),
    (" 2024-01-01", None),
    ("2024-01-01 ", None),
    ("2024-01-01\n", None),
    ("10/07/2023", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_parse_bound(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in BOUNDS], "t string")
        got = {
            r["t"]: r["p"]
            for r in df.select("t", F.unix_micros(parse_bound(F.col("t"))).alias("p")).collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for text, want in BOUNDS:
        expected = None if want is None else int(want.replace(tzinfo=UTC).timestamp() * 1_000_000)
        assert got[text] == expected, text


def test_bool_to_text_and_override(spark):
    df = spark.createDataFrame(
        [(True, "a", "b"), (False, None, "b"), (None, "a", None), (None, "a", "a")],
        "flag boolean, new string, old string",
    )
    rows = df.select(
        bool_to_text(F.col("flag")).alias("text"),
        override_if_different(F.col("new"), F.col("old")).alias("cell"),
    ).collect()
    assert [r.text for r in rows] == ["TRUE", "FALSE", "FALSE", "FALSE"]
    assert [r.cell for r in rows] == ["a", "b", None, "a"]
