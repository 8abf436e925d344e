"""Headerless CSV loads give back exactly the rows that went in."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from attrsync.sources import schemas
from attrsync.sources.csv import csv_round_trip
from attrsync.sources.store import work_dir
from attrsync.sources.tables import load_table
from tests.conftest import data_folder


def test_awkward_values_survive(spark):
    when = dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [  # made-up accounts with awkward text
        (None, "", "  two  blanks  ", when, None, True, None),
        ('q"uote', "a,b", "line\nbreak\r\n", None, False, None, when),
        ("\\", '\\"', "漢字 ünï", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), True, False, when),
        ("null", "NULL", " ", when, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.PLAYER_ACCOUNTS)
    back = csv_round_trip(df, work_dir(spark, "csv"))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_odd_accounts_survive(spark):
    df = load_table(spark, data_folder("odd"), "player_accounts")
    back = csv_round_trip(df, work_dir(spark, "csv"))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
