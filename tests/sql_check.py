"""Run the SQL statements of the plans on DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_columns: bool):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if json_columns and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    return value


def rows_of_duck(con, sql: str, columns: list[str], json_cols=()) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        record = dict(zip(names, row))
        out[tuple(_norm(record[c], c in json_cols) for c in columns)] += 1
    return out


def rows_of_spark(df, json_cols=()) -> Counter:
    columns = df.columns
    out = Counter()
    for row in df.collect():
        out[tuple(_norm(row[c], c in json_cols) for c in columns)] += 1
    return out


def assert_same(df, con, sql: str, json_cols=()):
    got = rows_of_spark(df, json_cols)
    want = rows_of_duck(con, sql, df.columns, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
