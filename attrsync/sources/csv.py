"""Headerless CSV loads that give back exactly the rows that went in.

Written: NULL as an empty unquoted field, an empty string as ``""``, quotes
doubled, blanks kept, timestamps as ISO-8601 with microseconds and ``Z``.
Read back with the table's schema, ``multiLine`` for embedded line breaks
and an unquoted empty field read as NULL.  (A read-side NULL token is needed
so that a quoted ``""`` stays an empty string; the token is a control-char
string no real value is expected to equal.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
_WRITE = {**_COMMON, "nullValue": "", "emptyValue": '""'}
_READ = {
    **_COMMON,
    "nullValue": "\u0000attrsync-null\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, location: str) -> None:
    """Write ``df`` as headerless CSV files under a new folder ``location``."""
    df.write.options(**_WRITE).mode("errorifexists").csv(location)


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read headerless CSV written by :func:`write_csv` with the given schema."""
    return spark.read.schema(schema).options(**_READ).csv(location)


def csv_round_trip(df: DataFrame, location: str) -> DataFrame:
    """Load ``df`` through CSV text at ``location`` and return the rows read back."""
    write_csv(df, location)
    return read_csv(df.sparkSession, location, df.schema)
