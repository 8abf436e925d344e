"""Reading tables: schema-checked Parquet reads, catalog tables and bound SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from attrsync.sources import schemas


class SchemaDriftError(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(found: StructType, declared: StructType, table: str = "table") -> None:
    """Raise :class:`SchemaDriftError` unless every declared column exists with its type.

    Extra stored columns are allowed; they are pruned by the read.
    """
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaDriftError(f"{table}: " + "; ".join(problems))


def is_path(name: str) -> bool:
    return "/" in name or ":" in name or name.endswith(".parquet")


def read_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Read a whole table, by Parquet path or catalog name, with a declared schema.

    The stored schema comes from file footers or the catalog, so the check
    costs no scan.  Column order follows the declaration.
    """
    if is_path(name):
        check_schema(spark.read.parquet(name).schema, schema, name)
        return spark.read.schema(schema).parquet(name)
    table = spark.table(name)
    check_schema(table.schema, schema, name)
    return table.select(*[table[f.name] for f in schema.fields])


def check_files(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise :class:`SchemaDriftError` if any file of a Parquet table lacks a declared column or retypes it.

    Spark takes a table's schema from one footer; here every file's footer is read, each by a small task.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda file: check_schema(spark.read.parquet(file).schema, schema, file), files))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole table as stored, by Parquet path or catalog name."""
    return spark.read.parquet(name) if is_path(name) else spark.table(name)


def run_sql(spark: SparkSession, statement: str, tables: dict[str, DataFrame], **args) -> DataFrame:
    """Run ``statement`` with table names bound as parameters.

    Each DataFrame in ``tables`` is registered as a temporary view and its
    view name is bound to the named parameter of the same key, which the
    statement uses as ``IDENTIFIER(:key)``; names are never spliced into the
    text.  Further keyword arguments are bound as value parameters.
    """
    bound = dict(args)
    for param, frame in tables.items():
        view = f"attrsync_{param}_{id(frame):x}"
        frame.createOrReplaceTempView(view)
        bound[param] = view
    return spark.sql(statement, args=bound)


@dataclass(frozen=True)
class Sources:
    """The four source tables of the profile."""

    accounts: DataFrame
    crm: DataFrame
    reviews: DataFrame
    bonuses: DataFrame


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with the table's declared schema."""
    return read_table(spark, table_path(folder, table), schemas.SOURCES[table])


def load_sources(spark: SparkSession, folder: str) -> Sources:
    """Read the four profile sources from a folder of Parquet tables."""
    return Sources(
        accounts=load_table(spark, folder, "player_accounts"),
        crm=load_table(spark, folder, "crm_customers"),
        reviews=load_table(spark, folder, "review_history"),
        bonuses=load_table(spark, folder, "bonus_ledger"),
    )
