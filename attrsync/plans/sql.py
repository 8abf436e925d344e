"""Helpers for the DuckDB statements that state what the plans return.

Each plan module keeps, beside its code, a SQL constant per query that says
in plain SQL what the query computes over the same tables.  The test suite
runs those statements on DuckDB and compares them with the Spark plans.  They
use the run instant 2024-06-15 12:00:00 UTC, brand ``ACME`` and
tombstone ``deleted:gdpr``.
"""

from __future__ import annotations

# The bound grammar of attrsync.functions.columns.BOUND_PATTERN, for a full match.
DUCK_BOUND_PATTERN = (
    r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?"
)


def with_ctes(ctes: dict[str, str], final: str) -> str:
    """``WITH name AS (body), ... final``."""
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"


def duck_bound(column: str) -> str:
    """DuckDB expression parsing a validity bound into a UTC TIMESTAMP, NULL if invalid.

    Same grammar as :func:`attrsync.functions.parse_bound`: offsets up to 18:00.
    """
    p = DUCK_BOUND_PATTERN

    def g(i: int) -> str:
        return f"regexp_extract({column}, '{p}', {i})"

    def n(i: int) -> str:
        return f"coalesce(CAST(nullif({g(i)}, '') AS BIGINT), 0)"

    zone = g(8)
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS BIGINT) * 60 + CAST(substr({zone}, 5, 2) AS BIGINT)) END)"
    )
    zone_ok = (
        f"({zone} IN ('', 'Z') OR (CAST(substr({zone}, 5, 2) AS INT) <= 59 "
        f"AND CAST(substr({zone}, 2, 2) AS INT) * 60 + CAST(substr({zone}, 5, 2) AS INT) <= 1080))"
    )
    micros = f"CAST(substr({g(7)} || '0000000', 2, 6) AS BIGINT)"
    valid = (
        f"regexp_full_match({column}, '{p}') "
        f"AND try_strptime(printf('%04d-%02d-%02d', {n(1)}, {n(2)}, {n(3)}), '%Y-%m-%d') IS NOT NULL "
        f"AND {n(4)} <= 23 AND {n(5)} <= 59 AND {n(6)} <= 59 AND {zone_ok}"
    )
    stamp = (
        f"make_timestamp(epoch_us(make_timestamp({n(1)}, {n(2)}, {n(3)}, {n(4)}, {n(5)}, "
        f"CAST({n(6)} AS DOUBLE))) + {micros} - {offset} * 60000000)"
    )
    return f"(CASE WHEN {valid} THEN {stamp} END)"
