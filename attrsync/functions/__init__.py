"""Column expressions used by the plans; all are built-in Spark expressions."""

from attrsync.functions.columns import (
    as_utc,
    bool_to_text,
    day_start,
    instant,
    override_if_different,
    parse_bound,
)

__all__ = [
    "as_utc",
    "bool_to_text",
    "day_start",
    "instant",
    "override_if_different",
    "parse_bound",
]
