"""Scalar column expressions.

Everything here compiles to Catalyst expressions, so it runs inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A validity bound: a calendar date YYYY-M-D, optionally a space or "T" and
# H:MM:SS with an optional fraction, optionally "Z" or a +HH:MM / -HH:MM offset (up to 18:00).
# \z anchors at the very end (Java's $ would also accept a trailing newline).
BOUND_PATTERN = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{2}):(\d{2})(\.\d+)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


def as_utc(value: dt.datetime) -> dt.datetime:
    """Return ``value`` as an aware UTC datetime; naive values are taken as UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    return F.lit(as_utc(value))


def day_start(value: dt.datetime) -> dt.datetime:
    """Midnight UTC of the UTC calendar day holding ``value``."""
    utc = as_utc(value)
    return dt.datetime(utc.year, utc.month, utc.day, tzinfo=dt.timezone.utc)


def bool_to_text(flag: Column) -> Column:
    """``TRUE`` for true; ``FALSE`` for false and for NULL, as the CRM expects."""
    return F.when(flag, F.lit("TRUE")).otherwise(F.lit("FALSE"))


def override_if_different(new: Column, old: Column) -> Column:
    """Take ``new`` when both sides are non-NULL and differ, else keep ``old``.

    A NULL on either side makes the comparison NULL, so a stored NULL is never
    filled and an incoming NULL never overwrites.
    """
    return F.when(new != old, new).otherwise(old)


def parse_bound(text: Column) -> Column:
    """Parse free-text validity bounds into instants; NULL when unparsable.

    A text parses when it matches :data:`BOUND_PATTERN` as a whole and denotes
    a real calendar date and time: hour 0-23, minutes and seconds 0-59, an
    offset of at most 18:00 (the ISO-8601 range).  A bound without a zone is
    UTC; an offset is applied.  Fractions beyond microseconds are truncated.
    Never raises, whatever the text.

    One match validates the shape.  The text is then completed with plain
    string functions of the raw column (cheap to repeat): a date alone gets
    midnight, a missing zone becomes ``Z``.  Spark's own timestamp cast parses
    the result; it rejects impossible dates such as 2024-02-30 and hour 24
    and applies the offset.
    """
    last = F.substring(text, -1, 1)
    has_offset = F.substring(text, -6, 1).isin("+", "-") & (F.substring(text, -3, 1) == ":")
    zone_length = F.when(last == "Z", F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    wall_length = F.length(text) - zone_length
    has_time = text.contains(" ") | text.contains("T")
    completed = F.concat(
        F.substring(text, F.lit(1), wall_length),
        F.when(has_time, F.lit("")).otherwise(F.lit(" 00:00:00")),
        F.when(zone_length == 0, F.lit("Z")).otherwise(F.substring(text, wall_length + 1, F.lit(6))),
    )
    return F.when(text.rlike(BOUND_PATTERN), completed.try_cast("timestamp"))
