"""Cursor values and wall-clock timestamp literals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_cursor(value: str | date | datetime) -> datetime:
    """Parse a cursor into a naive wall-clock datetime with microseconds kept.

    Strings must be ISO dates or timestamps; anything else raises, so an
    invalid cursor can never turn into an epoch that resends everything.
    """
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError("cursors are wall-clock UTC values without a time zone")
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        text = value.strip().replace("T", " ").rstrip("Z")
        return datetime.fromisoformat(text)
    raise TypeError(f"not a cursor: {value!r}")


def ntz_literal(value: str | date | datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons cast the literal and never the column."""
    text = as_cursor(value).isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast("timestamp_ntz")
