"""Time arithmetic on naive (TIMESTAMP_NTZ) wall-clock values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> dt.datetime:
    """The time now as naive UTC, the convention of all tables."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``, exact to the microsecond."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def ntz(value: dt.datetime | str) -> Column:
    """A literal TIMESTAMP_NTZ, the same on machines of any time zone."""
    # A datetime literal would pass through the machine's zone; text does not.
    return F.lit(str(value)).cast("timestamp_ntz")
