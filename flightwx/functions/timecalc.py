"""Wall-clock time arithmetic on timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def combine_date_time(day: Column, minutes: Column) -> Column:
    """Midnight of ``day`` plus a whole number of minutes (1440 is the next midnight)."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"))


def add_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` plus a possibly fractional number of minutes, kept to the microsecond;
    NULL minutes give NULL."""
    seconds = (minutes * F.lit(60)).cast("decimal(18,6)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", start, end)
