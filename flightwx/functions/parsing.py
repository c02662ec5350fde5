"""Parsers for the text fields of the delivered feeds.

Each returns NULL for text that does not parse, so a caller can tell a missing
value from a bad one by testing the input too.  ANSI casts stay on: only the
``try_`` forms are used where text may be malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one or two digits for month and day and four for the year.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# 24-hour clock written HHMM, 0000 to 2359.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"
# The end-of-day clock value, read as minute 1440.
END_OF_DAY_CLOCK = "2400"
# day.month.year hour:minute, one or two digits for day, month and hour.
LOCAL_DATETIME_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def parse_us_date(text: Column) -> Column:
    """Month/day/year text to a date; any text after the first space is ignored
    (some files write ``4/1/2024 12:00:00 AM``).  Impossible dates give NULL."""
    head = F.substring_index(text, " ", 1)
    month, day, year = (F.split_part(head, F.lit("/"), F.lit(i)).cast("int") for i in (1, 2, 3))
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(head.rlike(US_DATE_PATTERN) & ~head.endswith("/0000"), midnight.cast("date"))


def is_valid_clock(text: Column) -> Column:
    """True for ``0000``-``2359`` and ``2400``; false for other text; NULL for NULL."""
    return (text == F.lit(END_OF_DAY_CLOCK)) | text.rlike(CLOCK_PATTERN)


def clock_minutes(text: Column) -> Column:
    """HHMM clock text to minutes since midnight (``2400`` is 1440); NULL if invalid."""
    hours = F.substring(text, 1, 2).cast("int")
    minutes = F.substring(text, 3, 2).cast("int")
    return (F.when(text == F.lit(END_OF_DAY_CLOCK), F.lit(1440))
            .when(text.rlike(CLOCK_PATTERN), hours * 60 + minutes))


def number_to_bool(value: Column) -> Column:
    """A 0/1 number to a flag: rounded half to even, then true if not zero."""
    return F.rint(value) != F.lit(0)


def parse_local_datetime(text: Column) -> Column:
    """``d.M.yyyy H:mm`` wall-clock text to a timestamp without time zone.

    The text must match the pattern and name a real time (hour 0-23, minute
    0-59, a day that exists); otherwise the result is NULL.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, LOCAL_DATETIME_PATTERN, i).cast("int")

    return F.when(
        text.rlike(LOCAL_DATETIME_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)))


def round_half_away(value: Column) -> Column:
    """Round a decimal to a whole number, halves away from zero, as an int."""
    return F.round(value, 0).cast("int")
