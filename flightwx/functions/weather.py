"""Weather classification: keyword flags, the cold flag and the weather-type code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords searched for in the present and recent weather text, per flag.
FLAG_KEYWORDS = {
    "rain": ["rain"],
    "snow": ["snow"],
    "thunderstorm": ["thunderstorm"],
    "drizzle": ["drizzle"],
    "fog_mist": ["fog", "mist"],
}
# Order of the flag digits in the weather-type code.
FLAG_CODE_ORDER = ["cold", "rain", "snow", "thunderstorm", "drizzle", "fog_mist"]
FLAG_CODE_WIDTH = 6


def keyword_flag(texts: list[Column], words: list[str]) -> Column:
    """1 if any lower-cased text contains any of the words, else 0 (NULL text matches
    nothing, so the flag is never NULL)."""
    hits = [F.coalesce(F.lower(t).contains(w), F.lit(False)) for t in texts for w in words]
    return F.when(reduce(lambda a, b: a | b, hits), 1).otherwise(0).cast("smallint")


def threshold_flag(value: Column, limit: float = 0.0) -> Column:
    """1 if the value is below the limit, 0 if not, NULL if the value is NULL."""
    return (value < F.lit(limit)).cast("smallint")


def flag_code(flags: list[Column], width: int = FLAG_CODE_WIDTH) -> Column:
    """Digits of the flags in order, NULL flags skipped, right-padded with blanks."""
    return F.rpad(F.concat_ws("", *[f.cast("string") for f in flags]), width, " ")
