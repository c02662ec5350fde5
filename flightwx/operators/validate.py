"""Typing and validation of raw feed rows, and the data-quality checks.

Raw rows are parsed once; each gets a ``reason`` naming the first rule it
breaks, or NULL.  Valid rows continue to staging, the others go to a
quarantine table with their file, stamp, line and reason.  Both come from the
same projection, so they always partition the input exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.functions import (
    clock_minutes, number_to_bool, parse_local_datetime, parse_us_date,
)

ROW_ID = ["source_file", "loaded_ts", "line_no"]

# Longest text the staging tables accept, in characters.
FLIGHT_TEXT_LIMITS = {
    "reporting_airline": 10, "tail_number": 10, "flight_number": 15,
    "origin": 10, "dest": 10, "cancellation_code": 1,
}
WEATHER_TEXT_LIMITS = {
    "dd_wind_direction": 100, "ww_present": 100, "ww_recent": 50, "c_total_clouds": 200,
}
# Airport codes narrow to five characters in the detail layer.
DETAIL_CODE_LIMIT = 5

# Columns a staged flight must have.
FLIGHT_REQUIRED = [
    "year", "quarter", "month", "flight_date", "crs_dep_time", "reporting_airline",
    "flight_number", "origin", "dest", "distance", "cancelled",
]
# Columns a raw weather row must have.
WEATHER_REQUIRED = ["station", "local_datetime"]

TYPED_FLIGHT_COLUMNS = ROW_ID + schemas.STAGED_FLIGHT_PAYLOAD
TYPED_WEATHER_COLUMNS = ROW_ID + ["station", "local_datetime"] + schemas.READING_COLUMNS


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _too_long(limits: dict[str, int]) -> Column:
    return _any([F.coalesce(F.length(c) > F.lit(n), F.lit(False)) for c, n in limits.items()])


def classify_flights(raw: DataFrame) -> DataFrame:
    """Raw flight rows with typed columns and ``reason``: 'bad_date', 'bad_clock',
    'missing_required', 'too_long' (first failing rule) or NULL.

    Text is parsed once, in a first projection; the rules then test the parsed
    values, so no parser runs twice per row."""
    dep_text = F.col("dep_time")
    parsed = raw.select(
        "*",
        parse_us_date(F.col("flight_date")).alias("_date"),
        clock_minutes(F.col("crs_dep_time")).alias("_crs"),
        clock_minutes(dep_text).alias("_dep"),
        (dep_text.isNotNull() & (dep_text != F.lit(""))).alias("_dep_given"))
    bad_clock = F.col("_crs").isNull() | (F.col("_dep_given") & F.col("_dep").isNull())
    missing = _any([F.col(c).isNull() for c in FLIGHT_REQUIRED
                    if c not in ("flight_date", "crs_dep_time")])
    reason = (F.when(F.col("_date").isNull(), F.lit("bad_date"))
              .when(bad_clock, F.lit("bad_clock"))
              .when(missing, F.lit("missing_required"))
              .when(_too_long(FLIGHT_TEXT_LIMITS), F.lit("too_long")))
    typed = {
        "flight_date": F.col("_date"),
        "dep_time": F.when(F.col("_dep_given"), F.col("_dep")),
        "crs_dep_time": F.col("_crs"),
        "cancelled": number_to_bool(F.col("cancelled")),
    }
    cols = [typed.get(c, F.col(c)).alias(c) for c in schemas.STAGED_FLIGHT_PAYLOAD]
    return parsed.select(*ROW_ID, *cols, reason.alias("reason"))


def classify_weather(raw: DataFrame) -> DataFrame:
    """Raw weather rows with the parsed local time and ``reason``: 'bad_time',
    'too_long' (first failing rule) or NULL."""
    parsed = raw.select("*", parse_local_datetime(F.col("local_datetime")).alias("_local"))
    reason = (F.when(F.col("_local").isNull(), F.lit("bad_time"))
              .when(_too_long(WEATHER_TEXT_LIMITS), F.lit("too_long")))
    return parsed.select(*ROW_ID, "station", F.col("_local").alias("local_datetime"),
                         *schemas.READING_COLUMNS, reason.alias("reason"))


def valid_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*columns)


def quarantined_rows(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*ROW_ID, *(extra or []),
                                                                "reason")


def typed_flights(raw: DataFrame) -> DataFrame:
    """Every valid raw flight row, typed; invalid rows are left out."""
    return valid_rows(classify_flights(raw), TYPED_FLIGHT_COLUMNS)


def flight_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw flight row that cannot be staged, with the first rule it breaks."""
    return quarantined_rows(classify_flights(raw))


def typed_weather(raw: DataFrame) -> DataFrame:
    """Every valid raw weather row with its local time parsed."""
    return valid_rows(classify_weather(raw), TYPED_WEATHER_COLUMNS)


def weather_quarantine(raw: DataFrame) -> DataFrame:
    """Every raw weather row that cannot be staged, with the first rule it breaks."""
    return quarantined_rows(classify_weather(raw), ["station"])


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their row count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows, total_rows), from a
    single aggregation pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)"),
        F.col("_total").alias("total_rows"))


def length_violations(df: DataFrame, layer: str, table_name: str,
                      limits: dict[str, int]) -> DataFrame:
    """One row per limited column: how many non-NULL values exceed the limit and the
    longest length seen, from a single aggregation pass."""
    aggs = []
    for c, n in limits.items():
        aggs += [F.count_if(F.length(c) > F.lit(n)).alias(f"{c}__over"),
                 F.max(F.length(c)).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', {n}, `{c}__over`, `{c}__max`" for c, n in limits.items())
    return wide.select(
        F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(limits)}, {rows}) as (column_name, char_limit, over_limit, "
               f"max_length)"))
