"""The warehouse layers as DataFrame plans, without a warehouse.

Starting from an empty warehouse, a load of every delivery gives exactly the
set-based results below, so reports and analyses can plan straight from the
raw feeds and let Catalyst see the whole query.  Only the weather intervals, a small
table beside the flights, are stored once for the joins that read them several times.
The written loads in ``loads.py`` produce the same tables; tests hold the two to each other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.operators.asof import asof_join
from flightwx.operators.deliveries import delivery_writes
from flightwx.operators.tables import materialize
from flightwx.operators.validate import typed_flights, typed_weather
from flightwx.plans import loads
from flightwx.session import new_run_folder


def staged_flights(raw: DataFrame, home: str | None = None) -> DataFrame:
    """Staged flights after every delivery of ``raw`` (origin ``home`` when given).

    Flights are shuffled by number and route, which the staging key and the key of the detail
    flights share, so ``flight_facts`` needs no other shuffle to find keys that collide."""
    rows = raw if home is None else raw.where(F.col("origin") == F.lit(home))
    together = typed_flights(rows).repartition("flight_number", "origin", "dest")
    return delivery_writes(together, schemas.FLIGHT_KEY, schemas.STAGED_FLIGHT_PAYLOAD)


def staged_weather(raw: DataFrame) -> DataFrame:
    """Staged weather after every delivery of ``raw``."""
    typed = loads.staged_weather_rows(typed_weather(raw))
    return delivery_writes(typed, schemas.WEATHER_KEY, schemas.STAGED_WEATHER_COLUMNS)


def weather_history(raw_weather: DataFrame, dim: DataFrame) -> DataFrame:
    return loads.classify_intervals(staged_weather(raw_weather), dim)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of this run and read back, for plans that read it often."""
    return materialize(df.sparkSession, df, new_run_folder(df.sparkSession, name))


def stored_weather_history(raw_weather: DataFrame, dim: DataFrame) -> DataFrame:
    return stored(weather_history(raw_weather, dim), "weather_history")


def flight_facts(raw_flights: DataFrame, dim: DataFrame, home: str | None = None) -> DataFrame:
    return loads.fact_rows(staged_flights(raw_flights, home), dim)


def departure_mart(raw_flights: DataFrame, raw_weather: DataFrame, dim: DataFrame,
                   home: str | None, author: str, run_ts: _dt.datetime) -> DataFrame:
    return loads.departure_rows(flight_facts(raw_flights, dim, home),
                                stored_weather_history(raw_weather, dim), author, run_ts)


def mart_with_flags(raw_flights: DataFrame, raw_weather: DataFrame, dim: DataFrame,
                    home: str | None = None) -> DataFrame:
    """Every fact with a tail number and the whole matched weather interval (flags
    included); the weather columns are NULL where no interval matched."""
    facts = flight_facts(raw_flights, dim, home).where(F.col("tail_number").isNotNull())
    cols = ["weather_type_dk", "t", "max_gws", "w_speed", "date_start", "date_end",
            *schemas.WEATHER_FLAGS]
    return asof_join(facts, stored_weather_history(raw_weather, dim), "airport_origin_dk",
                     "airport_dk", "flight_dep_scheduled_ts", "date_start", "date_end", cols)


def asof_weather(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Every fact with the latest observation of its origin at or before the
    scheduled departure: since intervals run from one observation to the next,
    that is the interval holding the departure, and its start is the
    observation time."""
    cols = ["date_start", "weather_type_dk", "t", "max_gws", "w_speed"]
    joined = asof_join(facts, history, "airport_origin_dk", "airport_dk",
                       "flight_dep_scheduled_ts", "date_start", "date_end", cols)
    return joined.select(
        "flight_dep_scheduled_ts", "flight_number_reporting_airline", "origin_code",
        "dest_code", "airport_origin_dk", F.col("date_start").alias("obs_ts"),
        "weather_type_dk", "t", "max_gws", "w_speed",
        F.timestamp_diff("MINUTE", F.col("date_start"), F.col("flight_dep_scheduled_ts"))
        .alias("minutes_since_obs"))
