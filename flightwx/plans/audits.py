"""History and audit queries over the staged flights and the departure mart."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.operators.deliveries import delivery_writes
from flightwx.operators.intervals import open_end
from flightwx.operators.cursors import ntz
from flightwx.operators.validate import typed_flights
from flightwx.plans import frames, reports
from flightwx.plans.runs import DEFAULT_AUTHOR, Inputs, busiest_origin, latest_stamp

AS_OF = _dt.datetime(2024, 4, 15)
MART_VALUES = [c for c in schemas.MART_COLUMNS if c not in ("author", "loaded_ts")]
FLAG_NAMES = ["cold", "rain", "snow", "thunderstorm", "drizzle", "fog_mist"]


def slice_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two states of a mart slice.  A changed row
    comes twice, with its values before and after; NULLs are equal."""
    key = reports.MART_KEY
    old = earlier.select(*key, F.struct(*MART_VALUES).alias("old"))
    new = later.select(*key, F.struct(*MART_VALUES).alias("new"))

    def change(name: str, values: str):
        return F.struct(F.lit(name).alias("change"), F.col(values).alias("row"))

    changes = (F.when(F.col("old").isNull(), F.array(change("added", "new")))
               .when(F.col("new").isNull(), F.array(change("removed", "old")))
               .when(F.col("old") != F.col("new"), F.array(change("before", "old"), change("after", "new"))))
    return old.join(new, key, "full_outer").select(F.explode(changes).alias("c")).select("c.change", "c.row.*")


def run_mart_changes(spark: SparkSession, sf_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """What deliveries after ``as_of`` changed in the home airport's departure mart."""
    inp = Inputs(spark, sf_dir)
    flights, weather, dim = inp.flights(), inp.weather(), inp.airports()
    home, stamp = busiest_origin(flights), latest_stamp(flights, weather)
    known = F.col("loaded_ts") <= ntz(as_of)
    return slice_changes(
        frames.departure_mart(flights.where(known), weather.where(known), dim, home, DEFAULT_AUTHOR, stamp),
        frames.departure_mart(flights, weather, dim, home, DEFAULT_AUTHOR, stamp))


def flight_versions(raw: DataFrame) -> DataFrame:
    """Every version of each staged flight with the load times between which it was current."""
    writes = delivery_writes(typed_flights(raw), [*schemas.FLIGHT_KEY, "loaded_ts"], schemas.STAGED_FLIGHT_PAYLOAD)
    by_load = Window.partitionBy(*schemas.FLIGHT_KEY).orderBy("loaded_ts")
    values = F.struct(*schemas.STAGED_FLIGHT_PAYLOAD)
    new = writes.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_load))).where(~F.col("_same"))
    rest = [c for c in schemas.STAGED_FLIGHT_PAYLOAD if c not in schemas.FLIGHT_KEY]
    return new.select(*schemas.FLIGHT_KEY, F.col("loaded_ts").alias("valid_from"),
                      F.coalesce(F.lead("loaded_ts").over(by_load), open_end()).alias("valid_to"), *rest)


def run_flight_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The correction history of every staged flight."""
    return flight_versions(Inputs(spark, sf_dir).flights())


def run_labelled_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departures of every origin with names in place of keys and codes."""
    inp = Inputs(spark, sf_dir)
    mart = reports.network_mart(inp)
    airports = inp.table("airport_dim").select("airport_dk", "iata_code", "airport_name", "city")
    for role in ("origin", "dest"):
        names = airports.toDF(f"airport_{role}_dk", f"{role}_iata", f"{role}_name", f"{role}_city")
        mart = mart.join(names, f"airport_{role}_dk", "left")
    carriers = reports.staged_lookup(inp.table("carrier_codes"), "carrier_codes").toDF("report_airline", "carrier_name")
    reasons = reports.staged_lookup(inp.table("cancel_codes"), "cancel_codes").toDF(
        "cancellation_code", "cancellation_reason")
    flags = F.array_compact(F.array(*(F.when(F.col(n) == 1, n) for n in FLAG_NAMES)))
    return (mart.join(carriers, "report_airline", "left").join(reasons, "cancellation_code", "left")
            .withColumn("weather", F.when(F.col("date_start").isNotNull(), flags))
            .select("flight_dep_scheduled_ts", "flight_number_reporting_airline", "airport_origin_dk",
                    "airport_dest_dk", F.col("origin_iata").alias("origin_code"), "origin_name", "origin_city",
                    F.col("dest_iata").alias("dest_code"), "dest_name", "dest_city", "report_airline",
                    "carrier_name", "tail_number", "flight_dep_actual_ts", "dep_delay_minutes", "cancelled",
                    "cancellation_reason", "weather", "t", "max_gws", "w_speed"))
