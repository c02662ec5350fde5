"""Whole-warehouse runs over a folder of input tables.

Every ``run_*`` function takes a session and the folder holding the input
tables (``flight_feed``, ``weather_feed``, ``airport_dim``, ...), builds what
it needs in a fresh warehouse under the session's shared folder, and returns
the resulting table as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.operators.tables import Warehouse
from flightwx.plans import loads
from flightwx.session import apply_job_settings, new_run_folder
from flightwx.sources.tables import scan_table

DEFAULT_AUTHOR = "10"


class Inputs:
    """The input tables of one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        apply_job_settings(spark)
        self.spark = spark
        self.base = base

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return scan_table(self.spark, self.base, name, columns)

    def flights(self) -> DataFrame:
        return self.table("flight_feed")

    def weather(self) -> DataFrame:
        return self.table("weather_feed")

    def airports(self) -> DataFrame:
        return self.table("airport_dim", ["airport_dk", "iata_code", "icao_code"])


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin with the most raw flight rows (the home airport of a warehouse
    built for one airport); ties go to the smallest code."""
    row = (flights.where(F.col("origin").isNotNull()).groupBy("origin").count()
           .orderBy(F.desc("count"), "origin").first())
    return row["origin"] if row else None


def latest_stamp(*frames: DataFrame) -> _dt.datetime:
    """The newest load stamp of the inputs: the run stamp of a rebuild, so that
    rebuilding from the same deliveries gives the same rows."""
    stamps = [f.agg(F.max("loaded_ts")).first()[0] for f in frames]
    stamps = [s for s in stamps if s is not None]
    return max(stamps) if stamps else _dt.datetime(1970, 1, 1)


def fresh_warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(new_run_folder(spark, job))


# ---------------------------------------------------------------- staging

def build_staged_flights(inp: Inputs, wh: Warehouse, home: str | None) -> DataFrame:
    loads.load_staged_flights(inp.spark, wh, inp.flights(), home)
    return loads.read_staged_flights(inp.spark, wh)


def run_stage_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged flights of the home (busiest) origin after every delivery."""
    inp = Inputs(spark, sf_dir)
    return build_staged_flights(inp, fresh_warehouse(spark, "stage_flights"),
                                busiest_origin(inp.flights()))


def run_network_staged_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged flights of every origin after every delivery."""
    inp = Inputs(spark, sf_dir)
    return build_staged_flights(inp, fresh_warehouse(spark, "network_staged_flights"), None)


def run_stage_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged weather of every station after every delivery."""
    inp = Inputs(spark, sf_dir)
    wh = fresh_warehouse(spark, "stage_weather")
    loads.load_staged_weather(spark, wh, inp.weather())
    return loads.read_staged_weather(spark, wh)


def _lookup(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    wh = fresh_warehouse(spark, f"stage_{name}")
    loads.load_staged_lookup(spark, wh, inp.table(name), name)
    return wh.read(spark, "staging", name, schemas.STAGED_LOOKUP)


def run_stage_cancel_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged cancellation-reason lookup after every delivery."""
    return _lookup(spark, sf_dir, "cancel_codes")


def run_stage_carrier_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staged carrier lookup after every delivery."""
    return _lookup(spark, sf_dir, "carrier_codes")


# ---------------------------------------------------------------- detail

def build_history(inp: Inputs, wh: Warehouse) -> DataFrame:
    loads.load_staged_weather(inp.spark, wh, inp.weather())
    loads.load_weather_history(inp.spark, wh, inp.airports())
    return loads.read_history(inp.spark, wh)


def run_weather_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classified validity intervals per airport, built from the staged weather."""
    inp = Inputs(spark, sf_dir)
    return build_history(inp, fresh_warehouse(spark, "weather_history"))


def build_facts(inp: Inputs, wh: Warehouse, home: str | None) -> DataFrame:
    loads.load_staged_flights(inp.spark, wh, inp.flights(), home)
    loads.load_flight_facts(inp.spark, wh, inp.airports())
    return loads.read_facts(inp.spark, wh)


def run_flight_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detail flights of the home origin."""
    inp = Inputs(spark, sf_dir)
    return build_facts(inp, fresh_warehouse(spark, "flight_facts"),
                       busiest_origin(inp.flights()))


def run_network_flight_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detail flights of every origin."""
    inp = Inputs(spark, sf_dir)
    return build_facts(inp, fresh_warehouse(spark, "network_flight_facts"), None)


def run_dropped_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged flights that the detail load leaves out, with the reason, as it reports them."""
    inp = Inputs(spark, sf_dir)
    wh = fresh_warehouse(spark, "dropped_flights")
    build_facts(inp, wh, None)
    return loads.read_dropped_flights(spark, wh)


# ---------------------------------------------------------------- mart

def build_mart(inp: Inputs, wh: Warehouse, home: str | None,
               author: str = DEFAULT_AUTHOR) -> DataFrame:
    """Run every layer in order (staging, detail, mart) and return the new slice."""
    spark = inp.spark
    flights, weather, dim = inp.flights(), inp.weather(), inp.airports()
    loads.load_staged_flights(spark, wh, flights, home)
    loads.load_staged_weather(spark, wh, weather)
    loads.load_weather_history(spark, wh, dim)
    loads.load_flight_facts(spark, wh, dim)
    loads.import_mart(spark, wh, inp.table("fact_departure"))
    return loads.load_mart_slice(spark, wh, author, latest_stamp(flights, weather))


def run_departure_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship: home-origin departures with the weather at scheduled departure,
    written as author 10's slice of the shared mart."""
    inp = Inputs(spark, sf_dir)
    return build_mart(inp, fresh_warehouse(spark, "departure_mart"),
                      busiest_origin(inp.flights()))


def run_network_departure_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departures of every origin with the weather at scheduled departure."""
    inp = Inputs(spark, sf_dir)
    return build_mart(inp, fresh_warehouse(spark, "network_departure_mart"), None)


def run_replace_author_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole shared mart after author 10's slice is replaced."""
    inp = Inputs(spark, sf_dir)
    wh = fresh_warehouse(spark, "replace_author_slice")
    build_mart(inp, wh, busiest_origin(inp.flights()))
    return loads.read_mart(spark, wh)
