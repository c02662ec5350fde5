"""From delivered CSV files to the departure mart in one run.

Files carry no load stamp.  A run takes those it has not loaded before in the order of
their names, and each becomes one delivery, stamped later than all before it.  The raw
tables then feed the same loads as any other delivery.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.operators import cursors
from flightwx.operators.dimensions import checked_broadcast
from flightwx.operators.tables import Warehouse, append_rows
from flightwx.plans import loads
from flightwx.plans.runs import DEFAULT_AUTHOR, Inputs, fresh_warehouse, latest_stamp
from flightwx.sources import delimited

RAW_FLIGHTS = ("raw", "flights")
RAW_WEATHER = ("raw", "weather")
REJECTED_LINES = ("quarantine", "lines")


def load_raw_files(spark: SparkSession, wh: Warehouse, parsed: DataFrame, table: tuple[str, str],
                   schema) -> None:
    """Append the good lines of files that ``table`` doesn't hold yet to it, and the rejected
    ones, with file, line and reason, to the quarantine.

    Lines don't say when they were loaded; the raw table's default for ``loaded_ts`` is the
    delivery's stamp.  Values that are missing in a line stay NULL.  Good lines are written
    last, so a run that stops before is repeated whole."""
    stored = wh.read(spark, *table, schema)
    parsed = parsed.join(stored.select("source_file").distinct(), "source_file", "left_anti").persist(
        StorageLevel.MEMORY_AND_DISK)
    latest = stored.agg(F.max("loaded_ts")).first()[0]
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    files = parsed.select("source_file").distinct().withColumn(  # one row per file, not per line
        "delivery", F.row_number().over(Window.orderBy("source_file")))
    stamp = cursors.ntz(max(now, latest or now)) + F.col("delivery") * F.expr("INTERVAL '0.000001' SECOND")
    good = parsed.where("reason is null").join(checked_broadcast(files), "source_file")
    rejected = delimited.rejected_lines(parsed).withColumn("feed", F.lit(table[1]))
    rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "feed", "source_file").parquet(wh.path(*REJECTED_LINES))
    append_rows(good, wh.path(*table), schema, defaults={"loaded_ts": stamp})
    parsed.unpersist()


def load_delivered_files(spark: SparkSession, wh: Warehouse, lines: DataFrame, dim: DataFrame,
                         author: str = DEFAULT_AUTHOR) -> DataFrame:
    """Bring the flight and weather files of ``lines`` (source_file, line_no, line) into every
    layer, and return the author's slice of the mart.  Files loaded before are skipped."""
    load_raw_files(spark, wh, delimited.parse_flight_lines(lines), RAW_FLIGHTS, schemas.FLIGHT_FEED)
    load_raw_files(spark, wh, delimited.parse_weather_lines(lines), RAW_WEATHER, schemas.WEATHER_FEED)
    flights = wh.read(spark, *RAW_FLIGHTS, schemas.FLIGHT_FEED)
    weather = wh.read(spark, *RAW_WEATHER, schemas.WEATHER_FEED)
    loads.load_staged_flights(spark, wh, flights)
    loads.load_staged_weather(spark, wh, weather)
    loads.load_weather_history(spark, wh, dim)
    loads.load_flight_facts(spark, wh, dim)
    return loads.load_mart_slice(spark, wh, author, latest_stamp(flights, weather))


def run_csv_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every departure in the delivered files with the weather at its scheduled time."""
    inp = Inputs(spark, sf_dir)
    return load_delivered_files(spark, fresh_warehouse(spark, "csv_to_mart"), inp.table("feed_lines"),
                                inp.airports())
