"""Loads that are repeated, stopped or reset, and deliveries that come late."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.functions.parsing import clock_minutes, parse_local_datetime
from flightwx.operators.tables import Warehouse, replace_slice
from flightwx.plans import loads
from flightwx.plans.runs import Inputs, fresh_warehouse
from flightwx.session import new_run_folder
from flightwx.sources import delimited
from flightwx.streaming.files import ingest_flight_files, read_ingested
from tests.test_fact_collisions import raw_flight

DIM = "airport_dk bigint, iata_code string, icao_code string"


def test_a_repeated_load_reports_nothing_twice(spark, small_dir):
    inp, wh = Inputs(spark, small_dir), fresh_warehouse(spark, "repeat")
    tables = [loads.FLIGHT_QUARANTINE, loads.FLIGHT_CONFLICTS, ("quarantine", "carrier_codes")]

    def run() -> list[int]:
        loads.load_staged_flights(spark, wh, inp.flights(), move_cursor=False)
        loads.load_staged_lookup(spark, wh, inp.table("carrier_codes"), "carrier_codes")
        return [spark.read.parquet(wh.path(*t)).count() for t in tables]

    first = run()
    assert min(first) > 0 and run() == first


def test_reset_leaves_other_cursors(spark):
    wh = fresh_warehouse(spark, "reset")
    stamp = dt.datetime(2024, 4, 2)
    loads.seed_log(spark, wh, spark.createDataFrame([("a", stamp), ("a", stamp), ("b", stamp)], schemas.LOAD_LOG))
    loads.reset_layer(spark, wh, loads.FACTS, ["a"], schemas.FLIGHT_FACTS_STORED)
    assert [tuple(r) for r in loads.read_log(spark, wh).select("consumer", "loaded_ts").collect()] == [("b", stamp)]
    assert loads.read_facts(spark, wh).count() == 0


def test_a_failed_write_leaves_the_old_slice(spark):
    path = new_run_folder(spark, "slices")
    spark.createDataFrame([(1, "x"), (2, "y")], "n int, who string").write.partitionBy("who").parquet(path)
    broken = spark.range(10).select(F.when(F.col("id") == 9, F.raise_error(F.lit("stop"))).otherwise(
        F.col("id").cast("string")).cast("int").alias("n"))
    with pytest.raises(Exception, match="stop"):
        replace_slice(spark, broken, path, "who", "x", f"{path}-scratch")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "x"), (2, "y")]
    replace_slice(spark, spark.createDataFrame([(7,)], "n int"), path, "who", "x", f"{path}-new")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(2, "y"), (7, "x")]


def test_the_number_of_key_buckets_is_fixed(spark):
    wh = fresh_warehouse(spark, "layout")
    rows = spark.createDataFrame([raw_flight("04/01/2024", "1200", dt.datetime(2024, 4, 2), 2)], schemas.FLIGHT_FEED)
    loads.load_staged_flights(spark, wh, rows, move_cursor=False)
    with pytest.raises(ValueError, match="1 key buckets, not 4"):
        loads.load_staged_flights(spark, Warehouse(wh.root, key_buckets=4), rows)


def observation(time: str, gust: int, stamp: dt.datetime, line: int):
    # Made-up station rows for the test.
    return ("KAAA", time, None, None, None, None, None, None, gust, None, None, None, None, None, stamp, "made_up.csv", line)


def test_line_breaks_and_suffixes_are_no_numbers(spark):
    row = spark.createDataFrame([("0930\n", "1.4.2024 6:00\n")], "clock string, time string").select(
        clock_minutes(F.col("clock")), parse_local_datetime(F.col("time"))).first()
    assert tuple(row) == (None, None)
    fields = ["2024"] * len(schemas.FLIGHT_FILE_FIELDS)
    fields[schemas.FLIGHT_FILE_FIELDS.index("distance")] = "12d"
    lines = spark.createDataFrame([("ontime_sample_1.csv", 2, ",".join(fields))],
                                  "source_file string, line_no int, line string")
    assert delimited.parse_flight_lines(lines).first()["reason"] == "bad_number"


def test_files_are_read_once_whatever_their_age(spark):
    root = new_run_folder(spark, "ingest").removeprefix("file:")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)

    def land(name: str, age_days: int, year: int) -> None:
        path = os.path.join(landing, name)
        with open(path, "w") as file:
            file.write("header\n" + ",".join([str(year), *["1"] * (len(schemas.FLIGHT_FILE_FIELDS) - 1)]) + "\n")
        when = dt.datetime(2024, 6, 1).timestamp() - age_days * 86400
        os.utime(path, (when, when))

    def ingest() -> list[int]:
        ingest_flight_files(spark, landing, f"{root}/out", f"{root}/checkpoint")
        return sorted(r["year"] for r in read_ingested(spark, f"{root}/out").collect())

    land("ontime_sample_new.csv", 0, 2001)
    assert ingest() == [2001]
    land("ontime_sample_late.csv", 400, 2002)
    assert ingest() == [2001, 2002]
    land("ontime_sample_new.csv", -30, 2003)  # written again under a known name
    assert ingest() == [2001, 2002]
