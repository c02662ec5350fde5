"""Delivered CSV files to the mart against SQL over the same lines as feeds."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.plans import delivered, loads, runs_sql
from flightwx.plans.runs import Inputs, fresh_warehouse
from flightwx.sources import delimited
from tests.compare import assert_same_rows


def test_files_reach_the_mart_and_a_rerun_adds_nothing(spark, small_dir, tmp_path):
    inp = Inputs(spark, small_dir)
    lines, dim = inp.table("feed_lines"), inp.airports()
    order = F.dense_rank().over(Window.orderBy("source_file"))
    for name, rows, schema in (("flight_feed", delimited.read_flights_csv(lines), schemas.FLIGHT_FEED),
                               ("weather_feed", delimited.read_weather_csv(lines), schemas.WEATHER_FEED)):
        stamped = rows.withColumn("loaded_ts", F.timestamp_seconds(order).cast("timestamp_ntz"))
        stamped.select(*schema.names).toPandas().to_parquet(tmp_path / f"{name}.parquet")
    inp.table("airport_dim").toPandas().to_parquet(tmp_path / "airport_dim.parquet")

    wh = fresh_warehouse(spark, "delivered")
    mart = delivered.load_delivered_files(spark, wh, lines, dim)
    first = mart.drop("loaded_ts").collect()
    assert first
    assert_same_rows(mart, str(tmp_path), runs_sql.NETWORK_DEPARTURE_MART_SQL, drop=["loaded_ts"])
    again = delivered.load_delivered_files(spark, wh, lines, dim)
    assert sorted(again.drop("loaded_ts").collect(), key=str) == sorted(first, key=str)

    rejected = wh.read(spark, *delivered.REJECTED_LINES, spark.read.parquet(wh.path(*delivered.REJECTED_LINES)).schema)
    expected = sum(delimited.rejected_lines(parse(lines)).count() for parse in
                   (delimited.parse_flight_lines, delimited.parse_weather_lines))
    assert rejected.count() == expected > 0


def test_dropped_flights_of_an_empty_warehouse(spark):
    assert loads.read_dropped_flights(spark, fresh_warehouse(spark, "nothing")).count() == 0
