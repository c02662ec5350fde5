"""A later delivery that makes two flights share a detail key removes both."""

from __future__ import annotations

import datetime as dt

from flightwx import schemas
from flightwx.plans import loads
from flightwx.plans.runs import fresh_warehouse


def raw_flight(day: str, crs: str, stamp: dt.datetime, line: int):
    # Made-up on-time rows for the test.
    return (2024, 2, 4, day, "AA", "N1", "7", "AAA", "BBB", crs, crs, 0.0, 0.0, None, 50.0,
            300.0, None, stamp, "made_up.csv", line)


def test_colliding_flights_leave_no_rows(spark):
    airports = spark.createDataFrame([(1, "AAA", "KAAA"), (2, "BBB", "KBBB")],
                                     "airport_dk bigint, iata_code string, icao_code string")
    first = dt.datetime(2024, 4, 2, 3, 0)
    second = dt.datetime(2024, 4, 3, 3, 0)
    wh = fresh_warehouse(spark, "collisions")
    d1 = spark.createDataFrame([raw_flight("04/01/2024", "2400", first, 2)], schemas.FLIGHT_FEED)
    loads.load_staged_flights(spark, wh, d1)
    loads.load_flight_facts(spark, wh, airports)
    assert loads.read_facts(spark, wh).count() == 1
    d2 = spark.createDataFrame([raw_flight("04/01/2024", "2400", first, 2),
                                raw_flight("04/02/2024", "0000", second, 2)],
                               schemas.FLIGHT_FEED)
    loads.load_staged_flights(spark, wh, d2)
    loads.load_flight_facts(spark, wh, airports)
    assert loads.read_staged_flights(spark, wh).count() == 2
    assert loads.read_facts(spark, wh).count() == 0


def test_the_report_of_dropped_flights_shuffles_them_once(spark):
    airports = spark.createDataFrame([(1, "AAA", "KAAA")], "airport_dk bigint, iata_code string, icao_code string")
    staged = spark.createDataFrame(spark.sparkContext.parallelize([], 1), schemas.STAGED_FLIGHTS)
    plan = loads.dropped_flights(staged, airports)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(flight_dep_scheduled_ts") == 1


def test_only_midnight_flights_are_shuffled(spark):
    """No other flights can share a detail key, so the rest stay where they are."""
    airports = spark.createDataFrame([(1, "AAA", "KAAA")], "airport_dk bigint, iata_code string, icao_code string")
    staged = spark.createDataFrame(spark.sparkContext.parallelize([], 1), schemas.STAGED_FLIGHTS)
    for rows in (loads.dropped_flights(staged, airports), loads.stored_fact_rows(staged, airports)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "crs_dep_time" in plan and "IN (0,1440)" in plan[plan.index("hashpartitioning(flight_dep_scheduled_ts"):]
