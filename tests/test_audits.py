"""History and audit queries obey the laws that tie them to the tables they explain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightwx.plans import audits, feeds, runs
from flightwx.plans.audits import MART_VALUES
from flightwx.plans.runs import Inputs, busiest_origin


def same_rows(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_staged_flights_are_facts_or_dropped(spark, small_dir):
    key = ["flight_number", "origin", "dest", "crs_dep_time", "flight_date"]
    staged = runs.run_network_staged_flights(spark, small_dir)
    dropped = runs.run_dropped_flights(spark, small_dir)
    facts = runs.run_network_flight_facts(spark, small_dir)
    assert staged.count() == facts.count() + dropped.count()
    assert dropped.select(*key).exceptAll(staged.select(*key)).count() == 0
    assert dropped.where("reason is null").count() == 0
    assert dropped.count() > 0


def test_changes_turn_the_earlier_slice_into_the_later_one(spark, small_dir):
    changes = audits.run_mart_changes(spark, small_dir).cache()
    later = runs.run_departure_mart(spark, small_dir).select(*MART_VALUES)
    gone = changes.where("change in ('removed', 'before')").select(*MART_VALUES)
    new = changes.where("change in ('added', 'after')").select(*MART_VALUES)
    assert new.exceptAll(later).count() == 0
    assert gone.intersectAll(later).count() == 0 and new.count() > 0
    assert audits.run_mart_changes(spark, small_dir, dt.datetime(2999, 1, 1)).count() == 0


def test_versions_hold_what_staging_held(spark, small_dir):
    versions = audits.run_flight_versions(spark, small_dir)
    home = busiest_origin(Inputs(spark, small_dir).flights())
    at = F.lit("2024-04-15 00:00:00").cast("timestamp_ntz")
    then = versions.where((F.col("valid_from") <= at) & (at < F.col("valid_to")) & (F.col("origin") == home))
    staged = feeds.run_staging_as_of(spark, small_dir).drop("loaded_ts")
    same_rows(staged, then)


def test_labels_keep_every_departure(spark, small_dir):
    labelled = audits.run_labelled_departures(spark, small_dir)
    mart = runs.run_network_departure_mart(spark, small_dir)
    same_rows(mart.select("flight_dep_scheduled_ts", "flight_number_reporting_airline", "airport_origin_dk",
                          "airport_dest_dk", "t", "cancelled"), labelled)
    assert labelled.where("weather is not null and carrier_name is not null").count() > 0
