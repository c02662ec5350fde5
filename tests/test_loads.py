"""Incremental loads: reruns change nothing, cursors move only for written batches,
and loading in several runs equals loading at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.plans import loads
from flightwx.plans.runs import Inputs, busiest_origin, fresh_warehouse


def delivery_bounds(raw, runs: int) -> list:
    """Upper delivery stamps that split the deliveries into ``runs`` runs."""
    stamps = [r[0] for r in raw.select("loaded_ts").distinct().orderBy("loaded_ts").collect()]
    step = -(-len(stamps) // runs)
    return [*stamps[step - 1:-1:step], stamps[-1]]


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_without_new_deliveries_changes_nothing(spark, small_dir):
    inp = Inputs(spark, small_dir)
    wh = fresh_warehouse(spark, "rerun")
    home = busiest_origin(inp.flights())
    first = loads.load_staged_flights(spark, wh, inp.flights(), home)
    assert first.written
    before = loads.read_staged_flights(spark, wh).collect()
    log_before = loads.read_log(spark, wh).count()
    again = loads.load_staged_flights(spark, wh, inp.flights(), home)
    assert not again.written
    assert loads.read_log(spark, wh).count() == log_before
    after = loads.read_staged_flights(spark, wh).collect()
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)
    cursor = loads.read_log(spark, wh).where(
        F.col("consumer") == schemas.FLIGHTS_STAGING).agg(F.max("loaded_ts")).first()[0]
    assert cursor == inp.flights().agg(F.max("loaded_ts")).first()[0]


def test_flights_loaded_in_runs_equal_one_load(spark, small_dir):
    inp = Inputs(spark, small_dir)
    home = busiest_origin(inp.flights())
    once = fresh_warehouse(spark, "once")
    loads.load_staged_flights(spark, once, inp.flights(), home)
    in_runs = fresh_warehouse(spark, "in_runs")
    for upto in delivery_bounds(inp.flights(), 5):
        loads.load_staged_flights(spark, in_runs, inp.flights(), home, upto=upto)
    same_rows(loads.read_staged_flights(spark, once), loads.read_staged_flights(spark, in_runs))
    assert loads.read_log(spark, in_runs).count() == 5


def test_key_buckets_do_not_change_the_staged_rows(spark, small_dir):
    from flightwx.operators.tables import Warehouse

    inp = Inputs(spark, small_dir)
    home = busiest_origin(inp.flights())
    one = fresh_warehouse(spark, "one_bucket")
    loads.load_staged_flights(spark, one, inp.flights(), home)
    many = Warehouse(fresh_warehouse(spark, "many_buckets").root, key_buckets=4)
    for upto in delivery_bounds(inp.flights(), 3):
        loads.load_staged_flights(spark, many, inp.flights(), home, upto=upto)
    same_rows(loads.read_staged_flights(spark, one), loads.read_staged_flights(spark, many))
