"""Plan shape: no Python UDFs, no nested-loop or cartesian joins, pushed-down scans."""

from __future__ import annotations

from flightwx.plans import feeds, frames
from flightwx.plans.runs import Inputs, busiest_origin, latest_stamp


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_udf_or_nested_loop(spark, small_dir):
    inp = Inputs(spark, small_dir)
    flights, weather, dim = inp.flights(), inp.weather(), inp.airports()
    mart = frames.departure_mart(flights, weather, dim, busiest_origin(flights), "10",
                                 latest_stamp(flights, weather))
    plan = physical_plan(mart)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                   "CartesianProduct"):
        assert banned not in plan
    assert "PushedFilters" in plan or "DataFilters" in plan


def test_windows_are_partitioned(spark, small_dir):
    inp = Inputs(spark, small_dir)
    plan = physical_plan(frames.weather_history(inp.weather(), inp.airports()))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "SinglePartition" not in line


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical_plan(feeds.run_required_field_nulls(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("air_time" not in line and "ww_present" not in line
                         and "tail_number" not in line
                         for line in scans)
