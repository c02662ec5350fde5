"""Properties: the delivery rule on generated deliveries, and one mart row per fact."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightwx.operators.deliveries import delivery_writes
from flightwx.plans import frames, reports
from flightwx.plans.runs import Inputs
from tests.test_deliveries import apply_one_by_one

STAMPS = [dt.datetime(2024, 4, d) for d in range(1, 5)]
ROWS = st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from(["x", "y", None]),
                          st.sampled_from(STAMPS)), max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_delivery_writes_equal_sequential_application(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string, loaded_ts timestamp_ntz")
    got = {tuple(r) for r in delivery_writes(df, ["k"], ["k", "v"]).collect()}
    assert got == apply_one_by_one(rows)


def test_one_mart_row_per_fact_with_tail(spark, small_dir):
    mart = reports.network_mart(Inputs(spark, small_dir))
    inp = Inputs(spark, small_dir)
    facts = frames.flight_facts(inp.flights(), inp.airports())
    with_tail = facts.where(F.col("tail_number").isNotNull())
    assert mart.count() == with_tail.count()
    assert mart.select(*reports.MART_KEY).distinct().count() == mart.count()
