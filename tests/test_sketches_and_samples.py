"""Sketches, the sampler and the heavy-hitter report against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightwx.plans import frames, reports
from flightwx.plans.runs import Inputs


def facts(spark, base):
    inp = Inputs(spark, base)
    return frames.flight_facts(inp.flights(), inp.airports())


def test_distinct_tails_within_ten_percent(spark, mid_dir):
    f = facts(spark, mid_dir).where(F.col("tail_number").isNotNull()
                                    & (F.col("tail_number") != ""))
    exact = f.groupBy("report_airline", F.year("flight_dep_scheduled_ts").alias("year"),
                      F.month("flight_dep_scheduled_ts").alias("month")).agg(
        F.count_distinct("tail_number").alias("exact"))
    got = reports.run_approx_distinct_tails(spark, mid_dir)
    joined = exact.join(got, ["report_airline", "year", "month"], "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("approx_tails").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_tails") - F.col("exact"))
                        > 0.1 * F.col("exact")).count() == 0


def test_delay_quantiles_within_rank_error(spark, mid_dir):
    got = {r["airport_origin_dk"]: r for r in
           reports.run_approx_delay_quantiles(spark, mid_dir).collect()}
    flown = facts(spark, mid_dir).where((F.col("cancelled") == 0)
                                        & F.col("dep_delay_minutes").isNotNull())
    delays = {}
    for r in flown.select("airport_origin_dk", "dep_delay_minutes").collect():
        delays.setdefault(r[0], []).append(r[1])
    assert set(got) == set(delays)
    for k, values in delays.items():
        n = len(values)
        row = got[k]
        assert row["n"] == n
        for q, lo, hi in ((row["p50"], 0.49, 0.49), (row["p90"], 0.89, 0.09)):
            assert sum(v <= q for v in values) >= lo * n
            assert sum(v >= q for v in values) >= hi * n


def test_heavy_hitters_contain_every_large_route(spark, mid_dir):
    f = facts(spark, mid_dir)
    n = f.count()
    exact = {(r[0], r[1]): r[2] for r in
             f.groupBy("origin_code", "dest_code").count().collect()}
    got = {(r[0], r[1]): r[2] for r in reports.run_approx_route_heavy_hitters(spark, mid_dir)
           .collect()}
    assert all(route in got for route, c in exact.items() if c >= 0.005 * n)
    assert all(exact[route] >= 0.004 * n for route in got)
    assert all(abs(got[r] - exact[r]) <= 0.001 * n for r in got)


def test_sample_is_reproducible_and_stratified(spark, mid_dir):
    a = reports.run_sampled_departures(spark, mid_dir)
    b = reports.run_sampled_departures(spark, mid_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.dropDuplicates(reports.MART_KEY[:2] + ["airport_origin_dk",
                                                                 "airport_dest_dk"]).count()
    mart = reports.network_mart(Inputs(spark, mid_dir))
    sizes = {r[0]: r[1] for r in mart.groupBy("airport_origin_dk").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("airport_origin_dk").count().collect()}
    for airport, n in sizes.items():
        k = kept.get(airport, 0)
        assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert a.join(mart.select(*reports.MART_KEY), reports.MART_KEY, "left_anti").count() == 0
