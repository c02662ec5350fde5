"""Enriched departures against reference SQL, and the operators below them against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from flightwx.operators.intervals import previous_row
from flightwx.operators.nearest import nearest_sites
from flightwx.plans import enrichment, enrichment_sql, frames
from flightwx.plans.runs import Inputs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["late_aircraft_delay", "nearest_station_weather", "destination_weather",
                                  "storm_impact", "departure_features"])
def test_job_matches_reference_sql(spark, small_dir, name):
    job, sql = getattr(enrichment, f"run_{name}"), getattr(enrichment_sql, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, small_dir), small_dir, sql)


def test_previous_row_crosses_months(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    rows = [(rng.choice("ab"), start + dt.timedelta(days=rng.randrange(400)), i, rng.choice([None, i])) for i in range(150)]
    df = spark.createDataFrame(rows, "g string, at timestamp_ntz, id int, v int")
    before = {r["id"]: r["p"] and tuple(r["p"]) for r in previous_row(df, ["g"], ["at", "id"], ["v"], "p").collect()}
    for g in "ab":
        group = sorted(r[1:3] + r[3:] for r in rows if r[0] == g)
        assert [before[r[1]] for r in group] == [None, *group[:-1]]


def test_nearest_sites_equal_brute_force(spark):
    """Places all over a made-up globe: poles, the date line, equal and missing positions."""
    rng = random.Random(6)

    def somewhere():
        return rng.choice([90.0, -90.0, rng.uniform(-90, 90)]), rng.choice([180.0, -180.0, rng.uniform(-180, 180)])

    sites = [(i, *somewhere()) for i in range(30)]
    sites += [(i + 100, *sites[i][1:]) for i in range(5)] + [(-1, None, 1.0), (-2, math.nan, 1.0)]
    places = [(i, *somewhere()) for i in range(200)] + [(i + 500, *sites[i][1:]) for i in range(9)] + [(999, 1.0, None)]

    def km(a, b):
        (la, lo), (lb, lp) = (map(math.radians, x) for x in (a, b))
        half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1.0, half)))

    found = {r["place"]: r for r in nearest_sites(
        spark.createDataFrame(places, "place long, latitude double, longitude double"),
        spark.createDataFrame(sites, "site long, latitude double, longitude double"), frames.stored).collect()}
    assert set(found) == {p[0] for p in places} - {999}
    for place, *at in places[:-1]:
        distances = {site: km(at, where) for site, *where in sites if site >= 0}
        nearest = min(distances.values())
        assert found[place]["distance_km"] == pytest.approx(nearest, abs=1e-6)
        assert distances[found[place]["site"]] == pytest.approx(nearest, abs=1e-6)


def test_detail_flights_are_shuffled_once(spark, small_dir):
    inp = Inputs(spark, small_dir)
    plan = frames.flight_facts(inp.flights(), inp.airports())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_features_keep_running_totals_of_departures(spark, small_dir):
    """A window that slides over departures looks at every one of the last hours again."""
    plan = enrichment.run_departure_features(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "n_departed" in line]
    assert windows and all("unboundedpreceding" in line and "-21599999999" not in line for line in windows)
