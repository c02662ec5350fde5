"""The warehouse runs against their reference SQL, on the smallest input tables."""

from __future__ import annotations

import pytest

from flightwx.plans import runs, runs_sql
from tests.compare import assert_same_rows

CASES = [
    ("stage_flights", runs.run_stage_flights, runs_sql.STAGED_FLIGHTS_SQL, []),
    ("network_staged_flights", runs.run_network_staged_flights,
     runs_sql.NETWORK_STAGED_FLIGHTS_SQL, []),
    ("stage_weather", runs.run_stage_weather, runs_sql.STAGED_WEATHER_SQL, []),
    ("stage_cancel_codes", runs.run_stage_cancel_codes, runs_sql.STAGED_CANCEL_CODES_SQL, []),
    ("stage_carrier_codes", runs.run_stage_carrier_codes, runs_sql.STAGED_CARRIER_CODES_SQL, []),
    ("weather_history", runs.run_weather_history, runs_sql.WEATHER_HISTORY_SQL, []),
    ("flight_facts", runs.run_flight_facts, runs_sql.FLIGHT_FACTS_SQL, []),
    ("network_flight_facts", runs.run_network_flight_facts, runs_sql.NETWORK_FLIGHT_FACTS_SQL, []),
    ("departure_mart", runs.run_departure_mart, runs_sql.DEPARTURE_MART_SQL, []),
    ("network_departure_mart", runs.run_network_departure_mart,
     runs_sql.NETWORK_DEPARTURE_MART_SQL, []),
    ("replace_author_slice", runs.run_replace_author_slice, runs_sql.REPLACED_AUTHOR_SLICE_SQL,
     []),
]


@pytest.mark.parametrize("name,job,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_run_matches_reference_sql(spark, small_dir, name, job, sql, drop):
    assert_same_rows(job(spark, small_dir), small_dir, sql, drop)
