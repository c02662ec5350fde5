"""Feed queries and reports against their reference SQL, on the smallest tables."""

from __future__ import annotations

import pytest

from flightwx.plans import feeds, feeds_sql, reports, reports_sql
from tests.compare import assert_same_rows

CASES = {
    "typed_flights": (feeds.run_typed_flights, feeds_sql.TYPED_FLIGHTS_SQL),
    "typed_weather": (feeds.run_typed_weather, feeds_sql.TYPED_WEATHER_SQL),
    "flight_quarantine": (feeds.run_flight_quarantine, feeds_sql.FLIGHT_QUARANTINE_SQL),
    "weather_quarantine": (feeds.run_weather_quarantine, feeds_sql.WEATHER_QUARANTINE_SQL),
    "departure_times": (feeds.run_departure_times, feeds_sql.DEPARTURE_TIMES_SQL),
    "flight_key_conflicts": (feeds.run_flight_key_conflicts, feeds_sql.FLIGHT_KEY_CONFLICTS_SQL),
    "weather_key_conflicts": (feeds.run_weather_key_conflicts,
                              feeds_sql.WEATHER_KEY_CONFLICTS_SQL),
    "distinct_flight_payloads": (feeds.run_distinct_flight_payloads,
                                 feeds_sql.DISTINCT_FLIGHT_PAYLOADS_SQL),
    "flight_corrections": (feeds.run_flight_corrections, feeds_sql.FLIGHT_CORRECTIONS_SQL),
    "late_arrivals": (feeds.run_late_arrivals, feeds_sql.LATE_ARRIVALS_SQL),
    "redelivered_files": (feeds.run_redelivered_files, feeds_sql.REDELIVERED_FILES_SQL),
    "required_field_nulls": (feeds.run_required_field_nulls, feeds_sql.REQUIRED_FIELD_NULLS_SQL),
    "field_limit_violations": (feeds.run_field_limit_violations,
                               feeds_sql.FIELD_LIMIT_VIOLATIONS_SQL),
    "lookup_code_conflicts": (feeds.run_lookup_code_conflicts,
                              feeds_sql.LOOKUP_CODE_CONFLICTS_SQL),
    "pending_deliveries": (feeds.run_pending_deliveries, feeds_sql.PENDING_DELIVERIES_SQL),
    "advance_cursor": (feeds.run_advance_cursor, feeds_sql.ADVANCED_CURSOR_SQL),
    "staging_as_of": (feeds.run_staging_as_of, feeds_sql.STAGING_AS_OF_SQL),
    "weather_flags": (feeds.run_weather_flags, feeds_sql.WEATHER_FLAGS_SQL),
    "validity_intervals": (feeds.run_validity_intervals, feeds_sql.VALIDITY_INTERVALS_SQL),
    "interval_integrity": (reports.run_interval_integrity, reports_sql.INTERVAL_INTEGRITY_SQL),
    "unknown_airport_codes": (reports.run_unknown_airport_codes,
                              reports_sql.UNKNOWN_AIRPORT_CODES_SQL),
    "layer_control_totals": (reports.run_layer_control_totals,
                             reports_sql.LAYER_CONTROL_TOTALS_SQL),
    "asof_weather_join": (reports.run_asof_weather_join, reports_sql.ASOF_WEATHER_JOIN_SQL),
    "stale_weather_departures": (reports.run_stale_weather_departures,
                                 reports_sql.STALE_WEATHER_DEPARTURES_SQL),
    "weather_gaps": (reports.run_weather_gaps, reports_sql.WEATHER_GAPS_SQL),
    "weather_episodes": (reports.run_weather_episodes, reports_sql.WEATHER_EPISODES_SQL),
    "station_report_coverage": (reports.run_station_report_coverage,
                                reports_sql.STATION_REPORT_COVERAGE_SQL),
    "delay_by_weather_type": (reports.run_delay_by_weather_type,
                              reports_sql.DELAY_BY_WEATHER_TYPE_SQL),
    "cancellations_by_reason": (reports.run_cancellations_by_reason,
                                reports_sql.CANCELLATIONS_BY_REASON_SQL),
    "carrier_delay_summary": (reports.run_carrier_delay_summary,
                              reports_sql.CARRIER_DELAY_SUMMARY_SQL),
    "daily_airport_departures": (reports.run_daily_airport_departures,
                                 reports_sql.DAILY_AIRPORT_DEPARTURES_SQL),
    "top_delayed_routes": (reports.run_top_delayed_routes, reports_sql.TOP_DELAYED_ROUTES_SQL),
    "hourly_delay_profile": (reports.run_hourly_delay_profile,
                             reports_sql.HOURLY_DELAY_PROFILE_SQL),
    "gust_delay_buckets": (reports.run_gust_delay_buckets, reports_sql.GUST_DELAY_BUCKETS_SQL),
    "route_weather_exposure": (reports.run_route_weather_exposure,
                               reports_sql.ROUTE_WEATHER_EXPOSURE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), small_dir, sql)
