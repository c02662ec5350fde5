"""Reference SQL (DuckDB dialect) for the raw-feed queries in ``feeds.py``."""

from flightwx.plans.runs_sql import (
    CLASSIFIED_FLIGHTS_CTE, CLASSIFIED_WEATHER_CTE, FLIGHT_KEY, FLIGHT_PAYLOAD, HOME_CTE,
    HOME_FLIGHTS_CTE, STAGED_WEATHER_CTE, WEATHER_FLAG_EXPRESSIONS, _staged_flights_cte, _with,
)

TYPED_FLIGHTS_SQL = _with(CLASSIFIED_FLIGHTS_CTE) + "\nSELECT * FROM typed_flights"

TYPED_WEATHER_SQL = _with(CLASSIFIED_WEATHER_CTE) + "\nSELECT * FROM typed_weather"

FLIGHT_QUARANTINE_SQL = (_with(CLASSIFIED_FLIGHTS_CTE) + """
SELECT source_file, loaded_ts, line_no, reason FROM flight_classified WHERE reason IS NOT NULL""")

WEATHER_QUARANTINE_SQL = (_with(CLASSIFIED_WEATHER_CTE) + """
SELECT source_file, loaded_ts, line_no, station, reason FROM weather_classified
WHERE reason IS NOT NULL""")

DEPARTURE_TIMES_SQL = (_with(CLASSIFIED_FLIGHTS_CTE) + """,
times AS (
  SELECT source_file, loaded_ts, line_no, flight_date,
    CAST(flight_date AS TIMESTAMP) + to_minutes(CAST(crs_dep_time AS BIGINT)) AS scheduled_ts,
    CAST(flight_date AS TIMESTAMP) + to_minutes(CAST(crs_dep_time AS BIGINT))
      + to_microseconds(CAST(round(dep_delay_minutes * 60000000) AS BIGINT)) AS actual_ts
  FROM typed_flights
)
SELECT source_file, loaded_ts, line_no, scheduled_ts, actual_ts, CAST(actual_ts AS DATE),
  CAST(actual_ts AS DATE) > flight_date
FROM times""")

FLIGHT_KEY_CONFLICTS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE) + f"""
SELECT loaded_ts, {FLIGHT_KEY}, count(*) AS n_rows,
  count(DISTINCT struct_pack({FLIGHT_PAYLOAD})) AS n_payloads
FROM typed_flights GROUP BY loaded_ts, {FLIGHT_KEY}
HAVING count(DISTINCT struct_pack({FLIGHT_PAYLOAD})) > 1""")

WEATHER_READINGS = ("t_air_temperature, p0_sea_lvl, p_station_lvl, u_humidity, "
                    "dd_wind_direction, ff_wind_speed, ff10_max_gust_value, ww_present, "
                    "ww_recent, c_total_clouds, vv_horizontal_visibility, td_temperature_dewpoint")

WEATHER_KEY_CONFLICTS_SQL = (_with(CLASSIFIED_WEATHER_CTE) + f"""
SELECT loaded_ts, station, local_datetime, count(*) AS n_rows,
  count(DISTINCT struct_pack({WEATHER_READINGS})) AS n_payloads
FROM typed_weather GROUP BY loaded_ts, station, local_datetime
HAVING count(DISTINCT struct_pack({WEATHER_READINGS})) > 1""")

DISTINCT_FLIGHT_PAYLOADS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE) + f""",
raw_counts AS (SELECT loaded_ts, count(*) AS raw_rows FROM flight_feed GROUP BY loaded_ts),
typed_counts AS (
  SELECT loaded_ts, count(*) AS valid_rows,
    count(DISTINCT struct_pack({FLIGHT_PAYLOAD})) AS distinct_payloads,
    count(DISTINCT struct_pack({FLIGHT_KEY})) AS distinct_keys
  FROM typed_flights GROUP BY loaded_ts
)
SELECT r.loaded_ts, r.raw_rows, coalesce(t.valid_rows, 0), coalesce(t.distinct_payloads, 0),
  coalesce(t.distinct_keys, 0)
FROM raw_counts r LEFT JOIN typed_counts t ON r.loaded_ts = t.loaded_ts""")

FLIGHT_CORRECTIONS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE) + f"""
SELECT {FLIGHT_KEY}, count(DISTINCT loaded_ts) AS n_deliveries,
  count(DISTINCT struct_pack({FLIGHT_PAYLOAD})) AS n_versions,
  min(loaded_ts), max(loaded_ts),
  count(DISTINCT dep_delay_minutes) > 1
    OR (count(*) FILTER (WHERE dep_delay_minutes IS NULL) > 0
        AND count(dep_delay_minutes) > 0) AS delay_changed
FROM typed_flights GROUP BY {FLIGHT_KEY}
HAVING count(DISTINCT loaded_ts) >= 2 AND count(DISTINCT struct_pack({FLIGHT_PAYLOAD})) >= 2""")

LATE_ARRIVALS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, CLASSIFIED_WEATHER_CTE) + """
SELECT feed, lag_days, count(*) AS n_rows FROM (
  SELECT 'flights' AS feed, CAST(CAST(loaded_ts AS DATE) - flight_date AS INTEGER) AS lag_days
  FROM typed_flights
  UNION ALL
  SELECT 'weather', CAST(CAST(loaded_ts AS DATE) - CAST(local_datetime AS DATE) AS INTEGER)
  FROM typed_weather)
GROUP BY feed, lag_days""")


def _redelivered_sql(table: str, feed: str) -> str:
    return f"""
SELECT * FROM (
  WITH loads AS (
    SELECT source_file, loaded_ts, count(*) AS n FROM {table} GROUP BY source_file, loaded_ts
  ),
  files AS (
    SELECT source_file, count(*) AS n_loads, min(loaded_ts) AS first_ts,
      max(loaded_ts) AS last_ts, max(n) AS rows_per_load
    FROM loads GROUP BY source_file HAVING count(*) >= 2
  ),
  content AS (
    SELECT * EXCLUDE (loaded_ts), loaded_ts AS load_ts FROM {table}
    WHERE source_file IN (SELECT source_file FROM files)
  ),
  per_row AS (
    SELECT *, count(*) AS c FROM content GROUP BY ALL
  ),
  per_row_loads AS (
    SELECT * EXCLUDE (load_ts), count(*) AS in_loads FROM per_row GROUP BY ALL
  ),
  bad AS (
    SELECT DISTINCT p.source_file FROM per_row_loads p JOIN files f USING (source_file)
    WHERE p.in_loads <> f.n_loads
  )
  SELECT '{feed}' AS feed, f.source_file, f.n_loads, f.first_ts, f.last_ts,
    f.source_file NOT IN (SELECT source_file FROM bad) AS identical, f.rows_per_load
  FROM files f)"""


REDELIVERED_FILES_SQL = (_redelivered_sql("flight_feed", "flights") + "\nUNION ALL"
                         + _redelivered_sql("weather_feed", "weather"))

REQUIRED_FIELD_NULLS_SQL = """
SELECT 'flight_feed' AS table_name, c AS column_name, n AS null_rows, t AS total_rows FROM (
  UNPIVOT (SELECT count(*) AS t,
    count(*) FILTER (WHERE year IS NULL) AS year,
    count(*) FILTER (WHERE quarter IS NULL) AS quarter,
    count(*) FILTER (WHERE month IS NULL) AS month,
    count(*) FILTER (WHERE flight_date IS NULL) AS flight_date,
    count(*) FILTER (WHERE crs_dep_time IS NULL) AS crs_dep_time,
    count(*) FILTER (WHERE reporting_airline IS NULL) AS reporting_airline,
    count(*) FILTER (WHERE flight_number IS NULL) AS flight_number,
    count(*) FILTER (WHERE origin IS NULL) AS origin,
    count(*) FILTER (WHERE dest IS NULL) AS dest,
    count(*) FILTER (WHERE distance IS NULL) AS distance,
    count(*) FILTER (WHERE cancelled IS NULL) AS cancelled
    FROM flight_feed)
  ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n)
UNION ALL
SELECT 'weather_feed', c, n, t FROM (
  UNPIVOT (SELECT count(*) AS t,
    count(*) FILTER (WHERE station IS NULL) AS station,
    count(*) FILTER (WHERE local_datetime IS NULL) AS local_datetime
    FROM weather_feed)
  ON COLUMNS(* EXCLUDE (t)) INTO NAME c VALUE n)"""


def _limit_rows(layer: str, table: str, limits: dict[str, int]) -> str:
    parts = [f"""SELECT '{layer}', '{table}', '{c}', {n},
  count(*) FILTER (WHERE length({c}) > {n}), CAST(max(length({c})) AS INTEGER) FROM {table}"""
             for c, n in limits.items()]
    return "\nUNION ALL\n".join(parts)


FIELD_LIMIT_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _limit_rows("staging", "flight_feed", {
        "reporting_airline": 10, "tail_number": 10, "flight_number": 15, "origin": 10,
        "dest": 10, "cancellation_code": 1}),
    _limit_rows("staging", "weather_feed", {
        "dd_wind_direction": 100, "ww_present": 100, "ww_recent": 50, "c_total_clouds": 200}),
    _limit_rows("detail", "flight_feed", {"origin": 5, "dest": 5}),
])

LOOKUP_CODE_CONFLICTS_SQL = """
SELECT lookup, loaded_ts, code, count(*) AS n_rows,
  count(DISTINCT struct_pack(description)) AS n_descriptions
FROM (SELECT 'cancellation' AS lookup, * FROM cancel_codes
      UNION ALL SELECT 'carrier', * FROM carrier_codes)
GROUP BY lookup, loaded_ts, code
HAVING code IS NULL OR count(*) > 1 OR count(DISTINCT struct_pack(description)) > 1"""


def _pending_sql(consumer: str, table: str) -> str:
    return f"""
SELECT '{consumer}' AS consumer, c.cursor, min(t.loaded_ts), max(t.loaded_ts), count(t.loaded_ts),
  count(DISTINCT t.loaded_ts)
FROM (SELECT coalesce(max(loaded_ts), TIMESTAMP '1970-01-01 00:00:00') AS cursor
      FROM load_log WHERE consumer = '{consumer}') c
LEFT JOIN {table} t ON t.loaded_ts > c.cursor
GROUP BY c.cursor"""


PENDING_DELIVERIES_SQL = (_pending_sql("flights_staging", "flight_feed") + "\nUNION ALL"
                          + _pending_sql("weather_staging", "weather_feed"))


def _next_cursor_sql(consumer: str, table: str) -> str:
    return f"""
SELECT '{consumer}', max(t.loaded_ts) FROM {table} t
WHERE t.loaded_ts > (SELECT coalesce(max(loaded_ts), TIMESTAMP '1970-01-01 00:00:00')
                     FROM load_log WHERE consumer = '{consumer}')
HAVING count(*) > 0"""


ADVANCED_CURSOR_SQL = ("SELECT consumer, loaded_ts FROM load_log\nUNION ALL"
                       + _next_cursor_sql("flights_staging", "flight_feed") + "\nUNION ALL"
                       + _next_cursor_sql("weather_staging", "weather_feed"))

STAGING_AS_OF_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, HOME_CTE, HOME_FLIGHTS_CTE.replace(
    "(SELECT origin FROM home)",
    "(SELECT origin FROM home) AND loaded_ts <= TIMESTAMP '2024-04-15 00:00:00'"),
    _staged_flights_cte("home_flights")) + "\nSELECT * FROM staged_flights")

WEATHER_FLAGS_SQL = (_with(CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE) + """,
flagged AS (SELECT icao, local_datetime, """ + WEATHER_FLAG_EXPRESSIONS + """ FROM staged_weather)
SELECT icao, local_datetime, CAST(cold AS SMALLINT), CAST(rain AS SMALLINT),
  CAST(snow AS SMALLINT), CAST(thunderstorm AS SMALLINT), CAST(drizzle AS SMALLINT),
  CAST(fog_mist AS SMALLINT), t,
  rpad(concat_ws('', cold, rain, snow, thunderstorm, drizzle, fog_mist), 6, ' ')
FROM flagged""")

VALIDITY_INTERVALS_SQL = (_with(CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE) + """
SELECT icao, local_datetime AS valid_from,
  coalesce(lead(local_datetime) OVER (PARTITION BY icao ORDER BY local_datetime),
           TIMESTAMP '3000-01-01 00:00:00') AS valid_to
FROM staged_weather""")

