"""Reference SQL (DuckDB dialect) for the reports in ``reports.py``."""

from flightwx.plans.runs_sql import (
    CLASSIFIED_FLIGHTS_CTE, CLASSIFIED_WEATHER_CTE, HOME_CTE, HOME_FLIGHTS_CTE,
    STAGED_WEATHER_CTE, WEATHER_HISTORY_CTE, _facts_cte, _staged_flights_cte, _with,
)

HISTORY = (CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE, WEATHER_HISTORY_CTE)
NETWORK_FACTS = (CLASSIFIED_FLIGHTS_CTE, _staged_flights_cte("typed_flights"),
                 _facts_cte("staged_flights"))

# Every fact with a tail number and the matched interval's columns, flags included.
NETWORK_MART_CTE = """
mart AS (
  SELECT f.*, w.weather_type_dk, w.t, w.max_gws, w.w_speed, w.rain, w.snow,
    w.thunderstorm, w.drizzle,
    CASE WHEN w.weather_type_dk IS NOT NULL
      THEN greatest(w.rain, w.snow, w.thunderstorm, w.drizzle) = 1 END AS precipitation
  FROM flight_facts f
  LEFT JOIN weather_history w ON w.airport_dk = f.airport_origin_dk
    AND w.date_start <= f.flight_dep_scheduled_ts AND f.flight_dep_scheduled_ts < w.date_end
  WHERE f.tail_number IS NOT NULL
)"""

MART = (*NETWORK_FACTS, *HISTORY, NETWORK_MART_CTE)

INTERVAL_INTEGRITY_SQL = _with(*HISTORY) + """,
ordered AS (
  SELECT *, lead(date_start) OVER (PARTITION BY airport_dk ORDER BY date_start) AS nxt
  FROM weather_history
)
SELECT airport_dk, count(*), count(*) FILTER (WHERE date_end > nxt),
  count(*) FILTER (WHERE date_end < nxt), count(*) FILTER (WHERE date_end <= date_start),
  count(*) FILTER (WHERE date_end = TIMESTAMP '3000-01-01 00:00:00'), min(date_start),
  max(date_start)
FROM ordered GROUP BY airport_dk"""

UNKNOWN_AIRPORT_CODES_SQL = _with(CLASSIFIED_FLIGHTS_CTE, _staged_flights_cte("typed_flights"),
                                  CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE) + """
SELECT 'origin', origin, count(*) FROM staged_flights
WHERE origin NOT IN (SELECT iata_code FROM airport_dim WHERE iata_code IS NOT NULL)
GROUP BY origin
UNION ALL
SELECT 'dest', dest, count(*) FROM staged_flights
WHERE dest NOT IN (SELECT iata_code FROM airport_dim WHERE iata_code IS NOT NULL)
GROUP BY dest
UNION ALL
SELECT 'station', icao, count(*) FROM staged_weather
WHERE icao NOT IN (SELECT icao_code FROM airport_dim WHERE icao_code IS NOT NULL)
GROUP BY icao"""

LAYER_CONTROL_TOTALS_SQL = _with(
    CLASSIFIED_FLIGHTS_CTE, HOME_CTE, HOME_FLIGHTS_CTE, _staged_flights_cte("home_flights"),
    _facts_cte("staged_flights"), *HISTORY) + """,
home_mart AS (
  SELECT f.*, w.weather_type_dk FROM flight_facts f
  LEFT JOIN weather_history w ON w.airport_dk = f.airport_origin_dk
    AND w.date_start <= f.flight_dep_scheduled_ts AND f.flight_dep_scheduled_ts < w.date_end
  WHERE f.tail_number IS NOT NULL
)
SELECT 'raw_flights', count(*) FROM flight_feed WHERE origin = (SELECT origin FROM home)
UNION ALL SELECT 'typed_flights', count(*) FROM home_flights
UNION ALL SELECT 'staged_flights', count(*) FROM staged_flights
UNION ALL SELECT 'fact_flights', count(*) FROM flight_facts
UNION ALL SELECT 'mart_rows', count(*) FROM home_mart
UNION ALL SELECT 'mart_without_weather', count(*) FILTER (WHERE weather_type_dk IS NULL)
  FROM home_mart
UNION ALL SELECT 'mart_cancelled', count(*) FILTER (WHERE cancelled = 1) FROM home_mart
UNION ALL SELECT 'mart_five_digit_code', count(*) FILTER (WHERE weather_type_dk LIKE '% ')
  FROM home_mart
UNION ALL SELECT 'raw_weather', count(*) FROM weather_feed
UNION ALL SELECT 'typed_weather', count(*) FROM typed_weather
UNION ALL SELECT 'staged_weather', count(*) FROM staged_weather
UNION ALL SELECT 'weather_intervals', count(*) FROM weather_history"""

ASOF_CTE = """
asof_match AS (
  SELECT f.flight_dep_scheduled_ts, f.flight_number_reporting_airline, f.origin_code,
    f.dest_code, f.airport_origin_dk, w.date_start AS obs_ts, w.weather_type_dk, w.t,
    w.max_gws, w.w_speed,
    CAST((epoch_us(f.flight_dep_scheduled_ts) - epoch_us(w.date_start)) // 60000000 AS BIGINT)
      AS minutes_since_obs
  FROM flight_facts f ASOF LEFT JOIN weather_history w
    ON w.airport_dk = f.airport_origin_dk AND w.date_start <= f.flight_dep_scheduled_ts
)"""

ASOF_WEATHER_JOIN_SQL = _with(*NETWORK_FACTS, *HISTORY, ASOF_CTE) + "\nSELECT * FROM asof_match"

STALE_WEATHER_DEPARTURES_SQL = _with(*NETWORK_FACTS, *HISTORY, ASOF_CTE) + """
SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code, obs_ts,
  minutes_since_obs
FROM asof_match WHERE minutes_since_obs > 180"""

WEATHER_GAPS_SQL = _with(*HISTORY) + """
SELECT airport_dk, date_start, date_end,
  (epoch_us(date_end) - epoch_us(date_start)) / 3600000000.0 AS hours
FROM weather_history
WHERE date_end <> TIMESTAMP '3000-01-01 00:00:00'
  AND (epoch_us(date_end) - epoch_us(date_start)) / 3600000000.0 > 3"""

WEATHER_EPISODES_SQL = _with(*HISTORY) + """,
marked AS (
  SELECT *, CASE WHEN lag(weather_type_dk) OVER w IS DISTINCT FROM weather_type_dk
                 THEN 1 ELSE 0 END AS is_start
  FROM weather_history WINDOW w AS (PARTITION BY airport_dk ORDER BY date_start)
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY airport_dk ORDER BY date_start) AS episode
  FROM marked
)
SELECT airport_dk, any_value(weather_type_dk), min(date_start), max(date_end), count(*)
FROM numbered GROUP BY airport_dk, episode"""

STATION_REPORT_COVERAGE_SQL = _with(CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE) + """,
gaps AS (
  SELECT icao, local_datetime,
    date_diff('minute', lag(local_datetime) OVER (PARTITION BY icao ORDER BY local_datetime),
              local_datetime) AS gap
  FROM staged_weather
)
SELECT icao, CAST(local_datetime AS DATE) AS obs_date, count(*), min(local_datetime),
  max(local_datetime), max(gap)
FROM gaps GROUP BY icao, CAST(local_datetime AS DATE)"""

DELAY_BY_WEATHER_TYPE_SQL = _with(*MART) + """
SELECT weather_type_dk, count(*), count(*) FILTER (WHERE cancelled = 1),
  count(dep_delay_minutes), avg(dep_delay_minutes),
  CASE WHEN count(dep_delay_minutes) > 0
    THEN (count(*) FILTER (WHERE dep_delay_minutes >= 15)) / count(dep_delay_minutes) END
FROM mart GROUP BY weather_type_dk"""


def _staged_lookup_cte(name: str, table: str, description_limit: int) -> str:
    return f"""
{name}_valid AS (
  SELECT DISTINCT code, description, loaded_ts FROM {table}
  WHERE code IS NOT NULL AND length(code) <= 10
    AND coalesce(length(description) <= {description_limit}, true)
),
{name} AS (
  SELECT code, description FROM (
    SELECT * FROM {name}_valid QUALIFY count(*) OVER (PARTITION BY code, loaded_ts) = 1)
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_ts DESC) = 1
)"""


CANCELLATIONS_BY_REASON_SQL = _with(*MART, _staged_lookup_cte("reasons", "cancel_codes", 50)) + """
SELECT m.cancellation_code, m.precipitation, any_value(r.description), count(*)
FROM mart m LEFT JOIN reasons r ON m.cancellation_code = r.code
WHERE m.cancelled = 1
GROUP BY m.cancellation_code, m.precipitation"""

CARRIER_DELAY_SUMMARY_SQL = _with(*NETWORK_FACTS,
                                  _staged_lookup_cte("carriers", "carrier_codes", 100)) + """,
per_airline AS (
  SELECT report_airline, count(*) AS n, count(*) FILTER (WHERE cancelled = 1) AS c,
    avg(dep_delay_minutes) AS d,
    sum(weather_delay) FILTER (WHERE weather_delay IS NOT NULL AND dep_delay_minutes IS NOT NULL)
      AS wd,
    sum(dep_delay_minutes) FILTER (WHERE weather_delay IS NOT NULL
                                   AND dep_delay_minutes IS NOT NULL) AS dd
  FROM flight_facts GROUP BY report_airline
)
SELECT p.report_airline, c.description, p.n, p.c, p.d, CASE WHEN p.dd <> 0 THEN p.wd / p.dd END
FROM per_airline p LEFT JOIN carriers c ON p.report_airline = c.code"""

DAILY_AIRPORT_DEPARTURES_SQL = _with(*MART) + """
SELECT airport_origin_dk, CAST(flight_dep_scheduled_ts AS DATE), count(*),
  count(*) FILTER (WHERE cancelled = 1), count(*) FILTER (WHERE dep_delay_minutes >= 15),
  avg(dep_delay_minutes), count(*) FILTER (WHERE weather_type_dk IS NULL)
FROM mart GROUP BY ALL"""

TOP_DELAYED_ROUTES_SQL = _with(*NETWORK_FACTS) + """
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, origin_code, dest_code) AS INTEGER),
  origin_code, dest_code, n, avg_delay
FROM (
  SELECT origin_code, dest_code, count(*) AS n, avg(dep_delay_minutes) AS avg_delay
  FROM flight_facts WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL
  GROUP BY origin_code, dest_code HAVING count(*) >= 30)
ORDER BY avg_delay DESC, origin_code, dest_code LIMIT 20"""

HOURLY_DELAY_PROFILE_SQL = _with(*MART) + """
SELECT CAST(hour(flight_dep_scheduled_ts) AS INTEGER), precipitation, count(*),
  count(*) FILTER (WHERE cancelled = 1), avg(dep_delay_minutes)
FROM mart GROUP BY ALL"""

GUST_DELAY_BUCKETS_SQL = _with(*MART) + """
SELECT CASE WHEN max_gws IS NULL THEN 'none' WHEN max_gws < 10 THEN 'under_10'
            WHEN max_gws < 20 THEN '10_to_19' ELSE '20_plus' END AS band,
  count(*), (count(*) FILTER (WHERE cancelled = 1)) / count(*), avg(dep_delay_minutes)
FROM mart GROUP BY band"""


ROUTE_WEATHER_EXPOSURE_SQL = _with(*MART) + """
SELECT origin_code, dest_code, CAST(date_trunc('month', flight_dep_scheduled_ts) AS DATE),
  count(*), (count(*) FILTER (WHERE precipitation)) / count(*),
  (count(*) FILTER (WHERE max_gws >= 10)) / count(*),
  (count(*) FILTER (WHERE weather_type_dk IS NULL)) / count(*)
FROM mart GROUP BY ALL"""
