"""Reference SQL (DuckDB dialect) for the jobs in ``enrichment.py``."""

from flightwx.plans.reports_sql import HISTORY, MART, NETWORK_FACTS
from flightwx.plans.runs_sql import _with

LATE_AIRCRAFT_DELAY_SQL = _with(*MART) + """,
flown AS (
  SELECT *, lag(flight_number_reporting_airline) OVER w AS previous_flight_number,
    lag(airport_dest_dk) OVER w AS previous_dest_dk,
    lag(flight_dep_actual_ts + to_microseconds(CAST(round(air_time * 60000000) AS BIGINT))) OVER w AS landed_ts
  FROM mart WHERE cancelled = 0 AND tail_number <> ''
  WINDOW w AS (PARTITION BY tail_number ORDER BY flight_dep_scheduled_ts, flight_number_reporting_airline,
               airport_origin_dk, airport_dest_dk)
),
split AS (
  SELECT *, previous_dest_dk = airport_origin_dk AS connected,
    CASE WHEN previous_dest_dk = airport_origin_dk AND landed_ts IS NOT NULL AND dep_delay_minutes IS NOT NULL
      THEN greatest(least(dep_delay_minutes,
        date_diff('microseconds', flight_dep_scheduled_ts, landed_ts) / 60000000.0), 0) END AS inherited_delay
  FROM flown
)
SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, airport_origin_dk, airport_dest_dk, tail_number,
  previous_flight_number, previous_dest_dk, landed_ts, connected, dep_delay_minutes, inherited_delay,
  dep_delay_minutes - inherited_delay AS other_delay, weather_type_dk
FROM split"""

NEAREST_STATION_WEATHER_SQL = _with(*MART) + """,
places AS (
  SELECT airport_dk, radians(latitude) AS lat, radians(longitude) AS lon FROM airport_dim
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
own AS (SELECT DISTINCT airport_dk FROM weather_history),
serving AS (
  SELECT airport_dk, airport_dk AS weather_airport_dk, 0.0 AS distance_km FROM own
  UNION ALL
  SELECT p.airport_dk, s.airport_dk, 2 * 6371 * asin(sqrt(least(1.0,
    sin((s.lat - p.lat) / 2) ** 2 + cos(p.lat) * cos(s.lat) * sin((s.lon - p.lon) / 2) ** 2))) AS km
  FROM places p, places s SEMI JOIN own USING (airport_dk)
  WHERE p.airport_dk NOT IN (SELECT airport_dk FROM own)
  QUALIFY row_number() OVER (PARTITION BY p.airport_dk ORDER BY km, s.airport_dk) = 1
)
SELECT m.flight_dep_scheduled_ts, m.flight_number_reporting_airline, m.airport_origin_dk, m.airport_dest_dk,
  s.weather_airport_dk, s.distance_km, w.weather_type_dk, w.t, w.max_gws, w.w_speed, m.dep_delay_minutes, m.cancelled
FROM mart m LEFT JOIN serving s ON s.airport_dk = m.airport_origin_dk
LEFT JOIN weather_history w ON w.airport_dk = s.weather_airport_dk
  AND w.date_start <= m.flight_dep_scheduled_ts AND m.flight_dep_scheduled_ts < w.date_end"""

DESTINATION_WEATHER_SQL = _with(*MART) + """,
due AS (
  SELECT *, flight_dep_scheduled_ts + to_microseconds(CAST(round(usual_air_time * 60000000) AS BIGINT)) AS due_ts
  FROM mart LEFT JOIN (
    SELECT airport_origin_dk, airport_dest_dk, median(air_time) AS usual_air_time FROM mart
    WHERE air_time BETWEEN 0 AND 1440 GROUP BY ALL) USING (airport_origin_dk, airport_dest_dk)
)
SELECT d.flight_dep_scheduled_ts, d.flight_number_reporting_airline, d.airport_origin_dk, d.airport_dest_dk,
  d.usual_air_time, d.due_ts, w.weather_type_dk, w.t, w.max_gws, w.w_speed, d.weather_type_dk,
  d.dep_delay_minutes, d.cancelled, d.cancellation_code
FROM due d LEFT JOIN weather_history w ON w.airport_dk = d.airport_dest_dk
  AND w.date_start <= d.due_ts AND d.due_ts < w.date_end"""

STORM_IMPACT_SQL = _with(*NETWORK_FACTS, *HISTORY) + """,
wet AS (
  SELECT *, date_start > lag(date_end) OVER (PARTITION BY airport_dk ORDER BY date_start) + INTERVAL 3 HOUR AS pause
  FROM weather_history WHERE greatest(rain, snow, thunderstorm, drizzle) = 1
),
numbered AS (
  SELECT *, count_if(coalesce(pause, true)) OVER (PARTITION BY airport_dk ORDER BY date_start) AS storm FROM wet
),
storms AS (
  SELECT airport_dk, min(date_start) AS storm_start, max(date_end) AS storm_end, max(snow) AS snow,
    max(thunderstorm) AS thunderstorm, max(max_gws) AS max_gws
  FROM numbered GROUP BY airport_dk, storm
),
flights AS (
  SELECT f.*, s.storm_start, w.date_start, hour(f.flight_dep_scheduled_ts) AS h,
    CASE WHEN f.cancelled = 0 THEN f.dep_delay_minutes END AS delay
  FROM flight_facts f
  LEFT JOIN storms s ON s.airport_dk = f.airport_origin_dk
    AND s.storm_start <= f.flight_dep_scheduled_ts AND f.flight_dep_scheduled_ts < s.storm_end
  LEFT JOIN weather_history w ON w.airport_dk = f.airport_origin_dk
    AND w.date_start <= f.flight_dep_scheduled_ts AND f.flight_dep_scheduled_ts < w.date_end
),
normal AS (
  SELECT airport_origin_dk, h, avg(cancelled) AS c, avg(delay) AS d FROM flights
  WHERE storm_start IS NULL AND date_start IS NOT NULL GROUP BY ALL
)
SELECT s.airport_dk, s.storm_start, s.storm_end, s.snow, s.thunderstorm, s.max_gws,
  count(f.h) AS n_flights, coalesce(sum(f.cancelled), 0) AS n_cancelled,
  sum(f.cancelled - n.c) AS excess_cancelled, sum(f.delay - n.d) AS excess_delay
FROM storms s LEFT JOIN flights f ON f.airport_origin_dk = s.airport_dk AND f.storm_start = s.storm_start
LEFT JOIN normal n ON n.airport_origin_dk = f.airport_origin_dk AND n.h = f.h
GROUP BY s.airport_dk, s.storm_start, s.storm_end, s.snow, s.thunderstorm, s.max_gws"""


DEPARTURE_FEATURES_SQL = _with(*NETWORK_FACTS, *HISTORY) + """,
departures AS (
  SELECT *, flight_dep_scheduled_ts - INTERVAL 2 HOUR AS cutoff_ts, row_number() OVER () AS id
  FROM flight_facts WHERE tail_number IS NOT NULL
),
reports AS (
  SELECT id, count(*) AS n_obs, count_if(greatest(rain, snow, thunderstorm, drizzle) = 1) AS n_wet_obs,
    max(max_gws) AS max_gust, arg_max({'t': t, 'w': w_speed}, date_start) AS last
  FROM departures JOIN weather_history ON airport_dk = airport_origin_dk
    AND date_start > cutoff_ts - INTERVAL 6 HOUR AND date_start <= cutoff_ts
  GROUP BY id
),
flown AS (
  SELECT id, count_if(f.cancelled = 0) AS n_departed, count_if(f.cancelled = 1) AS n_cancelled,
    avg(CASE WHEN f.cancelled = 0 THEN f.dep_delay_minutes END) AS avg_delay
  FROM departures d JOIN flight_facts f ON f.airport_origin_dk = d.airport_origin_dk
    AND CASE f.cancelled WHEN 0 THEN f.flight_dep_actual_ts ELSE f.flight_dep_scheduled_ts END
      BETWEEN cutoff_ts - INTERVAL 6 HOUR + INTERVAL 1 MICROSECOND AND cutoff_ts
  GROUP BY id
)
SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, airport_origin_dk, airport_dest_dk, cutoff_ts,
  coalesce(n_obs, 0), coalesce(n_wet_obs, 0), max_gust, last.t, last.w, coalesce(n_departed, 0), avg_delay,
  coalesce(n_cancelled, 0), dep_delay_minutes, cancelled
FROM departures LEFT JOIN reports USING (id) LEFT JOIN flown USING (id)"""
