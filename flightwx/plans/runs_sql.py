"""Reference SQL (DuckDB dialect) for the warehouse runs in ``runs.py``.

Each constant is one SELECT over the input tables registered as views under
their own names (``flight_feed``, ``weather_feed``, ``airport_dim``,
``fact_departure``, ...).  They state the same results as the Spark jobs by a
different route - windows and ``QUALIFY`` instead of the jobs' aggregations -
and serve as test oracles.  Shared steps are CTE fragments, composed below.
"""

# Typing of raw flights: parsed values and the first rule a row breaks.
CLASSIFIED_FLIGHTS_CTE = r"""
flight_parts AS (
  SELECT *, split_part(flight_date, ' ', 1) AS d_head,
         (dep_time IS NOT NULL AND dep_time <> '') AS dep_given
  FROM flight_feed
),
flight_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_head, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      THEN try_cast(split_part(d_head, '/', 3) || '-' || lpad(split_part(d_head, '/', 1), 2, '0')
                    || '-' || lpad(split_part(d_head, '/', 2), 2, '0') AS DATE) END AS p_date,
    CASE WHEN crs_dep_time = '2400' THEN 1440
         WHEN regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]')
         THEN CAST(substr(crs_dep_time, 1, 2) AS INT) * 60 + CAST(substr(crs_dep_time, 3, 2) AS INT)
    END AS p_crs,
    CASE WHEN dep_time = '2400' THEN 1440
         WHEN regexp_full_match(dep_time, '([01][0-9]|2[0-3])[0-5][0-9]')
         THEN CAST(substr(dep_time, 1, 2) AS INT) * 60 + CAST(substr(dep_time, 3, 2) AS INT)
    END AS p_dep
  FROM flight_parts
),
flight_classified AS (
  SELECT *,
    CASE
      WHEN p_date IS NULL THEN 'bad_date'
      WHEN p_crs IS NULL OR (dep_given AND p_dep IS NULL) THEN 'bad_clock'
      WHEN year IS NULL OR quarter IS NULL OR month IS NULL OR reporting_airline IS NULL
        OR flight_number IS NULL OR origin IS NULL OR dest IS NULL OR distance IS NULL
        OR cancelled IS NULL THEN 'missing_required'
      WHEN coalesce(length(reporting_airline) > 10, false) OR coalesce(length(tail_number) > 10, false)
        OR coalesce(length(flight_number) > 15, false) OR coalesce(length(origin) > 10, false)
        OR coalesce(length(dest) > 10, false) OR coalesce(length(cancellation_code) > 1, false)
        THEN 'too_long'
    END AS reason
  FROM flight_parsed
),
typed_flights AS (
  SELECT source_file, loaded_ts, line_no, year, quarter, month, p_date AS flight_date,
    CASE WHEN dep_given THEN p_dep END AS dep_time, p_crs AS crs_dep_time, air_time,
    dep_delay_minutes, round_even(cancelled, 0) <> 0 AS cancelled, cancellation_code,
    weather_delay, reporting_airline, tail_number, flight_number, distance, origin, dest
  FROM flight_classified WHERE reason IS NULL
)"""

CLASSIFIED_WEATHER_CTE = r"""
weather_parts AS (
  SELECT *, regexp_full_match(local_datetime,
           '([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2})') AS ts_ok
  FROM weather_feed
),
weather_parsed AS (
  SELECT *,
    CASE WHEN ts_ok THEN try_cast(
      regexp_extract(local_datetime, '^[0-9]+\.[0-9]+\.([0-9]{4})', 1) || '-'
      || lpad(regexp_extract(local_datetime, '^[0-9]+\.([0-9]+)\.', 1), 2, '0') || '-'
      || lpad(regexp_extract(local_datetime, '^([0-9]+)\.', 1), 2, '0') || ' '
      || lpad(regexp_extract(local_datetime, ' ([0-9]+):', 1), 2, '0') || ':'
      || regexp_extract(local_datetime, ':([0-9]{2})$', 1) || ':00' AS TIMESTAMP) END AS p_ts
  FROM weather_parts
),
weather_classified AS (
  SELECT *,
    CASE
      WHEN p_ts IS NULL THEN 'bad_time'
      WHEN coalesce(length(dd_wind_direction) > 100, false) OR coalesce(length(ww_present) > 100, false)
        OR coalesce(length(ww_recent) > 50, false) OR coalesce(length(c_total_clouds) > 200, false)
        THEN 'too_long'
    END AS reason
  FROM weather_parsed
),
typed_weather AS (
  SELECT source_file, loaded_ts, line_no, station, p_ts AS local_datetime, t_air_temperature,
    p0_sea_lvl, p_station_lvl, u_humidity, dd_wind_direction, ff_wind_speed,
    ff10_max_gust_value, ww_present, ww_recent, c_total_clouds, vv_horizontal_visibility,
    td_temperature_dewpoint
  FROM weather_classified WHERE reason IS NULL
)"""

HOME_CTE = r"""
home AS (
  SELECT origin FROM flight_feed WHERE origin IS NOT NULL
  GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
)"""

FLIGHT_PAYLOAD = ("year, quarter, month, flight_date, dep_time, crs_dep_time, air_time, "
                  "dep_delay_minutes, cancelled, cancellation_code, weather_delay, "
                  "reporting_airline, tail_number, flight_number, distance, origin, dest")
FLIGHT_KEY = "flight_date, flight_number, origin, dest, crs_dep_time"


def _staged_flights_cte(source: str) -> str:
    return f"""
flight_versions AS (SELECT DISTINCT loaded_ts, {FLIGHT_PAYLOAD} FROM {source}),
flight_clean AS (
  SELECT * FROM flight_versions
  QUALIFY count(*) OVER (PARTITION BY loaded_ts, {FLIGHT_KEY}) = 1
),
staged_flights AS (
  SELECT {FLIGHT_PAYLOAD}, loaded_ts FROM flight_clean
  QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY loaded_ts DESC) = 1
)"""


HOME_FLIGHTS_CTE = """
home_flights AS (SELECT * FROM typed_flights WHERE origin = (SELECT origin FROM home))"""

WEATHER_PAYLOAD = ("icao, local_datetime, t_air_temperature, p0_sea_lvl, p_station_lvl, "
                   "u_humidity, dd_wind_direction, ff_wind_speed, ff10_max_gust_value, "
                   "ww_present, ww_recent, c_total_clouds, vv_horizontal_visibility, "
                   "td_temperature_dewpoint")

STAGED_WEATHER_CTE = f"""
weather_versions AS (
  SELECT DISTINCT loaded_ts, station AS icao, local_datetime, t_air_temperature, p0_sea_lvl,
    p_station_lvl, u_humidity, dd_wind_direction, ff_wind_speed, ff10_max_gust_value,
    ww_present, ww_recent, c_total_clouds, vv_horizontal_visibility, td_temperature_dewpoint
  FROM typed_weather
),
weather_clean AS (
  SELECT * FROM weather_versions
  QUALIFY count(*) OVER (PARTITION BY loaded_ts, icao, local_datetime) = 1
),
staged_weather AS (
  SELECT {WEATHER_PAYLOAD}, loaded_ts FROM weather_clean
  QUALIFY row_number() OVER (PARTITION BY icao, local_datetime ORDER BY loaded_ts DESC) = 1
)"""

# Weather flags, rounded temperature, gust and wind speed of a staged observation.
WEATHER_FLAG_EXPRESSIONS = r"""
    CASE WHEN t_air_temperature < 0 THEN 1 WHEN t_air_temperature >= 0 THEN 0 END AS cold,
    CASE WHEN coalesce(lower(ww_present) LIKE '%rain%', false)
           OR coalesce(lower(ww_recent) LIKE '%rain%', false) THEN 1 ELSE 0 END AS rain,
    CASE WHEN coalesce(lower(ww_present) LIKE '%snow%', false)
           OR coalesce(lower(ww_recent) LIKE '%snow%', false) THEN 1 ELSE 0 END AS snow,
    CASE WHEN coalesce(lower(ww_present) LIKE '%thunderstorm%', false)
           OR coalesce(lower(ww_recent) LIKE '%thunderstorm%', false) THEN 1 ELSE 0 END
      AS thunderstorm,
    CASE WHEN coalesce(lower(ww_present) LIKE '%drizzle%', false)
           OR coalesce(lower(ww_recent) LIKE '%drizzle%', false) THEN 1 ELSE 0 END AS drizzle,
    CASE WHEN coalesce(lower(ww_present) LIKE '%fog%', false)
           OR coalesce(lower(ww_recent) LIKE '%fog%', false)
           OR coalesce(lower(ww_present) LIKE '%mist%', false)
           OR coalesce(lower(ww_recent) LIKE '%mist%', false) THEN 1 ELSE 0 END AS fog_mist,
    CAST(round(t_air_temperature) AS INTEGER) AS t,
    ff10_max_gust_value AS max_gws, ff_wind_speed AS w_speed"""

WEATHER_HISTORY_CTE = r"""
weather_keyed AS (
  SELECT a.airport_dk, w.* FROM staged_weather w JOIN airport_dim a ON w.icao = a.icao_code
),
weather_flagged AS (
  SELECT airport_dk, local_datetime, """ + WEATHER_FLAG_EXPRESSIONS + r"""
  FROM weather_keyed
),
weather_history AS (
  SELECT CAST(airport_dk AS BIGINT) AS airport_dk,
    rpad(concat_ws('', cold, rain, snow, thunderstorm, drizzle, fog_mist), 6, ' ')
      AS weather_type_dk,
    CAST(cold AS SMALLINT) AS cold, CAST(rain AS SMALLINT) AS rain,
    CAST(snow AS SMALLINT) AS snow, CAST(thunderstorm AS SMALLINT) AS thunderstorm,
    CAST(drizzle AS SMALLINT) AS drizzle, CAST(fog_mist AS SMALLINT) AS fog_mist,
    t, max_gws, w_speed, local_datetime AS date_start,
    coalesce(lead(local_datetime) OVER (PARTITION BY airport_dk ORDER BY local_datetime),
             TIMESTAMP '3000-01-01 00:00:00') AS date_end
  FROM weather_flagged
)"""


def _facts_cte(staged: str) -> str:
    return f"""
fact_candidates AS (
  SELECT f.year, f.quarter, f.month, f.flight_date AS flight_scheduled_date,
    CAST(f.flight_date AS TIMESTAMP) + to_minutes(CAST(f.crs_dep_time AS BIGINT))
      AS flight_dep_scheduled_ts,
    f.reporting_airline AS report_airline, f.tail_number,
    f.flight_number AS flight_number_reporting_airline,
    CAST(o.airport_dk AS BIGINT) AS airport_origin_dk, f.origin AS origin_code,
    CAST(d.airport_dk AS BIGINT) AS airport_dest_dk, f.dest AS dest_code,
    f.dep_delay_minutes, CAST(f.cancelled AS INTEGER) AS cancelled, f.cancellation_code,
    f.weather_delay, f.air_time, f.distance
  FROM {staged} f
  JOIN airport_dim o ON f.origin = o.iata_code
  JOIN airport_dim d ON f.dest = d.iata_code
  WHERE length(f.origin) <= 5 AND length(f.dest) <= 5
),
fact_unique AS (
  SELECT * FROM fact_candidates
  QUALIFY count(*) OVER (PARTITION BY flight_dep_scheduled_ts, flight_number_reporting_airline,
                                      origin_code, dest_code) = 1
),
flight_facts AS (
  SELECT year, quarter, month, flight_scheduled_date,
    CAST(flight_dep_scheduled_ts + to_microseconds(CAST(round(dep_delay_minutes * 60000000)
         AS BIGINT)) AS DATE) AS flight_actual_date,
    flight_dep_scheduled_ts,
    flight_dep_scheduled_ts + to_microseconds(CAST(round(dep_delay_minutes * 60000000) AS BIGINT))
      AS flight_dep_actual_ts,
    report_airline, tail_number, flight_number_reporting_airline, airport_origin_dk,
    origin_code, airport_dest_dk, dest_code, dep_delay_minutes, cancelled, cancellation_code,
    weather_delay, air_time, distance
  FROM fact_unique
)"""


RUN_STAMP_CTE = """
run_stamp AS (
  SELECT max(ts) AS loaded_ts FROM (
    SELECT max(loaded_ts) AS ts FROM flight_feed UNION ALL
    SELECT max(loaded_ts) FROM weather_feed)
)"""

MART_SELECT = """
SELECT f.airport_origin_dk, f.airport_dest_dk, w.weather_type_dk, f.flight_dep_scheduled_ts,
  f.flight_dep_actual_ts, f.flight_number_reporting_airline, f.distance, f.tail_number,
  f.report_airline, f.dep_delay_minutes, f.cancelled, f.cancellation_code, w.t, w.max_gws,
  w.w_speed, f.air_time, '10' AS author, (SELECT loaded_ts FROM run_stamp) AS loaded_ts
FROM flight_facts f
LEFT JOIN weather_history w ON w.airport_dk = f.airport_origin_dk
  AND w.date_start <= f.flight_dep_scheduled_ts AND f.flight_dep_scheduled_ts < w.date_end
WHERE f.tail_number IS NOT NULL"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


STAGED_FLIGHTS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, HOME_CTE, HOME_FLIGHTS_CTE,
                            _staged_flights_cte("home_flights"))
                      + "\nSELECT * FROM staged_flights")

NETWORK_STAGED_FLIGHTS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, _staged_flights_cte("typed_flights"))
                              + "\nSELECT * FROM staged_flights")

STAGED_WEATHER_SQL = (_with(CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE)
                      + "\nSELECT * FROM staged_weather")

WEATHER_HISTORY_SQL = (_with(CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE, WEATHER_HISTORY_CTE)
                       + "\nSELECT * FROM weather_history")

FLIGHT_FACTS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, HOME_CTE, HOME_FLIGHTS_CTE,
                          _staged_flights_cte("home_flights"), _facts_cte("staged_flights"))
                    + "\nSELECT * FROM flight_facts")

NETWORK_FLIGHT_FACTS_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, _staged_flights_cte("typed_flights"),
                                  _facts_cte("staged_flights"))
                            + "\nSELECT * FROM flight_facts")

DEPARTURE_MART_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, HOME_CTE, HOME_FLIGHTS_CTE,
                            _staged_flights_cte("home_flights"), _facts_cte("staged_flights"),
                            CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE, WEATHER_HISTORY_CTE,
                            RUN_STAMP_CTE)
                      + MART_SELECT)

NETWORK_DEPARTURE_MART_SQL = (_with(CLASSIFIED_FLIGHTS_CTE, _staged_flights_cte("typed_flights"),
                                    _facts_cte("staged_flights"), CLASSIFIED_WEATHER_CTE,
                                    STAGED_WEATHER_CTE, WEATHER_HISTORY_CTE, RUN_STAMP_CTE)
                              + MART_SELECT)

# The feeds without the file that has the most rows in each.
REMAINING_FEEDS_CTE = """
remaining_flights AS (
  SELECT * FROM flight_feed WHERE source_file <> (
    SELECT source_file FROM flight_feed GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
),
remaining_weather AS (
  SELECT * FROM weather_feed WHERE source_file <> (
    SELECT source_file FROM weather_feed GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)"""

WITHDRAWN_FILES_MART_SQL = (
    _with(REMAINING_FEEDS_CTE, CLASSIFIED_FLIGHTS_CTE.replace("FROM flight_feed", "FROM remaining_flights"),
          _staged_flights_cte("typed_flights"), _facts_cte("staged_flights"),
          CLASSIFIED_WEATHER_CTE.replace("FROM weather_feed", "FROM remaining_weather"),
          STAGED_WEATHER_CTE, WEATHER_HISTORY_CTE, RUN_STAMP_CTE)
    + MART_SELECT)

REPLACED_AUTHOR_SLICE_SQL = (
    _with(CLASSIFIED_FLIGHTS_CTE, HOME_CTE, HOME_FLIGHTS_CTE, _staged_flights_cte("home_flights"),
          _facts_cte("staged_flights"), CLASSIFIED_WEATHER_CTE, STAGED_WEATHER_CTE,
          WEATHER_HISTORY_CTE, RUN_STAMP_CTE, "\nnew_slice AS (" + MART_SELECT + ")")
    + """
SELECT airport_origin_dk, airport_dest_dk, weather_type_dk, flight_dep_scheduled_ts,
  flight_dep_actual_ts, flight_number_reporting_airline, distance, tail_number, report_airline,
  dep_delay_minutes, cancelled, cancellation_code, t, max_gws, w_speed, air_time, author,
  loaded_ts
FROM fact_departure WHERE author <> '10'
UNION ALL SELECT * FROM new_slice""")


def _lookup_sql(table: str, description_limit: int) -> str:
    return f"""
WITH valid AS (
  SELECT DISTINCT code, description, loaded_ts FROM {table}
  WHERE code IS NOT NULL AND length(code) <= 10
    AND coalesce(length(description) <= {description_limit}, true)
),
clean AS (
  SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY code, loaded_ts) = 1
)
SELECT code, description, min(loaded_ts) OVER (PARTITION BY code) AS loaded_ts
FROM clean
QUALIFY row_number() OVER (PARTITION BY code ORDER BY loaded_ts DESC) = 1"""


STAGED_CANCEL_CODES_SQL = _lookup_sql("cancel_codes", 50)
STAGED_CARRIER_CODES_SQL = _lookup_sql("carrier_codes", 100)
