"""Column lists and declared schemas of the raw, staging, detail and mart tables."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Delivered flight fields in file order.
FLIGHT_FILE_FIELDS = [
    "year", "quarter", "month", "flight_date", "reporting_airline", "tail_number",
    "flight_number", "origin", "dest", "crs_dep_time", "dep_time", "dep_delay_minutes",
    "cancelled", "cancellation_code", "air_time", "distance", "weather_delay",
]

# Delivered weather fields in file order (the station comes from the file name).
WEATHER_FILE_FIELDS = [
    "local_datetime", "t_air_temperature", "p0_sea_lvl", "p_station_lvl", "u_humidity",
    "dd_wind_direction", "ff_wind_speed", "ff10_max_gust_value", "ww_present", "ww_recent",
    "c_total_clouds", "vv_horizontal_visibility", "td_temperature_dewpoint",
]

FLIGHT_FEED = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("flight_date", T.StringType()),
    T.StructField("reporting_airline", T.StringType()),
    T.StructField("tail_number", T.StringType()),
    T.StructField("flight_number", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("crs_dep_time", T.StringType()),
    T.StructField("dep_time", T.StringType()),
    T.StructField("dep_delay_minutes", T.DoubleType()),
    T.StructField("cancelled", T.DoubleType()),
    T.StructField("cancellation_code", T.StringType()),
    T.StructField("air_time", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("weather_delay", T.DoubleType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

WEATHER_READINGS = T.StructType([
    T.StructField("t_air_temperature", T.DecimalType(3, 1)),
    T.StructField("p0_sea_lvl", T.DecimalType(4, 1)),
    T.StructField("p_station_lvl", T.DecimalType(4, 1)),
    T.StructField("u_humidity", T.IntegerType()),
    T.StructField("dd_wind_direction", T.StringType()),
    T.StructField("ff_wind_speed", T.IntegerType()),
    T.StructField("ff10_max_gust_value", T.IntegerType()),
    T.StructField("ww_present", T.StringType()),
    T.StructField("ww_recent", T.StringType()),
    T.StructField("c_total_clouds", T.StringType()),
    T.StructField("vv_horizontal_visibility", T.DecimalType(3, 1)),
    T.StructField("td_temperature_dewpoint", T.DecimalType(3, 1)),
])
READING_COLUMNS = [f.name for f in WEATHER_READINGS.fields]

WEATHER_FEED = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("local_datetime", T.StringType())]
    + list(WEATHER_READINGS.fields)
    + [T.StructField("loaded_ts", T.TimestampNTZType()),
       T.StructField("source_file", T.StringType()),
       T.StructField("line_no", T.IntegerType())])

LOOKUP_FEED = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

LOAD_LOG = T.StructType([
    T.StructField("consumer", T.StringType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
])

# The 17 typed flight columns of the staging table, in table order.
STAGED_FLIGHT_PAYLOAD = [
    "year", "quarter", "month", "flight_date", "dep_time", "crs_dep_time", "air_time",
    "dep_delay_minutes", "cancelled", "cancellation_code", "weather_delay",
    "reporting_airline", "tail_number", "flight_number", "distance", "origin", "dest",
]
FLIGHT_KEY = ["flight_date", "flight_number", "origin", "dest", "crs_dep_time"]

STAGED_WEATHER_COLUMNS = ["icao", "local_datetime"] + READING_COLUMNS
WEATHER_KEY = ["icao", "local_datetime"]

WEATHER_FLAGS = ["cold", "rain", "snow", "thunderstorm", "drizzle", "fog_mist"]

WEATHER_HISTORY_COLUMNS = [
    "airport_dk", "weather_type_dk", "cold", "rain", "snow", "thunderstorm", "drizzle",
    "fog_mist", "t", "max_gws", "w_speed", "date_start", "date_end",
]
WEATHER_HISTORY_KEY = ["airport_dk", "date_start"]

FLIGHT_FACT_COLUMNS = [
    "year", "quarter", "month", "flight_scheduled_date", "flight_actual_date",
    "flight_dep_scheduled_ts", "flight_dep_actual_ts", "report_airline", "tail_number",
    "flight_number_reporting_airline", "airport_origin_dk", "origin_code", "airport_dest_dk",
    "dest_code", "dep_delay_minutes", "cancelled", "cancellation_code", "weather_delay",
    "air_time", "distance",
]
FLIGHT_FACT_KEY = ["flight_dep_scheduled_ts", "flight_number_reporting_airline",
                   "origin_code", "dest_code"]

MART = T.StructType([
    T.StructField("airport_origin_dk", T.LongType()),
    T.StructField("airport_dest_dk", T.LongType()),
    T.StructField("weather_type_dk", T.StringType()),
    T.StructField("flight_dep_scheduled_ts", T.TimestampNTZType()),
    T.StructField("flight_dep_actual_ts", T.TimestampNTZType()),
    T.StructField("flight_number_reporting_airline", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("tail_number", T.StringType()),
    T.StructField("report_airline", T.StringType()),
    T.StructField("dep_delay_minutes", T.DoubleType()),
    T.StructField("cancelled", T.IntegerType()),
    T.StructField("cancellation_code", T.StringType()),
    T.StructField("t", T.IntegerType()),
    T.StructField("max_gws", T.IntegerType()),
    T.StructField("w_speed", T.IntegerType()),
    T.StructField("air_time", T.DoubleType()),
    T.StructField("author", T.StringType()),
    T.StructField("loaded_ts", T.TimestampNTZType()),
])
MART_COLUMNS = [f.name for f in MART.fields]

# Open end of the last validity interval of an airport.
OPEN_END = "3000-01-01 00:00:00"
# Cursor value of a consumer that has processed nothing yet.
EPOCH = "1970-01-01 00:00:00"

# Load-log consumers, one per layer and feed.
FLIGHTS_STAGING = "flights_staging"
WEATHER_STAGING = "weather_staging"
FLIGHTS_DDS = "flights_dds"
WEATHER_DDS = "weather_dds"


_SIMPLE_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "smallint": T.ShortType(),
    "string": T.StringType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _type_text(kind: T.DataType) -> str:
    return kind.simpleString()


def _struct(spec: str) -> T.StructType:
    """A schema from ``"name type, ..."`` text (types as in Spark SQL DDL)."""
    fields = []
    for name, kind, precision, scale in re.findall(
            r"(\w+) ([a-z_]+)(?:\((\d+),(\d+)\))?", spec):
        dtype = (T.DecimalType(int(precision), int(scale)) if kind == "decimal"
                 else _SIMPLE_TYPES[kind])
        fields.append(T.StructField(name, dtype))
    if ", ".join(f"{f.name} {_type_text(f.dataType)}" for f in fields) != spec:
        raise ValueError(f"can't read the schema {spec!r}")
    return T.StructType(fields)


STAGED_FLIGHTS = _struct(
    "year int, quarter int, month int, flight_date date, dep_time int, crs_dep_time int, "
    "air_time double, dep_delay_minutes double, cancelled boolean, cancellation_code string, "
    "weather_delay double, reporting_airline string, tail_number string, flight_number string, "
    "distance double, origin string, dest string, loaded_ts timestamp_ntz")
STAGED_FLIGHT_COLUMNS = [f.name for f in STAGED_FLIGHTS.fields]

STAGED_WEATHER = _struct(
    "icao string, local_datetime timestamp_ntz, t_air_temperature decimal(3,1), "
    "p0_sea_lvl decimal(4,1), p_station_lvl decimal(4,1), u_humidity int, "
    "dd_wind_direction string, ff_wind_speed int, ff10_max_gust_value int, ww_present string, "
    "ww_recent string, c_total_clouds string, vv_horizontal_visibility decimal(3,1), "
    "td_temperature_dewpoint decimal(3,1), loaded_ts timestamp_ntz, obs_date date")
STAGED_WEATHER_OUTPUT = [f.name for f in STAGED_WEATHER.fields if f.name != "obs_date"]

STAGED_LOOKUP = _struct("code string, description string, loaded_ts timestamp_ntz")

WEATHER_HISTORY = _struct(
    "airport_dk bigint, weather_type_dk string, cold smallint, rain smallint, snow smallint, "
    "thunderstorm smallint, drizzle smallint, fog_mist smallint, t int, max_gws int, "
    "w_speed int, date_start timestamp_ntz, date_end timestamp_ntz")
# The intervals are partitioned by airport and month since 1970.
WEATHER_HISTORY_STORED = T.StructType(list(WEATHER_HISTORY.fields)
                                      + [T.StructField("month", T.IntegerType())])

FLIGHT_FACTS = _struct(
    "year int, quarter int, month int, flight_scheduled_date date, flight_actual_date date, "
    "flight_dep_scheduled_ts timestamp_ntz, flight_dep_actual_ts timestamp_ntz, "
    "report_airline string, tail_number string, flight_number_reporting_airline string, "
    "airport_origin_dk bigint, origin_code string, airport_dest_dk bigint, dest_code string, "
    "dep_delay_minutes double, cancelled int, cancellation_code string, weather_delay double, "
    "air_time double, distance double")

KEY_BUCKETS = _struct("key_buckets int")
# Loads taken back: a file as loaded at one time.
WITHDRAWN_LOADS = _struct("source_file string, loaded_ts timestamp_ntz")

FLIGHT_QUARANTINE = _struct(
    "source_file string, loaded_ts timestamp_ntz, line_no int, reason string")
WEATHER_QUARANTINE = _struct(
    "source_file string, loaded_ts timestamp_ntz, line_no int, station string, reason string")
FLIGHT_CONFLICTS = _struct(
    "loaded_ts timestamp_ntz, flight_date date, flight_number string, origin string, "
    "dest string, crs_dep_time int, n_rows bigint, n_payloads bigint")
WEATHER_CONFLICTS = _struct(
    "loaded_ts timestamp_ntz, icao string, local_datetime timestamp_ntz, n_rows bigint, "
    "n_payloads bigint")

# The stored detail-flight table also carries its partition column.
FLIGHT_FACTS_STORED = T.StructType(list(FLIGHT_FACTS.fields)
                                   + [T.StructField("flight_date", T.DateType())])

# The stored staged-flight table also carries its key-hash sub-partition.
STAGED_FLIGHTS_STORED = T.StructType(list(STAGED_FLIGHTS.fields)
                                     + [T.StructField("key_bucket", T.IntegerType())])

# Staged flights that the detail layer leaves out, with the reason.
DROPPED_FLIGHTS = _struct(
    "flight_date date, flight_number string, origin string, dest string, crs_dep_time int, reason string, "
    "flight_dep_scheduled_ts timestamp_ntz, reporting_airline string, tail_number string, loaded_ts timestamp_ntz")
