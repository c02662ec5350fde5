"""Queries over the raw feeds: typing, quarantines, delivery reports, data quality.

These read the delivered rows as they are and need no warehouse state, except
the CSV readers, which write what they read (raw rows with one load stamp per
file, and the quarantine of rejected lines) as a load does.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.operators import cursors
from flightwx.operators.deliveries import delivery_conflicts, payload_hashes
from flightwx.operators.intervals import validity_intervals, weather_flags
from flightwx.operators.tables import append, replace_deliveries
from flightwx.operators.validate import (
    FLIGHT_REQUIRED, FLIGHT_TEXT_LIMITS, WEATHER_REQUIRED, WEATHER_TEXT_LIMITS, DETAIL_CODE_LIMIT,
    flight_quarantine, length_violations, null_counts, typed_flights, typed_weather,
    weather_quarantine,
)
from flightwx.functions import add_minutes, combine_date_time
from flightwx.plans import frames, loads
from flightwx.plans.runs import Inputs, busiest_origin, fresh_warehouse
from flightwx.sources import delimited

# ---------------------------------------------------------------- typing


def run_typed_flights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid raw flight row, typed."""
    return typed_flights(Inputs(spark, sf_dir).flights())


def run_typed_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valid raw weather row with its local time parsed."""
    return typed_weather(Inputs(spark, sf_dir).weather())


def written_quarantine(spark: SparkSession, feed: str, rows: DataFrame) -> DataFrame:
    """Write rejected rows to a quarantine table of their own and read it back."""
    path = fresh_warehouse(spark, f"{feed}_quarantine").path("quarantine", feed)
    replace_deliveries(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def run_flight_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw flight rows that cannot be staged, with the first rule each breaks."""
    return written_quarantine(spark, "flights", flight_quarantine(Inputs(spark, sf_dir).flights()))


def run_weather_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw weather rows that cannot be staged, with the first rule each breaks."""
    return written_quarantine(spark, "weather", weather_quarantine(Inputs(spark, sf_dir).weather()))


def run_departure_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scheduled and actual departure time of every valid raw flight row."""
    typed = typed_flights(Inputs(spark, sf_dir).flights())
    scheduled = combine_date_time(F.col("flight_date"), F.col("crs_dep_time"))
    actual = add_minutes(scheduled, F.col("dep_delay_minutes"))
    return typed.select(
        "source_file", "loaded_ts", "line_no", scheduled.alias("scheduled_ts"),
        actual.alias("actual_ts"), F.to_date(actual).alias("actual_date"),
        (F.to_date(actual) > F.col("flight_date")).alias("crosses_midnight"))


# ---------------------------------------------------------------- delivery reports


def run_flight_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flight keys delivered with several payloads in one delivery."""
    typed = typed_flights(Inputs(spark, sf_dir).flights())
    return delivery_conflicts(typed, schemas.FLIGHT_KEY, schemas.STAGED_FLIGHT_PAYLOAD)


def run_weather_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weather keys delivered with several readings in one delivery."""
    typed = typed_weather(Inputs(spark, sf_dir).weather())
    return delivery_conflicts(typed, ["station", "local_datetime"], schemas.READING_COLUMNS)


def run_distinct_flight_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per delivery: raw rows, valid rows, distinct payloads and distinct keys."""
    raw = Inputs(spark, sf_dir).flights()
    typed = typed_flights(raw)
    raw_counts = raw.groupBy("loaded_ts").agg(F.count(F.lit(1)).alias("raw_rows"))
    payloads = (typed.groupBy("loaded_ts", *schemas.STAGED_FLIGHT_PAYLOAD)
                .agg(F.count(F.lit(1)).alias("_n")))
    typed_counts = payloads.groupBy("loaded_ts").agg(
        F.sum("_n").alias("valid_rows"), F.count(F.lit(1)).alias("distinct_payloads"),
        F.count_distinct(F.struct(*schemas.FLIGHT_KEY)).alias("distinct_keys"))
    return raw_counts.join(typed_counts, "loaded_ts", "left").select(
        "loaded_ts", "raw_rows", F.coalesce("valid_rows", F.lit(0)).cast("bigint")
        .alias("valid_rows"),
        F.coalesce("distinct_payloads", F.lit(0)).alias("distinct_payloads"),
        F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"))


def flight_corrections(typed: DataFrame) -> DataFrame:
    """Flights of ``typed`` that were delivered more than once and whose values changed.

    Only keys, stamps, delays and the hashes of all values are shuffled, once."""
    values = [c for c in schemas.STAGED_FLIGHT_PAYLOAD if c not in schemas.FLIGHT_KEY]
    versions = typed.select(*schemas.FLIGHT_KEY, "loaded_ts", "dep_delay_minutes", *payload_hashes(values))
    delay = F.col("dep_delay_minutes")
    changed = F.coalesce(F.min(delay) < F.max(delay), F.lit(False)) | F.count_if(delay.isNull()).between(
        1, F.count(F.lit(1)) - 1)
    per_key = versions.repartition(*schemas.FLIGHT_KEY).groupBy(*schemas.FLIGHT_KEY).agg(
        F.size(F.collect_set("loaded_ts")).cast("bigint").alias("n_deliveries"),
        F.size(F.collect_set(F.struct("_h1", "_h2"))).cast("bigint").alias("n_versions"),
        F.min("loaded_ts").alias("first_loaded_ts"), F.max("loaded_ts").alias("last_loaded_ts"),
        changed.alias("delay_changed"))
    return per_key.where((F.col("n_deliveries") >= 2) & (F.col("n_versions") >= 2))


def run_flight_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights delivered more than once whose values changed between deliveries."""
    return flight_corrections(typed_flights(Inputs(spark, sf_dir).flights()))


def run_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distribution of days between event date and load date, per feed."""
    inp = Inputs(spark, sf_dir)
    flights = typed_flights(inp.flights()).select(
        F.lit("flights").alias("feed"),
        F.date_diff(F.to_date("loaded_ts"), F.col("flight_date")).alias("lag_days"))
    weather = typed_weather(inp.weather()).select(
        F.lit("weather").alias("feed"),
        F.date_diff(F.to_date("loaded_ts"), F.to_date("local_datetime")).alias("lag_days"))
    return (flights.unionByName(weather).groupBy("feed", "lag_days")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _redelivered(raw: DataFrame, feed: str) -> DataFrame:
    """Files with two or more loads; ``identical`` compares the loads' multisets of
    rows exactly: every distinct row, with its count in a load, must occur in
    every load of the file."""
    content = [c for c in raw.columns if c != "loaded_ts"]
    per_file = (raw.groupBy("source_file", "loaded_ts").agg(F.count(F.lit(1)).alias("n_rows"))
                .groupBy("source_file").agg(
                    F.count(F.lit(1)).alias("n_loads"),
                    F.min("loaded_ts").alias("first_loaded_ts"),
                    F.max("loaded_ts").alias("last_loaded_ts"),
                    F.max("n_rows").alias("rows_per_load")))
    multi = per_file.where(F.col("n_loads") >= 2)
    rows = raw.join(multi.select("source_file"), "source_file", "left_semi")
    per_row = rows.groupBy(*content, "loaded_ts").agg(F.count(F.lit(1)).alias("_c"))
    row_loads = per_row.groupBy(*content, "_c").agg(F.count(F.lit(1)).alias("_in_loads"))
    mismatched = (row_loads.join(multi.select("source_file", "n_loads"), "source_file")
                  .where(F.col("_in_loads") != F.col("n_loads"))
                  .select("source_file").distinct().withColumn("_mismatch", F.lit(True)))
    return multi.join(mismatched, "source_file", "left").select(
        F.lit(feed).alias("feed"), "source_file", "n_loads", "first_loaded_ts",
        "last_loaded_ts", F.col("_mismatch").isNull().alias("identical"), "rows_per_load")


def run_redelivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files loaded more than once, and whether each reload carried the same rows."""
    inp = Inputs(spark, sf_dir)
    return _redelivered(inp.flights(), "flights").unionByName(
        _redelivered(inp.weather(), "weather"))


# ---------------------------------------------------------------- data quality


def run_required_field_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL counts of the required columns of both raw feeds."""
    inp = Inputs(spark, sf_dir)
    return null_counts(inp.flights(), "flight_feed", FLIGHT_REQUIRED).unionByName(
        null_counts(inp.weather(), "weather_feed", WEATHER_REQUIRED))


def run_field_limit_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw text values longer than the staging or detail column limits."""
    inp = Inputs(spark, sf_dir)
    flights, weather = inp.flights(), inp.weather()
    return (length_violations(flights, "staging", "flight_feed", FLIGHT_TEXT_LIMITS)
            .unionByName(length_violations(weather, "staging", "weather_feed",
                                           WEATHER_TEXT_LIMITS))
            .unionByName(length_violations(flights, "detail", "flight_feed",
                                           {"origin": DETAIL_CODE_LIMIT,
                                            "dest": DETAIL_CODE_LIMIT})))


def run_lookup_code_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lookup codes delivered NULL, repeated or with several descriptions."""
    inp = Inputs(spark, sf_dir)

    def report(name: str, lookup: str) -> DataFrame:
        grouped = inp.table(name).groupBy("loaded_ts", "code").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("description")).alias("n_descriptions"))
        return grouped.where(F.col("code").isNull() | (F.col("n_rows") > 1)
                             | (F.col("n_descriptions") > 1)).select(
            F.lit(lookup).alias("lookup"), "loaded_ts", "code", "n_rows", "n_descriptions")

    return report("cancel_codes", "cancellation").unionByName(report("carrier_codes", "carrier"))


# ---------------------------------------------------------------- CSV files


def _csv_run(spark: SparkSession, sf_dir: str, job: str, parse, columns: list[str]
             ) -> DataFrame:
    inp = Inputs(spark, sf_dir)
    wh = fresh_warehouse(spark, job)
    parsed = parse(inp.table("feed_lines"))
    append(delimited.rejected_lines(parsed), wh.path("quarantine", job))
    stamped = delimited.good_lines(parsed, columns).withColumn(
        "loaded_ts", cursors.ntz(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)))
    append(stamped, wh.path("raw", job))
    return wh.read(spark, "raw", job, stamped.schema).select(*columns)


def run_read_flights_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered flight files read with the declared schema; bad lines quarantined."""
    return _csv_run(spark, sf_dir, "read_flights_csv", delimited.parse_flight_lines,
                    delimited.FLIGHT_CSV_COLUMNS)


def run_read_weather_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered weather files read with the declared schema; bad lines quarantined."""
    return _csv_run(spark, sf_dir, "read_weather_csv", delimited.parse_weather_lines,
                    delimited.WEATHER_CSV_COLUMNS)


def run_read_lookup_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered lookup files read as code-and-description pairs."""
    return _csv_run(spark, sf_dir, "read_lookup_csv", delimited.parse_lookup_lines,
                    delimited.LOOKUP_CSV_COLUMNS)


# ---------------------------------------------------------------- cursors


def _staging_batches(inp: Inputs) -> list[cursors.Batch]:
    log = inp.table("load_log")
    return [cursors.pending_batch(inp.flights(), log, schemas.FLIGHTS_STAGING),
            cursors.pending_batch(inp.weather(), log, schemas.WEATHER_STAGING)]


def run_pending_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each staging consumer's cursor and the bounds and size of its next batch."""
    return cursors.pending_summary(spark, _staging_batches(Inputs(spark, sf_dir)))


def run_advance_cursor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The load log after one run of both staging consumers, each batch's data
    written before its cursor row."""
    inp = Inputs(spark, sf_dir)
    wh = fresh_warehouse(spark, "advance_cursor")
    log = inp.table("load_log")
    loads.seed_log(spark, wh, log)
    loads.load_staged_flights(spark, wh, inp.flights())
    loads.load_staged_weather(spark, wh, inp.weather())
    return loads.read_log(spark, wh)


def run_staging_as_of(spark: SparkSession, sf_dir: str,
                      as_of: _dt.datetime = _dt.datetime(2024, 4, 15)) -> DataFrame:
    """The staged home-origin flights as they stood after the deliveries up to
    ``as_of``."""
    inp = Inputs(spark, sf_dir)
    raw = inp.flights()
    upto = raw.where(F.col("loaded_ts") <= cursors.ntz(as_of))
    return frames.staged_flights(upto, busiest_origin(raw))


# ---------------------------------------------------------------- weather classification


def run_weather_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weather flags, rounded temperature and weather-type code of each staged
    observation."""
    staged = frames.staged_weather(Inputs(spark, sf_dir).weather())
    return weather_flags(staged).select("icao", "local_datetime", *schemas.WEATHER_FLAGS, "t",
                                        "weather_type_dk")


def run_validity_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half-open validity interval of each staged observation, per station."""
    staged = frames.staged_weather(Inputs(spark, sf_dir).weather())
    return validity_intervals(staged.select("icao", "local_datetime"), ["icao"],
                              "local_datetime").select("icao", "valid_from", "valid_to")
