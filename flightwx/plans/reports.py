"""Reports over the detail layer and the departure mart.

Each ``run_*`` function plans from the raw feeds through the pure layer plans
in ``frames.py`` and ends in grouped aggregations, which Spark combines
partially on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.operators.asof import interval_join
from flightwx.operators.deliveries import lookup_writes
from flightwx.operators.dimensions import unknown_codes
from flightwx.operators.intervals import gaps_and_overlaps, next_time, open_end
from flightwx.operators.validate import typed_flights, typed_weather
from flightwx.plans import frames, loads
from flightwx.plans.runs import DEFAULT_AUTHOR, Inputs, busiest_origin, latest_stamp

PRECIPITATION_FLAGS = ["rain", "snow", "thunderstorm", "drizzle"]


def precipitation(prefix: str = "") -> Column:
    """True if any precipitation flag is 1, false if all are 0, NULL without weather."""
    any_flag = F.greatest(*[F.col(prefix + f) for f in PRECIPITATION_FLAGS]) == F.lit(1)
    return F.when(F.col(prefix + "weather_type_dk").isNotNull(), any_flag)


def _avg_delay() -> Column:
    return F.avg("dep_delay_minutes")


def network_mart(inp: Inputs) -> DataFrame:
    """Departures of every origin with the whole matched weather interval."""
    return frames.mart_with_flags(inp.flights(), inp.weather(), inp.airports())


def staged_lookup(raw: DataFrame, name: str) -> DataFrame:
    """The staged lookup after every delivery of ``raw``."""
    valid = loads.valid_lookup_rows(raw, loads.LOOKUP_LIMITS[name])
    return lookup_writes(valid).select("code", "description")


# ---------------------------------------------------------------- detail layer


def run_interval_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airport: intervals, overlaps, gaps, inverted and open intervals."""
    inp = Inputs(spark, sf_dir)
    history = frames.weather_history(inp.weather(), inp.airports())
    return gaps_and_overlaps(history, ["airport_dk"], "date_start", "date_end")


def run_unknown_airport_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Staged flight and station codes the airport dimension lacks, with row counts."""
    inp = Inputs(spark, sf_dir)
    dim = inp.airports()
    flights = frames.staged_flights(inp.flights())
    weather = frames.staged_weather(inp.weather())

    def count(df: DataFrame, on: str, code_column: str, role: str) -> DataFrame:
        return (unknown_codes(df.select(on), dim, on, code_column).groupBy(on)
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(role).alias("role"), F.col(on).alias("code"), "n_rows"))

    return (count(flights, "origin", "iata_code", "origin")
            .unionByName(count(flights, "dest", "iata_code", "dest"))
            .unionByName(count(weather, "icao", "icao_code", "station")))


def run_layer_control_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of every layer for the home origin, one row per measure."""
    inp = Inputs(spark, sf_dir)
    raw_f, raw_w, dim = inp.flights(), inp.weather(), inp.airports()
    home = busiest_origin(raw_f)
    home_raw = raw_f.where(F.col("origin") == F.lit(home))
    facts = frames.flight_facts(raw_f, dim, home)
    history = frames.weather_history(raw_w, dim)
    mart = loads.departure_rows(facts, history, DEFAULT_AUTHOR, latest_stamp(raw_f, raw_w))

    def measure(name: str, df: DataFrame, cond: Column | None = None) -> DataFrame:
        value = F.count(F.lit(1)) if cond is None else F.count_if(cond)
        return df.agg(value.cast("bigint").alias("value")).select(
            F.lit(name).alias("measure"), "value")

    parts = [
        measure("raw_flights", home_raw),
        measure("typed_flights", typed_flights(home_raw)),
        measure("staged_flights", frames.staged_flights(raw_f, home)),
        measure("fact_flights", facts),
        measure("mart_rows", mart),
        measure("mart_without_weather", mart, F.col("weather_type_dk").isNull()),
        measure("mart_cancelled", mart, F.col("cancelled") == F.lit(1)),
        measure("mart_five_digit_code", mart, F.col("weather_type_dk").endswith(" ")),
        measure("raw_weather", raw_w),
        measure("typed_weather", typed_weather(raw_w)),
        measure("staged_weather", frames.staged_weather(raw_w)),
        measure("weather_intervals", history),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_asof_weather_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every detail flight with the latest observation at its origin at or before
    its scheduled departure."""
    inp = Inputs(spark, sf_dir)
    dim = inp.airports()
    return frames.asof_weather(frames.flight_facts(inp.flights(), dim),
                               frames.stored_weather_history(inp.weather(), dim))


def run_stale_weather_departures(spark: SparkSession, sf_dir: str,
                                 max_age_minutes: int = 180) -> DataFrame:
    """Departures matched to an observation older than ``max_age_minutes``."""
    asof = run_asof_weather_join(spark, sf_dir)
    return asof.where(F.col("minutes_since_obs") > F.lit(max_age_minutes)).select(
        "flight_dep_scheduled_ts", "flight_number_reporting_airline", "origin_code",
        "dest_code", "obs_ts", "minutes_since_obs")


def run_weather_gaps(spark: SparkSession, sf_dir: str, min_hours: float = 3) -> DataFrame:
    """Closed intervals longer than ``min_hours``: station outages."""
    inp = Inputs(spark, sf_dir)
    history = frames.weather_history(inp.weather(), inp.airports())
    hours = F.timestamp_diff("SECOND", F.col("date_start"), F.col("date_end")) / F.lit(3600.0)
    return (history.where(F.col("date_end") != open_end())
            .select("airport_dk", "date_start", "date_end", hours.alias("hours"))
            .where(F.col("hours") > F.lit(float(min_hours))))


def weather_episodes(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive intervals of an airport with one weather code.

    Intervals are adjacent, so an interval's predecessor is the one that ends
    where it starts: an equi-join, not a window.  An episode starts where the
    predecessor's code differs or there is none, and ends where the next
    episode starts; its intervals are found with the interval join."""
    prev = history.select("airport_dk", F.col("date_end").alias("date_start"),
                          F.col("weather_type_dk").alias("_prev_code"))
    marked = history.join(prev, ["airport_dk", "date_start"], "left")
    starts = marked.where(F.col("_prev_code").isNull()
                          | (F.col("_prev_code") != F.col("weather_type_dk")))
    episodes = (next_time(starts.select("airport_dk", "weather_type_dk", "date_start"),
                          ["airport_dk"], "date_start", "_next")
                .select("airport_dk", "weather_type_dk",
                        F.col("date_start").alias("episode_start"),
                        F.coalesce("_next", open_end()).alias("episode_end")))
    members = interval_join(history.select("airport_dk", "date_start"), episodes, "airport_dk",
                            "airport_dk", "date_start", "episode_start", "episode_end",
                            ["episode_start"])
    counts = members.groupBy("airport_dk", "episode_start").agg(
        F.count(F.lit(1)).alias("n_obs"))
    return episodes.join(counts, ["airport_dk", "episode_start"]).select(
        "airport_dk", "weather_type_dk", "episode_start", "episode_end", "n_obs")


def run_weather_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consecutive intervals with one weather code merged into episodes."""
    inp = Inputs(spark, sf_dir)
    return weather_episodes(frames.weather_history(inp.weather(), inp.airports()))


def run_station_report_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per station and day: observations, first and last, and the longest silence
    ending that day."""
    staged = frames.staged_weather(Inputs(spark, sf_dir).weather()).select(
        "icao", "local_datetime")
    daily = staged.groupBy("icao", F.to_date("local_datetime").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("local_datetime").alias("first_obs"),
        F.max("local_datetime").alias("last_obs"))
    gaps = (next_time(staged, ["icao"], "local_datetime", "_next")
            .where(F.col("_next").isNotNull())
            .groupBy("icao", F.to_date("_next").alias("obs_date"))
            .agg(F.max(F.timestamp_diff("MINUTE", F.col("local_datetime"), F.col("_next")))
                 .alias("max_gap_minutes")))
    return daily.join(gaps, ["icao", "obs_date"], "left").select(
        "icao", "obs_date", "n_obs", "first_obs", "last_obs", "max_gap_minutes")


# ---------------------------------------------------------------- mart analyses


def run_delay_by_weather_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departures, cancellations and delays by weather type at departure."""
    mart = network_mart(Inputs(spark, sf_dir))
    grouped = mart.groupBy("weather_type_dk").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count("dep_delay_minutes").alias("n_with_delay"),
        _avg_delay().alias("avg_delay"),
        F.count_if(F.col("dep_delay_minutes") >= 15).alias("_n15"))
    share = F.when(F.col("n_with_delay") > 0, F.col("_n15") / F.col("n_with_delay"))
    return grouped.select("weather_type_dk", "n_flights", "n_cancelled", "n_with_delay",
                          "avg_delay", share.alias("share_delayed_15"))


def run_cancellations_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cancelled departures per reason (with its staged description) and whether
    precipitation was reported."""
    inp = Inputs(spark, sf_dir)
    cancelled = network_mart(inp).where(F.col("cancelled") == 1)
    grouped = cancelled.groupBy("cancellation_code", precipitation().alias("precipitation")) \
        .agg(F.count(F.lit(1)).alias("n_cancelled"))
    reasons = staged_lookup(inp.table("cancel_codes"), "cancel_codes")
    joined = grouped.join(reasons, grouped["cancellation_code"] == reasons["code"], "left")
    return joined.select("cancellation_code", "precipitation", "description", "n_cancelled")


def run_carrier_delay_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per airline: departures, cancellations, delays, weather share of delay and
    the staged carrier name."""
    inp = Inputs(spark, sf_dir)
    facts = frames.flight_facts(inp.flights(), inp.airports())
    both = F.col("weather_delay").isNotNull() & F.col("dep_delay_minutes").isNotNull()
    grouped = facts.groupBy("report_airline").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        _avg_delay().alias("avg_delay"),
        F.sum(F.when(both, F.col("weather_delay"))).alias("_wd"),
        F.sum(F.when(both, F.col("dep_delay_minutes"))).alias("_dd"))
    share = F.when(F.col("_dd") != 0, F.col("_wd") / F.col("_dd"))
    carriers = staged_lookup(inp.table("carrier_codes"), "carrier_codes")
    joined = grouped.join(carriers, grouped["report_airline"] == carriers["code"], "left")
    return joined.select("report_airline", F.col("description").alias("carrier_name"),
                         "n_flights", "n_cancelled", "avg_delay",
                         share.alias("weather_delay_share"))


def run_daily_airport_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per origin airport and day: departures, cancellations, delays, weather coverage."""
    mart = network_mart(Inputs(spark, sf_dir))
    return mart.groupBy("airport_origin_dk",
                        F.to_date("flight_dep_scheduled_ts").alias("sched_date")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count_if(F.col("dep_delay_minutes") >= 15).alias("n_delayed_15"),
        _avg_delay().alias("avg_delay"),
        F.count_if(F.col("weather_type_dk").isNull()).alias("n_without_weather"))


def run_top_delayed_routes(spark: SparkSession, sf_dir: str, top: int = 20,
                           min_flights: int = 30) -> DataFrame:
    """The ``top`` routes by average delay among routes with ``min_flights`` or more
    flown departures (a top-k report: the limit is the feature)."""
    inp = Inputs(spark, sf_dir)
    facts = frames.flight_facts(inp.flights(), inp.airports())
    flown = facts.where((F.col("cancelled") == 0) & F.col("dep_delay_minutes").isNotNull())
    routes = flown.groupBy("origin_code", "dest_code").agg(
        F.count(F.lit(1)).alias("n_flights"), _avg_delay().alias("avg_delay")) \
        .where(F.col("n_flights") >= min_flights)
    order = [F.desc("avg_delay"), F.asc("origin_code"), F.asc("dest_code")]
    best = routes.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "origin_code", "dest_code", "n_flights", "avg_delay")


def run_hourly_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delay and cancellations by scheduled hour, with and without precipitation."""
    mart = network_mart(Inputs(spark, sf_dir))
    return mart.groupBy(F.hour("flight_dep_scheduled_ts").alias("hour"),
                        precipitation().alias("precipitation")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        _avg_delay().alias("avg_delay"))


def gust_band() -> Column:
    """Wind-gust band at departure: 'none', 'under_10', '10_to_19', '20_plus'."""
    g = F.col("max_gws")
    return (F.when(g.isNull(), "none").when(g < 10, "under_10").when(g < 20, "10_to_19")
            .otherwise("20_plus"))


def run_gust_delay_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cancellation rate and delay by wind-gust band at departure."""
    mart = network_mart(Inputs(spark, sf_dir))
    grouped = mart.groupBy(gust_band().alias("gust_band")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("_c"),
        _avg_delay().alias("avg_delay"))
    return grouped.select("gust_band", "n_flights",
                          (F.col("_c") / F.col("n_flights")).alias("cancel_rate"), "avg_delay")


MART_KEY = ["flight_dep_scheduled_ts", "flight_number_reporting_airline", "airport_origin_dk",
            "airport_dest_dk"]


def run_sampled_departures(spark: SparkSession, sf_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of mart departures.

    Each row is kept when a seeded hash of its key falls below ``fraction``, so
    the same seed keeps the same rows however the data is partitioned, and
    every origin airport is sampled at the same rate."""
    mart = network_mart(Inputs(spark, sf_dir))
    scale = 1 << 30
    u = F.pmod(F.xxhash64(*MART_KEY, F.lit(seed)), F.lit(scale))
    return mart.where(u < F.lit(int(fraction * scale))).select(
        *MART_KEY[:2], "airport_origin_dk", "airport_dest_dk", "weather_type_dk",
        "dep_delay_minutes", "cancelled")


# ---------------------------------------------------------------- sketches


def run_approx_distinct_tails(spark: SparkSession, sf_dir: str,
                              relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct tail numbers per airline and month (HyperLogLog++)."""
    inp = Inputs(spark, sf_dir)
    facts = frames.flight_facts(inp.flights(), inp.airports())
    tails = facts.where(F.col("tail_number").isNotNull() & (F.col("tail_number") != ""))
    return tails.groupBy("report_airline",
                         F.year("flight_dep_scheduled_ts").alias("year"),
                         F.month("flight_dep_scheduled_ts").alias("month")).agg(
        F.approx_count_distinct("tail_number", relative_sd).cast("double").alias("approx_tails"))


def run_approx_delay_quantiles(spark: SparkSession, sf_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of flown delay per origin airport."""
    inp = Inputs(spark, sf_dir)
    facts = frames.flight_facts(inp.flights(), inp.airports())
    flown = facts.where((F.col("cancelled") == 0) & F.col("dep_delay_minutes").isNotNull())
    return flown.groupBy("airport_origin_dk").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dep_delay_minutes", 0.5, accuracy).alias("p50"),
        F.percentile_approx("dep_delay_minutes", 0.9, accuracy).alias("p90"))


def run_approx_route_heavy_hitters(spark: SparkSession, sf_dir: str,
                                   share: float = 0.005) -> DataFrame:
    """Routes carrying at least ``share`` of all detail flights.

    Route counts are combined per task before the shuffle, so memory per task is
    bounded by the routes it sees; the counts are exact, well inside the error
    the report allows."""
    inp = Inputs(spark, sf_dir)
    facts = frames.flight_facts(inp.flights(), inp.airports()).select("origin_code", "dest_code")
    routes = frames.stored(facts.groupBy("origin_code", "dest_code").agg(F.count(F.lit(1)).alias("_n")), "routes")
    total = routes.agg(F.sum("_n")).first()[0] or 0
    return routes.where(F.col("_n") >= F.lit(share * total)).select(
        "origin_code", "dest_code", F.col("_n").cast("double").alias("approx_flights"))



def run_route_weather_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per route and month: departures, and the share that left under
    precipitation, under gusts of 10 m/s or more, or with no weather at all."""
    mart = network_mart(Inputs(spark, sf_dir))
    month = F.date_trunc("month", F.col("flight_dep_scheduled_ts")).cast("date")
    grouped = mart.groupBy("origin_code", "dest_code", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(precipitation()).alias("_precip"),
        F.count_if(F.col("max_gws") >= 10).alias("_gusty"),
        F.count_if(F.col("weather_type_dk").isNull()).alias("_unknown"))
    n = F.col("n_flights")
    return grouped.select(
        "origin_code", "dest_code", "month", "n_flights",
        (F.col("_precip") / n).alias("share_precipitation"),
        (F.col("_gusty") / n).alias("share_gusts_10_plus"),
        (F.col("_unknown") / n).alias("share_without_weather"))
