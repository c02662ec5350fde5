"""Departures of the whole network set beside what explains them elsewhere.

* ``late_aircraft_delay``: the part of a delay that came with the aircraft.
* ``nearest_station_weather``: weather for airports without a station of their own.
* ``destination_weather``: the weather where and when a flight is due.
* ``storm_impact``: what each storm cost its airport beyond a normal day.
* ``departure_features``: what was known at an airport some hours before each departure.

Every job stores the departures or facts it starts from once, then joins small tables to
them or cuts them into time buckets, so no task holds a whole airport, route or aircraft.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.functions import add_minutes
from flightwx.operators.asof import asof_join
from flightwx.operators.dimensions import checked_broadcast
from flightwx.operators.intervals import previous_row, time_bucket, validity_intervals
from flightwx.operators.nearest import has_place, nearest_sites
from flightwx.plans import frames
from flightwx.plans.runs import DEFAULT_AUTHOR, Inputs, latest_stamp

KEY = ["flight_dep_scheduled_ts", "flight_number_reporting_airline", "airport_origin_dk", "airport_dest_dk"]
WEATHER = ["weather_type_dk", "t", "max_gws", "w_speed"]
PRECIPITATION = ["rain", "snow", "thunderstorm", "drizzle"]
STORM_BREAK_HOURS = 3
LONGEST_AIR_TIME = 1440
CUTOFF_HOURS = 2
FEATURE_HOURS = 6


def stored_mart(inp: Inputs) -> DataFrame:
    """The departures of every origin with their weather, stored for this run."""
    flights, weather = inp.flights(), inp.weather()
    return frames.stored(frames.departure_mart(flights, weather, inp.airports(), None, DEFAULT_AUTHOR,
                                               latest_stamp(flights, weather)), "departures")


def late_aircraft_delay(mart: DataFrame) -> DataFrame:
    """Flown departures with a tail number, and how much of their delay the aircraft brought
    from its previous flight: at most the time it landed after this departure was due."""
    flown = mart.where("cancelled = 0 and tail_number <> ''")
    rows = previous_row(flown, ["tail_number"], KEY, ["flight_dep_actual_ts", "air_time"], "before")
    late = F.timestamp_diff("MICROSECOND", F.col("flight_dep_scheduled_ts"), F.col("landed_ts")) / 60_000_000
    known = F.col("connected") & F.col("landed_ts").isNotNull() & F.col("dep_delay_minutes").isNotNull()
    return (rows.withColumn("landed_ts", add_minutes(F.col("before.flight_dep_actual_ts"), F.col("before.air_time")))
            .withColumn("connected", F.col("before.airport_dest_dk") == F.col("airport_origin_dk"))
            .withColumn("inherited_delay", F.when(
                known, F.greatest(F.least("dep_delay_minutes", late), F.lit(0.0))))
            .select(*KEY, "tail_number",
                    F.col("before.flight_number_reporting_airline").alias("previous_flight_number"),
                    F.col("before.airport_dest_dk").alias("previous_dest_dk"), "landed_ts", "connected",
                    "dep_delay_minutes", "inherited_delay",
                    (F.col("dep_delay_minutes") - F.col("inherited_delay")).alias("other_delay"), "weather_type_dk"))


def run_late_aircraft_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each flown departure's delay, split into what its aircraft brought along and the rest."""
    return late_aircraft_delay(stored_mart(Inputs(spark, sf_dir)))


def weather_airports(history: DataFrame, dim: DataFrame) -> DataFrame:
    """The airport whose weather stands for each airport: itself if it has intervals, else the
    nearest that has (airport_dk, weather_airport_dk, distance_km)."""
    own = frames.stored(history.select("airport_dk").distinct(), "stations")
    places = dim.select(F.col("airport_dk").cast("bigint"), "latitude", "longitude")
    sites = places.join(own, "airport_dk", "left_semi").withColumnRenamed("airport_dk", "site")
    others = places.join(own, "airport_dk", "left_anti").withColumnRenamed("airport_dk", "place")
    nearest = nearest_sites(others.where(has_place()), sites, frames.stored)
    return own.select("airport_dk", F.col("airport_dk").alias("weather_airport_dk"), F.lit(0.0).alias("distance_km")
                      ).unionByName(nearest.toDF("airport_dk", "weather_airport_dk", "distance_km"))


def nearest_station_weather(mart: DataFrame, history: DataFrame, dim: DataFrame) -> DataFrame:
    """Every departure with the weather of the airport that stands for its origin."""
    serving = checked_broadcast(frames.stored(weather_airports(history, dim), "weather_airports"))
    flights = mart.drop(*WEATHER).join(serving.withColumnRenamed("airport_dk", "airport_origin_dk"),
                                       "airport_origin_dk", "left")
    return asof_join(flights, history, "weather_airport_dk", "airport_dk", "flight_dep_scheduled_ts",
                     "date_start", "date_end", WEATHER).select(
        *KEY, "weather_airport_dk", "distance_km", *WEATHER, "dep_delay_minutes", "cancelled")


def run_nearest_station_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departures with weather from the nearest station, for the whole network."""
    inp = Inputs(spark, sf_dir)
    dim = inp.table("airport_dim", ["airport_dk", "latitude", "longitude"])
    return nearest_station_weather(stored_mart(inp), frames.stored_weather_history(inp.weather(), inp.airports()), dim)


def destination_weather(mart: DataFrame, history: DataFrame) -> DataFrame:
    """Every departure with the weather at its destination when it is due there: as long after
    the scheduled departure as flights of its route usually are in the air."""
    route = ["airport_origin_dk", "airport_dest_dk"]
    usual = mart.where(F.col("air_time").between(0, LONGEST_AIR_TIME)).groupBy(*route).agg(
        F.median("air_time").alias("usual_air_time"))
    flights = mart.join(checked_broadcast(frames.stored(usual, "air_times")), route, "left").withColumn(
        "due_ts", add_minutes(F.col("flight_dep_scheduled_ts"), F.col("usual_air_time")))
    there = history.select("airport_dk", "date_start", "date_end", *[F.col(c).alias(f"dest_{c}") for c in WEATHER])
    names = [f"dest_{c}" for c in WEATHER]
    return asof_join(flights, there, "airport_dest_dk", "airport_dk", "due_ts", "date_start", "date_end", names).select(
        *KEY, "usual_air_time", "due_ts", *names, "weather_type_dk", "dep_delay_minutes", "cancelled",
        "cancellation_code")


def run_destination_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Departures with the weather at their destination when they are due."""
    inp = Inputs(spark, sf_dir)
    return destination_weather(stored_mart(inp), frames.stored_weather_history(inp.weather(), inp.airports()))


def storms(history: DataFrame, break_hours: int = STORM_BREAK_HOURS) -> DataFrame:
    """Wet intervals of an airport joined into storms: one goes on while the next wet interval
    starts within ``break_hours`` of the end of the one before."""
    wet = frames.stored(history.where(F.greatest(*PRECIPITATION) == 1), "wet_intervals")
    rows = previous_row(wet, ["airport_dk"], ["date_start"], ["date_end"], "before")
    pause = F.make_dt_interval(hours=F.lit(break_hours))
    first = rows.where(F.col("before").isNull() | (F.col("date_start") > F.col("before.date_end") + pause))
    starts = frames.stored(validity_intervals(first.select("airport_dk", F.col("date_start").alias("storm_start")),
                                              ["airport_dk"], "storm_start", "storm_start", "next_storm"), "storm_starts")
    return asof_join(wet, starts, "airport_dk", "airport_dk", "date_start", "storm_start", "next_storm",
                     ["storm_start"]).groupBy("airport_dk", "storm_start").agg(
        F.max("date_end").alias("storm_end"), F.max("snow").alias("snow"),
        F.max("thunderstorm").alias("thunderstorm"), F.max("max_gws").alias("max_gws"))


def storm_impact(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Every storm with its flights, and their cancellations and delay minutes beyond the mean
    of the airport's flights at the same hour in dry weather."""
    found = frames.stored(storms(history), "storms")
    placed = asof_join(facts, found, "airport_origin_dk", "airport_dk", "flight_dep_scheduled_ts",
                       "storm_start", "storm_end", ["storm_start"])
    placed = asof_join(placed, history, "airport_origin_dk", "airport_dk", "flight_dep_scheduled_ts",
                       "date_start", "date_end", ["date_start"])
    flights = frames.stored(placed.select(
        F.col("airport_origin_dk").alias("airport_dk"), F.hour("flight_dep_scheduled_ts").alias("hour"),
        "storm_start", "date_start", "cancelled",
        F.when(F.col("cancelled") == 0, F.col("dep_delay_minutes")).alias("delay")), "storm_flights")
    normal = flights.where("date_start is not null and storm_start is null").groupBy("airport_dk", "hour").agg(
        F.avg("cancelled").alias("usual_cancelled"), F.avg("delay").alias("usual_delay"))
    costs = (flights.where("storm_start is not null").join(checked_broadcast(normal), ["airport_dk", "hour"], "left")
             .groupBy("airport_dk", "storm_start").agg(
                 F.count("*").alias("n_flights"), F.sum("cancelled").alias("n_cancelled"),
                 F.sum(F.col("cancelled") - F.col("usual_cancelled")).alias("excess_cancelled"),
                 F.sum(F.col("delay") - F.col("usual_delay")).alias("excess_delay")))
    return found.join(costs, ["airport_dk", "storm_start"], "left").select(
        "airport_dk", "storm_start", "storm_end", "snow", "thunderstorm", "max_gws",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_flights", "n_cancelled")],
        "excess_cancelled", "excess_delay")


def run_storm_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each storm cost its airport."""
    inp = Inputs(spark, sf_dir)
    dim = inp.airports()
    return storm_impact(frames.flight_facts(inp.flights(), dim), frames.stored_weather_history(inp.weather(), dim))


def departure_features(mart: DataFrame, facts: DataFrame, history: DataFrame, cutoff_hours: int = CUTOFF_HOURS,
                       hours: int = FEATURE_HOURS) -> DataFrame:
    """Every departure with the weather reports and the departures of its airport in the
    ``hours`` up to its cutoff, ``cutoff_hours`` before it is due.

    Reports, departures and cutoffs share one time order.  What happens counts from its own time
    and is taken off again ``hours`` later, so a running total at each cutoff is the sum of its
    ``hours``, however busy the airport is; nothing later can enter.  Airports are cut into days,
    and what happened in the last ``hours`` of a day is given to the next day too."""
    span = F.make_dt_interval(hours=F.lit(hours))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at"))
    in_order = Window.partitionBy("airport_dk", "day").orderBy("micros")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def steps(events: DataFrame) -> DataFrame:
        """Each event twice in every day that it counts in: with ``sign`` 1 at its time, -1 at its end."""
        day = time_bucket(F.col("at"), "DAY")
        lasts = time_bucket(F.col("at") + span, "DAY") > day
        return (events.withColumn("day", F.explode(F.when(lasts, F.array(day, day + 1)).otherwise(F.array(day))))
                .withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
                .withColumn("at", F.when(F.col("sign") == 1, F.col("at")).otherwise(F.col("at") + span))
                .withColumn("micros", micros))

    # The greatest gust is no sum, so reports, which are few, are looked at again at every step.
    recent = in_order.rangeBetween(-hours * 3_600_000_000 + 1, Window.currentRow)
    new = F.col("sign") == 1
    wet = (F.greatest(*PRECIPITATION) == 1).cast("int")
    reports = steps(history.select("airport_dk", F.col("date_start").alias("at"), wet.alias("wet"), "max_gws",
                                   F.struct(F.col("date_start").alias("at"), "t", "w_speed").alias("reading")))
    weather = reports.select("airport_dk", "day", "micros", F.struct(
        F.count_if(new).over(recent).alias("n_obs"), F.sum(F.when(new, F.col("wet"))).over(recent).alias("n_wet_obs"),
        F.max(F.when(new, F.col("max_gws"))).over(recent).alias("max_gust"),
        F.max(F.when(new, F.col("reading"))).over(recent).alias("last")).alias("weather"))
    flown = facts.select(
        F.col("airport_origin_dk").alias("airport_dk"),
        F.when(F.col("cancelled") == 1, F.col("flight_dep_scheduled_ts"))
        .when(F.col("cancelled") == 0, F.col("flight_dep_actual_ts")).alias("at"),
        F.col("cancelled").alias("gone"),
        F.when(F.col("cancelled") == 0, F.col("dep_delay_minutes")).alias("delay")).where("at is not null")
    moments = steps(flown.groupBy("airport_dk", "at").agg(
        F.count_if(F.col("gone") == 0).alias("n_departed"), F.sum("gone").alias("n_cancelled"),
        F.coalesce(F.sum("delay"), F.lit(0.0)).alias("delay"), F.count("delay").alias("n_delays")))
    totals = ["n_departed", "n_cancelled", "delay", "n_delays"]
    changes = moments.select("airport_dk", "day", "micros", *[(F.col(c) * F.col("sign")).alias(c) for c in totals])
    cutoff = F.col("flight_dep_scheduled_ts") - F.make_dt_interval(hours=F.lit(cutoff_hours))
    cutoffs = mart.select(F.col("airport_origin_dk").alias("airport_dk"), cutoff.alias("at")).distinct().select(
        "airport_dk", time_bucket(F.col("at"), "DAY").alias("day"), micros.alias("micros"), F.col("at").alias("cutoff_ts"))
    rows = cutoffs.unionByName(weather, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
    known = (rows.withColumns({"weather": F.last("weather", ignorenulls=True).over(so_far),
                               **{c: F.sum(c).over(so_far) for c in totals}})
             .where("cutoff_ts is not null").withColumnRenamed("airport_dk", "airport_origin_dk")
             .select("airport_origin_dk", "cutoff_ts", "weather.*", *totals))
    found = mart.select(*KEY, "dep_delay_minutes", "cancelled", cutoff.alias("cutoff_ts")).join(
        known, ["airport_origin_dk", "cutoff_ts"])

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    average = F.when(F.col("n_delays") > 0, F.col("delay") / F.col("n_delays"))
    return found.select(*KEY, "cutoff_ts", count("n_obs"), count("n_wet_obs"), "max_gust",
                        F.col("last.t").alias("last_t"), F.col("last.w_speed").alias("last_w_speed"),
                        count("n_departed"), average.alias("avg_delay"), count("n_cancelled"), "dep_delay_minutes", "cancelled")


def run_departure_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table that delay models train and score on."""
    inp = Inputs(spark, sf_dir)
    dim = inp.airports()
    facts = frames.stored(frames.flight_facts(inp.flights(), dim), "facts")
    return departure_features(facts.where("tail_number is not null"), facts,
                              frames.stored_weather_history(inp.weather(), dim))
