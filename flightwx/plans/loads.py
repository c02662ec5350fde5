"""The incremental loads of the warehouse, layer by layer.

Each load reads its consumer's cursor, fixes the bounds of the unprocessed
rows, parses them for the quarantine, the conflict report and the upsert each,
transforms them, rewrites only the partitions it touches, and appends
the new cursor last, so a load that fails before its cursor row is simply
run again.  Re-applying a batch that was already written gives the same
table, because the delivery upsert is idempotent.

=========================  ======================  ==========================
table                      partitioned by          rewritten per run
=========================  ======================  ==========================
staging/flights            flight_date/key_bucket  buckets the batch touches
staging/weather            obs_date                dates the batch touches
staging/<lookup>           (small, whole)          whole table
detail/airport_weather     airport_dk/month        touched months, ones before
detail/flights             flight_date             touched dates, neighbours
mart/fact_departure        author                  the author's slice
=========================  ======================  ==========================

The number of key buckets is fixed for the life of a warehouse.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.operators import cursors
from flightwx.operators.asof import asof_join
from flightwx.operators.deliveries import (
    delivery_conflicts, delivery_writes, lookup_writes, merge_lookup, upsert,
)
from flightwx.operators.dimensions import checked_broadcast, lookup_key, lookup_roles
from flightwx.operators.intervals import time_bucket, validity_intervals, weather_flags
from flightwx.operators.tables import (
    Warehouse, add_partitions, append, by_day, discard, materialize, overwrite_partitions, overwrite_table,
    replace_deliveries, replace_slice,
)
from flightwx.operators.validate import (
    DETAIL_CODE_LIMIT, TYPED_FLIGHT_COLUMNS, TYPED_WEATHER_COLUMNS, classify_flights,
    classify_weather, quarantined_rows, valid_rows,
)
from flightwx.functions import add_minutes, combine_date_time
from flightwx.sources.tables import read_or_empty

LOG = ("control", "load_log")
LAYOUT = ("control", "layout")
WITHDRAWN = ("control", "withdrawn_loads")
STAGED_FLIGHTS = ("staging", "flights")
STAGED_WEATHER = ("staging", "weather")
HISTORY = ("detail", "airport_weather")
FACTS = ("detail", "flights")
MART = ("mart", "fact_departure")
FLIGHT_QUARANTINE = ("quarantine", "flights")
WEATHER_QUARANTINE = ("quarantine", "weather")
DROPPED_FLIGHTS = ("reports", "dropped_flights")
FLIGHT_CONFLICTS = ("reports", "flight_conflicts")
WEATHER_CONFLICTS = ("reports", "weather_conflicts")

LOOKUP_LIMITS = {"cancel_codes": 50, "carrier_codes": 100}
LOOKUP_CODE_LIMIT = 10

WEATHER_COLUMNS_FOR_MART = ["weather_type_dk", "t", "max_gws", "w_speed"]


@dataclass
class LoadResult:
    """What one load did: its batch (None for whole-table loads) and what it wrote."""
    consumer: str
    batch: cursors.Batch | None
    written: bool
    notes: dict = field(default_factory=dict)


# ---------------------------------------------------------------- load log

def read_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, *LOG, schemas.LOAD_LOG).select("consumer", "loaded_ts")


def seed_log(spark: SparkSession, wh: Warehouse, log: DataFrame) -> None:
    """Start the warehouse's load log from an existing log."""
    append(log.select("consumer", "loaded_ts"), wh.path(*LOG), ["consumer"])


def advance_cursor(spark: SparkSession, wh: Warehouse, batch: cursors.Batch) -> bool:
    """Append the batch's upper bound to the log; nothing for an empty batch."""
    if batch.empty or batch.ts2 is None:
        return False
    append(cursors.cursor_row(spark, batch.consumer, batch.ts2), wh.path(*LOG), ["consumer"])
    return True


def reset_layer(spark: SparkSession, wh: Warehouse, table: tuple[str, str],
                consumers: list[str], schema) -> None:
    """Empty a layer's table and remove its consumers' cursor rows.

    Each consumer's cursor rows are a partition of the log, so no other consumer's are
    touched.  Cursors go first: after a stop in between, the next load simply applies
    every delivery to the full table again, which ends the same."""
    for consumer in consumers:
        replace_slice(spark, spark.createDataFrame([], schemas.LOAD_LOG), wh.path(*LOG),
                      "consumer", consumer, wh.scratch("log"))
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(wh.path(*table))


# ---------------------------------------------------------------- staging

def without_withdrawn(spark: SparkSession, wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Raw rows but for those of withdrawn loads (a file as loaded at one time)."""
    withdrawn = wh.read(spark, *WITHDRAWN, schemas.WITHDRAWN_LOADS)
    if withdrawn.isEmpty():
        return raw
    return raw.join(withdrawn, ["source_file", "loaded_ts"], "left_anti")


def load_staged_flights(spark: SparkSession, wh: Warehouse, raw: DataFrame,
                        home: str | None = None, upto: _dt.datetime | None = None,
                        move_cursor: bool = True) -> LoadResult:
    """Stage the unprocessed raw flight rows (of origin ``home`` when given).

    Invalid rows of the batch go to the flight quarantine, keys delivered with
    conflicting payloads to the conflict report, and the delivery writes are
    upserted into the date partitions they touch."""
    raw = without_withdrawn(spark, wh, raw)
    batch = cursors.pending_batch(raw, read_log(spark, wh), schemas.FLIGHTS_STAGING, upto)
    if batch.empty:
        return LoadResult(batch.consumer, batch, False)
    check_layout(spark, wh)
    stage_flight_batch(spark, wh, classify_flights(cursors.batch_rows(raw, batch)), home,
                       batch.n_rows // batch.n_deliveries)
    if move_cursor:
        advance_cursor(spark, wh, batch)
    return LoadResult(batch.consumer, batch, True)


def stage_flight_batch(spark: SparkSession, wh: Warehouse, classified: DataFrame,
                       home: str | None, rows_a_day: int) -> None:
    """Write a batch's quarantine, conflicts and staged flights."""
    replace_deliveries(quarantined_rows(classified), wh.path(*FLIGHT_QUARANTINE))
    if home is not None:
        classified = classified.where(F.col("origin") == F.lit(home))
    typed = valid_rows(classified, TYPED_FLIGHT_COLUMNS)
    replace_deliveries(delivery_conflicts(typed, schemas.FLIGHT_KEY, schemas.STAGED_FLIGHT_PAYLOAD),
                       wh.path(*FLIGHT_CONFLICTS))
    parts = ["flight_date", "key_bucket"]
    stored = wh.read(spark, *STAGED_FLIGHTS, schemas.STAGED_FLIGHTS_STORED)
    days, key = by_day(typed, "flight_date", schemas.FLIGHT_KEY, rows_a_day)
    writes = (delivery_writes(days, key, schemas.STAGED_FLIGHT_PAYLOAD)
              .withColumn("key_bucket", key_bucket(wh)))
    merge_writes(spark, wh, STAGED_FLIGHTS, stored, writes, schemas.FLIGHT_KEY, parts)


def merge_writes(spark: SparkSession, wh: Warehouse, table: tuple[str, str], stored: DataFrame,
                 writes: DataFrame, key: list[str], parts: list[str]) -> None:
    """Upsert ``writes`` into the partitions of a staged table that they touch.  A table without
    rows has nothing to merge with and takes them as they are."""
    if stored.isEmpty():
        add_partitions(writes, wh.path(*table), parts)
        return
    scratch = wh.scratch("writes")
    writes = materialize(spark, writes, scratch)
    merged = upsert(touched_partitions(stored, writes, parts), writes, key)
    overwrite_partitions(spark, merged, wh.path(*table), parts, wh.scratch("merged"))
    discard(spark, scratch)


def touched_partitions(stored: DataFrame, writes: DataFrame, parts: list[str]) -> DataFrame:
    """The rows of the partitions that ``writes`` touch.  The partition values, one per date
    and bucket, become literals, so the scan skips every other partition."""
    for part in parts:
        values = [r[0] for r in writes.select(part).distinct().collect()]
        stored = stored.where(F.col(part).isin(values))
    return stored


def check_layout(spark: SparkSession, wh: Warehouse) -> None:
    """Refuse to load a warehouse with another number of key buckets than it was made with,
    which would leave a key in two partitions."""
    schema = schemas.KEY_BUCKETS
    made = wh.read(spark, *LAYOUT, schema).first()
    if made is None:
        append(spark.createDataFrame([(wh.key_buckets,)], schema), wh.path(*LAYOUT))
    elif made["key_buckets"] != wh.key_buckets:
        raise ValueError(f"this warehouse has {made['key_buckets']} key buckets, not {wh.key_buckets}")


def key_bucket(wh: Warehouse) -> F.Column:
    """The key-hash sub-partition of a staged flight.  With one bucket it is a plain 0, so rows in
    order of days need no other sort to be written."""
    if wh.key_buckets == 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(*schemas.FLIGHT_KEY), F.lit(wh.key_buckets)).cast("int")


def staged_weather_rows(typed: DataFrame) -> DataFrame:
    return typed.withColumnRenamed("station", "icao")


def load_staged_weather(spark: SparkSession, wh: Warehouse, raw: DataFrame,
                        upto: _dt.datetime | None = None, move_cursor: bool = True
                        ) -> LoadResult:
    """Stage the unprocessed raw weather rows of every station."""
    raw = without_withdrawn(spark, wh, raw)
    batch = cursors.pending_batch(raw, read_log(spark, wh), schemas.WEATHER_STAGING, upto)
    if batch.empty:
        return LoadResult(batch.consumer, batch, False)
    stage_weather_batch(spark, wh, classify_weather(cursors.batch_rows(raw, batch)),
                        batch.n_rows // batch.n_deliveries)
    if move_cursor:
        advance_cursor(spark, wh, batch)
    return LoadResult(batch.consumer, batch, True)


def stage_weather_batch(spark: SparkSession, wh: Warehouse, classified: DataFrame,
                        rows_a_day: int) -> None:
    """Write a batch's quarantine, conflicts and staged observations."""
    replace_deliveries(quarantined_rows(classified, ["station"]), wh.path(*WEATHER_QUARANTINE))
    typed = staged_weather_rows(valid_rows(classified, TYPED_WEATHER_COLUMNS))
    replace_deliveries(delivery_conflicts(typed, schemas.WEATHER_KEY, schemas.STAGED_WEATHER_COLUMNS)
                       .select(*[f.name for f in schemas.WEATHER_CONFLICTS.fields]),
                       wh.path(*WEATHER_CONFLICTS))
    stored = wh.read(spark, *STAGED_WEATHER, schemas.STAGED_WEATHER)
    days, key = by_day(typed.withColumn("obs_date", F.to_date("local_datetime")), "obs_date",
                       schemas.WEATHER_KEY, rows_a_day)
    writes = delivery_writes(days, key, [*schemas.STAGED_WEATHER_COLUMNS, "obs_date"])
    merge_writes(spark, wh, STAGED_WEATHER, stored, writes, schemas.WEATHER_KEY, ["obs_date"])


def valid_lookup_rows(raw: DataFrame, description_limit: int) -> DataFrame:
    """Lookup rows with a code of at most 10 characters and a description within
    its limit; the rest are rejected."""
    return raw.where(F.col("code").isNotNull()
                     & (F.length("code") <= LOOKUP_CODE_LIMIT)
                     & F.coalesce(F.length("description") <= description_limit, F.lit(True)))


def rejected_lookup_rows(raw: DataFrame, description_limit: int) -> DataFrame:
    reason = (F.when(F.col("code").isNull(), F.lit("null_code"))
              .when(F.length("code") > LOOKUP_CODE_LIMIT, F.lit("code_too_long"))
              .when(F.length("description") > description_limit,
                    F.lit("description_too_long")))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def load_staged_lookup(spark: SparkSession, wh: Warehouse, raw: DataFrame, name: str
                       ) -> LoadResult:
    """Merge every delivery of a lookup into its staged table: descriptions replaced,
    first-insert stamps kept, codes absent from a delivery kept."""
    limit = LOOKUP_LIMITS[name]
    replace_deliveries(rejected_lookup_rows(raw, limit), wh.path("quarantine", name))
    valid = valid_lookup_rows(raw, limit).select("code", "description", "loaded_ts")
    replace_deliveries(delivery_conflicts(valid, ["code"], ["description"]), wh.path("reports", name))
    current = wh.read(spark, "staging", name, schemas.STAGED_LOOKUP)
    merged = merge_lookup(current, lookup_writes(valid))
    overwrite_table(spark, merged, wh.path("staging", name), wh.scratch(name))
    return LoadResult(name, None, True)


# ---------------------------------------------------------------- detail

INTERVAL_STARTS = [c for c in schemas.WEATHER_HISTORY_COLUMNS if c != "date_end"]


def classify_observations(observations: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged observations with their airport, flags and start: intervals without an end."""
    keyed = lookup_key(observations, dim, "icao", "icao_code", "airport_dk")
    return (weather_flags(keyed).withColumn("max_gws", F.col("ff10_max_gust_value"))
            .withColumn("w_speed", F.col("ff_wind_speed"))
            .withColumn("date_start", F.col("local_datetime")))


def close_intervals(starts: DataFrame) -> DataFrame:
    """Interval starts with their end, the airport's next start."""
    intervals = validity_intervals(starts, ["airport_dk"], "date_start", "date_start", "date_end")
    return intervals.select(*schemas.WEATHER_HISTORY_COLUMNS)


def classify_intervals(observations: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged observations to classified validity intervals per airport."""
    return close_intervals(classify_observations(observations, dim))


def load_weather_history(spark: SparkSession, wh: Warehouse, dim: DataFrame,
                         move_cursor: bool = True) -> LoadResult:
    """Bring observations that are new or corrected since the cursor into the intervals."""
    staged = wh.read(spark, *STAGED_WEATHER, schemas.STAGED_WEATHER)
    batch = cursors.pending_batch(staged, read_log(spark, wh), schemas.WEATHER_DDS)
    if batch.empty:
        return LoadResult(batch.consumer, batch, False)
    revise_weather_history(spark, wh, classify_observations(cursors.batch_rows(staged, batch), dim))
    if move_cursor:
        advance_cursor(spark, wh, batch)
    return LoadResult(batch.consumer, batch, True)


def revise_weather_history(spark: SparkSession, wh: Warehouse, changed: DataFrame,
                           gone: DataFrame | None = None) -> None:
    """Bring new and corrected observations, as ``classify_observations`` gives them, into
    the stored intervals, from which those that start at ``gone`` (airport_dk, date_start)
    are taken first.

    An observation splits the interval that holds its time, so besides the months in which
    observations changed only the month with intervals before each is rewritten, where the
    last one may end earlier.  The month after it tells where its own last one ends.  The
    driver sees one value per touched airport and month, never observations."""
    month = time_bucket(F.col("date_start")).cast("int").alias("month")
    changed = changed.select(*INTERVAL_STARTS, month)
    stored = wh.read(spark, *HISTORY, schemas.WEATHER_HISTORY_STORED)
    revised_months = changed.select("airport_dk", "month")
    if gone is not None:
        revised_months = revised_months.union(gone.select("airport_dk", month))
    touched = months_by_airport(revised_months)
    known = months_by_airport(stored.where(F.col("airport_dk").isin(list(touched)))) if touched else {}
    rewritten, read = set(), set()
    for airport, months in touched.items():
        every = sorted(months | known.get(airport, set()))
        for at, month in enumerate(every):
            if month in months:
                rewritten |= {(airport, m) for m in every[max(at - 1, 0):at + 1]}
                read |= set(every[max(at - 1, 0):at + 2])
    if not rewritten:
        return
    current = stored.where(F.col("airport_dk").isin(list(touched)) & F.col("month").isin(sorted(read)))
    if gone is not None:
        current = current.join(gone, schemas.WEATHER_HISTORY_KEY, "left_anti")
    starts = upsert(current.select(*INTERVAL_STARTS), changed, schemas.WEATHER_HISTORY_KEY)
    parts = spark.createDataFrame(sorted(rewritten), "airport_dk bigint, month int")
    revised = close_intervals(starts).withColumn("month", time_bucket(F.col("date_start")).cast("int"))
    emptied = [(a, m) for a, m in rewritten if m in known.get(a, set())] if gone is not None else []
    overwrite_partitions(spark, revised.join(F.broadcast(parts), ["airport_dk", "month"], "left_semi"),
                         wh.path(*HISTORY), ["airport_dk", "month"], wh.scratch("history"), emptied)


def months_by_airport(rows: DataFrame) -> dict[int, set[int]]:
    """The months in which each airport has rows."""
    found: dict[int, set[int]] = {}
    for airport, month in rows.select("airport_dk", "month").distinct().collect():
        found.setdefault(airport, set()).add(month)
    return found


def fact_rows(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged flights to detail rows: airport keys for both codes, scheduled and
    actual departure timestamps; flights with codes over five characters, or that
    share the detail key with another flight, are left out."""
    return unique_by_key(keyed_rows(staged, dim), schemas.FLIGHT_FACT_KEY)


def stored_fact_rows(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """As ``fact_rows``, for staged flights that are stored by day: they are read twice, and only
    those at midnight are shuffled.  The others stay in their files' order, day by day."""
    others = keyed_rows(staged.where(~at_midnight()), dim)
    return others.unionByName(fact_rows(staged.where(at_midnight()), dim).hint("rebalance", "flight_scheduled_date"))


def at_midnight() -> F.Column:
    """True for staged flights due at 00:00 or 24:00.  Only these can share their detail key with
    another: staged flights differ in date or time, and 24:00 is the next day's 00:00."""
    return F.col("crs_dep_time").isin(0, 1440)


def keyed_rows(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Detail rows of the staged flights whose codes are known and short enough."""
    short = staged.where((F.length("origin") <= DETAIL_CODE_LIMIT)
                         & (F.length("dest") <= DETAIL_CODE_LIMIT))
    keyed = lookup_roles(short, dim, {"origin": "airport_origin_dk",
                                      "dest": "airport_dest_dk"})
    scheduled = combine_date_time(F.col("flight_date"), F.col("crs_dep_time"))
    actual = add_minutes(scheduled, F.col("dep_delay_minutes"))
    return keyed.select(
        "year", "quarter", "month", F.col("flight_date").alias("flight_scheduled_date"),
        F.to_date(actual).alias("flight_actual_date"),
        scheduled.alias("flight_dep_scheduled_ts"), actual.alias("flight_dep_actual_ts"),
        F.col("reporting_airline").alias("report_airline"), "tail_number",
        F.col("flight_number").alias("flight_number_reporting_airline"),
        "airport_origin_dk", F.col("origin").alias("origin_code"), "airport_dest_dk",
        F.col("dest").alias("dest_code"), "dep_delay_minutes",
        F.col("cancelled").cast("int").alias("cancelled"), "cancellation_code",
        "weather_delay", "air_time", "distance")


def dropped_flights(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Every staged flight that ``fact_rows`` leaves out, with the first reason: a code the
    airport dimension lacks, a code over five characters, or a detail key that another
    flight shares."""
    codes = checked_broadcast(dim.where("iata_code is not null").select("iata_code").distinct())
    known = staged
    for role in ("origin", "dest"):
        known = known.join(codes.select(F.col("iata_code").alias(f"known_{role}")),
                           F.col(role) == F.col(f"known_{role}"), "left")
    reason = (F.when(F.col("known_origin").isNull(), "unknown_origin")
              .when(F.col("known_dest").isNull(), "unknown_dest")
              .when(F.greatest(F.length("origin"), F.length("dest")) > DETAIL_CODE_LIMIT, "long_code"))
    marked = known.withColumn("reason", reason).withColumn(
        "flight_dep_scheduled_ts", combine_date_time(F.col("flight_date"), F.col("crs_dep_time")))
    key = ["flight_dep_scheduled_ts", "flight_number", "origin", "dest"]
    columns = ["flight_date", "flight_number", "origin", "dest", "crs_dep_time", "reason",
               "flight_dep_scheduled_ts", "reporting_airline", "tail_number", "loaded_ts"]
    sharing = F.count(F.lit(1)).over(Window.partitionBy(*key, "reason"))
    collides = F.when(F.col("sharing") > 1, "key_collision")
    midnight = (marked.where(at_midnight()).select(*columns).withColumn("sharing", sharing)
                .withColumn("reason", F.coalesce("reason", collides)).select(*columns))
    return marked.where(~at_midnight()).select(*columns).unionByName(midnight).where("reason is not null")


def read_dropped_flights(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, *DROPPED_FLIGHTS, schemas.DROPPED_FLIGHTS)


def unique_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key no other row shares."""
    shared = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return df.withColumn("_n", shared).where("_n = 1").select(*df.columns)


def load_flight_facts(spark: SparkSession, wh: Warehouse, dim: DataFrame,
                      move_cursor: bool = True) -> LoadResult:
    """Bring flights staged since the cursor into the detail flights."""
    staged = wh.read(spark, *STAGED_FLIGHTS, schemas.STAGED_FLIGHTS_STORED)
    batch = cursors.pending_batch(staged, read_log(spark, wh), schemas.FLIGHTS_DDS)
    if batch.empty:
        return LoadResult(batch.consumer, batch, False)
    dates = [r[0] for r in cursors.batch_rows(staged, batch).select("flight_date")
             .distinct().collect()]
    rebuilt = rebuild_flight_facts(spark, wh, dim, dates)
    if move_cursor:
        advance_cursor(spark, wh, batch)
    return LoadResult(batch.consumer, batch, True, {"dates": len(rebuilt)})


def rebuild_flight_facts(spark: SparkSession, wh: Warehouse, dim: DataFrame,
                         dates: list[_dt.date]) -> list[_dt.date]:
    """Rebuild the detail flights of ``dates`` and their neighbouring dates (a 24:00
    departure shares its timestamp with the next day's 00:00) from the staged flights;
    returns the dates rebuilt."""
    one = _dt.timedelta(days=1)
    rebuilt = sorted({d + k * one for d in dates for k in (-1, 0, 1)})
    source = sorted({d + k * one for d in rebuilt for k in (-1, 0, 1)})
    staged = wh.read(spark, *STAGED_FLIGHTS, schemas.STAGED_FLIGHTS_STORED).where(F.col("flight_date").isin(source))
    facts = stored_fact_rows(staged, dim).where(F.col("flight_scheduled_date").isin(rebuilt))
    facts = facts.withColumn("flight_date", F.col("flight_scheduled_date"))
    days = lambda rows: {r[0] for r in rows.select("flight_date").distinct().collect()}
    stored = days(wh.read(spark, *FACTS, schemas.FLIGHT_FACTS_STORED).where(F.col("flight_date").isin(rebuilt)))
    # A stored date left without rows (all its flights collide or are gone) is emptied too.
    emptied = stored - days(facts) if stored else set()
    add_partitions(facts, wh.path(*FACTS), ["flight_date"])
    for day in sorted(emptied):
        facts.drop("flight_date").limit(0).write.mode("overwrite").parquet(f"{wh.path(*FACTS)}/flight_date={day}")
    report_dropped_flights(spark, wh, dropped_flights(staged, dim).where(F.col("flight_date").isin(rebuilt)), rebuilt)
    return rebuilt


def report_dropped_flights(spark: SparkSession, wh: Warehouse, dropped: DataFrame,
                           days: list[_dt.date]) -> None:
    """Replace the report of dropped flights for ``days``; other days' rows stay."""
    old = read_or_empty(spark, wh.path(*DROPPED_FLIGHTS), dropped.schema)
    kept = old.select(*dropped.columns).where(~F.col("flight_date").isin(days))
    overwrite_table(spark, kept.unionByName(dropped), wh.path(*DROPPED_FLIGHTS), wh.scratch("dropped"))


def read_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    schema = schemas.FLIGHT_FACTS_STORED
    return wh.read(spark, *FACTS, schema).select(*schemas.FLIGHT_FACT_COLUMNS)


def read_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, *HISTORY, schemas.WEATHER_HISTORY_STORED).select(
        *schemas.WEATHER_HISTORY_COLUMNS)


def read_staged_flights(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, *STAGED_FLIGHTS, schemas.STAGED_FLIGHTS_STORED).select(
        *schemas.STAGED_FLIGHT_COLUMNS)


def read_staged_weather(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, *STAGED_WEATHER, schemas.STAGED_WEATHER).select(
        *schemas.STAGED_WEATHER_OUTPUT)


# ---------------------------------------------------------------- mart

def departure_rows(facts: DataFrame, history: DataFrame, author: str,
                   run_ts: _dt.datetime) -> DataFrame:
    """Each fact with a tail number (an empty one counts) and the weather interval
    of its origin airport that holds the scheduled departure."""
    flights = facts.where(F.col("tail_number").isNotNull())
    joined = asof_join(flights, history, "airport_origin_dk", "airport_dk",
                       "flight_dep_scheduled_ts", "date_start", "date_end",
                       WEATHER_COLUMNS_FOR_MART)
    return joined.select(
        *[F.col(c) for c in schemas.MART_COLUMNS if c not in ("author", "loaded_ts")],
        F.lit(author).alias("author"), cursors.ntz(run_ts).alias("loaded_ts"))


def import_mart(spark: SparkSession, wh: Warehouse, existing: DataFrame) -> None:
    """Create the shared mart, partitioned by author, from its current rows."""
    existing.select(*schemas.MART_COLUMNS).write.mode("errorifexists").partitionBy(
        "author").parquet(wh.path(*MART))


def read_mart(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return wh.read(spark, *MART, schemas.MART).select(*schemas.MART_COLUMNS)


def load_mart_slice(spark: SparkSession, wh: Warehouse, author: str, run_ts: _dt.datetime
                    ) -> DataFrame:
    """Replace the author's slice of the mart with the departures built from the
    detail layer; returns the new slice as written."""
    rows = departure_rows(read_facts(spark, wh), read_history(spark, wh), author, run_ts)
    replace_slice(spark, rows, wh.path(*MART), "author", author, wh.scratch("mart_slice"))
    return read_mart(spark, wh).where(F.col("author") == F.lit(author))
