"""Hourly departure counts per origin over the streamed flight feed.

Event time is the scheduled departure (flight date plus scheduled minutes).
A row loaded more than the lateness bound after its event time is too late
and ignored; rows within the bound always count, whatever the micro-batch
sizes.  Two streaming queries share the source:

* every counted row adds to ``n_rows`` of its (origin, hour);
* ``dropDuplicates`` on the flight key, under an event-time watermark of the
  same bound, passes each key once, adding to ``n_keys``; key state older
  than the watermark is dropped.

Each micro-batch writes its partial counts to its own ``batch_id`` folder in
overwrite mode, so a replay after a restart replaces rather than adds; the
result is the sum of the partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.functions import combine_date_time
from flightwx.operators.validate import typed_flights
from flightwx.streaming.staging import feed_stream, run_stream

LATENESS = "14 days"


def event_time() -> Column:
    return combine_date_time(F.col("flight_date"), F.col("crs_dep_time"))


def counted_rows(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Typed rows with their event time, too-late rows removed."""
    typed = typed_flights(stream).withColumn("event_ts", event_time())
    late = F.col("loaded_ts") > F.col("event_ts") + F.expr(f"INTERVAL {lateness}")
    return typed.where(~late)


def _hour_counts(df: DataFrame, out: str) -> DataFrame:
    window = F.window("event_ts", "1 hour")
    return df.groupBy("origin", window.alias("w")).agg(F.count(F.lit(1)).alias(out)).select(
        "origin", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"), out)


def hourly_departures_stream(spark: SparkSession, landing: str, out: str, checkpoints: str,
                             lateness: str = LATENESS, max_files_per_trigger: int = 1) -> None:
    """Run both counting queries over everything available in ``landing``."""
    rows = counted_rows(feed_stream(spark, landing, schemas.FLIGHT_FEED, max_files_per_trigger),
                        lateness)

    def partials(name: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            _hour_counts(batch, name).write.mode("overwrite").parquet(
                f"{out}/{name}/batch_id={batch_id}")
        return handle

    run_stream(rows, partials("n_rows"), f"{checkpoints}/rows")
    # Watermarks need a zoned timestamp; the session runs in UTC, so the wall
    # clock is read as UTC for the lateness arithmetic only.
    keys = (rows.withColumn("_event_utc", F.col("event_ts").cast("timestamp"))
            .withWatermark("_event_utc", lateness)
            .dropDuplicates([*schemas.FLIGHT_KEY, "_event_utc"]))
    run_stream(keys, partials("n_keys"), f"{checkpoints}/keys")


def read_hourly_departures(spark: SparkSession, out: str) -> DataFrame:
    """The final counts: partial counts summed per origin and hour."""
    def total(name: str) -> DataFrame:
        return (spark.read.parquet(f"{out}/{name}")
                .groupBy("origin", "window_start", "window_end")
                .agg(F.sum(name).cast("bigint").alias(name)))

    return total("n_keys").join(total("n_rows"), ["origin", "window_start", "window_end"],
                                "full_outer").select(
        "origin", "window_start", "window_end",
        F.coalesce("n_keys", F.lit(0)).alias("n_keys"), "n_rows")
