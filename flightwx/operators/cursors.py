"""Load cursors: which raw rows a consumer has already processed.

The load log is append-only (``consumer``, ``loaded_ts``); a consumer's cursor
is its largest stamp, or 1970-01-01 before its first load.  A batch is every
row stamped strictly after the cursor, so a row stamped exactly at the cursor
counts as processed.  The cursor moves, by one appended row, only after the
batch's data write has succeeded; an empty batch appends nothing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx import schemas

EPOCH = _dt.datetime(1970, 1, 1)


@dataclass(frozen=True)
class Batch:
    """Bounds and size of a consumer's unprocessed rows."""
    consumer: str
    cursor: _dt.datetime
    ts1: _dt.datetime | None
    ts2: _dt.datetime | None
    n_rows: int
    n_deliveries: int

    @property
    def empty(self) -> bool:
        return self.n_rows == 0


def ntz(value: _dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cursor_column(log: DataFrame, consumer: str) -> DataFrame:
    """One row: the consumer's cursor as a column (``cursor``)."""
    return log.where(F.col("consumer") == F.lit(consumer)).agg(
        F.coalesce(F.max("loaded_ts"), F.lit(schemas.EPOCH).cast("timestamp_ntz"))
        .alias("cursor"))


def current_cursor(log: DataFrame, consumer: str) -> _dt.datetime:
    """The consumer's cursor value."""
    return cursor_column(log, consumer).first()["cursor"]


def after_cursor(rows: DataFrame, cursor: _dt.datetime, upto: _dt.datetime | None = None,
                 stamp: str = "loaded_ts") -> DataFrame:
    """Rows stamped strictly after the cursor (and at or before ``upto``)."""
    cond = F.col(stamp) > ntz(cursor)
    if upto is not None:
        cond = cond & (F.col(stamp) <= ntz(upto))
    return rows.where(cond)


def pending_batch(rows: DataFrame, log: DataFrame, consumer: str,
                  upto: _dt.datetime | None = None, stamp: str = "loaded_ts") -> Batch:
    """Fix the bounds of a consumer's unprocessed rows with one aggregation."""
    cursor = current_cursor(log, consumer)
    stats = after_cursor(rows, cursor, upto, stamp).agg(
        F.min(stamp).alias("ts1"), F.max(stamp).alias("ts2"),
        F.count(F.lit(1)).alias("n"), F.count_distinct(stamp).alias("d")).first()
    return Batch(consumer, cursor, stats["ts1"], stats["ts2"], int(stats["n"]),
                 int(stats["d"]))


def batch_rows(rows: DataFrame, batch: Batch, stamp: str = "loaded_ts") -> DataFrame:
    """The rows of a fixed batch: stamps in the closed range ``[ts1, ts2]``."""
    return rows.where(F.col(stamp).between(ntz(batch.ts1),
                                           ntz(batch.ts2)))


PENDING_SCHEMA = ("consumer string, cursor timestamp_ntz, ts1 timestamp_ntz, "
                  "ts2 timestamp_ntz, n_rows bigint, n_deliveries bigint")


def pending_summary(spark: SparkSession, batches: list[Batch]) -> DataFrame:
    """One row per consumer: (consumer, cursor, ts1, ts2, n_rows, n_deliveries)."""
    return spark.createDataFrame(
        [(b.consumer, b.cursor, b.ts1, b.ts2, b.n_rows, b.n_deliveries) for b in batches],
        PENDING_SCHEMA)


def cursor_row(spark: SparkSession, consumer: str, ts: _dt.datetime) -> DataFrame:
    """The one log row that moves a consumer's cursor to ``ts``."""
    return spark.createDataFrame([(consumer, ts)], schemas.LOAD_LOG)
