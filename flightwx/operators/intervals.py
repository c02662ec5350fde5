"""Validity intervals of observations and their weather classification.

Each observation is valid from its own time until the next observation of the
same group (station or airport); the last is valid until the open end
``3000-01-01``.  Equal neighbours are not merged and gaps are not limited.

The "next observation" is a ``lead`` over the group ordered by time.  A plain
window puts a whole group in one task, so instead each group is cut into time
buckets (months by default): ``lead`` runs inside a bucket, and the last row of
a bucket takes the first time of the group's next non-empty bucket, found with
a second window over the small table of bucket start times.  A station that
reports for years, or holds a large share of all rows, is then spread over
many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightwx import schemas
from flightwx.functions import flag_code, keyword_flag, round_half_away, threshold_flag
from flightwx.functions.weather import FLAG_CODE_ORDER, FLAG_KEYWORDS



def open_end() -> Column:
    """The open end of the last interval of a group, 3000-01-01 00:00:00."""
    return F.lit(schemas.OPEN_END).cast("timestamp_ntz")


def time_bucket(ts: Column, unit: str = "MONTH") -> Column:
    """Whole ``unit``s since 1970-01-01 (a bucket number for a timestamp)."""
    return F.timestamp_diff(unit, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def next_time(df: DataFrame, by: list[str], ts: str, out: str = "next_ts",
              unit: str = "MONTH") -> DataFrame:
    """Add ``out``: the smallest later ``ts`` of the same ``by`` group, or NULL."""
    bucket = "_bucket"
    with_bucket = df.withColumn(bucket, time_bucket(F.col(ts), unit))
    in_bucket = F.lead(ts).over(Window.partitionBy(*by, bucket).orderBy(ts))
    firsts = (with_bucket.groupBy(*by, bucket).agg(F.min(ts).alias("_first"))
              .withColumn("_next_first",
                          F.lead("_first").over(Window.partitionBy(*by).orderBy(bucket)))
              .select(*by, bucket, "_next_first"))
    return (with_bucket.withColumn("_in_bucket", in_bucket)
            .join(firsts, on=[*by, bucket], how="left")
            .withColumn(out, F.coalesce("_in_bucket", "_next_first"))
            .drop(bucket, "_in_bucket", "_next_first"))


def previous_row(df: DataFrame, by: list[str], order: list[str], columns: list[str], out: str,
                 unit: str = "MONTH") -> DataFrame:
    """Add ``out``, a struct of ``order`` and ``columns`` of the row just before in its ``by``
    group, or NULL for the first.  ``order`` starts with a timestamp and is unique in a group.

    As for ``next_time``, a group is cut into time buckets, and the first row of a bucket
    takes the last one of the bucket with rows before it."""
    value = F.struct(*order, *columns)
    bucketed = df.withColumn("_bucket", time_bucket(F.col(order[0]), unit))
    lasts = (bucketed.groupBy(*by, "_bucket").agg(F.max(value).alias("_last"))
             .withColumn("_before", F.lag("_last").over(Window.partitionBy(*by).orderBy("_bucket"))).drop("_last"))
    inside = F.lag(value).over(Window.partitionBy(*by, "_bucket").orderBy(*order))
    return (bucketed.withColumn("_inside", inside).join(lasts, [*by, "_bucket"], "left")
            .withColumn(out, F.coalesce("_inside", "_before")).drop("_bucket", "_inside", "_before"))


def validity_intervals(df: DataFrame, by: list[str], ts: str, start: str = "valid_from",
                       end: str = "valid_to", unit: str = "MONTH") -> DataFrame:
    """Half-open intervals ``[start, end)`` from each row's time to the next row's
    time in its group, the last open to 3000-01-01."""
    return (next_time(df, by, ts, "_next", unit)
            .withColumn(start, F.col(ts))
            .withColumn(end, F.coalesce(F.col("_next"), open_end()))
            .drop("_next"))


def interval_versions(writes: DataFrame, group: str, start: str, end: str, since: str, until: str) -> DataFrame:
    """Every version that the intervals of a table go through while deliveries add and correct
    observations: the row as it stood from the delivery ``since`` until the delivery ``until``
    (NULL for rows that still stand).

    ``writes`` has one row per observation (``group`` and ``start``) and delivery (``since``)
    that wrote it.  A correction gives an interval new values, and an added observation an
    earlier end to the one interval that it splits, so there are at most twice as many versions
    as writes.  Ends are found per group from times alone."""
    values = F.struct(*[c for c in writes.columns if c not in (group, start, since)])
    added = writes.groupBy(group, start).agg(F.min(since).alias(since))
    ends = added.groupBy(group).applyInArrow(changing_ends, T.StructType(
        [*added.schema.fields, T.StructField("_end", T.TimestampNTZType())]))
    ends = ends.select(group, start, since, F.coalesce("_end", open_end()).alias(end))
    in_order = Window.partitionBy(group, start).orderBy(since)
    changes = (writes.select(group, start, since, values.alias("_values"))
               .unionByName(ends, allowMissingColumns=True).groupBy(group, start, since)
               .agg(F.max("_values").alias("_values"), F.max(end).alias(end)))
    return (changes.withColumn("_values", F.last("_values", ignorenulls=True).over(in_order))
            .withColumn(end, F.last(end, ignorenulls=True).over(in_order))
            .withColumn(until, F.lead(since).over(in_order))
            .select(group, start, "_values.*", end, since, until))


def changing_ends(observations: pa.Table) -> pa.Table:
    """The ends that each interval of one group has in turn, NULL for an open one, and the
    delivery since which it has each.  ``observations`` holds the group, the start of each
    interval and the delivery that added it."""
    observations = observations.sort_by(observations.column_names[1])
    starts, added = (observations.column(c).cast(pa.int64()).to_pylist() for c in (1, 2))
    found: list[tuple[int, int, int | None]] = []
    waiting: list[int] = []  # intervals that no later observation ended when they were added
    for at, delivery in enumerate(added):
        while waiting and added[waiting[-1]] >= delivery:
            ended = waiting.pop()
            found.append((ended, added[ended], starts[at]))
            if added[ended] == delivery:
                break
        else:
            if waiting:  # the delivery splits the interval that holds this observation
                found.append((waiting[-1], delivery, starts[at]))
        waiting.append(at)
    found += [(at, added[at], None) for at in waiting]
    rows, since, ends = zip(*found, strict=True)
    same = observations.select([0, 1]).take(pa.array(rows))
    moments = [pa.array(c, pa.int64()).cast(pa.timestamp("us")) for c in (since, ends)]
    return pa.table([*same.columns, *moments], [*observations.column_names, "_end"])


def weather_flags(df: DataFrame, present: str = "ww_present", recent: str = "ww_recent",
                  temperature: str = "t_air_temperature") -> DataFrame:
    """Add the six weather flags, the rounded temperature ``t`` and the
    six-character ``weather_type_dk``."""
    texts = [F.col(present), F.col(recent)]
    flags = {name: keyword_flag(texts, words) for name, words in FLAG_KEYWORDS.items()}
    flags["cold"] = threshold_flag(F.col(temperature), 0.0)
    out = df
    for name in FLAG_CODE_ORDER:
        out = out.withColumn(name, flags[name])
    return (out.withColumn("t", round_half_away(F.col(temperature)))
            .withColumn("weather_type_dk", flag_code([F.col(n) for n in FLAG_CODE_ORDER])))


def gaps_and_overlaps(intervals: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
    """Per group: interval count, overlaps and gaps between consecutive intervals,
    inverted and open intervals, and the first and last start."""
    marked = next_time(intervals.select(*by, start, end), by, start, "_next")
    return marked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(F.col(end) > F.col("_next")).alias("n_overlaps"),
        F.count_if(F.col(end) < F.col("_next")).alias("n_gaps"),
        F.count_if(F.col(end) <= F.col(start)).alias("n_inverted"),
        F.count_if(F.col(end) == open_end()).alias("n_open"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"))
