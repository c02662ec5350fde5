"""Joining points in time to the interval that holds them.

Both joins are left joins of points (flights at their scheduled time) to intervals
(weather valid ``[start, end)``) of the same group (airport).

``asof_join`` is for intervals of a group that don't overlap, such as validity intervals.
Points and intervals are put in one time order, and each point takes the last interval that
started.  Groups are cut into days: the interval still running at midnight is handed to the
next day, and points after a group's last start take that interval directly.  So the points
are read once and shuffled once, and no task holds a whole airport.

``interval_join`` also takes overlapping intervals and gives a point once for each.  Every
interval is exploded into the hours it overlaps, clamped to the range of the points, which
are therefore read twice; points and intervals meet by group and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx.operators.cursors import ntz
from flightwx.operators.dimensions import checked_broadcast
from flightwx.operators.intervals import time_bucket


def _bounds(points: DataFrame, ts: str):
    row = points.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    return row["lo"], row["hi"]


def explode_bins(intervals: DataFrame, start: str, end: str, lo, hi,
                 unit: str = "HOUR") -> DataFrame:
    """One row per interval and bin it overlaps within ``[lo, hi]``."""
    lo_c, hi_c = ntz(lo), ntz(hi)
    last_instant = F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
    first_bin = time_bucket(F.greatest(F.col(start), lo_c), unit)
    last_bin = time_bucket(F.least(last_instant, hi_c), unit)
    return (intervals.where((F.col(end) > lo_c) & (F.col(start) <= hi_c))
            .withColumn("_bin", F.explode(F.sequence(first_bin, last_bin))))


def interval_join(points: DataFrame, intervals: DataFrame, point_group: str,
                  interval_group: str, ts: str, start: str, end: str,
                  columns: list[str], unit: str = "HOUR") -> DataFrame:
    """Every point with ``columns`` of the interval of its group that holds ``ts``
    (``start <= ts < end``); NULLs when none does, and a row for each when several do."""
    lo, hi = _bounds(points, ts)
    if lo is None:
        return points.select("*", *[F.lit(None).alias(c) for c in columns])
    side = (explode_bins(intervals, start, end, lo, hi, unit)
            .select(F.col(interval_group).alias("_g"), "_bin", F.col(start).alias("_s"),
                    F.col(end).alias("_e"), *[F.col(c).alias(f"_w_{c}") for c in columns]))
    binned = points.withColumn("_pbin", time_bucket(F.col(ts), unit))
    cond: Column = ((binned[point_group] == side["_g"]) & (binned["_pbin"] == side["_bin"])
                    & (side["_s"] <= binned[ts]) & (binned[ts] < side["_e"]))
    joined = binned.join(side, on=cond, how="left")
    return joined.select(*[binned[c] for c in points.columns],
                         *[F.col(f"_w_{c}").alias(c) for c in columns])


def asof_join(points: DataFrame, intervals: DataFrame, point_group: str, interval_group: str,
              ts: str, start: str, end: str, columns: list[str], unit: str = "DAY") -> DataFrame:
    """Every point once, with ``columns`` of the interval of its group that holds ``ts``
    (``start <= ts < end``); NULLs when none does, or when its group or ``ts`` is NULL.

    Intervals of a group must not overlap.  They are read three times, so hand in a stored
    table; points are read once."""
    value = F.struct(F.col(start).alias("start"), F.col(end).alias("end"),
                     *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    held = intervals.where(F.col(interval_group).isNotNull()).select(
        F.col(interval_group).alias("_group"), time_bucket(F.col(start), unit).alias("_bucket"),
        F.col(start).alias("_ts"), value.alias("_held"))
    last = held.groupBy("_group", "_bucket").agg(F.max("_held").alias("_held"))
    following = F.lead("_bucket").over(Window.partitionBy("_group").orderBy("_bucket"))
    carried = last.withColumn("_next", following).where("_next is not null").select(
        "_group", F.explode(F.sequence(F.col("_bucket") + 1, F.col("_next"))).alias("_bucket"), "_held")

    # NULL times sort first: the carried interval, then starts before points of the same time.
    marked = points.select("*", F.col(point_group).alias("_group"), F.col(ts).alias("_ts"),
                           time_bucket(F.col(ts), unit).alias("_bucket"), F.lit(1).alias("_side"))
    ordered = (marked.unionByName(held.withColumn("_side", F.lit(0)), allowMissingColumns=True)
               .unionByName(carried.withColumn("_side", F.lit(0)), allowMissingColumns=True))
    running = F.last("_held", ignorenulls=True).over(
        Window.partitionBy("_group", "_bucket").orderBy("_ts", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    final = held.groupBy("_group").agg(F.max("_held").alias("_final"))
    found = (ordered.withColumn("_found", running).where("_side = 1")
             .join(checked_broadcast(final), "_group", "left")
             .withColumn("_found", F.when(F.col("_ts") >= F.col("_final.start"), F.col("_final"))
                         .otherwise(F.col("_found"))))
    holds = F.col("_ts") < F.col("_found.end")
    return found.select(*points.columns, *[F.when(holds, F.col(f"_found.c{i}")).alias(c)
                                           for i, c in enumerate(columns)])
