"""Validity intervals and both interval joins against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from flightwx.operators.asof import asof_join, interval_join
from flightwx.operators.intervals import next_time, validity_intervals

T0 = dt.datetime(2024, 3, 30, 22, 0)
OPEN = dt.datetime(3000, 1, 1)


def test_next_time_crosses_month_buckets(spark):
    times = [T0 + dt.timedelta(minutes=m) for m in (0, 90, 150, 60 * 24 * 40, 60 * 24 * 41)]
    rows = [("A", t) for t in times] + [("B", times[2])]
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz")
    got = {(r["g"], r["ts"]): r["next_ts"] for r in next_time(df, ["g"], "ts").collect()}
    expected = {("A", times[i]): times[i + 1] for i in range(4)}
    expected[("A", times[4])] = None
    expected[("B", times[2])] = None
    assert got == expected


@pytest.mark.parametrize("join", [asof_join, interval_join])
def test_joins_match_brute_force(spark, join):
    rng = random.Random(3)
    starts = sorted({T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5)) for _ in range(40)})
    obs = spark.createDataFrame([("A", s, i) for i, s in enumerate(starts)],
                                "g string, ts timestamp_ntz, w int")
    intervals = validity_intervals(obs, ["g"], "ts", "s", "e").select("g", "s", "e", "w")
    # Points before the first start, exactly at starts, between, and far after the last.
    points = ([T0 - dt.timedelta(hours=1)] + starts[:5]
              + [T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 7)) for _ in range(60)])
    pts = spark.createDataFrame([("A", p, i) for i, p in enumerate(points)]
                                + [("Z", points[3], 999)],
                                "g string, at timestamp_ntz, id int")
    got = {r["id"]: r["w"] for r in
           join(pts, intervals, "g", "g", "at", "s", "e", ["w"]).collect()}
    bounds = [(s, starts[i + 1] if i + 1 < len(starts) else OPEN, i)
              for i, s in enumerate(starts)]
    expected = {i: next((w for s, e, w in bounds if s <= p < e), None)
                for i, p in enumerate(points)}
    expected[999] = None
    assert got == expected


def test_asof_join_over_gaps_days_and_nulls(spark):
    rng = random.Random(4)

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    intervals = []
    for group in ("A", "B", None):  # intervals of minutes to weeks, with gaps between some
        minute = 0
        for i in range(60):
            length = rng.choice([7, 600, 1440, 9000])
            intervals.append((group, at(minute), at(minute + length), i if i % 3 else None))
            minute += length + rng.choice([0, 0, 50, 4000])
    last = max(e for _, _, e, _ in intervals)
    points = [(i, rng.choice(["A", "A", "B", "C", None]), at(rng.randrange(-900, 250_000)), "x") for i in range(800)]
    points += [(800 + i, "A", s, None) for i, (_, s, _, _) in enumerate(intervals[:60])]
    points += [(900, "A", None, "x"), (901, "A", last, "x"), (902, "B", dt.datetime(2990, 1, 1), "x"), *points[:2]]
    df = spark.createDataFrame(points, "id int, g string, at timestamp_ntz, s string")
    side = spark.createDataFrame(intervals, "g string, s timestamp_ntz, e timestamp_ntz, w int")

    def holding(g, when):
        return next(((s, w) for h, s, e, w in intervals if when and g and g == h and s <= when < e), (None, None))

    found = asof_join(df, side.withColumnRenamed("s", "from"), "g", "g", "at", "from", "e", ["from", "w"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((*p, *holding(p[1], p[2])) for p in points), key=str)
    none = asof_join(df, side.limit(0).withColumnRenamed("s", "from"), "g", "g", "at", "from", "e", ["w"])
    assert none.where("w is null").count() == len(points)
