"""Delivery upserts on small hand-made rows, against applying deliveries one by one."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from flightwx import schemas
from flightwx.operators.deliveries import delivery_conflicts, delivery_writes, upsert
from flightwx.operators.tables import replace_deliveries
from flightwx.plans import feeds

D = [dt.datetime(2024, 4, d) for d in range(1, 6)]


def apply_one_by_one(rows):
    """Apply deliveries in stamp order with plain Python: the rule being rebuilt."""
    table = {}
    for stamp in sorted({r[2] for r in rows}):
        payloads = {}
        for k, v, s in rows:
            if s == stamp:
                payloads.setdefault(k, set()).add(v)
        for k, vs in payloads.items():
            if len(vs) == 1:
                table[k] = (next(iter(vs)), stamp)
    return {(k, v, s) for k, (v, s) in table.items()}


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, loaded_ts timestamp_ntz")


def test_conflicts_keep_the_key_and_nulls_replace(spark):
    rows = [("a", "1", D[0]), ("a", "2", D[1]), ("a", "3", D[1]),      # conflict in D[1]
            ("b", "1", D[0]), ("b", None, D[2]),                         # NULL replaces
            ("c", "1", D[1]), ("c", "1", D[1]),                          # identical repeat
            ("d", "1", D[0]), ("d", "2", D[0])]                          # only ever conflicts
    got = {tuple(r) for r in delivery_writes(frame(spark, rows), ["k"], ["k", "v"]).collect()}
    assert got == {("a", "1", D[0]), ("b", None, D[2]), ("c", "1", D[1])}
    conflicts = delivery_conflicts(frame(spark, rows), ["k"], ["k", "v"]).collect()
    assert sorted((r["k"], r["n_rows"], r["n_payloads"]) for r in conflicts) == [
        ("a", 2, 2), ("d", 2, 2)]


def test_random_deliveries_match_sequential_rule_and_split_runs(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abcdefgh"), rng.choice(["x", "y", None]), rng.choice(D))
            for _ in range(200)]
    df = frame(spark, rows)
    whole = {tuple(r) for r in delivery_writes(df, ["k"], ["k", "v"]).collect()}
    assert whole == apply_one_by_one(rows)
    first = delivery_writes(df.where(df.loaded_ts <= D[2]), ["k"], ["k", "v"])
    second = delivery_writes(df.where(df.loaded_ts > D[2]), ["k"], ["k", "v"])
    split = {tuple(r) for r in upsert(first, second, ["k"]).collect()}
    assert split == whole


def test_writes_and_conflicts_shuffle_their_rows_once(spark):
    rows = frame(spark, [("a", "1", D[0]), ("a", "2", D[1]), ("b", "1", D[0])])
    for found in (delivery_writes(rows, ["k"], ["k", "v"]), delivery_conflicts(rows, ["k"], ["k", "v"])):
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_rows_are_sorted_without_a_copy_of_their_payload(spark):
    writes = delivery_writes(frame(spark, [("a", "1", D[0])]), ["k"], ["k", "v"])
    assert "struct(" not in writes._jdf.queryExecution().optimizedPlan().toString()


def test_payloads_that_differ_only_in_which_value_is_missing_conflict(spark):
    rows = spark.createDataFrame([("a", 1, None, D[0]), ("a", None, 1, D[0])],
                                 "k string, v int, w int, loaded_ts timestamp_ntz")
    assert [(r["n_rows"], r["n_payloads"]) for r in delivery_conflicts(rows, ["k"], ["k", "v", "w"]).collect()] == [(2, 2)]
    assert delivery_writes(rows, ["k"], ["k", "v", "w"]).count() == 0


def test_corrections_are_found_with_one_shuffle(spark):
    """Made-up flights: 1 changes its delay, 2 its aircraft, 3 repeats itself, 4 loses its delay."""
    versions = [("1", 5.0, "A", D[0]), ("1", 9.0, "A", D[1]), ("2", 5.0, "A", D[0]), ("2", 5.0, "B", D[2]),
                ("2", 5.0, "B", D[3]), ("3", 5.0, "A", D[0]), ("3", 5.0, "A", D[1]), ("4", 5.0, "A", D[0]), ("4", None, "A", D[1])]
    names = [*schemas.STAGED_FLIGHT_PAYLOAD, "loaded_ts"]
    fields = T.StructType([f for f in schemas.STAGED_FLIGHTS_STORED.fields if f.name in names])
    rows = [dict(zip(("flight_number", "dep_delay_minutes", "tail_number", "loaded_ts"), v)) for v in versions]
    typed = spark.createDataFrame([[r.get(c) for c in fields.names] for r in rows], fields)
    found = feeds.flight_corrections(typed)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r["flight_number"], r["n_deliveries"], r["n_versions"], r["last_loaded_ts"], r["delay_changed"])
            for r in found.collect()} == {("1", 2, 2, D[1], True), ("2", 3, 2, D[3], False), ("4", 2, 2, D[1], True)}


def test_reports_keep_deliveries_of_a_day_in_one_partition(spark, tmp_path):
    def write(values, **more):
        rows = [(v, D[0] + dt.timedelta(minutes=m)) for m, v in values]
        replace_deliveries(spark.createDataFrame(rows, "v string, loaded_ts timestamp_ntz"), path, **more)
        return sorted((r["loaded_ts"].minute, r["v"]) for r in spark.read.schema("v string, loaded_ts timestamp_ntz").parquet(path).collect())

    path = f"{tmp_path}/report"
    assert write([(1, "a"), (2, "b"), (3, "c")]) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(list(tmp_path.glob("report/delivery=*"))) == 1
    assert write([(2, "x"), (4, "d")]) == [(1, "a"), (2, "x"), (3, "c"), (4, "d")]
    assert write([], deliveries=[D[0] + dt.timedelta(minutes=m) for m in (1, 2, 3)]) == [(4, "d")]
    assert write([], deliveries=[D[0] + dt.timedelta(minutes=4)]) == []
