"""Reading delivered files from a folder, and appending with column defaults."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from flightwx.operators.tables import append_rows
from flightwx.sources import files

# Made-up delivered files for the test: a header with a byte-order mark, a quoted
# field with a comma, a quoted empty tail number, a short line and a bad number.
FLIGHTS = "\n".join([
    "﻿Year,Quarter,Month,FlightDate,Airline,Tail,FlightNum,Origin,Dest,SchedDep,ActualDep,"
    "DelayMin,Cancelled,CancelCode,AirTime,Distance,WeatherDelay",
    '2021,2,4,"04/01/2021","AA","N101","101","AAA","BBB","0559","0559",0.00,0.00,,55.00,296.00,',
    '2021,2,4,"04/01/2021","AA","","104","AAA","BBB","0830","0830",0.00,0.00,,54.00,296.00,',
    '2021,2,4,"04/01/2021","A,A"',
    '2021,2,4,"04/01/2021","AA","N9","9","AAA","BBB","0830","0830",n/a,0.00,,54.00,296.00,',
]) + "\n"
LOOKUP = 'Code,Description\n"A","Carrier"\n"B","Weather, ""severe"""\n\n'


def test_flight_files_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "ontime_sample_a.csv"), "w", encoding="utf-8") as f:
        f.write(FLIGHTS)
    good, bad = files.read_flight_files(spark, folder)
    rows = {r["line_no"]: r for r in good.collect()}
    assert sorted(rows) == [2, 3]
    assert rows[2]["tail_number"] == "N101" and rows[2]["weather_delay"] is None
    assert rows[3]["tail_number"] == ""
    assert {(r["line_no"], r["reason"]) for r in bad.collect()} == {
        (4, "field_count"), (5, "bad_number")}


def test_large_files_are_numbered_across_splits(spark, tmp_path):
    """Made-up files, one large enough for many blocks, with empty lines and carriage returns."""
    texts = {"ontime_sample_big.csv": [f"line {i}" if i % 7 else "" for i in range(30_000)],
             "ontime_sample_one.csv": ["only"], "ontime_sample_none.csv": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\r\n" for line in lines), newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        numbered = files.delivered_lines(spark, str(tmp_path))
        assert numbered.rdd.getNumPartitions() > 5
        found = sorted(map(tuple, numbered.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_lookup_files_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, "cancel_reasons_x.csv"), "w", encoding="utf-8") as f:
        f.write(LOOKUP)
    good, bad = files.read_lookup_files(spark, folder)
    assert sorted((r["code"], r["description"]) for r in good.collect()) == [
        ("A", "Carrier"), ("B", 'Weather, "severe"')]
    assert bad.count() == 0


def test_append_rows_fills_defaults_and_keeps_nulls(spark):
    target = T.StructType([T.StructField("a", T.IntegerType()),
                           T.StructField("flag", T.ShortType()),
                           T.StructField("b", T.StringType())])
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    append_rows(spark.createDataFrame([("x", None)], "b string, a int"), path, target,
                {"flag": 0})
    row = spark.read.parquet(path).first()
    assert (row["a"], row["flag"], row["b"]) == (None, 0, "x")
