"""The delivered-CSV reader against Python's csv module and hand-made odd lines."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from flightwx.plans import feeds
from flightwx.plans.runs import Inputs
from flightwx.sources import delimited


def test_split_fields_on_odd_lines(spark):
    lines = ['a,"b,c","say ""hi""",,""', '"unclosed,x', 'x"y,z', ',', '', '""']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    ok, fields = delimited.split_fields(F.col("line"), ",")
    got = [(r[0], r[1]) for r in df.select(ok, fields).collect()]
    assert got[0] == (True, ["a", "b,c", 'say "hi"', None, ""])
    assert got[1][0] is False and got[2][0] is False
    assert got[3] == (True, [None, None])
    assert got[5] == (True, [""])


def python_reader(lines, prefix, n_fields):
    """Brute force: Python's csv module per line, empty unquoted fields as NULL."""
    out = {}
    for f, no, line in lines:
        if not f.startswith(prefix) or no == 1 or line == "":
            continue
        try:
            rows = list(csv.reader([line], strict=True))
        except csv.Error:
            continue
        if len(rows) != 1 or len(rows[0]) != n_fields:
            continue
        raw = line.split(",") if '"' not in line else None
        fields = rows[0]
        if raw is not None:
            fields = [None if v == "" else v for v in fields]
        out[(f, no)] = fields
    return out


def test_flight_files_match_python_csv(spark, small_dir):
    lines = [tuple(r) for r in Inputs(spark, small_dir).table("feed_lines").collect()]
    expected = python_reader(lines, "ontime_sample_", 17)
    got = {(r["source_file"], r["line_no"]): r
           for r in feeds.run_read_flights_csv(spark, small_dir).collect()}
    assert set(got) <= set(expected)
    for key, row in got.items():
        assert row["origin"] == expected[key][7]
        assert row["flight_date"] == expected[key][3]
    rejected = set(expected) - set(got)
    # Lines Python accepts but the reader rejects must have a number that does not parse.
    for key in rejected:
        numbers = [expected[key][i] for i in (0, 1, 2, 11, 12, 14, 15, 16)]
        assert any(v not in (None, "") and not _is_number(v) for v in numbers)


def _is_number(text):
    try:
        float(text)
        return True
    except ValueError:
        return False
