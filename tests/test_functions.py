"""Column functions on small hand-made values, including malformed text."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from flightwx.functions import (
    add_minutes, clock_minutes, combine_date_time, flag_code, is_valid_clock, number_to_bool,
    parse_local_datetime, parse_us_date, round_half_away,
)
from flightwx.operators.intervals import weather_flags


def one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_us_dates(spark):
    df = one_column(spark, ["04/01/2024", "4/1/2024 12:00:00 AM", "02/30/2024", "13/01/2024",
                            "4/1/24", "", None, "04/01/2024x", " 04/01/2024"], "string")
    got = [r[0] for r in df.select(parse_us_date(F.col("v"))).collect()]
    assert got == [dt.date(2024, 4, 1), dt.date(2024, 4, 1), None, None, None, None, None,
                   None, None]


def test_clock_strings(spark):
    df = one_column(spark, ["0000", "0559", "2359", "2400", "2360", "25:0", "9999", "7", "",
                            None, "12a0"], "string")
    rows = df.select(clock_minutes(F.col("v")), is_valid_clock(F.col("v"))).collect()
    assert [r[0] for r in rows] == [0, 359, 1439, 1440, None, None, None, None, None, None,
                                    None]
    assert [r[1] for r in rows] == [True, True, True, True, False, False, False, False, False,
                                    None, False]


def test_local_datetimes(spark):
    df = one_column(spark, ["01.04.2021 06:00", "1.4.2021 6:00", "31.04.2021 06:00",
                            "01.04.2021 24:00", "01.04.2021 6:0", "2024-04-03 10:00", None],
                    "string")
    got = [r[0] for r in df.select(parse_local_datetime(F.col("v"))).collect()]
    assert got == [dt.datetime(2021, 4, 1, 6), dt.datetime(2021, 4, 1, 6), None, None, None,
                   None, None]


def test_number_to_bool_rounds_half_even(spark):
    df = one_column(spark, [0.0, 1.0, 0.5, 1.5, 0.4, None], "double")
    assert [r[0] for r in df.select(number_to_bool(F.col("v"))).collect()] == [
        False, True, False, True, False, None]


def test_round_half_away(spark):
    df = one_column(spark, [decimal.Decimal(x) for x in ["-0.4", "2.5", "-2.5", "0.0"]],
                    "decimal(3,1)")
    assert [r[0] for r in df.select(round_half_away(F.col("v"))).collect()] == [0, 3, -3, 0]


def test_flag_code_skips_null(spark):
    df = spark.createDataFrame([(None, 0, 0, 0, 1, 0), (1, 0, 1, 0, 0, 1)],
                               "a int, b int, c int, d int, e int, f int")
    got = [r[0] for r in df.select(flag_code([F.col(c) for c in "abcdef"])).collect()]
    assert got == ["00010 ", "101001"]


def test_time_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2021, 4, 1), 1440, 10.0), (dt.date(2021, 4, 1), 359,
                                                                   None),
                                (dt.date(2021, 4, 1), 0, 0.5)], "d date, m int, delay double")
    rows = df.select(combine_date_time(F.col("d"), F.col("m")).alias("s")).select(
        "s", add_minutes(F.col("s"), F.lit(0.5)).alias("a")).collect()
    assert rows[0]["s"] == dt.datetime(2021, 4, 2, 0, 0)
    assert rows[1]["s"] == dt.datetime(2021, 4, 1, 5, 59)
    assert rows[2]["a"] == dt.datetime(2021, 4, 1, 0, 0, 30)
    nulls = df.select(add_minutes(F.col("d").cast("timestamp_ntz"), F.col("delay"))).collect()
    assert nulls[1][0] is None


def test_weather_flags_match_the_worked_example(spark):
    # Made-up observations covering each flag, a NULL temperature, mixed case and
    # a non-breaking space in the weather text.
    rows = [("-0.4", "Light snow, mist", None), ("2.5", None, "Thunderstorm, RAIN"),
            (None, "Light drizzle", None), ("0.0", None, None), ("-2.5", "Fog", None),
            ("5.0", "Moderate rain showers", None)]
    df = spark.createDataFrame(
        [(decimal.Decimal(t) if t else None, p, r) for t, p, r in rows],
        "t_air_temperature decimal(3,1), ww_present string, ww_recent string")
    got = [(r["weather_type_dk"], r["t"]) for r in weather_flags(df).collect()]
    assert got == [("101001", 0), ("010100", 3), ("00010 ", None), ("000000", 0),
                   ("100001", -3), ("010000", 5)]
