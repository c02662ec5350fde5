"""Delivered CSV files, read line by line with their declared schemas.

Each delivered file arrives as text lines with the file name and line number
(``source_file``, ``line_no``, ``line``).  A line is split into fields with a
regular expression that follows the CSV quoting rules of the feeds:

* fields are separated by one delimiter character;
* a field may be enclosed in double quotes, and inside it a doubled quote
  stands for one quote and the delimiter is text;
* an empty unquoted field is NULL, a quoted empty field is an empty string.

Every field is parsed to its declared type; a line whose quoting, field count
or numbers do not parse is quarantined with a reason instead of being output.
The first line of each file is its header and is skipped.  All of this is
per-line column arithmetic, so the files are parsed in parallel with no
shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightwx import schemas
from flightwx.operators.dimensions import checked_broadcast

# File-name prefixes of the three kinds of delivered files.
FLIGHT_FILE_PREFIX = "ontime_sample_"
WEATHER_FILE_PREFIX = "obs_sample_"
LOOKUP_FILE_PREFIXES = {"cancel_reasons_": "cancellation", "carriers_": "carrier"}

FLIGHT_INT_FIELDS = ["year", "quarter", "month"]
FLIGHT_DOUBLE_FIELDS = ["dep_delay_minutes", "cancelled", "air_time", "distance",
                        "weather_delay"]
WEATHER_DECIMAL_FIELDS = {
    "t_air_temperature": "decimal(3,1)", "p0_sea_lvl": "decimal(4,1)",
    "p_station_lvl": "decimal(4,1)", "vv_horizontal_visibility": "decimal(3,1)",
    "td_temperature_dewpoint": "decimal(3,1)",
}
WEATHER_INT_FIELDS = ["u_humidity", "ff_wind_speed", "ff10_max_gust_value"]

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
NUMBER_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def _field_patterns(sep: str) -> tuple[str, str]:
    d = re.escape(sep)
    quoted = r'"[^"]*(?:""[^"]*)*"'
    plain = f'[^{d}"]*'
    field = f"(?:{quoted}|{plain})"
    whole_line = f"^{field}(?:{d}{field})*$"
    one_field = f"{d}({quoted}|{plain})"
    return whole_line, one_field


def split_fields(line: Column, sep: str) -> tuple[Column, Column]:
    """Return (quoting_ok, fields): whether the line follows the quoting rules, and
    its fields with quotes removed, doubled quotes undone and empty unquoted
    fields as NULL."""
    whole_line, one_field = _field_patterns(sep)
    raw = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(one_field), 1)

    def unquote(f: Column) -> Column:
        inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
        return (F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"'))
                .when(f == F.lit(""), F.lit(None).cast("string"))
                .otherwise(f))

    return line.rlike(whole_line), F.transform(raw, unquote)


def _number_ok(text: Column, typed: Column) -> Column:
    return text.isNull() | typed.isNotNull()


def _int_field(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def _parse_lines(lines: DataFrame, sep: str, names: list[str],
                 types: dict[str, str]) -> DataFrame:
    """Split and type each line; adds ``reason`` (NULL for a good line)."""
    ok_quotes, fields = split_fields(F.col("line"), sep)
    df = lines.select("source_file", "line_no", "line",
                      ok_quotes.alias("_quotes_ok"), fields.alias("_f"))
    cols = {}
    number_checks = []
    for i, name in enumerate(names):
        text = F.try_element_at(F.col("_f"), F.lit(i + 1))
        kind = types.get(name, "string")
        if kind == "string":
            cols[name] = text
        elif kind == "int":
            cols[name] = _int_field(text)
            number_checks.append(_number_ok(text, cols[name]))
        else:
            cols[name] = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast(kind))
            number_checks.append(_number_ok(text, cols[name]))
    numbers_ok = F.lit(True)
    for check in number_checks:
        numbers_ok = numbers_ok & check
    reason = (F.when(F.col("line") == F.lit(""), F.lit("empty_line"))
              .when(~F.col("_quotes_ok"), F.lit("bad_quoting"))
              .when(F.size("_f") != F.lit(len(names)), F.lit("field_count"))
              .when(~numbers_ok, F.lit("bad_number")))
    return df.select("source_file", "line_no", "line",
                     *[c.alias(n) for n, c in cols.items()], reason.alias("reason"))


def _files(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("source_file").startswith(prefix) & (F.col("line_no") > 1))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Flight file lines with typed fields and a ``reason`` for rejected lines."""
    types = {n: "int" for n in FLIGHT_INT_FIELDS}
    types.update({n: "double" for n in FLIGHT_DOUBLE_FIELDS})
    return _parse_lines(_files(lines, FLIGHT_FILE_PREFIX), ",", schemas.FLIGHT_FILE_FIELDS,
                        types)


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """Weather file lines with typed fields, the station taken from the file name,
    and a ``reason`` for rejected lines."""
    types = {n: "int" for n in WEATHER_INT_FIELDS}
    types.update(WEATHER_DECIMAL_FIELDS)
    parsed = _parse_lines(_files(lines, WEATHER_FILE_PREFIX), ";",
                          schemas.WEATHER_FILE_FIELDS, types)
    station = F.regexp_extract("source_file", f"^{WEATHER_FILE_PREFIX}([^_]*)", 1)
    return parsed.withColumn("station", station)


def parse_lookup_lines(lines: DataFrame) -> DataFrame:
    """Lookup file lines (code, description) tagged with their lookup; empty lines
    are skipped, and a ``reason`` marks rejected lines."""
    lookup = F.lit(None).cast("string")
    for prefix, name in reversed(list(LOOKUP_FILE_PREFIXES.items())):
        lookup = F.when(F.col("source_file").startswith(prefix), F.lit(name)).otherwise(lookup)
    picked = lines.withColumn("lookup", lookup).where(
        F.col("lookup").isNotNull() & (F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    ok_quotes, fields = split_fields(F.col("line"), ",")
    reason = (F.when(~ok_quotes, F.lit("bad_quoting"))
              .when(F.size(fields) != F.lit(2), F.lit("field_count")))
    return picked.select("lookup", "source_file", "line_no", "line",
                         F.try_element_at(fields, F.lit(1)).alias("code"),
                         F.try_element_at(fields, F.lit(2)).alias("description"),
                         reason.alias("reason"))


FLIGHT_CSV_COLUMNS = ["source_file", "line_no"] + schemas.FLIGHT_FILE_FIELDS
WEATHER_CSV_COLUMNS = ["source_file", "line_no", "station"] + schemas.WEATHER_FILE_FIELDS
LOOKUP_CSV_COLUMNS = ["lookup", "source_file", "line_no", "code", "description"]
QUARANTINE_COLUMNS = ["source_file", "line_no", "reason", "line"]


def good_lines(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_flights_csv(lines: DataFrame) -> DataFrame:
    """Good flight lines, typed, in file field order."""
    return good_lines(parse_flight_lines(lines), FLIGHT_CSV_COLUMNS)


def read_weather_csv(lines: DataFrame) -> DataFrame:
    """Good weather lines, typed, tagged with their station."""
    return good_lines(parse_weather_lines(lines), WEATHER_CSV_COLUMNS)


def read_lookup_csv(lines: DataFrame) -> DataFrame:
    """Good code-and-description lines of both lookups."""
    return good_lines(parse_lookup_lines(lines), LOOKUP_CSV_COLUMNS)


def number_lines(text: DataFrame) -> DataFrame:
    """Lines of text files as Spark reads them (``source_file``, ``block_start``, ``line``)
    to (source_file, line_no, line), counted from 1 in each file.

    Spark reads a large file in blocks, each by one task and in order.  Only the number of
    lines per block is added up, so the lines themselves stay where they are.  A carriage
    return before the line break is dropped."""
    rows = text.withColumn("_row", F.monotonically_increasing_id())
    blocks = rows.groupBy("source_file", "block_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    ahead = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_ahead", F.coalesce(F.sum("_lines").over(ahead), F.lit(0))).drop("_lines")
    return rows.join(checked_broadcast(blocks), ["source_file", "block_start"]).select(
        "source_file", (F.col("_ahead") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", r"\r$", "").alias("line"))
