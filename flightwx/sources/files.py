"""Delivered CSV files read straight from a folder or glob.

Lines are numbered and parsed with the delivered-CSV rules of ``delimited``, so quoting,
field counts, NULL versus empty text and the quarantine reasons are the same as for lines
that arrive as a table.  Spark reads the files in parallel, large ones in several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.sources import delimited


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line_no, line) of every file under ``path``; ``source_file`` is
    the file's name without its folder."""
    return delimited.number_lines(text_lines(spark.read.text(path, lineSep="\n")))


def text_lines(text: DataFrame) -> DataFrame:
    """Rows of Spark's text source, read with line breaks as separators, with the file and
    block that each comes from."""
    return text.select(F.col("_metadata.file_name").alias("source_file"),
                       F.col("_metadata.file_block_start").alias("block_start"),
                       F.col("value").alias("line"))


def read_flight_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of the comma-separated flight files under ``path``."""
    parsed = delimited.parse_flight_lines(delivered_lines(spark, path))
    return (delimited.good_lines(parsed, delimited.FLIGHT_CSV_COLUMNS),
            delimited.rejected_lines(parsed))


def read_weather_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of the semicolon-separated station files."""
    parsed = delimited.parse_weather_lines(delivered_lines(spark, path))
    return (delimited.good_lines(parsed, delimited.WEATHER_CSV_COLUMNS),
            delimited.rejected_lines(parsed))


def read_lookup_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of the code-and-description lookup files."""
    parsed = delimited.parse_lookup_lines(delivered_lines(spark, path))
    return (delimited.good_lines(parsed, delimited.LOOKUP_CSV_COLUMNS),
            delimited.rejected_lines(parsed))
