"""Scans of the stored input tables.

A base folder holds one Parquet table per name (``<base>/<name>.parquet``).
Scans declare the columns they need so that Parquet reads only those.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightwx import schemas

# Declared schemas of the raw input tables, applied instead of inferring one.
DECLARED = {
    "flight_feed": schemas.FLIGHT_FEED,
    "weather_feed": schemas.WEATHER_FEED,
    "cancel_codes": schemas.LOOKUP_FEED,
    "carrier_codes": schemas.LOOKUP_FEED,
    "load_log": schemas.LOAD_LOG,
    "fact_departure": schemas.MART,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read the stored table ``name`` under ``base``, with its declared schema when
    one is known, optionally narrowed to ``columns``."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    df = reader.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written Parquet table, or an empty frame of ``schema`` if it does not
    exist yet (a layer that has never been loaded)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
