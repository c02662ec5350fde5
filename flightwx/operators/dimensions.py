"""Joins to the airport dimension.

The dimension is broadcast only after its size is checked: a bounded number of
rows is counted (reading at most ``max_rows + 1``), and a larger dimension is
joined with an ordinary shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is sent whole to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else as is."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def airport_keys(dim: DataFrame, code_column: str, max_rows: int = BROADCAST_MAX_ROWS
                 ) -> DataFrame:
    """(code, airport_dk) pairs of the dimension for one code column, NULL codes left
    out (they match nothing)."""
    pairs = (dim.where(F.col(code_column).isNotNull())
             .select(F.col(code_column).alias("_code"), F.col("airport_dk").cast("bigint")
                     .alias("_dk")))
    return checked_broadcast(pairs, max_rows)


def lookup_key(df: DataFrame, dim: DataFrame, on: str, code_column: str,
               out: str = "airport_dk") -> DataFrame:
    """Inner join from a code to the durable airport key; unknown codes are dropped,
    and a code on several dimension rows gives one row per match."""
    keys = airport_keys(dim, code_column)
    return (df.join(keys, df[on] == keys["_code"], "inner")
            .drop("_code").withColumnRenamed("_dk", out))


def lookup_roles(df: DataFrame, dim: DataFrame, roles: dict[str, str],
                 code_column: str = "iata_code") -> DataFrame:
    """Join the dimension once per role (``{code column: key column}``); every role
    must match."""
    out = df
    for on, key_name in roles.items():
        out = lookup_key(out, dim, on, code_column, key_name)
    return out


def unknown_codes(df: DataFrame, dim: DataFrame, on: str, code_column: str) -> DataFrame:
    """Rows whose code matches no dimension code (NULL codes included)."""
    keys = airport_keys(dim, code_column).select("_code").distinct()
    return df.join(keys, df[on] == keys["_code"], "left_anti")
