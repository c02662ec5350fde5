"""Compare a Spark result with a DuckDB query over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

INPUT_TABLES = ["flight_feed", "weather_feed", "feed_lines", "airport_dim", "carrier_codes",
                "cancel_codes", "fact_departure", "load_log"]


def duckdb_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in INPUT_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, base: str, sql: str, drop: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets (columns by position)."""
    cols = [c for c in spark_df.columns if c not in (drop or [])]
    got = normalized(tuple(r) for r in spark_df.select(*cols).collect())
    want_raw = duckdb_rows(base, sql)
    if drop:
        idx = [i for i, c in enumerate(spark_df.columns) if c not in drop]
        want_raw = [tuple(r[i] for i in idx) for r in want_raw]
    want = normalized(want_raw)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the oracle"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n oracle {w}"
