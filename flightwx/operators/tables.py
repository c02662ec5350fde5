"""Writing warehouse tables as partitioned Parquet folders.

Parquet has no MERGE, so an upsert rewrites only the partitions it touches:

1. the merged rows of those partitions are written to a fresh scratch folder,
   which also cuts the lineage so the target is never read while it is being
   overwritten;
2. the scratch copy replaces the touched partitions of the target with a
   dynamic partition overwrite, leaving every other partition as it was.

If step 2 fails it can be repeated from the scratch copy.  Rows that don't
depend on the target's (``add_partitions``) need no scratch copy.  A partition column
is always derived from a table's key, so a row never changes partition.
Partitioned writes of merged rows carry a ``rebalance`` hint, so adaptive execution writes
files of a reasonable size and splits a partition that holds many rows.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightwx.sources.tables import read_or_empty

# Rows of one day that a task sorts at once in a load.
DAY_PART_ROWS = 250_000

SAFE_PARTITION_VALUE = re.compile(r"^[A-Za-z0-9_.-]+$")


class Warehouse:
    """Folder layout of the warehouse: ``<root>/<layer>/<table>``.

    ``key_buckets`` splits each date partition of the staged flights into that
    many sub-partitions by a hash of the flight key, so a correction rewrites
    one bucket of a day instead of the whole day.

    ``shown`` replaces what ``read`` gives for a table (its layer and name), while a run
    shows the table as it stood at an earlier moment."""

    def __init__(self, root: str, key_buckets: int = 1):
        self.root = root.rstrip("/")
        self.key_buckets = max(1, int(key_buckets))
        self.shown: dict[tuple[str, str], Callable[[], DataFrame]] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def scratch(self, name: str) -> str:
        return f"{self.root}/_scratch/{name}-{uuid.uuid4().hex[:12]}"

    def read(self, spark: SparkSession, layer: str, table: str,
             schema: T.StructType) -> DataFrame:
        if (layer, table) in self.shown:
            return self.shown[layer, table]()
        return read_or_empty(spark, self.path(layer, table), schema)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: computes it once and cuts lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a scratch copy that this run made and no longer needs."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def replace_deliveries(df: DataFrame, path: str, stamp: str = "loaded_ts",
                       deliveries: list[_dt.datetime] | None = None) -> None:
    """Write report rows, replacing what an earlier run wrote for the same deliveries, so a
    repeated load doesn't add them again.  Old rows of ``deliveries`` go even without new ones.

    A partition (``delivery``) holds all deliveries of one day, however many there are."""
    spark, day = df.sparkSession, F.date_format(stamp, "yyyyMMdd").alias("delivery")
    named = df.select("*", day)
    stored = read_or_empty(spark, path, named.schema)
    if stored.isEmpty():
        add_partitions(named.hint("rebalance", "delivery"), path, ["delivery"])
        return
    scratch = f"{path}_new-{uuid.uuid4().hex[:12]}"
    fresh = materialize(spark, named, scratch)
    given = spark.createDataFrame([(d,) for d in deliveries or []], f"{stamp} timestamp_ntz")
    replaced = fresh.select(stamp).union(given).distinct()
    days = sorted(r[0] for r in replaced.select(day).distinct().collect())
    kept = stored.where(F.col("delivery").isin(days)).join(replaced, stamp, "left_anti")
    overwrite_partitions(spark, fresh.unionByName(kept), path, ["delivery"], f"{scratch}-merged", [(d,) for d in days])
    discard(spark, scratch)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, target: T.StructType,
                defaults: dict | None = None, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to a table of schema ``target``: columns are matched by name
    and put in table order, omitted columns get their default (or NULL), and
    values ``df`` carries, NULLs included, are kept."""
    defaults = defaults or {}
    cols = []
    for field in target.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    append(df.select(*cols), path, partition_by)


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str,
                         partition_by: list[str], scratch: str, touched: list[tuple] | None = None) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for with those rows, and empty
    those of the ``touched`` ones (values in the order of ``partition_by``) that it has none for."""
    staged = materialize(spark, df, scratch)
    (staged.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    if touched:
        filled = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
        for values in sorted({tuple(t) for t in touched} - filled):
            folder = "/".join(f"{name}={value}" for name, value in zip(partition_by, values, strict=True))
            staged.drop(*partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    discard(spark, scratch)


def by_day(rows: DataFrame, day: str, key: list[str], rows_a_day: int) -> tuple[DataFrame, list[str]]:
    """``rows`` shuffled by ``day``, a large day in parts by ``key``, and the key with these two
    columns ahead.  Windows over that key need no other shuffle, and a table partitioned by day
    gets no more files a day than parts."""
    parts = 1 + rows_a_day // DAY_PART_ROWS
    part = F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")
    return rows.withColumn("_part", part).repartition(day, "_part"), list(dict.fromkeys([day, "_part", *key]))


def add_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write partitions whose new rows don't depend on the stored ones, in one step.  A repeated
    load replaces what a stopped one left."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, scratch: str,
                    partition_by: list[str] | None = None) -> None:
    """Replace a whole (small) table with ``df``, staged through a scratch copy."""
    staged = materialize(spark, df, scratch)
    writer = staged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    discard(spark, scratch)


def replace_slice(spark: SparkSession, rows: DataFrame, path: str, column: str, value: str,
                  scratch: str) -> None:
    """Replace the ``column = value`` partition of ``path`` with ``rows`` as one unit.

    The new slice is written whole beside the old one and takes its place only when
    the write has succeeded, so a failed write leaves the old slice as it was.  A new
    slice without rows empties the partition.
    """
    if not SAFE_PARTITION_VALUE.match(value):
        raise ValueError(f"partition value {value!r} must be letters, digits, '_', '.' or '-'")
    staged = materialize(spark, rows.drop(column), scratch)
    if staged.isEmpty():
        staged.write.mode("overwrite").parquet(f"{path}/{column}={value}")
    else:
        (staged.withColumn(column, F.lit(value)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    discard(spark, scratch)
