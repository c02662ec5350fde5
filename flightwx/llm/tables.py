"""Input tables and stored intermediate results shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.operators.tables import materialize
from flightwx.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Workspace:
    """A fresh shared folder for one run's intermediate tables.

    A stored table is computed once, survives a lost executor and cuts lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_folder(spark, job)
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(self.spark, df, self.path(name))

    def number_rows(self, df: DataFrame, *order) -> DataFrame:
        """``df`` with ``position``, each row's place from 0 in the given order.

        The sort is spread over range partitions and only a count per partition is
        added up, so no task sees all rows."""
        rows = self.store(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()),
                          "numbered")
        part = F.shiftright("_row", 33)
        ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        counts = rows.groupBy(part.alias("_part")).count().select(
            "_part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_ahead"))
        return rows.withColumn("_part", part).join(counts, "_part").select(
            *df.columns, (F.col("_ahead") + F.col("_row") - F.shiftleft("_part", 33)).alias("position"))
