"""Pick up delivered CSV files from a landing folder, each exactly once.

A stream of text files reads every new file once, large ones in several tasks.
The names of ingested files are kept beside the output, so a file written again under
a known name is skipped whatever the stream's checkpoint remembers.  Each file is
split into numbered lines and parsed with the delivered-CSV rules; good lines
and rejected lines are written per micro-batch into ``batch_id`` folders in
overwrite mode, so a replayed micro-batch replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightwx.sources import delimited
from flightwx.sources.files import text_lines
from flightwx.sources.tables import read_or_empty
from flightwx.streaming.staging import MAX_FILE_AGE, run_stream


FILE_NAMES = T.StructType([T.StructField("source_file", T.StringType()),
                           T.StructField("batch_id", T.LongType())])


def ingest_flight_files(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> None:
    """Parse every new flight file of ``landing`` into ``out``."""
    files = (spark.readStream.format("text").option("lineSep", "\n")
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .option("maxFileAge", MAX_FILE_AGE).load(landing))

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = f"{out}/files"
        known = read_or_empty(spark, names, FILE_NAMES).where(F.col("batch_id") != batch_id)
        parsed = delimited.parse_flight_lines(delimited.number_lines(batch)).join(
            known, "source_file", "left_anti")
        delimited.good_lines(parsed, delimited.FLIGHT_CSV_COLUMNS).write.mode("overwrite") \
            .parquet(f"{out}/rows/batch_id={batch_id}")
        delimited.rejected_lines(parsed).write.mode("overwrite") \
            .parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.select("source_file").distinct().write.mode("overwrite").parquet(f"{names}/batch_id={batch_id}")

    run_stream(text_lines(files), handle, checkpoint)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rows").select(*delimited.FLIGHT_CSV_COLUMNS)
