"""Token ids of a corpus as ORC files in document order.

ORC stores the ids run-length encoded in stripes that tasks read in parallel.  Row
indexes and Bloom filters on the document id let a reader skip the stripes and row
groups that cannot hold the documents it asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace, read_table
from flightwx.llm.tokens import text_encoder, text_slices, tokenizer_file

END_ID = 2
ORC_OPTIONS = {
    "compression": "lz4",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
STORED = "doc_id long, part int, before long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id`` and write the
    ids to ``path`` in ascending doc_id order (null first; equal ids in any order).

    A null text is empty.  Repeated rows are documents of their own; other columns are
    ignored.  ``part`` numbers the files in order and ``before`` counts the ids ahead of
    the document in its file."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch):
                ids, offsets = encoder.encode(rows.column("text"))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "part": pa.array(np.full(len(offsets) - 1, part, dtype=np.int32)),
                    "before": pa.array(before + offsets[:-1]),
                    "n_tokens": pa.array(np.diff(offsets).astype(np.int32)),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                    pa.array(ids.view(np.int32))),
                })
                before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy(
        "doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, STORED).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, part, before, n_tokens and ids.  A filter on doc_id
    reaches the files, which skip stripes and row groups by it."""
    return spark.read.schema(STORED).orc(path)


def part_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per file, the ids in all files before it; reads only the counts."""
    sizes = read_token_files(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("n"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("part_start"))


def token_checksums(stored: DataFrame) -> DataFrame:
    """Count and CRC-32 (of little-endian unsigned 32-bit ids) of each stored document."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b])
                   for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "part": batch.column("part"),
                                   "before": batch.column("before"),
                                   "n_tokens": pa.array(np.diff(offsets).astype(np.int64)),
                                   "ids_crc32": pa.array(crc, type=pa.int64())})

    return stored.select("doc_id", "part", "before", "ids").mapInArrow(
        check, "doc_id long, part int, before long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC, read them back, and return where each
    document starts in the whole corpus, its length and its checksum."""
    path = Workspace(spark, "token-files").path("ids")
    write_token_files(read_table(spark, folder, "documents"),
                      tokenizer_file("byte_bpe_50k.json"), path)
    documents = token_checksums(read_token_files(spark, path))
    return documents.join(part_starts(spark, path), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
