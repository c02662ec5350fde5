"""Nearest neighbours by randomly rotated one-bit codes.

Method.  A random rotation spreads each unit vector evenly over many coordinates, of
which only the signs are kept, packed into bytes, with one correction scalar.  The
signs estimate the cosine with a query, within an error bound that the scalar gives.
A vector whose upper bound is below the query's k-th best lower bound can't be among the
nearest (but for the bound's small chance of failing); only the others are compared exactly.

Queries and vectors meet in blocks of bounded size, each pair of blocks in a task of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace, read_table
from flightwx.llm.vectors import by_length, matrix, unit, usable

CODE_BITS = 512
BOUND = 2.5
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
CODED = "vec_id long, embedding array<float>, is_query boolean, code binary, scale double"
FOUND = "query_row long, query_id long, vec_id long, score double"


def rotation(size: int, bits: int, seed: int = 7) -> np.ndarray:
    """A random orthonormal map from ``size`` to ``bits`` coordinates."""
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))
    return q.T


def code_bits(size: int, bits: int) -> int:
    """Bits of a code: whole bytes, and no fewer than the vector's length."""
    return -(-max(bits, size) // 8) * 8


def encode_vectors(vectors: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """``vectors`` (vec_id, embedding, is_query) with their codes and correction scalars."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in by_length(batch):
                if size not in turns:
                    turns = {size: rotation(size, code_bits(size, bits))}
                turned = unit(matrix(rows["embedding"], size)) @ turns[size]
                codes = np.packbits(turned > 0, axis=1)
                yield pa.record_batch([
                    *rows.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]))],
                    names=[*rows.schema.names, "code", "scale"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), "is_query").mapInArrow(
        encode, CODED)


def estimate(codes: pa.ChunkedArray, scale: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (vectors x queries) and each vector's error bound."""
    bits = turned.shape[1]
    packed = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).reshape(len(scale), -1)
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    cosines = signs @ turned.T.astype(np.float32) / (scale[:, None] * np.sqrt(bits)).astype(np.float32)
    return cosines, BOUND * np.sqrt(np.maximum(1 - scale**2, 0)) / (scale * np.sqrt(bits - 1))


def nearest_vectors(work: Workspace, vectors: DataFrame, is_query: Column, k: int = 5,
                    bits: int = CODE_BITS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest by cosine to each query row.

    Returns query_id, rank (from 1), vec_id and score (the exact cosine); ties go to the
    smaller vec_id, and a query is no neighbour of its own id.  Vectors are compared with those
    of their own length.  Null and zero ones and those that hold null or non-finite numbers take no
    part.  A repeated row is a query, and a candidate, of its own.  Fewer than ``k`` candidates
    are all returned; an empty table gives no rows.
    """
    good = vectors.where(usable("embedding")).withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    coded = work.store(encode_vectors(good, bits).withColumn("row", F.monotonically_increasing_id())
                       .withColumn("size", F.size("embedding")), "coded")
    # of equal vectors, those of the first k + 1 ids hold k that aren't the query's own
    copy = F.row_number().over(Window.partitionBy("embedding", "vec_id").orderBy("row"))
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = work.store(coded.withColumn("copy", copy).withColumn("place", place)
                            .where((F.col("copy") <= k) & (F.col("place") <= k + 1))
                            .select("size", "vec_id", "embedding", "code", "scale"), "candidates")
    queries = coded.where("is_query").select("size", F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"),
                                             F.col("embedding").alias("query"))
    rows, columns = (-(-max(frame.count(), 1) // block) for frame, block in
                     ((queries, QUERY_BLOCK), (candidates, VECTOR_BLOCK)))

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        size, query_id, vec_id = key[0].as_py(), left["query_id"].to_numpy(), right["vec_id"].to_numpy()
        out = []
        if len(vec_id) and len(query_id):
            query, vector = unit(matrix(left["query"], size)), matrix(right["embedding"], size)
            turned = query @ rotation(size, code_bits(size, bits))
            cosine, error = estimate(right["code"], right["scale"].to_numpy(), turned)
            norms = np.sqrt((vector * vector).sum(axis=1))
            raw = matrix(left["query"], size)
            for i, q in enumerate(query_id):
                lower = np.where(vec_id == q, -np.inf, cosine[:, i] - error)
                limit = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
                keep = np.flatnonzero((cosine[:, i] + error >= limit) & (vec_id != q))
                score = (vector[keep] * raw[i]).sum(axis=1) / (norms[keep] * np.sqrt((raw[i] * raw[i]).sum()))
                best = np.lexsort((vec_id[keep], -score))[:k]
                out.append((np.full(len(best), i), vec_id[keep][best], score[best]))
        of, near, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else ([], [], [])
        found = left.select(["query_row", "query_id"]).take(pa.array(of, pa.int64()))
        return found.append_column("vec_id", pa.array(near, pa.int64())).append_column("score", pa.array(score, pa.float64()))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("row", F.pmod(F.xxhash64("query_row"), rows).cast("int")).withColumn("column", numbers(columns))
    right = candidates.withColumn("column", F.pmod(F.xxhash64("vec_id"), columns).cast("int")).withColumn("row", numbers(rows))
    found = left.groupBy("size", "row", "column").cogroup(right.groupBy("size", "row", "column")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    return nearest_vectors(Workspace(spark, "nearest"), read_table(spark, folder, "embeddings"),
                           F.col("vec_id") % 50 == 0)
