"""Group near-identical vectors and keep one of each group.

Method.  Spherical k-means divides the vectors into cells.  Each vector belongs to its
nearest cell and visits those whose border is so near that a partner may lie behind it.
Cosines are computed block by block within a cell, for vectors with equal labels.  A
block returns counts and one link per vector, never its pairs, and equal vectors are
compared once.  What links connect is a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.llm.components import connected_components
from flightwx.llm.tables import Workspace, read_table
from flightwx.llm.vectors import by_length, matrix, unit, usable

THRESHOLD = 0.98
CELL_SIZE = 4096
MOST_CELLS = 1024
TRAINING_ROWS = 50_000
BLOCK = 2048
SEED = 11


def fit_cells(vectors: DataFrame, count: int) -> np.ndarray:
    """Unit centres of spherical k-means, fitted on at most about ``TRAINING_ROWS`` rows.  Each
    vector is assigned later, and comparisons are exact whatever the centres."""
    rows = vectors.sample(min(1.0, TRAINING_ROWS / count), SEED) if count > TRAINING_ROWS else vectors
    model = KMeans(k=min(MOST_CELLS, -(-count // CELL_SIZE)), distanceMeasure="cosine", initMode="random", maxIter=8,
                   seed=SEED).fit(rows.select(array_to_vector("embedding").alias("features")))
    return unit(np.array(model.clusterCenters()))


def assign_cells(nodes: DataFrame, centres: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """Rows (node, label, size, copies, embedding, cell, home) for the home cell and every
    visited one, among the ``centres`` for the vector's length; without any there is one cell.

    A partner within ``threshold`` is at most ``reach`` away, in whatever direction, so
    every cell whose border is that near is visited."""
    reach = np.sqrt(max(2 - 2 * threshold, 0.0))
    apart = {size: np.linalg.norm(c[:, None] - c[None], axis=2) for size, c in centres.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in (part for whole in batches for part in by_length(whole)):
            if size in centres:
                near = unit(matrix(batch["embedding"], size)) @ centres[size].T
                home = near.argmax(axis=1)
                gap = near.max(axis=1, keepdims=True) - near
                row, cell = np.nonzero(gap <= reach * apart[size][home] + 1e-9)
            else:
                row = np.arange(batch.num_rows)
                home = cell = np.zeros(batch.num_rows, dtype=np.int64)
            rows = batch.take(pa.array(row))
            yield pa.record_batch([*rows.columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                                  names=[*rows.schema.names, "cell", "home"])

    return nodes.select("node", "label", "size", "copies", "embedding").mapInArrow(
        assign, "node long, label long, size int, copies long, embedding array<float>, cell int, home boolean")


def compare_block(rows: pa.Table, size: int, threshold: float, first: int, second: int) -> pa.Table:
    """Links between the two parts of a cell that meet here (or within one, if they are the same).

    Returns for each vector at home the number of vectors linked to it, and as ``to`` the
    first vector of what the links connect in this block."""
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    home, part = rows["home"].to_numpy(), rows["part"].to_numpy()
    vectors = unit(matrix(rows["embedding"], size))
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    links = np.zeros(len(node), dtype=np.int64)
    near = np.zeros((len(left), len(right)), dtype=bool)
    for at in range(0, len(left), 256):
        near[at:at + 256] = vectors[left[at:at + 256]] @ vectors[right].T >= threshold
    if first == second:
        np.fill_diagonal(near, False)
    links[left] += near @ copies[right]
    if first != second:
        links[right] += near.T @ copies[left]
    group = np.arange(len(node))
    some, others = left[near.any(axis=1)], right[near.any(axis=0)]
    near = near[near.any(axis=1)][:, near.any(axis=0)]
    while len(some):
        before = group.copy()
        for i, row in enumerate(near):
            low = min(group[some[i]], group[others[row]].min())
            group[some[i]] = low
            group[others[row]] = np.minimum(group[others[row]], low)
        if (group == before).all():
            break
    keep = np.flatnonzero((links > 0) & home | (group != np.arange(len(node))))
    return pa.table({"node": node[keep], "links": np.where(home[keep], links[keep], 0), "to": node[group[keep]]})


def near_vector_groups(work: Workspace, vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and group of each row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not null and their cosine is at
    least ``threshold``.  Returns vec_id, n_links (other vectors linked directly),
    component_id (the group's smallest vec_id) and kept (whether the vector is that one).
    Vectors of different lengths don't link, and those that are null, zero or hold null or
    non-finite numbers link with nothing.  Repeated rows are vectors of their own; an empty table
    gives no rows.
    """
    rows = work.store(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"),
                                     F.col("label").cast("long")).withColumn("row", F.monotonically_increasing_id()),
                      "rows")
    good = rows.where(usable("embedding") & F.col("label").isNotNull())
    nodes = work.store(good.groupBy("label", "embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                       .withColumn("size", F.size("embedding")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    many = nodes.groupBy("size").count().where(F.col("count") > CELL_SIZE).collect()
    centres = {r["size"]: fit_cells(nodes.where(F.col("size") == r["size"]), r["count"]) for r in many}
    members = work.store(assign_cells(nodes, centres, threshold), "members")
    parts = members.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = (members.join(parts, ["label", "size", "cell"]).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
              .drop("parts", "other"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return compare_block(table, key[1].as_py(), threshold, key[3].as_py(), key[4].as_py())

    found = work.store(blocks.groupBy("label", "size", "cell", "first", "second").applyInArrow(
        compare, "node long, links long, to long"), "found")
    groups = connected_components(work, found.select(F.col("node").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(links, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = known.join(smallest, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = good.join(known, ["label", "embedding"]).select("row", "n_links", "component_id")
    return rows.select("row", "vec_id").join(linked, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and choice of every vector."""
    return near_vector_groups(Workspace(spark, "near-vectors"), read_table(spark, folder, "embeddings"))
