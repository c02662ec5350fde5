"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace


ONE_TASK_LINKS = 1_000_000


def merge_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of some links and the smallest node that each reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    lowest = np.arange(len(nodes))
    while True:
        low, before = np.minimum(lowest[left], lowest[right]), lowest.copy()
        np.minimum.at(lowest, left, low)
        np.minimum.at(lowest, right, low)
        np.minimum.at(lowest, before, lowest)
        lowest = lowest[lowest]
        if (lowest == before).all():
            return nodes, nodes[lowest]


def connected_components(work: Workspace, links: DataFrame, one_task: int = ONE_TASK_LINKS) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    ``links`` has columns a and b (long); nulls and loops are ignored.  Up to ``one_task``
    links are merged in one task of bounded size; more go through ``contract_stars``."""
    links = work.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                    F.least("a", "b").alias("b")), "links")
    if links.count() > one_task:
        return contract_stars(work, links)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        nodes, lowest = merge_links(rows["a"].to_numpy(), rows["b"].to_numpy())
        yield pa.record_batch({"node": nodes.astype(np.int64), "component": lowest.astype(np.int64)})

    return work.store(links.coalesce(1).mapInArrow(merge, "node long, component long"), "components")


def contract_stars(work: Workspace, stars: DataFrame) -> DataFrame:
    """Components of links (a > b) of any number: every node's larger neighbours, then its
    smaller ones, are hung on the smallest node it knows, until nothing changes.  Each step
    is two grouped joins over a stored table, so no component is gathered in one task."""
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(stars.join(lowest, "a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = work.store(small.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(),
                           "stars")
        last, state = state, stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
