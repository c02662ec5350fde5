"""Find groups of near-identical documents with DartMinHash signatures.

Method.  A document is a weighted set of word shingles, each weight a region beside a
time axis.  Hashed darts hit the regions at random times, the same ones for the same
shingle wherever it occurs.  Each dart belongs to one of the signature's coordinates,
which keeps its earliest dart.  Two documents agree in a coordinate as often as their
weighted Jaccard similarity.  Only the early darts are thrown, about as many as the
signature needs, so long documents cost little more than reading them.

Documents that agree in a whole band of coordinates may be near copies.  In each such
bucket the shingle sets of all documents are first compared with the most typical one's,
which joins large groups cheaply.  Where documents of several groups remain, each is then
compared with all those of other groups, in blocks of bounded size that return links only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.llm.components import connected_components, merge_links
from flightwx.llm.shingles import mix, shingle_sets
from flightwx.llm.tables import Workspace, read_table
from flightwx.llm.tokens import text_slices

SIMILARITY = 0.8
BANDS = 20
BAND_SIZE = 6
SLICE_BYTES = 4 << 20
PIVOT_ROUNDS = 2
BLOCK = 512
BLOCK_BYTES = 16 << 20
COLUMNS = 4096


def dart_signatures(owner: np.ndarray, element: np.ndarray, owners: int, size: int,
                    weight: np.ndarray | None = None) -> np.ndarray:
    """Signatures (owners x size) of the weighted sets given as (owner, element, weight).

    An element of weight w covers w unit strips, the last of them in part.  A strip is hit
    at exponential times; a dart's place in the strip decides if it lies in the part.
    An owner without elements has a signature of zeros."""
    covered = np.ones(len(element))
    if weight is not None:
        strips = np.ceil(weight).astype(np.int64)
        strip = np.arange(int(strips.sum())) - np.repeat(np.cumsum(strips) - strips, strips)
        owner, element = np.repeat(owner, strips), np.repeat(element, strips)
        covered = np.minimum(np.repeat(weight, strips) - strip, 1.0)
        element = element + strip.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    total = np.maximum(np.bincount(owner, covered, owners), 1e-9)
    until = size * (np.log(size) + 2) / total
    best = np.full(owners * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    open_owner = np.bincount(owner, minlength=owners) > 0
    while open_owner.any():
        use = open_owner[owner]
        of, dart, part = owner[use], mix(element[use]), covered[use]
        time = np.zeros(len(of))
        while len(of):
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            early = time < until[of]
            of, dart, part, time = of[early], mix(dart[early] + np.uint64(1)), part[early], time[early]
            hit = slice(None) if weight is None else (dart >> np.uint64(40)) * 2.0**-24 < part
            spot = of[hit] * size + (dart[hit] % np.uint64(size)).astype(np.int64)
            when = time[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(best, spot, when << np.uint64(32) | mix(dart[hit]) >> np.uint64(32))
        missing = (best.reshape(owners, size) == np.iinfo(np.uint64).max).any(axis=1)
        open_owner &= missing
        until = until * 2
    signature = (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(owners, size)
    signature[np.bincount(owner, minlength=owners) == 0] = 0
    return signature


def sign_documents(docs: DataFrame, bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """Band keys of every whole text's signature: doc_id, text_key, bands.  Texts without
    words have none."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, max_bytes=SLICE_BYTES):
                owner, element = shingle_sets(rows.column("text"))
                signature = dart_signatures(owner, element, rows.num_rows, bands * band_size)
                keys = np.zeros((rows.num_rows, bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
                for i in range(band_size):
                    keys = mix(keys + signature[:, i::band_size].astype(np.uint64) + np.uint64(1))
                empty = np.bincount(owner, minlength=rows.num_rows) == 0
                offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands, mask=np.append(empty, False))
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "text_key": rows.column("text_key"),
                    "bands": pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))})

    keyed = docs.select(F.col("doc_id").cast("long"), "text",
                        F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"))
    return keyed.mapInArrow(sign, "doc_id long, text_key binary, bands array<long>")


def node_shingles(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shingle set of each of ``nodes`` (node, doc_id, text_key), read from one document that
    has its text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, max_bytes=SLICE_BYTES):
                owner, element = shingle_sets(rows.column("text"))
                ends = np.searchsorted(owner, np.arange(rows.num_rows + 1))
                yield pa.record_batch({"node": rows.column("node"), "shingles": pa.array(
                    [element[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})

    same = (F.col("id").eqNullSafe(F.col("doc_id"))) & (F.unhex(F.md5("text")) == F.col("text_key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(nodes, same).select("node", "text")
    return texts.dropDuplicates(["node"]).mapInArrow(encode, "node long, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets' Jaccard similarity is at least ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                found.append(common >= similarity * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(
        compare, "a long, b long")


def common_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that each of the sets ``left`` has in common with each of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, int(several.sum()) - at)), dtype=np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has[left] @ has[right].T
    return common


def compare_block(rows: pa.Table, similarity: float, first: int, second: int) -> pa.Table:
    """Links (a, b) from each document to the first one of what the similar pairs between
    two parts of a bucket connect (or within one part, if they are the same)."""
    node, group, part = (rows[name].to_numpy() for name in ("node", "group", "part"))
    left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
    other = group[left][:, None] != group[right]
    if not other.any():
        return pa.table({"a": node[:0], "b": node[:0]})
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in rows["shingles"]]
    size = np.array([len(s) for s in sets])
    common = common_shingles(sets, left, right).astype(np.float64)
    near = other & (common >= similarity * (size[left][:, None] + size[right] - common))
    i, j = np.nonzero(near)
    a, b = merge_links(node[left[i]], node[right[j]])
    return pa.table({"a": a[a != b], "b": b[a != b]})


def bucket_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar documents of different groups in each bucket of
    ``members`` (band, node, group).

    A bucket too large for one block is split into parts that meet in pairs.  Documents of
    its largest group have parts of their own, which don't meet each other."""
    def parts(size: Column) -> Column:
        return F.greatest(F.ceil(size["n"] / BLOCK), F.ceil(size["bytes"] / BLOCK_BYTES)).cast("int")

    def part(of: Column) -> Column:
        return F.pmod(F.xxhash64("node"), of).cast("int")

    sizes = members.join(sets.select("node", F.length("shingles").alias("bytes")), "node").groupBy(
        "band", "group").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    buckets = sizes.groupBy("band").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"),
        F.max(F.struct("n", "bytes", "group")).alias("main")).where("groups > 1")
    rest = F.struct((F.col("n") - F.col("main.n")).alias("n"), (F.col("bytes") - F.col("main.bytes")).alias("bytes"))
    whole = parts(F.struct("n", "bytes")) == 1
    buckets = buckets.select(
        "band", F.when(~whole, F.col("main.group")).alias("main"), F.when(whole, 1).otherwise(parts(rest)).alias("rest"),
        F.when(whole, 0).otherwise(parts(F.col("main"))).alias("mains"))
    in_main = F.coalesce(F.col("group") == F.col("main"), F.lit(False))
    blocks = (members.join(buckets, "band")
              .withColumn("part", F.when(in_main, F.col("rest") + part(F.greatest("mains", F.lit(1)))).otherwise(part(F.col("rest"))))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("rest") - 1 + F.when(in_main, 0).otherwise(F.col("mains")))))
              .select("band", "node", "group", "part", F.least("part", "other").alias("first"),
                      F.greatest("part", "other").alias("second")))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return compare_block(table, similarity, key[1].as_py(), key[2].as_py())

    return blocks.join(sets, "node").groupBy("band", "first", "second").applyInArrow(compare, "a long, b long")


def near_copy_groups(work: Workspace, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group of near copies that each document of ``docs`` (doc_id, text) belongs to.

    Returns doc_id, text_key, class_id (the group's smallest doc_id) and kept (whether the
    document is that one).  Documents are linked from ``similarity`` of their sets of
    five-word shingles, and groups are what links connect.  Equal texts are always one
    group, a null text counting as empty; shorter texts are compared whole.  Repeated rows
    share a group; other columns are ignored; an empty table gives no rows.
    """
    signed = work.store(sign_documents(docs), "signed")
    nodes = work.store(
        signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().where("count > 1")
    members = members.join(shared, "band")
    typical = members.groupBy("node").agg(F.sum("count").alias("rank"))
    members = work.store(members.join(typical, "node").select("band", "node", "rank"), "buckets")
    sets = work.store(node_shingles(docs, nodes.select("node", "doc_id", "text_key").join(
        members.select("node").distinct(), "node")), "shingles")

    links = groups = None
    for last in [False] * PIVOT_ROUNDS + [True]:
        if groups is not None:
            members = members.join(groups, "node", "left").select(
                "band", "node", "rank", F.coalesce("component", "node").alias("group"))
        else:
            members = members.withColumn("group", F.col("node"))
        if last:
            found = work.store(bucket_links(members, sets, similarity), "found")
        else:
            pivots = members.groupBy("band").agg(
                F.max(F.struct("rank", "node", "group")).alias("pivot"),
                F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select(
                "band", F.col("pivot.node").alias("pivot"), F.col("pivot.group").alias("pivot_group"))
            compared = members.join(pivots, "band")
            pairs = (compared.where(F.col("group") != F.col("pivot_group"))
                     .select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct())
            found = work.store(similar_pairs(pairs, sets, similarity), "found")
            members = work.store(compared.where("node <> pivot").select("band", "node", "rank"), "buckets")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = connected_components(work, links)

    if groups is None:
        groups = nodes.select("node", F.col("node").alias("component")).limit(0)
    classes = nodes.join(groups, "node", "left").select(
        "text_key", "doc_id", F.coalesce("component", "node").alias("group"))
    smallest = classes.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(smallest, "group").select("text_key", "class_id")
    return signed.select("doc_id", "text_key").join(classes, "text_key").select(
        "doc_id", "text_key", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_copies(work: Workspace, docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all columns of ``docs``."""
    kept = near_copy_groups(work, docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), "text_key").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("own_key") == F.col("text_key"))
    keyed = docs.select("doc_id", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("own_key"),
                        F.struct(*docs.columns).alias("row"))
    return keyed.join(kept, same).dropDuplicates(["doc_id", "own_key"]).select("row.*")


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of every document; one document of each group is kept."""
    return near_copy_groups(Workspace(spark, "near-copies"), read_table(spark, folder, "documents")).drop("text_key")
