"""Mix a corpus so that its sources reach target weights.

Method.  Every document has a fixed hash, so a source's words below a hash threshold
are a fair sample that grows with the threshold, and larger budgets contain smaller
ones.  Words are summed by source and hash bucket; the bucket in which a source's
budget runs out is divided again, and only that bucket.  After the last division
the threshold is a plain filter: no documents are sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace, read_table

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
BUCKET_BITS = 10
LEVELS = 3
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(work: Workspace, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   cap: int = MOST_REPEATS) -> DataFrame:
    """Target size per source (source, source_size, target).

    Sources take the weights in turn, by code point with null last, and share the
    total of all sizes.  A target stops at ``cap`` times its source's size, and the
    excess goes to the others by weight until none is above."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        (F.col("position") % len(weights) + 1).cast("int"))
    sources = work.store(
        work.number_rows(sources, F.col("source").asc_nulls_last()).withColumn("weight", turn),
        "sources")
    most = cap * F.col("source_size").cast("double")
    level = 0.0
    while True:  # the share of one unit of weight rises while sources reach their cap
        full = most <= level * F.col("weight")
        total, capped, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (raised := ((total or 0) - (capped or 0)) / open_weight) <= level:
            break
        level = raised
    return sources.select("source", "source_size",
                          F.least(most, F.lit(level) * F.col("weight")).alias("target"))


def place(seed: int) -> Column:
    """A document's fixed place among all hashes; small places go into the mix first."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - BUCKET_BITS * LEVELS)


def plan_mix(work: Workspace, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
             cap: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How each source of ``sizes`` (doc_id, source, size) reaches its target: source,
    source_size, target, whole (times that every document goes in) and threshold (the
    place below which a document goes in once more)."""
    docs = work.store(sizes.select("doc_id", "source", F.col("size").cast("long").alias("size"))
                      .withColumn("place", place(seed)), "sizes")
    bits = BUCKET_BITS * LEVELS
    plan = source_targets(work, docs, weights, cap)
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole).withColumn(
        "need", F.col("target") - F.col("whole") * F.col("source_size")).withColumn(
        "threshold", F.lit(0).cast("long"))

    for level in range(1, LEVELS + 1):
        width = 1 << (bits - BUCKET_BITS * level)
        bucket = F.floor((F.col("place") - F.col("threshold")) / width)
        histogram = (docs.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                     .where(bucket.between(0, (1 << BUCKET_BITS) - 1))
                     .groupBy("source", "need", bucket.alias("bucket")).agg(F.sum("size").alias("n")))
        upto = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
        # the last division takes its boundary bucket if that comes nearer to the budget
        fits = F.col("upto") - (F.col("n") / 2 if level == LEVELS else 0) <= F.col("need")
        step = histogram.withColumn("upto", upto).groupBy(F.col("source").alias("of")).agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("used"),
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.lit(1 << BUCKET_BITS)).alias("next"))
        plan = work.store(
            plan.join(step, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "whole",
                (F.col("need") - F.coalesce("used", F.lit(0))).alias("need"),
                (F.col("threshold") + F.coalesce("next", F.lit(0)) * width).alias("threshold")),
            f"plan-{level}")

    return plan.select("source", "source_size", "target", "whole", "threshold")


def add_copies(docs: DataFrame, plan: DataFrame, cap: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, source and any others) with source_size, target and ``copies``: how
    often each row goes into the mix, from 0 to ``cap``."""
    plan = plan.withColumnRenamed("source", "of_source")
    once_more = (place(seed) < F.col("threshold")).cast("int")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        *docs.columns, "source_size", "target",
        F.least(F.lit(cap), F.col("whole") + once_more).cast("int").alias("copies"))


def mix_documents(work: Workspace, docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the target weights: rows left out, kept or repeated, columns as given.

    A null source is a source of its own; rows with equal doc_id are taken together; a null
    text has no words; an empty table gives no rows.  The same input gives the same mix."""
    plan = plan_mix(work, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = add_copies(docs.select("doc_id", "source", F.struct(*docs.columns).alias("row")), plan)
    return mixed.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    work = Workspace(spark, "mix")
    sizes = work.store(read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "words")
    return add_copies(sizes, plan_mix(work, sizes)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
