"""Applying deliveries to keyed tables.

A delivery is all rows with one ``loaded_ts``; deliveries apply in increasing
``loaded_ts``.  Within one delivery identical rows count once, and a key with
two or more different payloads is a conflict that leaves the key as it was.
Otherwise the delivery writes the key: it inserts it or replaces every payload
column, NULLs included.

Applying a run of deliveries one after another is the same as this set-based
rule: *each key ends with the payload of the latest delivery that wrote it
without conflict*.  So a whole run takes one shuffle by key and one sort by key
and delivery, with no per-delivery loop: a delivery writes a key only when all
payloads it brings for it have the same hashes (NULLs equal), and the last such
delivery wins.

A task holds all versions of its keys, but never a delivery as a whole.
Splitting deliveries across runs gives the same result, because a later run's
writes replace the earlier ones key by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERY = "loaded_ts"


def delivery_writes(rows: DataFrame, key: list[str], payload: list[str],
                    delivery: str = DELIVERY) -> DataFrame:
    """One row per key: the payload and delivery of the latest delivery that wrote
    the key without conflict.  Keys that only ever conflicted are absent.

    Payloads are told apart by their hashes: a copy of the payload beside each row would double
    what a task has to sort."""
    hashes = payload_hashes([c for c in payload if c not in (*key, delivery)])
    in_order = Window.partitionBy(*key).orderBy(delivery)
    same_delivery = in_order.rangeBetween(Window.currentRow, Window.currentRow)
    columns = dict.fromkeys([*key, *payload, delivery])
    agreed = (rows.select(*columns, *hashes)
              .withColumns({f"_{f.__name__}{h}": f(h).over(same_delivery) for f in (F.min, F.max) for h in ("_h1", "_h2")})
              .where("_min_h1 = _max_h1 AND _min_h2 = _max_h2"))
    last = agreed.withColumn("_later", F.lead(F.lit(True)).over(in_order)).where("_later is null")
    return last.select(*[c for c in payload if c != delivery], delivery)


def payload_hashes(values: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``_h1`` and ``_h2``, that together stand for the columns ``values``.
    Hashes pass over NULLs, hence the text that marks them."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in values])
    return [F.xxhash64(nulls, *values).alias("_h1"), F.xxhash64(*reversed(values), nulls).alias("_h2")]


def delivery_conflicts(rows: DataFrame, key: list[str], payload: list[str],
                       delivery: str = DELIVERY) -> DataFrame:
    """Keys delivered with two or more different payloads in one delivery:
    (delivery, key..., n_rows, n_payloads).

    Payloads are told apart by their hashes, so only keys and hashes are shuffled, once."""
    group = [delivery, *key]
    hashed = rows.select(*group, *payload_hashes([c for c in payload if c not in key]))
    payloads = hashed.repartition(*key).groupBy(*group, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    return (payloads.groupBy(*group).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_payloads"))
            .where(F.col("n_payloads") > 1))


def upsert(current: DataFrame, writes: DataFrame, key: list[str]) -> DataFrame:
    """The table after the writes: untouched keys of ``current`` plus every write."""
    kept = current.join(writes.select(*key), on=key, how="left_anti")
    return kept.unionByName(writes.select(*current.columns))


def lookup_writes(rows: DataFrame, key: str = "code", value: str = "description",
                  delivery: str = DELIVERY) -> DataFrame:
    """For a lookup: per code, the value of the latest non-conflicting delivery and
    the stamp of the first one (the delivery that inserted the code)."""
    payload = F.struct(F.col(value).alias("v"))
    per_delivery = (rows.groupBy(key, delivery)
                    .agg(F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
                    .where(F.col("_lo").eqNullSafe(F.col("_hi"))))
    return per_delivery.groupBy(key).agg(
        F.max(F.struct(F.col(delivery).alias("d"), F.col("_lo.v").alias("v")))["v"].alias(value),
        F.min(delivery).alias("first_" + delivery))


def merge_lookup(current: DataFrame, writes: DataFrame, key: str = "code",
                 value: str = "description", delivery: str = DELIVERY) -> DataFrame:
    """Apply lookup writes: replace values, keep each code's first-insert stamp, keep
    codes the writes do not mention."""
    cur = current.select(F.col(key), F.col(value).alias("_old"), F.col(delivery).alias("_ots"))
    joined = cur.join(writes, on=key, how="full_outer")
    has_write = F.col("first_" + delivery).isNotNull()
    return joined.select(
        key,
        F.when(has_write, F.col(value)).otherwise(F.col("_old")).alias(value),
        F.coalesce(F.col("_ots"), F.col("first_" + delivery)).alias(delivery))
