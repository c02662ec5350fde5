"""Mixing against targets worked out one source at a time."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flightwx.llm.mixing import add_copies, mix_documents, plan_mix, word_count


def expected_targets(sizes: dict, cap: int = 3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (i % 3) + 1.0 for i, s in enumerate(order)}
    target, left, open_sources = {}, float(sum(sizes.values())), set(order)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > cap * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_sources -= full
    return target


def test_sources_reach_their_targets(spark, work):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", None, "", "é"]), rng.randrange(1, 60)) for i in range(6000)]
    rows += [(10_000 + i, "tiny", 3) for i in range(4)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = add_copies(sizes, plan_mix(work, sizes)).collect()
    assert len(mixed) == len(rows)
    total = {s: sum(r[2] for r in rows if r[1] == s) for s in {r[1] for r in rows}}
    for source, target in expected_targets(total).items():
        own = [r for r in mixed if r["source"] == source]
        assert all(abs(r["target"] - target) < 1e-6 * target and r["source_size"] == total[source] for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= 60
        assert all(0 <= r["copies"] <= 3 for r in own)
    again = add_copies(sizes, plan_mix(work, sizes.repartition(7))).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in mixed}


def test_odd_documents(spark, work, odd_docs, no_docs):
    mixed = mix_documents(work, odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.subtract(odd_docs).count() == 0
    assert mix_documents(work, no_docs).count() == 0


def test_words_lie_between_ascii_white_space(spark):
    texts = ["", None, " a  b\tc\x0bd\n", "a b", "\x1c"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(word_count(F.col("text"))).collect()] == [0, 0, 4, 1, 1]
