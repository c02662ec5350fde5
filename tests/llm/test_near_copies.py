"""Near-copy groups and their parts against brute force."""

from __future__ import annotations

import random

import numpy as np

from flightwx.llm import near_copies
from flightwx.llm.components import connected_components, contract_stars, merge_links
from flightwx.llm.near_copies import dart_signatures, drop_near_copies, near_copy_groups
from tests.llm.conftest import sentence


def test_signatures_agree_by_weighted_jaccard():
    rng = np.random.default_rng(2)
    a, b = rng.uniform(0, 4, 60), rng.uniform(0, 4, 60)
    b[30:] = a[30:]
    elements = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    signature = dart_signatures(np.repeat([0, 1], 60), np.concatenate([elements, elements]), 3, 4000,
                                np.concatenate([a, b]))
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.04
    assert not signature[2].any()


def edit(text: str, places: list[int]) -> str:
    words = text.split()
    for i in places:
        words[i] = f"edited{i}"
    return " ".join(words)


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    group = {i: i for i, _ in rows}
    sets = {i: shingles(t) for i, t in rows}
    texts = {i: t or "" for i, t in rows}
    changed = True
    while changed:
        changed = False
        for i in group:
            for j in group:
                union = len(sets[i] | sets[j])
                if texts[i] == texts[j] or (union and len(sets[i] & sets[j]) / union >= 0.8):
                    low = min(group[i], group[j])
                    changed |= group[i] != low or group[j] != low
                    group[i] = group[j] = low
    return group


def test_groups_match_brute_force(spark, work):
    rng = random.Random(8)
    base = sentence(1, 300)
    rows = [(i, edit(base, rng.sample(range(300), i % 5))) for i in range(40)]
    rows += [(100 + i, sentence(50 + i, 80)) for i in range(20)]
    rows += [(200, "two words"), (201, "two words"), (202, "Two  WORDS"), (203, None), (204, ""), (205, "other")]
    rows += [(300, sentence(7, 25_000)), (301, edit(sentence(7, 25_000), [9, 99]))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, band string")
    got = {r["doc_id"]: r["class_id"] for r in near_copy_groups(work, docs).collect()}
    assert got == brute_force(rows)
    kept = drop_near_copies(work, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))


def test_odd_documents(work, odd_docs, no_docs):
    groups = near_copy_groups(work, odd_docs)
    assert groups.count() == odd_docs.count()
    assert drop_near_copies(work, odd_docs).where("doc_id = 3").count() == 1
    assert drop_near_copies(work, odd_docs).where("doc_id is null").count() == 1
    assert near_copy_groups(work, no_docs).count() == 0


def test_components(spark, work):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    links += [(5, 5), (None, 3)]
    low = {n: n for pair in links[:-2] for n in pair if pair[0] != pair[1]}
    for _ in low:
        for a, b in links[:-2]:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    df = spark.createDataFrame(links, "a long, b long")
    expected = set(low.items())
    assert {tuple(r) for r in connected_components(work, df).collect()} == expected
    assert {tuple(r) for r in connected_components(work, df, one_task=0).collect()} == expected
    assert contract_stars(work, df.limit(0)).count() == 0
    assert connected_components(work, df.limit(0)).count() == 0


def family(start: int, size: int, near: int) -> list[tuple[int, str]]:
    """Texts that share a template but are no near copies, and ``near`` pairs of near copies among them."""
    rng = random.Random(start)
    template = sentence(start, 200)
    rows = [(start + i, edit(template, [10 * p + rng.randrange(3) for p in rng.sample(range(20), 5)])
             + " " + sentence(start + i, 15)) for i in range(size)]
    return rows + [(start + size + i, edit(rows[-1 - i][1], [205])) for i in range(near)]


def test_near_copies_within_a_template_family(spark, work, monkeypatch):
    rows = family(1000, 80, 6) + family(2000, 3, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows)
    assert len(set(expected.values())) == len(rows) - 7
    for block in (512, 7):
        monkeypatch.setattr(near_copies, "BLOCK", block)
        got = {r["doc_id"]: r["class_id"] for r in near_copy_groups(work, docs).collect()}
        assert got == expected


def test_blocks_link_all_similar_documents(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)
    sets = [np.arange(50 * i, 50 * i + 40, dtype=np.uint64) for i in range(12)]
    sets += [s[1:] for s in sets[:5]] + [sets[0]] * 20
    groups = [*range(17)] + [100] * 20
    members = spark.createDataFrame([(b, i, g) for b in (1, 2) for i, g in enumerate(groups)],
                                    "band long, node long, group long")
    shingles = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "node long, shingles binary")
    links = [tuple(r) for r in near_copies.bucket_links(members, shingles, 0.8).collect()]
    nodes, lowest = merge_links(*np.array(links + [(17, i) for i in range(17, 37)]).T)
    assert dict(zip(nodes.tolist(), lowest.tolist(), strict=True)) == (
        {i: i % 12 for i in range(17) if i < 5 or i >= 12} | dict.fromkeys(range(17, 37), 0))
