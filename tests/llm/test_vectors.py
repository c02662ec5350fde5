"""Vector search and near-identical vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flightwx.llm import vector_copies
from flightwx.llm.vector_copies import compare_block, near_vector_groups
from flightwx.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, rank string"


def table(spark, seed: int = 1):
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((300, 16)).astype(np.float32)
    rows[50:90] = rows[50]  # equal vectors
    rows[100:160] = rows[100] + 0.03 * rng.standard_normal((60, 16))
    rows[200] = 2 * rows[201]
    data = [(i, r.tolist(), None if i % 29 == 0 else i // 150, "x", "y") for i, r in enumerate(rows)]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1),
           (904, [1.0, None] + [0.0] * 14, 1), (905, [float("inf")] + [0.0] * 15, 1), (906, [1.0, 2.0], 1)]
    return data, spark.createDataFrame(data + [(*o, "x", "y") for o in odd], SCHEMA)


def cosines(data) -> np.ndarray:
    rows = np.array([r[1] for r in data])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


def test_nearest_match_brute_force(spark, work):
    data, df = table(spark)
    found = nearest_vectors(work, df, F.col("vec_id") % 10 == 0, k=5).collect()
    near = np.round(cosines(data), 6)
    np.fill_diagonal(near, -2)
    for q in range(0, 300, 10):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        best = np.lexsort((np.arange(300), -near[q]))[:5]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], near[q][best], atol=1e-5)
        if 50 <= q < 90:
            assert [r["vec_id"] for r in own] == best.tolist()
    assert {r["query_id"] for r in found} == set(range(0, 300, 10))


def test_few_or_no_vectors(spark, work):
    data, df = table(spark)
    assert nearest_vectors(work, df.where("vec_id < 3"), F.lit(True), k=5).count() == 6
    assert nearest_vectors(work, df.where("vec_id >= 900"), F.lit(True)).where("vec_id < 900").count() == 0
    assert nearest_vectors(work, df.limit(0), F.lit(True)).count() == 0


def test_vectors_of_every_length_and_repeated_rows(spark, work):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.01], 1), (4, [0.0, 1.0], 1),
            *((i, [1.0, float(i) / 100, 0.0], 1) for i in range(5, 12))]
    df = spark.createDataFrame([(*r, "x", "y") for r in [rows[0]] * 5 + rows], SCHEMA)
    got = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in
                 nearest_vectors(work, df, F.col("vec_id").isin(1, 4, 5), k=2).collect())
    assert got == [(1, 1, 2)] * 6 + [(1, 2, 3)] * 6 + [(4, 1, 3), (4, 2, 1), (5, 1, 6), (5, 2, 7)]
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vector_groups(work, df).collect()}
    assert links == {1: (7, 1), 2: (7, 1), 3: (7, 1), 4: (0, 4)} | {i: (6, 5) for i in range(5, 12)}


def test_links_and_groups_match_brute_force(spark, work):
    data, df = table(spark)
    near = cosines(data) >= 0.98
    label = np.array([-i - 1 if r[2] is None else r[2] for i, r in enumerate(data)])
    near &= label[:, None] == label[None]
    np.fill_diagonal(near, False)
    group = np.arange(len(data))
    for _ in data:
        group = np.array([min([group[i], *group[near[i]]]) for i in range(len(data))])
    got = {r["vec_id"]: r for r in near_vector_groups(work, df).collect()}
    assert len(got) == df.count()
    for i in range(len(data)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (near[i].sum(), group[i], group[i] == i)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 907))
    assert near_vector_groups(work, df.limit(0)).count() == 0


def test_links_across_cell_borders(spark, work, monkeypatch):
    """Pairs that differ just in the direction that separates two clusters, at their border."""
    monkeypatch.setattr(vector_copies, "CELL_SIZE", 75)
    rng = np.random.default_rng(5)
    rows = 0.002 * rng.standard_normal((150, 64))
    angle = np.concatenate([rng.normal(0.3, 0.05, 55), rng.normal(1.27, 0.05, 55), np.linspace(0.5, 1.07, 40)])
    rows[:, 0] += np.cos(angle)
    rows[:, 1] += np.sin(angle)
    data = [(i, r.tolist(), 1, "x", "y") for i, r in enumerate(rows.astype(np.float32))]
    near = cosines(data) >= 0.98
    got = {r["vec_id"]: r["n_links"] for r in near_vector_groups(work, spark.createDataFrame(data, SCHEMA)).collect()}
    assert got == {i: near[i].sum() - 1 for i in range(150)}


def test_a_vector_may_repeat(spark, work):
    row = (1, [1.0, 2.0], 3, "x", "y")
    got = near_vector_groups(work, spark.createDataFrame([row, row, (2, [1.0, 2.0], 3, "x", "y")], SCHEMA)).collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(2, 1)] * 3


def test_blocks_of_one_cell_add_up():
    import pyarrow as pa

    data = np.array([[1, 0], [1, 0.01], [0, 1], [1, 0.02]])
    rows = pa.table({"node": [1, 2, 3, 4], "copies": [1, 1, 1, 2], "home": [True] * 4, "part": [0, 0, 1, 1],
                     "embedding": pa.array(data.tolist())})
    across = {r["node"]: r["links"] for r in compare_block(rows, 2, 0.98, 0, 1).to_pylist()}
    assert across == {1: 2, 2: 2, 4: 2}
    within = compare_block(rows.slice(0, 2), 2, 0.98, 0, 0).to_pylist()
    assert [(r["node"], r["links"], r["to"]) for r in within] == [(1, 1, 1), (2, 1, 1)]
