"""The corpus pipeline as a whole and stage by stage, over odd rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """40 clean documents, exact and near copies of some, an address, and texts without letters."""
    texts = {i: sentence(i, 80) for i in range(40)}
    texts |= {100: texts[3], 101: texts[4] + " more", 102: None, 103: "", 104: "12 34",
              105: texts[5] + " write to someone@example.org now " + sentence(77, 80)}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x") for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    df = spark.createDataFrame(
        rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long, copies string")
    df.write.parquet(f"{folder}/documents.parquet")
    df.limit(0).write.parquet(f"{folder}/empty/documents.parquet")
    return folder


def test_stages_apply_their_decisions_in_turn(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    names = docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, corpus).collect(), docs.schema)
        assert docs.columns == names
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(40)) | {100, 101, 105} == set(seen["language identification"])
    assert set(range(40)) | {105} == set(seen["near-copy removal"])
    assert "someone@example.org" not in seen["personal data removal"][105]
    assert seen["source mixing"].items() <= seen["personal data removal"].items()


def test_whole_run_packs_full_sequences(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert {r["doc_id"] for r in rows} <= set(range(40)) | {105}
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in rows)
    assert corpus_pipeline.run(spark, f"{corpus}/empty").count() == 0
