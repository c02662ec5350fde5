"""Language identification on languages invented for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np

from flightwx.llm.language import best_path, identify_languages, keep_identified, train

SOUNDS = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "er", "ich"], "cc": ["жо", "ва", "ли", "ку"]}


def text(lang: str, words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=3)) for _ in range(words))


def model(spark):
    rows = [(text(lang, 30, i), lang) for lang in SOUNDS for i in range(20)] + [(None, "aa"), ("x", None)]
    return train(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_and_odd_texts(spark):
    rows = [(i, text(lang, 25, 100 + i), lang) for i, lang in enumerate(list(SOUNDS) * 10)]
    rows += [(90, None, "und"), (91, "", "und"), (92, "12 ## 3", "und"), (93, text("bb", 30_000, 7), "bb"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = identify_languages(docs, model(spark)).collect()
    assert len(got) == len(rows)
    expected = {r[0]: r[2] for r in rows}
    assert all(r["lang"] == expected[r["doc_id"]] and 0 <= r["score"] <= 1 for r in got)
    kept = keep_identified(docs, model(spark))
    assert kept.columns == docs.columns and kept.count() == len(rows) - 3
    assert identify_languages(docs.limit(0), model(spark)).count() == 0


def test_mixed_text_has_a_span_per_language(spark):
    first, second = text("aa", 20, 1), text("cc", 12, 2)
    docs = spark.createDataFrame([(1, f"{first} {second}")], "doc_id long, text string")
    row = identify_languages(docs, model(spark)).first()
    assert [tuple(s) for s in row["spans"]] == [
        ("aa", 0, len(first)), ("cc", len(first) + 1, len(first) + 1 + len(second))]


def test_nothing_learnt(spark):
    empty = train(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert identify_languages(docs, empty).first()["lang"] == "und"
    odd = spark.createDataFrame([(2, None), (3, ""), (4, "12 ## 3"), (5, "7 words"), (6, "слово")], docs.schema)
    assert [r["doc_id"] for r in keep_identified(docs.union(odd), empty).orderBy("doc_id").collect()] == [1, 5, 6]


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(3)
    lengths = np.array([5, 0, 3, 6])
    scores = rng.normal(size=(9, 3)) * 3
    index = rng.integers(0, 9, lengths.sum())
    starts = np.cumsum(lengths) - lengths
    path = best_path(scores, index, starts, lengths, penalty=2.0)
    for start, n in zip(starts, lengths, strict=True):
        def value(states, words=index[start:start + n]):
            return sum(scores[w, s] for w, s in zip(words, states, strict=True)) - 2.0 * sum(
                a != b for a, b in itertools.pairwise(states))
        best = max((value(p) for p in itertools.product(range(3), repeat=int(n))), default=0)
        assert abs(value(path[start:start + n]) - best) < 1e-9
