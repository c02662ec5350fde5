"""Licence expressions, and scans against a plain search; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from flightwx.llm.licenses import BASE_PHRASES, NOTICE_PHRASES, evaluate, scan_licenses


@pytest.mark.parametrize("expression, labels, freedom", [
    ("MIT", {"mit"}, 1.0), ("GPL-2.0-or-later", {"gpl"}, 0.4), ("GPL-2.0+", {"gpl"}, 0.4),
    ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 1.0), ("mit and gpl-3.0-only", {"mit", "gpl"}, 0.4),
    ("MIT OR Apache-2.0 AND GPL-3.0-only", {"mit", "apache", "gpl"}, 1.0),
    ("(MIT OR Apache-2.0) AND GPL-3.0-only", {"mit", "apache", "gpl"}, 0.4),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.6),
    ("CC-BY-NC-4.0 OR Unknown-9", {"cc-by-nc", "other"}, 0.2),
    ("MIT */", {"mit"}, 1.0), ("MIT Copyright 2020", {"mit"}, 1.0), ("MIT AND", {"mit"}, 1.0),
    ("MIT AND (", {"mit"}, 1.0), ("((MIT) AND (GPL-3.0-only", {"mit", "gpl"}, 0.4), ("MIT)", {"mit"}, 1.0),
    ("", set(), 0.0), ("AND MIT", set(), 0.0), ("()", set(), 0.0), ("(", set(), 0.0)])
def test_expressions(expression, labels, freedom):
    assert evaluate(expression) == (labels, freedom)


def plain_search(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_base_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    parts = [*(w for p in [*BASE_PHRASES, *NOTICE_PHRASES] for w in p.split()), "MIT", "License", "É", "x9"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ".\t", "", "\x7f"]) for _ in range(40))
             for _ in range(500)] + [None, "", " . ", "mit license mit license", "MIT LİCENSE", "word " * 500_000 + "MIT license",
        "é" * 99 + " After a very long text: MIT License"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[0], 1)],
                                 "doc_id long, text string, n_words int")
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert tuple(row)[1:6] == plain_search(texts[row["doc_id"] or 0])
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")} and 0 <= row["score"] <= 1


def test_labels_and_scores(spark):
    texts = {"Licensed under CC BY-NC 4.0.": ("cc-by-nc", 0.2), "No terms here.": ("", 0.0),
             "GNU Lesser General Public License": ("gpl,lgpl", 0.6),
             "Released under the MIT License.": ("mit", 1.0),
             "// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-only\nint x;": ("apache,gpl", 1.0),
             "MIT License\nSPDX-License-Identifier: MPL-2.0": ("mit,mpl", 0.6)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r["labels"], r["score"]) for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(texts.values())
    assert scan_licenses(docs.limit(0)).count() == 0
