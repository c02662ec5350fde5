"""Spelling variants against a comparison of all pairs of words; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from flightwx.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_rows(texts: list[str | None]) -> list[tuple]:
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in Counter(w for w in runs if len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_variants_equal_a_comparison_of_all_pairs(spark, work, odd_docs, no_docs):
    rng = random.Random(5)
    stems = ["aaaaaaa", "aaaaaaaa", "abababab", "Letters", "lettters", "ÉCOLEété", "z" * 3000]
    texts: list[str | None] = [None, "", "short", "é " * 800_000, "letters " * 2000, "lettres " * 150, "lettrees " * 15]
    for _ in range(600):
        word = rng.choice(stems)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "É", "×", word[at] * 2]) + word[at + 1:]
        texts.append(f"{word}{rng.choice(' -1ā\n')}{word} " * rng.choice([1, 1, 30]))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    found = [tuple(r) for r in spelling_variants(work, docs).collect()]
    expected = expected_rows(texts)
    assert sorted(found) == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert sorted(map(tuple, spelling_variants(work, odd_docs).collect())) == expected_rows(
        [r["text"] for r in odd_docs.collect()])
    assert spelling_variants(work, no_docs).count() == 0
