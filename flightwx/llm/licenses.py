"""Find what licence a text states for itself.

Method.  Texts become lower-case words with one space between them, so that an
Aho-Corasick automaton finds notice phrases and identifier tags in one pass, whatever
punctuation or line breaks lie between their words.  After a tag stands a licence
expression such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``; a shunting-yard
parser evaluates it to the licences it names and how freely they let the text be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.llm.tables import read_table
from flightwx.llm.tokens import lower_ascii, text_slices

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that every scan counts.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further names and first words of licences.
NOTICE_PHRASES = {
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
}

TAGS = ["spdx license identifier", "license expression"]
EXPRESSION = re.compile(r"(?:SPDX-License-Identifier|License-Expression)[ \t]*:([^\r\n]*)", re.IGNORECASE)

# How freely each licence lets a text be used and passed on: 1 freely, 0 not at all.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0,
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "cc-by": 1.0,
    "lgpl": 0.6, "mpl": 0.6, "epl": 0.6,
    "gpl": 0.4, "agpl": 0.4, "cc-by-sa": 0.4,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.2,
}
OTHER = "other"
WITH_EXCEPTION = 0.6

RANK = {"or": 1, "and": 2, "with": 3}
SYMBOL = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")

SCANNED = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
           "base_labels string, labels string, score double")


def licence_label(identifier: str) -> str:
    """The licence family of an identifier such as GPL-2.0-or-later; ``other`` if unknown."""
    name = identifier.lower()
    while name and name not in FREEDOM:
        name = name.rpartition("-")[0]
    return name or OTHER


def evaluate(expression: str) -> tuple[set[str], float]:
    """Licences named by an expression, and its freedom: of alternatives (or) the freest
    counts, of joint terms (and) the strictest, and an exception (with) loosens a licence.

    The longest well-formed beginning is read, so a comment's end or other words may follow;
    open parentheses close at its end.  An expression that names no licence has freedom 0."""
    values: list[float] = []
    pending: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        operator, right, left = pending.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(max(left, WITH_EXCEPTION) if left else left)
        else:
            values.append((max if operator == "or" else min)(left, right))

    operand = True  # whether one is expected next
    for symbol in SYMBOL.findall(expression):
        word = symbol.lower()
        if operand and symbol == "(" and pending[-1:] != ["with"]:
            pending.append("(")
        elif operand and word not in RANK and symbol not in "()":
            exception = pending[-1:] == ["with"]
            if not exception:
                labels.add(licence_label(symbol))
            values.append(0.0 if exception else FREEDOM.get(licence_label(symbol), 0.0))
            operand = False
        elif not operand and word in RANK:
            while pending and pending[-1] != "(" and RANK[pending[-1]] >= RANK[word]:
                apply()
            pending.append(word)
            operand = True
        elif not operand and symbol == ")" and "(" in pending:
            while pending[-1] != "(":
                apply()
            pending.pop()
        else:
            break
    while operand and pending:  # an operator or parenthesis that nothing follows
        operand = pending.pop() == "("
    while pending:
        if pending[-1] == "(":
            pending.pop()
        else:
            apply()
    return labels, values[0] if values else 0.0


@lru_cache(maxsize=1)
def phrase_automaton() -> ahocorasick.Automaton:
    """All phrases and tags, each between spaces: (length, label or null for a tag, base)."""
    automaton = ahocorasick.Automaton()
    for phrases, base in ((NOTICE_PHRASES, False), (BASE_PHRASES, True)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (len(phrase) + 2, label, base))
    for tag in TAGS:
        automaton.add_word(f" {tag} ", (len(tag) + 2, None, False))
    automaton.make_automaton()
    return automaton


def scan_text(words: str, text: str | None) -> tuple:
    """Result columns from ``n_base`` on for one text and its spaced words.

    A phrase within a longer one (cc by within cc by nc) adds no label of its own, unless
    it is a base phrase."""
    n_base, first, last, tagged = 0, None, None, False
    base_labels: set[str] = set()
    widest: list[tuple[int, int, str]] = []
    for end, (length, label, base) in phrase_automaton().iter(words):
        start = end - length + 1
        if label is None:
            tagged = True
            continue
        if base:
            n_base += 1
            base_labels.add(label)
            first = start if first is None else min(first, start)
            last = start if last is None else max(last, start)
        while widest and widest[-1][0] >= start and widest[-1][1] < end:
            widest.pop()
        if not widest or widest[-1][1] < end:
            widest.append((start, end, label))
        elif start < widest[-1][0]:
            widest[-1] = (start, end, label)
    found = {label for _, _, label in widest}
    terms = [FREEDOM[label] for label in found]
    if tagged:
        for expression in EXPRESSION.findall(text or ""):
            labels, freedom = evaluate(expression)
            found |= labels
            terms += [freedom] if labels else []
    places = [None if at is None else words.count(" ", 0, at) for at in (first, last)]
    return (n_base, *places, ",".join(sorted(base_labels)), ",".join(sorted(found | base_labels)),
            min(terms, default=0.0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements in every whole text of ``docs`` (doc_id, text).

    Words are runs of letters, digits and characters beyond ASCII; only A-Z is lower-cased.
    Returns per row: n_words; n_base, the places of base phrases, and first_word and
    last_word, the first word of the earliest and latest (null if none); base_labels and
    labels, comma-joined; and score, how freely the strictest of the stated terms lets the
    text be used, 0 if it states none.  A null text is empty, repeated rows are scanned one
    by one, other columns are ignored, and an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCANNED.split(", ")][2:]
        for batch in batches:
            for rows in text_slices(batch):
                texts = pc.fill_null(rows.column("text").cast(pa.large_string()), "")
                words = pc.replace_substring_regex(lower_ascii(texts), SEPARATORS, " ")
                words = pc.utf8_trim(words, " ")
                some = pc.not_equal(words, "")
                count = pc.if_else(some, pc.add(pc.count_substring(words, " "), 1), 0)
                columns = zip(*map(scan_text, (f" {w} " for w in words.to_pylist()), texts.to_pylist()), strict=True)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_words": count.cast(pa.int64())} | {
                    name: pa.array(column, pa.float64() if name == "score" else
                                   pa.string() if "labels" in name else pa.int64())
                    for name, column in zip(names, columns, strict=True)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCANNED)


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
