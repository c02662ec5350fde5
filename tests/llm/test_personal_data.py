"""Personal data, all made up for the test, found by format and by context."""

from __future__ import annotations

import random
import re

from flightwx.llm import personal_data
from flightwx.llm.personal_data import KINDS, find_personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_formats_find_what_the_plain_patterns_do(spark, work):
    rng = random.Random(6)
    parts = ["a", "b.c", "@", ".", "x@y.z", "_", "1", "25", "4111 1111 1111 1111", "0", " ", "-", "+", "(", ")",
             "é", "😀", "1.2.3.4", "256", "4111111111111111", "+1 555 0100 99", "\n", "@d.e"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", "1" * 50_000, "a" * 100_000, "a." * 30_000 + "@", "x@" + "b." * 20_000 + "c",
              "0000255.1.1.1", "5500000000000004"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(work, docs).collect():
        text = texts[row["doc_id"]] or ""
        expected = [(k, m.start(), m.end(), m[0]) for k in KINDS for m in re.finditer(PLAIN[k], text) if valid(k, m[0])]
        assert [tuple(s)[:4] for s in row["found"]] == expected, text[:200]


def test_context_discovers_other_forms(spark, work):
    rows = [(i, f"note {i} phone number: +1 555 010 {1000 + i} end") for i in range(30)]
    rows += [(100, "my phone number: 555 0199 22 end"), (101, "in the year 555 0199 22 end")]
    rows += [(200 + i, f"the parcel {i} weighs {1000000 + i} grams") for i in range(30)]
    found = {r["doc_id"]: r for r in find_personal_data(
        work, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s)[:4] for s in found[100]["spans"]] == [("phone", 17, 28, "555 0199 22")]
    assert not found[100]["found"] and not found[101]["spans"] and not found[205]["spans"]


def test_leaving_out_common_phrases_early_changes_nothing(spark, work, monkeypatch):
    rows = [(i, f"note {i} phone number: +1 555 010 {1000 + i} end") for i in range(30)]
    rows += [(100 + i, f"their number: 555 01{10 + i} 22 end, phone number: 555 01{10 + i} 22 end") for i in range(9)]
    rows += [(200 + i, f"their number: {word}") for i, word in enumerate(["one", "two", "three"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for share in (1, 3, 10**9):
        monkeypatch.setattr(personal_data, "PRUNING_SHARE", share)
        found.append(sorted(str(tuple(r)) for r in find_personal_data(work, docs).collect()))
    assert found[0] == found[1] == found[2]
    assert sum("0199" in r or "555 0110 22" in r for r in found[0]) > 0


def test_redaction_keeps_rows_and_columns(spark, work, odd_docs, no_docs):
    rows = [(1, "write to a.b@c.org or 1.2.3.4 now", 33, "s"), (1, "write to a.b@c.org or 1.2.3.4 now", 33, "s"),
            (2, "nothing", 7, None), (None, None, None, None), (3, "é +1 555 0100 99", 16, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = sorted((tuple(r) for r in redact(work, docs).collect()), key=str)
    clean = "write to [email] or [ip] now"
    assert got == sorted([(1, clean, len(clean), "s")] * 2 + [
        (2, "nothing", 7, None), (None, None, None, None), (3, "é [phone]", 9, "s")], key=str)
    assert redact(work, odd_docs).columns == odd_docs.columns
    assert redact(work, odd_docs).count() == odd_docs.count()
    assert redact(work, no_docs).count() == 0
