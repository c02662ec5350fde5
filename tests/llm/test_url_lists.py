"""Dated URL lists against a day-by-day reading of their entries."""

from __future__ import annotations

import datetime as dt

from flightwx.llm.url_lists import check_captures

D = [dt.datetime(2024, m, 1) for m in range(1, 13)]
ENTRIES = [("ads", "Example.com", D[1], True), ("ads", "example.com", D[4], False), ("ads", "example.com", D[7], True),
           ("ads", "shop.test/Sale/", D[0], True), ("bad", "a.example.com", D[2], True), ("bad", "a.example.com", D[2], False),
           ("bad", None, D[2], True), ("bad", "example.com", None, True), ("ads", "example.com", D[1], True)]
ENTRY = "list_name string, address string, listed_at timestamp_ntz, listed boolean"
CAPTURE = "page_id long, url string, fetched_at timestamp_ntz, address string"


def matches(spark, work, captures):
    df = spark.createDataFrame([(*c, "x") for c in captures], CAPTURE)
    return [(r["page_id"], r["blocked"], [(m["list_name"], m["address"]) for m in r["matches"]])
            for r in check_captures(work, df, spark.createDataFrame(ENTRIES, ENTRY)).orderBy("page_id").collect()]


def test_entries_count_while_they_are_listed(spark, work):
    got = matches(spark, work, [
        (1, "http://example.com/x", D[0]), (2, "http://example.com/x", D[1]), (3, "http://Example.com./x", D[3]),
        (4, "http://example.com/x", D[4]), (5, "https://u@a.example.com:80/", D[8]), (6, "http://notexample.com/", D[8]),
        (7, "shop.test/sale/today?x=1", D[5]), (8, "http://shop.test/sales", D[5]), (9, None, D[5]),
        (10, "http://example.com/", None), (11, "::", D[5]), (11, "::", D[5])])
    ads = [("ads", "example.com")]
    assert got == [(1, False, []), (2, True, ads), (3, True, ads), (4, False, []),
                   (5, True, [*ads, ("bad", "a.example.com")]), (6, False, []), (7, True, [("ads", "shop.test/sale")]),
                   (8, False, []), (9, False, []), (10, False, []), (11, False, []), (11, False, [])]


def test_no_captures_or_entries(spark, work):
    captures = spark.createDataFrame([(1, "http://example.com/", D[3])], "page_id long, url string, fetched_at timestamp_ntz")
    entries = spark.createDataFrame(ENTRIES, ENTRY)
    assert not check_captures(work, captures, entries.limit(0)).first()["blocked"]
    assert check_captures(work, captures.limit(0), entries).count() == 0
