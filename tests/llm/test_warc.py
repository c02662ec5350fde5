"""ARC archives, made up for the test, converted to WARC and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from flightwx.llm import warc

PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version: str, records: list[tuple[str, str, bytes]], tail: bytes = b"") -> bytes:
    extra = b"" if version == "1" else b"200 - - 0 x.arc "
    about = f"{version} 0 test\n{' '.join(warc.ARC_FIELDS[version])}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20240101000000 text/plain " + extra + b"%d\n" % len(about) + about
    for url, date, block in records:
        out += b"\n%s 192.0.2.7 %s text/html %s%d\n" % (url.encode(), date.encode(), extra, len(block)) + block
    return out + tail


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_round_trip(spark, work):
    nasty = b"a\r\n\r\nWARC/1.1\r\n\x00\xff http://x 1 2 3 4\n" * 50
    long = bytes(range(256)) * 70_000  # over 16 MB
    files = [("a", arc("1", [("http://x/1", "20240301123045", PAGE + nasty), ("http://x/2", "2024", PAGE),
                             ("dns:x", "20240301000000", b"plain")])),
             ("b", gzip.compress(arc("2", [("http://x/3", "20240302000000", PAGE + nasty),
                                           ("http://x/4", "20240303000000", PAGE + long)]))),
             ("c", arc("1", [("http://x/5", "20240304000000", PAGE + b"kept")], tail=b"\nbroken line\nrest")),
             ("d", b""), ("e", None), ("f", b"no archive")]
    captures = warc.read_arc(spark.createDataFrame(files, "path string, content binary"))
    problems = {r["path"]: r["problem"] for r in captures.where("problem is not null").collect()}
    assert problems == {"c": "header line", "f": "header line"}

    path = work.path("warc")
    warc.write_warc(work, captures, path, prefer=F.col("url"))
    records = {r["url"]: r for r in warc.read_warc(spark, path).collect()}
    assert len(records) == 6
    assert bytes(records["http://x/3"]["payload"]) == nasty
    assert bytes(records["http://x/4"]["payload"]) == long
    first = records["http://x/1"]
    assert (first["record_type"], first["payload"], first["payload_length"]) == ("revisit", None, len(nasty))
    assert first["refers_to_id"] == records["http://x/3"]["record_id"]
    assert first["payload_digest"] == digest(nasty) and first["date"] == "2024-03-01T12:30:45Z"
    assert records["http://x/2"]["date"] == "2024-01-01T00:00:00Z"
    assert records["dns:x"]["record_type"] == "resource"


def test_files_are_ordinary_gzip(spark, work):
    captures = warc.read_arc(spark.createDataFrame(
        [("a", arc("1", [("http://x/1", "2024", PAGE + b"x"), ("http://x/2", "2024", PAGE + b"y")]))],
        "path string, content binary"))
    path = work.path("warc")
    warc.write_warc(work, captures, path, prefer=F.col("url"))
    data = b"".join(gzip.decompress(r["content"]) for r in spark.read.format("binaryFile").load(path).collect())
    assert data.count(b"WARC/1.1\r\nWARC-Type: response") == 2


def test_no_archives(spark, work):
    captures = warc.read_arc(spark.createDataFrame([], "path string, content binary"))
    path = work.path("warc")
    warc.write_warc(work, captures, path, prefer=F.col("url"))
    assert warc.read_warc(spark, path).count() == 0
