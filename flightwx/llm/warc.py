"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of its records' header
lines (version 1 has five, version 2 ten); each header line ends with the length of
the record that follows.  WARC needs more than ARC holds, so record ids, ISO
timestamps, record types and digests are made from what is there, the same way each
time.  Captures with equal payloads are stored once: one is the response and the
others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.llm.tables import Workspace

ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum",
          "Location", "Offset", "Filename", "Archive-length"],
}
CAPTURES = ("path string, position long, url string, ip string, date string, mime string, "
            "http_headers string, payload binary, payload_digest string, problem string")
RECORDS = ("record_id string, record_type string, date string, url string, payload_digest string, "
           "payload_length long, refers_to_id string, http_headers string, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
CHUNK = 1 << 16
EMPTY_MEMBER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00" + bytes(8)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def iso_date(stamp: str) -> str:
    """``20240301123000`` as ``2024-03-01T12:30:00Z``; missing digits read as the start."""
    full = stamp + "00000101000000"[len(stamp):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers (with the blank line after them) and payload of a record's block."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block[:end + 4], block[end + 4:]) if end >= 0 else (block, b"")


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes, str | None]]:
    """Position, header fields and block of each capture in an ARC file's bytes.

    Bytes that don't begin a valid record can't be skipped safely, so the rest of the
    file comes as one record with the problem named."""
    fields, at = None, 0
    while True:
        while data[at:at + 1] == b"\n":
            at += 1
        if at >= len(data):
            return
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").split(" ")
        length = int(line[-1]) if line[-1].isascii() and line[-1].isdigit() else -1
        expected = len(fields or ARC_FIELDS["1"])
        if length < 0 or end < 0 or end + 1 + length > len(data) or (fields and len(line) != expected):
            yield at, {}, data[at:], "header line" if length < 0 or end < 0 else "length"
            return
        block = data[end + 1:end + 1 + length]
        if fields is None:
            fields = ARC_FIELDS.get(block[:1].decode("latin-1"))
            if not line[0].startswith("filedesc:") or fields is None:
                yield at, {}, data[at:], "version block"
                return
        else:
            yield at, dict(zip(fields, line, strict=True)), block, None
        at = end + 1 + length


def read_arc(files: DataFrame) -> DataFrame:
    """Captures in ARC files given as ``path`` and ``content`` (as Spark's binaryFile reader
    gives them), gzipped or not.

    A file or part that can't be parsed gives one row with ``problem`` set and its bytes
    as payload; null or empty content gives no rows."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "position" else
                             pa.binary() if n == "payload" else pa.string())
                            for n in (f.split()[0] for f in CAPTURES.split(", "))])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                data = content.as_py() or b""
                if data[:2] == b"\x1f\x8b":
                    data = b"".join(gzip_members(data))
                rows = []
                for at, fields, block, problem in arc_records(data):
                    headers, payload = split_http(block)
                    rows.append((path.as_py(), at, fields.get("URL"), fields.get("IP-address"),
                                 iso_date(fields["Archive-date"]) if fields else None,
                                 fields.get("Content-type"), headers.decode("latin-1"), payload,
                                 payload_digest(payload), problem))
                if rows:
                    yield pa.record_batch([pa.array(c, type=f.type) for c, f in
                                           zip(zip(*rows, strict=True), schema, strict=True)],
                                          schema=schema)

    return files.select("path", "content").mapInArrow(parse, CAPTURES)


def gzip_members(data: bytes) -> Iterator[bytes]:
    """The members of a gzip file, one by one."""
    view, at = memoryview(data), 0
    while at < len(data):
        member, out = zlib.decompressobj(31), []
        while not member.eof and at < len(data):
            piece = view[at:at + CHUNK]
            out.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(out)


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member, without its last byte.

    A member ends with its length's highest byte, which is zero below 16 MB; a longer
    one is followed by an empty member, so that a zero byte always ends the record."""
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    member = packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]


def write_warc(work: Workspace, captures: DataFrame, path: str, prefer: Column,
               min_revisit_bytes: int = 0) -> None:
    """Write ``captures`` to WARC files at ``path``, one gzip member a record.

    Of captures with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``prefer`` (then the last by file and position) is the response and the
    others revisit it.  Rows with a problem are left out; see ``read_arc``."""
    good = captures.where("problem is null")
    place = F.struct(prefer.alias("rank"), F.col("path"), F.col("position"))
    shared = (good.where(F.octet_length("payload") >= min_revisit_bytes)
              .select("payload_digest", place.alias("place"))
              .groupBy("payload_digest").agg(F.max("place").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("payload_digest", "first.path", "first.position"))
    shared = work.store(shared.toDF("digest", "first_path", "first_position"), "shared-payloads")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                record_id = capture_id(row["path"], row["position"])
                first_id = capture_id(row["first_path"], row["first_position"])
                revisit = row["first_path"] is not None and first_id != record_id
                headers = row["http_headers"].encode("latin-1")
                records.append(warc_record({
                    "WARC-Type": "revisit" if revisit else "response" if headers else "resource",
                    "WARC-Record-ID": record_id,
                    "WARC-Date": row["date"],
                    "WARC-Target-URI": row["url"],
                    "WARC-IP-Address": row["ip"],
                    "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
                    "WARC-Payload-Length": str(len(row["payload"])),
                    "WARC-Refers-To": first_id if revisit else None,
                    "WARC-Profile": REVISIT_PROFILE if revisit else None,
                    "Content-Type": "application/http; msgtype=response" if headers else row["mime"],
                }, headers if revisit else headers + row["payload"]))
            yield pa.record_batch([pa.array(records, type=pa.binary())], names=["record"])

    joined = good.join(shared, F.col("payload_digest") == F.col("digest"), "left").drop("digest")
    (joined.mapInArrow(build, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def capture_id(path: str | None, position: int | None) -> str:
    """A record id that is the same whenever the same capture is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{position}')}>"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files at ``path``; a revisit has no payload of its own but
    keeps the digest and length of the payload it repeats."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for record in gzip_members(content.as_py()):
                    if not record:
                        continue
                    head, _, rest = record.partition(b"\r\n\r\n")
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    headers, payload = split_http(rest[:int(fields["Content-Length"])])
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append({
                        "record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"],
                        "date": fields.get("WARC-Date"), "url": fields.get("WARC-Target-URI"),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if revisit else payload_digest(payload),
                        "payload_length": int(fields["WARC-Payload-Length"])
                        if revisit else len(payload),
                        "refers_to_id": fields.get("WARC-Refers-To"),
                        "http_headers": headers.decode("latin-1"),
                        "payload": None if revisit else payload})
                    held += len(record)
                    if held > 8 << 20:
                        yield _record_rows(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _record_rows(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def _record_rows(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    types = {"payload_length": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(n, types.get(n, pa.string())) for n in names]))
