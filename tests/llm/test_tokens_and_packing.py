"""Token ids against the tokenizer itself, packing, and the ORC token files."""

from __future__ import annotations

import glob
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightwx.llm.packing import pack_documents, pack_lengths, pattern_repeats
from flightwx.llm.token_files import (
    part_starts, read_token_files, token_checksums, write_token_files,
)
from flightwx.llm.tokens import TextEncoder, tokenizer_file

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_whole_texts(name):
    rng = random.Random(1)
    parts = [" ", " ", "\n", "\t", "a", "word", "it's", "~", "\x01", "é", "́", " ", "12", ".", "Σ",
             "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(800)] + [None, ""]
    encoder = TextEncoder(tokenizer_file(name), 2, known_words=200)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for at in range(0, len(texts), 100):
        some = texts[at:at + 100]
        ids, offsets = encoder.encode(pa.array(some, pa.string()))
        expected = [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected


@pytest.mark.parametrize("lengths", [
    [1], [64], [9000], [64, 1, 1], [40] * 3, list(range(1, 200)), [63] * 500, [1] * 1000])
def test_every_token_lies_in_one_full_sequence(lengths):
    lengths = np.array(lengths)
    pieces = pack_lengths(lengths, window=64)
    covered = defaultdict(Counter)
    filled = defaultdict(list)
    for doc, start, size, sequence, offset in zip(*pieces.values(), strict=True):
        covered[doc].update(range(start, start + size))
        filled[sequence].append((offset, size))
    assert all(covered[i] == Counter(range(n)) for i, n in enumerate(lengths))
    for runs in filled.values():
        at = 0
        for offset, size in sorted(runs):
            assert offset == at and size > 0
            at += size
        assert at <= 64 and at & (at - 1) == 0


def test_pattern_repeats_use_up_a_fitting_histogram():
    histogram = np.zeros(8)
    histogram[[2, 4]] = 50  # lengths of 3 and 5 eighths fit together
    assert pattern_repeats(histogram).sum() == 50


def test_packed_documents_hold_their_ids(spark, odd_docs, no_docs):
    path = tokenizer_file(FILES[0])
    rows = pack_documents(odd_docs, path, window=512).collect()
    texts = Counter((r["doc_id"], r["text"]) for r in odd_docs.collect())
    expected = Counter()
    for (doc_id, text), n in texts.items():
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc_id] += n * len(ids)
        if n == 1 and list(texts)[0][0] is not None:
            pieces = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc_id)
            assert np.frombuffer(b"".join(bytes(p) for _, p in pieces), "<u4").tolist() == ids
    found = Counter()
    for r in rows:
        found[r["doc_id"]] += r["length"]
    assert found == expected
    assert pack_documents(no_docs, path).count() == 0


def test_token_files_round_trip(spark, work, odd_docs, no_docs):
    name, path = tokenizer_file(FILES[1]), work.path("ids")
    write_token_files(odd_docs, name, path)
    stored = read_token_files(spark, path)
    tokenizer = Tokenizer.from_file(name)
    expected = sorted((str(r["doc_id"]), tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2])
                      for r in odd_docs.collect())
    assert sorted((str(r["doc_id"]), r["ids"]) for r in stored.collect()) == expected

    sums = token_checksums(stored).join(part_starts(spark, path), "part").withColumn(
        "start", F.col("before") + F.col("part_start")).orderBy("start").collect()
    at = 0
    for r in sums:
        assert r["start"] == at
        at += r["n_tokens"]
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in sums]
    assert ids == sorted(ids)
    crcs = {str(r["doc_id"]): r["ids_crc32"] for r in sums}
    assert all(crcs[i] == zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in expected)

    file = glob.glob(f"{path.removeprefix('file:')}/*.orc")[0]
    assert orc.ORCFile(file).nstripes >= 1
    assert stored.where("doc_id = 22").count() == 1
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,22)]" in \
        stored.where("doc_id = 22")._jdf.queryExecution().toString()

    write_token_files(no_docs, name, work.path("none"))
    assert read_token_files(spark, f"{work.root}/002-none").count() == 0
