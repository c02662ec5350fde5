"""Pack tokenised documents into training sequences of a fixed window.

Method.  Whole windows are cut off long documents.  The remainders' lengths make a
histogram over coarse bins; every combination of a few bins that fills the window
is a pattern, and non-negative least squares finds how often to repeat each pattern
so that together they use up the histogram.  The repeats are rounded down and
given documents; what is left is cut to fill the gaps and then new sequences,
and the last one is split at powers of two, which need no padding.

Each Spark task packs the documents it reads in blocks of bounded size, so nothing
is shuffled or gathered and a lost task is simply packed again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightwx.llm.tables import read_table
from flightwx.llm.tokens import gather, text_encoder, text_slices, tokenizer_file

WINDOW = 4096
END_ID = 2
BINS = 64
DEPTH = 3
STEPS = 400
BLOCK_TOKENS = 1_000_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "`offset` long, ids binary")


@lru_cache(maxsize=4)
def fill_patterns(bins: int, depth: int) -> np.ndarray:
    """Every multiset of up to ``depth`` bin sizes that sums to ``bins``, as a matrix of
    how often pattern (column) uses bin size (row + 1)."""
    found = [parts for n in range(1, depth + 1)
             for parts in itertools.combinations_with_replacement(range(1, bins + 1), n - 1)
             if bins - sum(parts) >= max(parts, default=1)]
    uses = np.zeros((bins, len(found)))
    for column, parts in enumerate(found):
        for size in (*parts, bins - sum(parts)):
            uses[size - 1, column] += 1
    return uses


def pattern_repeats(histogram: np.ndarray, depth: int = DEPTH, steps: int = STEPS) -> np.ndarray:
    """Repeats per pattern, rounded down, that use no more than ``histogram`` holds.

    The non-negative least squares problem is solved by multiplicative updates, which
    keep every repeat at or above zero."""
    uses = fill_patterns(len(histogram), depth)
    repeats = np.full(uses.shape[1], histogram.sum() / uses.sum())
    wanted = uses.T @ histogram
    for _ in range(steps):
        repeats *= wanted / np.maximum(uses.T @ (uses @ repeats), 1e-9)
    left, whole = histogram.astype(np.int64), np.zeros(len(repeats), dtype=np.int64)
    for p in np.argsort(-repeats, kind="stable"):
        need = uses[:, p].astype(np.int64)
        whole[p] = min(int(repeats[p] + 0.5), int((left[need > 0] // need[need > 0]).min()))
        left -= whole[p] * need
    return whole


def pack_lengths(lengths: np.ndarray, window: int = WINDOW) -> dict[str, np.ndarray]:
    """Pieces that pack documents of the given lengths: ``doc`` (index), ``start``,
    ``length``, ``sequence`` (from 0) and ``offset``.  Every sequence is full or,
    at the end, as long as a power of two; each token lies in exactly one piece."""
    bins = min(BINS, window)
    whole = lengths // window
    doc = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    out = [(doc, nth * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros_like(doc))]
    count = len(doc)

    rest = lengths - whole * window
    left = np.flatnonzero(rest)
    size = -(-rest * bins // window)
    queues = [left[size[left] == b] for b in range(1, bins + 1)]
    taken = [0] * bins
    uses = fill_patterns(bins, DEPTH)
    repeats = pattern_repeats(np.array([len(q) for q in queues], dtype=float))
    slots = []
    for p in np.flatnonzero(repeats):
        row = []
        for b in np.repeat(np.arange(bins), uses[:, p].astype(int)):
            row.append(queues[b][taken[b]:taken[b] + repeats[p]])
            taken[b] += repeats[p]
        row += [np.full(repeats[p], -1)] * (DEPTH - len(row))
        slots.append(np.stack(row, axis=1))
    table = np.concatenate([*slots, np.zeros((0, DEPTH), dtype=np.int64)]).astype(np.int64)

    sizes = np.where(table >= 0, rest[table], 0)
    gaps = window - sizes.sum(axis=1)
    spare = int(rest[left].sum() - sizes.sum())
    keep = len(table)
    while keep and spare < gaps[:keep].sum():  # too little to fill the gaps: undo a sequence
        keep -= 1
        spare += int(sizes[keep].sum())
    table, sizes, gaps = table[:keep], sizes[:keep], gaps[:keep]
    row, column = np.nonzero(table >= 0)
    offsets = np.cumsum(sizes, axis=1) - sizes
    out.append((table[row, column], whole[table[row, column]] * window, sizes[row, column],
                count + row, offsets[row, column]))

    loose = np.setdiff1d(left, table[table >= 0])
    full, tail = divmod(spare - int(gaps.sum()), window)
    parts = [1 << b for b in range(tail.bit_length() - 1, -1, -1) if tail >> b & 1]
    room = np.concatenate([gaps, np.full(full, window), np.array(parts, dtype=np.int64)])
    at = np.concatenate([window - gaps, np.zeros(full + len(parts), dtype=np.int64)])
    doc_ends, room_ends = np.cumsum(rest[loose]), np.cumsum(room)
    cuts = np.union1d(doc_ends, room_ends[room > 0])
    begins = np.concatenate([[0], cuts[:-1]])[:len(cuts)].astype(np.int64)
    d = np.searchsorted(doc_ends, begins, side="right")
    r = np.searchsorted(room_ends, begins, side="right")
    doc = loose[d]
    out.append((doc, whole[doc] * window + begins - (doc_ends[d] - rest[doc]), cuts - begins,
                count + r, at[r] + begins - (room_ends[r] - room[r])))
    names = ("doc", "start", "length", "sequence", "offset")
    return {n: np.concatenate([np.asarray(x, dtype=np.int64) for x in column])
            for n, column in zip(names, zip(*out, strict=True), strict=True)}


def _pack_block(docs: list[tuple[pa.Array, np.ndarray, np.ndarray]], first: int,
                window: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one block as rows, and the number of its sequences."""
    keys = pa.concat_arrays([k for k, _, _ in docs])
    lengths = np.concatenate([np.diff(offsets) for _, _, offsets in docs])
    ids = np.concatenate([i for _, i, _ in docs])
    pieces = pack_lengths(lengths, window)
    begins = (np.cumsum(lengths) - lengths)[pieces["doc"]] + pieces["start"]
    packed = gather(ids, begins, pieces["length"]).astype("<u4")
    ends = np.concatenate([[0], 4 * np.cumsum(pieces["length"])])
    blob = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins),
                                            [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    columns = [keys.take(pa.array(pieces["doc"])), pieces["start"], pieces["length"],
               lengths[pieces["doc"]], first + pieces["sequence"], pieces["offset"],
               blob.cast(pa.binary())]
    rows = pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                           names=["doc_id", "start", "length", "doc_tokens", "sequence_id",
                                  "offset", "ids"])
    return rows, int(pieces["sequence"].max()) + 1


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW,
                   end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) packed into sequences of ``window`` tokens.

    Each document is its token ids and ``end_id``; a null text is empty, so it is the
    end id alone.  Repeated rows are documents of their own; other columns are ignored;
    an empty table gives no rows.  Returns one row per piece: doc_id, start, length,
    doc_tokens, sequence_id, offset, and ids (little-endian unsigned 32-bit).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        sequence = TaskContext.get().partitionId() << 33
        block, held = [], 0
        for batch in batches:
            for part in text_slices(batch):
                ids, offsets = encoder.encode(part.column("text"))
                block.append((part.column("doc_id"), ids, offsets))
                held += len(ids)
                if held >= block_tokens:
                    rows, used = _pack_block(block, sequence, window)
                    block, held, sequence = [], 0, sequence + used
                    yield rows
        if held:
            yield _pack_block(block, sequence, window)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"),
                            tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
