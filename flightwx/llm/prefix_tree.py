"""The tree of turns that conversations begin with, over a whole corpus.

A node is a sequence of first turns that some conversations share.  Training on the tree
instead of the conversations one by one computes every shared beginning once; the tree
says how many words that saves and where.

Method.  Conversations are cut into blocks of ascending ids.  A block keeps vertical
bitmaps: for every position and turn, the set of its conversations that hold the turn
there.  Going down from the block's root, a node's bitmap intersected with the postings of
the next position gives its children; bits count members, and those that end at the node
are listed.  All blocks know a node by the hash of its turns, so their parts of it are
added up afterwards.

Sums over a subtree would count a node once per block.  Each node therefore belongs to the
first block that holds it, and only that block counts it for the nodes above.  Blocks have
a bounded size, and a longer conversation passes through in pieces, so no task holds a
whole conversation, node or tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightwx.llm.mixing import word_count
from flightwx.llm.tables import Workspace

BLOCK_CONVERSATIONS = 2048
BLOCK_TURNS = 1 << 16
ROWS_AT_ONCE = 10_000

PARTS = ("block long, place long, node binary, depth long, n long, words long, conv_id long, "
         "inner boolean, ends binary")
SUMS = ("node binary, block long, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends binary")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def to_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of the columns that ``schema`` names."""
    types = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [(name, types[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.record_batch([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)],
                               names=[name for name, _ in fields])

    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield batch()
            held = []
    if held:
        yield batch()


def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one by one."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


class Block:
    """Some conversations with their turns, as (turn hash, words), from ``depth`` on.

    ``node``, whose last turn has ``words``, is the node at ``depth`` that all of them share:
    the root, or for the later pieces of a long conversation the last node of the piece
    before.  ``place`` counts the nodes given so far."""

    def __init__(self, number: int):
        self.number, self.node, self.depth, self.words, self.place = number, b"", 0, 0, 0
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.size = 0

    def nodes(self, open_end: bool = False) -> Iterator[tuple]:
        """The block's part of every node, parents first.  With ``open_end`` the only
        conversation goes on in another piece, which its last node is left to."""
        postings: dict[tuple[int, bytes], int] = {}
        ended: dict[int, int] = {}
        for i, turns in enumerate(self.turns):
            for position, (turn, _) in enumerate(turns, self.depth):
                postings[position, turn] = postings.get((position, turn), 0) | 1 << i
            end = self.depth + len(turns)
            ended[end] = ended.get(end, 0) | 1 << i
        first = self.depth
        stack = [(self.node, first, self.words, (1 << len(self.ids)) - 1)]
        while stack:
            node, depth, words, members = stack.pop()
            ends = members & ended.get(depth, 0)
            if open_end and ends:
                self.node, self.depth, self.words = node, depth, words
                return
            rest, children = members ^ ends, []
            while rest:
                turn, size = self.turns[(rest & -rest).bit_length() - 1][depth - first]
                child = rest & postings[depth, turn]
                rest ^= child
                children.append((xxhash.xxh3_128_digest(node + turn), depth + 1, size, child))
            yield (self.number, self.place, node, depth, members.bit_count(), words,
                   self.ids[(members & -members).bit_length() - 1], bool(children),
                   self.members(ends) if ends else None)
            self.place += 1
            stack += reversed(children)

    def members(self, bits: int) -> bytes:
        """Ids of the conversations in a bitmap, ascending, 8 bytes each."""
        raw = np.frombuffer(bits.to_bytes(-(-len(self.ids) // 8), "little"), np.uint8)
        return np.array(self.ids, "<i8")[np.unpackbits(raw, bitorder="little")[:len(self.ids)] == 1].tobytes()


def block_nodes(rows: Iterator[tuple], first: int, most_conversations: int = BLOCK_CONVERSATIONS,
                most_turns: int = BLOCK_TURNS) -> Iterator[tuple]:
    """Parts of nodes from turns (conv_id, hash or null, words) sorted by conversation and
    position; blocks are numbered from ``first``."""
    block = Block(first)
    for conv_id, turn, words in rows:
        if not block.ids or block.ids[-1] != conv_id:
            if len(block.ids) == most_conversations or block.size >= most_turns or block.place:
                yield from block.nodes()
                block = Block(block.number + 1)
            block.ids.append(conv_id)
            block.turns.append([])
        if turn is None:
            continue
        if block.size >= most_turns:
            if len(block.ids) > 1:  # the others make a block without this conversation
                alone = Block(block.number + 1)
                alone.ids, alone.turns = [block.ids.pop()], [block.turns.pop()]
                alone.size = len(alone.turns[0])
                yield from block.nodes()
                block = alone
            if block.size >= most_turns:
                yield from block.nodes(open_end=True)
                block.turns, block.size = [[]], 0
        block.turns[-1].append((turn, words))
        block.size += 1
    if block.ids:
        yield from block.nodes()


def subtree_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What each block adds to its nodes, from their parts in reverse order: children come
    before their parent and wait for it."""
    waiting: dict[int, list[tuple]] = {}  # by depth: row up to the parent, owned, and its sums
    current = None

    def finish(depth: int, parent: int | None) -> Iterator[tuple]:
        for head, n, _, sums, ends in waiting.pop(depth, []):
            yield (*head, parent, n, *sums, ends)

    for block, node, depth, n, words, conv_id, owned, leaf, ends in rows:
        if block != current:
            yield from finish(0, None)
            current = block
        below = waiting.get(depth + 1, [])
        sums = (sum(owned for _, _, owned, _, _ in below),
                int(owned and leaf) + sum(sums[1] for _, _, _, sums, _ in below),
                (n - owned) * words + sum(sums[2] for _, _, _, sums, _ in below))
        yield from finish(depth + 1, conv_id)
        waiting.setdefault(depth, []).append(((node, block, conv_id, depth), n, owned, sums, ends))
    yield from finish(0, None)


def merge_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Whole nodes from their blocks' sums, sorted by node and block.  The ids of the
    conversations that end at a node run through its digest block by block."""
    current, fixed, sums, digest, comma = None, (), [0] * 4, hashlib.sha256(), b""
    for node, _, conv_id, depth, parent, n, children, leaves, saved, ends in rows:
        if node != current:
            if current is not None:
                yield (*fixed, *sums, digest.hexdigest())
            current, fixed, sums, digest, comma = node, (conv_id, depth, parent), [0] * 4, hashlib.sha256(), b""
        sums = [a + b for a, b in zip(sums, (n, children, leaves, saved), strict=True)]
        if ends:
            digest.update(comma + ",".join(map(str, np.frombuffer(ends, "<i8").tolist())).encode())
            comma = b","
    if current is not None:
        yield (*fixed, *sums, digest.hexdigest())


def prefix_tree(work: Workspace, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; several of the same number follow in a fixed
    order, and repeated rows are turns of their own.  A null role or text is empty.  Rows
    without a conv_id are left out.  ``conversations`` (conv_id) may name conversations that
    have no turns; they end at the root.  Other columns are ignored, and without
    conversations there are no nodes.

    Returns per node: conv_id, its smallest conversation; depth, its turns; parent_conv_id;
    n_convs, n_children and n_leaves below it (itself if childless); saved_tokens, the words
    saved in its subtree by storing each node's last turn once; and ends_sha256, the SHA-256
    of the ascending ids, joined by commas, of conversations that end there.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("hash"),
        word_count(text).alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long")), allowMissingColumns=True)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(block_nodes(read_rows(batches), TaskContext.get().partitionId() << 33), PARTS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(subtree_sums(read_rows(batches)), SUMS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(merge_parts(read_rows(batches)), NODES)

    ordered = rows.repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "hash")
    parts = work.store(ordered.select("conv_id", "hash", "words").mapInArrow(index, PARTS), "parts")
    same = Window.partitionBy("node")
    owned = parts.select(
        "block", "place", "node", "depth", "n", "words", F.min("conv_id").over(same).alias("conv_id"),
        (F.min("block").over(same) == F.col("block")).alias("owned"),
        (~F.max("inner").over(same)).alias("leaf"), "ends")
    sums = owned.repartition("block").sortWithinPartitions("block", F.desc("place")).drop("place").mapInArrow(
        add_up, SUMS)
    return sums.repartition("node").sortWithinPartitions("node", "block").mapInArrow(merge, NODES)
