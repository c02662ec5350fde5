"""The prefix tree against one built turn by turn in memory; all conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from flightwx.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    def words(node):
        return len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    return sorted((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
                   sum(not children[x] for x in below(node)), sum((len(members[x]) - 1) * words(x) for x in below(node)),
                   hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    texts = ["", "a", "a b", "ü  c\td", "hello there"]
    return {rng.randrange(-50, 10**6): [(rng.choice(["user", "", "tool"][:1 + (d > 2)]), rng.choice(texts[:2 + d]))
                                         for d in range(rng.randrange(7))] for _ in range(count)}


@pytest.mark.parametrize("conversations, turns", [(2048, 1 << 16), (3, 1 << 16), (5, 4), (1, 1), (100, 7)])
def test_parts_of_blocks_add_up_to_the_tree(conversations, turns):
    rows = made_up(1, 60) | {7: [("user", "a")] * 30, 8: [("user", "a")] * 29}
    flat = [(i, f"{len(role)}:{role}{text}".encode(), tree_words(text)) for i, t in sorted(rows.items())
            for role, text in t]
    flat = sorted(flat + [(i, None, None) for i in rows], key=lambda r: (r[0], r[1] is not None))
    parts = list(tree.block_nodes(iter(flat), 5, conversations, turns))
    nodes = defaultdict(list)
    for part in parts:
        nodes[part[2]].append(part)
    owned = [(*p[:1], *p[2:6], min(q[6] for q in nodes[p[2]]), p[0] == min(q[0] for q in nodes[p[2]]),
              not any(q[7] for q in nodes[p[2]]), p[8], p[1]) for p in parts]
    owned.sort(key=lambda r: (r[0], -r[-1]))
    sums = sorted(tree.subtree_sums(r[:-1] for r in owned), key=lambda r: r[:2])
    assert sorted(tree.merge_parts(iter(sums)), key=str) == sorted(expected_nodes(rows), key=str)


def tree_words(text: str) -> int:
    return len(text.split())


def test_tree_of_a_table_with_odd_rows(spark, work):
    rows = made_up(2, 300)
    flat = [(i, at, role, text, "x", 1) for i, turns in rows.items() for at, (role, text) in enumerate(turns)]
    flat += [(None, 0, "user", "no id", None, None)]
    flat += [(-99, None, None, None, "x", 1), (-99, 3, "user", "a", "x", 1), (-99, 3, "user", "a", "x", 1)]
    rows[-99] = [("", ""), ("user", "a"), ("user", "a")]
    ids = spark.createDataFrame([(i,) for i in rows] + [(None,)], "conv_id long")
    found = tree.prefix_tree(work, spark.createDataFrame(flat, SCHEMA).repartition(5), ids)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_nodes(rows), key=str)
    empty = spark.createDataFrame([], SCHEMA)
    assert tree.prefix_tree(work, empty).count() == 0
    assert [tuple(r)[:7] for r in tree.prefix_tree(work, empty, ids.limit(1)).collect()][0][1:] == (0, None, 1, 0, 1, 0)
