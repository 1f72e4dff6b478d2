"""The tree of conversation beginnings against a direct computation.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from almanac.llm.prefix_tree import prefix_tree, prefixes, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth int"


def conversations_of(rows, silent=()):
    found = {conv: [] for conv in silent}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    return {conv: tuple(turn[2:] for turn in sorted(turns)) for conv, turns in found.items()}


def plain_tree(convs):
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, here in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(here) - 1) * words
    rows = []
    for node, here in members.items():
        ends = ",".join(str(c) for c in sorted(here) if len(convs[c]) == len(node))
        rows.append((min(here), len(node), min(members[node[:-1]]) if node else None, len(here), children[node],
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


def random_rows(rng):
    rows = []
    for conv in [*range(-3, 60), 10**12]:
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            text = rng.choice(["a b", "a b", "a b", "c\x0bd e", "", None])
            rows.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", "user", None]), text, 0, 0))
    for conv in (100, 101, 102):  # long chains that part late, or end on the way
        rows += [(conv, turn, "user", f"turn {turn}", 0, 0) for turn in range(150 if conv < 102 else 77)]
    rows += [(101, 150, "user", "one more", 0, 0), *rows[5:9], (None, 0, "user", "of no conversation", 0, 0)]
    rng.shuffle(rows)
    return rows


def test_tree_equals_a_direct_computation(spark):
    rows = random_rows(random.Random(12))
    table = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(7,), (500,), (501,), (None,)], "conv_id long")
    got = sorted((tuple(r) for r in prefix_tree(table, conversations=silent).collect()), key=lambda row: row[:2])
    assert got == plain_tree(conversations_of(rows, [7, 500, 501]))


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert prefix_tree(none).count() == 0
    row = prefix_tree(none, conversations=some).collect()
    assert [tuple(r) for r in row] == plain_tree({2: (), 4: ()})


def test_one_conversation_over_many_partitions(spark):
    rows = [(conv, turn, "user", str(turn % 7), 0, 0) for conv, size in ((1, 3), (2, 900), (3, 900), (4, 2)) for turn in range(size)]
    steps = prefixes(spark.createDataFrame(rows, SCHEMA).repartition(5), ["turn"]).collect()
    nodes = {(r.conv_id, r.depth): (r.node, r.parent) for r in steps}
    assert len(nodes) == len(rows)
    for (conv, depth), (node, parent) in nodes.items():
        assert node == nodes[3, depth][0]
        assert parent == (nodes[conv, depth - 1][0] if depth > 1 else (0, 0))
    assert len({node for node, _ in nodes.values()}) == 900


def test_totals_of_random_trees(spark):
    rng = random.Random(3)
    parent, depth = [None], [0]
    for i in range(1, 700):
        parent.append(i - 1 if rng.random() < 0.9 else rng.randrange(i))
        depth.append(depth[parent[i]] + 1)
    want = [i % 5 for i in range(700)]
    for i in range(699, 0, -1):
        want[parent[i]] += want[i]
    name = lambda i: None if i is None else (i, -i)
    rows = [(name(i), name(parent[i]), depth[i], i % 5) for i in range(700)]
    node = "struct<a: long, b: long>"
    totals = subtree_totals(spark.createDataFrame(rows, f"node {node}, parent {node}, depth long, size long"), ["size"])
    assert {r.node.a: r.size for r in totals.collect()} == dict(enumerate(want))
