"""Shared beginnings against a plain walk. The conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

from lunchlens.llm.prefix_tree import shared_beginnings

SCHEMA = "conv_id long, turn int, role string, text string"


def plain(conversations):
    nodes, kids, below, rows = defaultdict(list), defaultdict(set), {}, []
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
            if d:
                kids[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    for node in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves, saved = sum(below[k][0] for k in kids[node]) or 1, own + sum(below[k][1] for k in kids[node])
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(nodes[node]) if len(conversations[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        rows.append((min(nodes[node]), len(node), parent, len(nodes[node]), len(kids[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(turns, ids=None):
    return sorted((tuple(r) for r in shared_beginnings(turns, ids).collect()), key=str)


def test_equals_a_plain_walk(spark):
    rng = random.Random(1)
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(["hei", "älä", ""])) for _ in range(rng.randrange(5))] for c in [-7, *range(60), 70_000, 10**12]}
    conversations[61] = [("user", "hei")] * 40  # a long one
    conversations |= {c: conversations[61][:20] for c in range(200, 260)}  # a common one, which 61 goes on from
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(turns, ids) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, 2, "b", "later"), (1, None, "a", "first"), (1, 2, "b", "later"), (None, 0, "a", "nobody"), (2, 0, None, None)]
    want = plain({1: [("a", "first"), ("b", "later"), ("b", "later")], 2: [("", "")]})
    assert found(spark.createDataFrame(rows, SCHEMA)) == want
    assert found(spark.createDataFrame([], SCHEMA)) == []
