"""The prefix tree of conversations against plain Python.  All chat turns are made up for these tests."""

import hashlib
import random

from graphloom.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(talks):
    """Every node as a row, for ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        leaves = sum(not any(len(x) == len(other) + 1 and x[: len(other)] == other for x in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(node)))
        rows.append(
            (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        )
    return rows


def test_trie_equals_brute_force(spark):
    pick = random.Random(6)
    talks = {}
    for i in range(260):
        conv = i if i < 200 else i * 1500  # several shards, and some with a single conversation
        talks[conv] = [(pick.choice(["user", "assistant"]), pick.choice(["", "hello", "hello there", "a  b\tc"])) for _ in range(pick.randint(0, 5))]
    talks |= {5000 + i: [("user", "the same"), ("assistant", "for all")] for i in range(1500)}
    talks[-7] = [("user", "on and on")] * 120
    rows = [(c, n - 1 if n else None, role or None, text or None) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "whose?")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert sorted(map(str, (tuple(r) for r in prefix_trie(turns, ids).collect()))) == sorted(map(str, expected(talks)))


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA)).orderBy("depth").collect()
    assert [tuple(r)[:7] for r in trie] == [(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
