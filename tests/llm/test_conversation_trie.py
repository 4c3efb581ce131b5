"""The tree of shared openings against one built in plain Python, on conversations made up for these tests."""

import hashlib
import random

from tablecraft.llm.conversation_trie import prefix_tree


def plain_tree(turns, ids):
    talks = {i: [] for i in ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((-1 if turn is None else turn, role or "", text or ""))
    talks = {i: tuple((role, text) for _, role, text in sorted(rows)) for i, rows in talks.items()}
    members = {}
    for i in sorted(talks):
        for depth in range(len(talks[i]) + 1):
            members.setdefault(talks[i][:depth], []).append(i)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in convs if len(talks[i]) == len(node))
        found.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_tree_equals_a_plain_one(spark):
    rng = random.Random(6)
    turns = [(rng.choice([None, *range(60)]), turn, rng.choice(["user", "user", None]), rng.choice(["a", "é", "", None])) for turn in [None, 0, 1, 2, 3, 3] for _ in range(50)]
    ids = [*range(70), 3, None]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn int, role string, text string, path string")
    found = [tuple(r) for r in prefix_tree(frame, spark.createDataFrame([(i,) for i in ids], "conv_id bigint")).collect()]
    expected = plain_tree(turns, [i for i in ids if i is not None])
    assert len(found) == len(expected) and set(found) == expected
    assert {tuple(r) for r in prefix_tree(frame).collect()} == plain_tree(turns, [])


def test_without_conversations_there_is_no_node(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
