"""The prefix trie against a plain one; all chat turns are made up for the tests."""

import hashlib
import random

import pytest

from ledgerloom.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int"


def plain_trie(conversations):
    """All nodes of a dictionary of turn lists, each total summed over every node below."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), sum(p != () and p[:-1] == prefix for p in members),
                     sum(p not in inner for p in below), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def built(spark, conversations, task_turns):
    turns = [(c, k, *turn, 0) for c, own in conversations.items() for k, turn in enumerate(own)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame(turns, SCHEMA), ids, task_turns)
    rows = prefix_trie.with_members_digest(nodes, ends).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("task_turns", [4, 1000])
def test_totals_equal_a_plain_trie(spark, task_turns):
    draw = random.Random(task_turns)
    talks = {}
    for conv in range(40):
        start = draw.choice(list(talks.values())) if talks and draw.random() < 0.7 else []
        talks[conv] = start[:draw.randrange(6)] + [(draw.choice(["user", "bot"]), draw.choice(["", "a", "hé", "漢字"])) for _ in range(draw.randrange(5))]
    talks[50] = []
    talks |= {60 + k: talks[3] for k in range(20)}
    talks[90] = [("user", "on")] * 40  # one long conversation
    assert built(spark, talks, task_turns) == plain_trie(talks)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "x"), (2, 1, "", ""), (2, 3, "user", "b")]
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA))
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in nodes.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 1)]
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0


def test_centroids_add_up_a_long_path():
    n = 3000
    totals = prefix_trie.split_component([k - 1 for k in range(n)], list(range(n, 0, -1)), [(1,)] * n)
    assert totals == [[n - k] for k in range(n)]
