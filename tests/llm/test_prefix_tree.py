"""Tree of shared openings against a plain version; the turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from telemetra.llm.prefix_tree import prefix_tree, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_tree(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) if below else 1
        words = len(node[-1][1].replace("\v", " ").split()) if node else 0
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * words
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
                                               .encode()).hexdigest()) for node, ids in members.items())


def tree(conversations):
    rows = [tuple(row) for row in prefix_tree(conversations).collect()]
    return sorted(rows, key=lambda row: row[:2])


def rows_of(conversations):
    return [(conv_id, i, role, text) for conv_id, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_tree_equals_plain_version_across_blocks(spark, block):
    rng = random.Random(block)
    said = [("user", "hi"), ("user", "hi there you"), ("bot", "hi"), ("", ""), ("bot", "two\vwords")]
    conversations = {i: rng.choices(said, k=rng.randrange(1, 6)) for i in range(300)}
    conversations |= {i: [("user", "the same")] * 3 for i in range(1000, 1200)}
    conversations[5000] = [("user", "long")] * 700
    conversations[5001] = [("user", "long")] * 701
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        got = tree(turn_lists(spark.createDataFrame(rows_of(conversations), SCHEMA)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(plain_tree(conversations), key=lambda row: row[:2])


def test_order_nulls_and_repeated_turns(spark):
    rows = [(1, 2, "bot", "b"), (1, None, None, None), (2, 7, "", ""), (2, 9, "bot", "b"), (3, 1, "", ""), (3, 1, "", ""),
            (None, 1, "user", "nobody")]
    made = {1: [("", ""), ("bot", "b")], 2: [("", ""), ("bot", "b")], 3: [("", ""), ("", "")]}
    assert tree(turn_lists(spark.createDataFrame(rows, SCHEMA))) == sorted(plain_tree(made), key=lambda row: row[:2])


def test_role_and_text_are_told_apart(spark):
    made = {1: [("a", "b:c")], 2: [("a:b", "c")], 3: [("", "ab:c")]}
    assert tree(turn_lists(spark.createDataFrame(rows_of(made), SCHEMA)))[0][3:5] == (3, 3)


def test_conversations_without_turns_and_empty_tables(spark):
    schema = "conv_id long, turns array<struct<key: string, words: int>>, depth int, key string"
    silent = spark.createDataFrame([(4, [], 1, "x"), (2, None, 1, "x")], schema)
    assert tree(silent) == plain_tree({4: [], 2: []})
    assert tree(silent.limit(0)) == []
    assert turn_lists(spark.createDataFrame([], SCHEMA)).count() == 0
