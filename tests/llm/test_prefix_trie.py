"""The conversations' prefix trie, compared with brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tickmetrics.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, ends string"


def slow_trie(conversations: dict[int, list[tuple[str, str]]]):
    nodes, children = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            nodes[tuple(conversations[i][:depth])].append(i)
    for node in filter(None, nodes):
        children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node, members in sorted(nodes.items(), key=lambda item: -len(item[0])):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i in members if len(conversations[i]) == len(node))
        parent = nodes[node[:-1]][0] if node else None
        shape = (len(members), len(children[node]), leaves[node], saved[node])
        out.append((members[0], len(node), parent, *shape, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda row: row[:2])


def found(turns, conversations=None):
    return sorted(map(tuple, prefix_trie.prefix_trie(turns, conversations).collect()), key=lambda row: row[:2])


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: many conversations share their first ones, some are equal, one is long."""
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "hello ü"), ("assistant", "hi"), ("", ""), ("u", "serhi")]
    out = {i * 3: [turns[0], *(rng.choice(turns) for _ in range(rng.randrange(5)))] for i in range(150)}
    return out | {7: [turns[3]] * 400, 2**60 + 1: [turns[1]], 2**60 + 2: [turns[1]], 11: [("x", "alone")]}


@pytest.mark.parametrize("shard", [3, 4_096])
def test_trie_equals_brute_force(spark, conversations, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rows = [(i, at or None, role or None, text or None, 1, "e") for i, own in conversations.items() for at, (role, text) in enumerate(own)]
    random.Random(4).shuffle(rows)
    without = spark.createDataFrame([(5,), (0,), (10**6,), (None,)], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "a", "b", 0, "")], SCHEMA).repartition(5)
    assert found(turns) == slow_trie(conversations)
    assert found(turns, without) == slow_trie(conversations | {5: [], 10**6: []})


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "a", "b", 0, "")] * 2 + [(2, 0, "a", "b", 0, "")], SCHEMA)
    assert found(turns) == slow_trie({1: [("a", "b")] * 2, 2: [("a", "b")]})


def test_no_conversations(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
