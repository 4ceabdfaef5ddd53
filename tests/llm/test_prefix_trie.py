"""Conversations here are made up for the tests."""

import hashlib
import random

import pytest

from ratepress.llm import prefix_trie

TURN = "conv_id long, turn long, role string, text string"


def brute(convs):
    """Nodes of the trie of {conv_id: [(role, text), ...]}, one dictionary entry for each prefix."""
    members, saved, leaves, children = {}, {}, {}, {}
    for c, line in convs.items():
        for d in range(len(line) + 1):
            members.setdefault(tuple(line[:d]), []).append(c)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, own in members.items():
        for d in range(len(node) + 1):
            up = node[:d]
            leaves[up] = leaves.get(up, 0) + (node not in children)
            if node:
                saved[up] = saved.get(up, 0) + (len(own) - 1) * len(node[-1][1].encode())
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children.get(node, 0),
                   leaves[node], saved.get(node, 0), hashlib.sha256(",".join(
                       str(c) for c in sorted(own) if len(convs[c]) == len(node)).encode()).hexdigest())
                  for node, own in members.items())


def rows_of(convs):
    return [(c, i, *said) for c, line in convs.items() for i, said in enumerate(line)]


@pytest.mark.parametrize("block", [1, 150, 1 << 22])
def test_equals_brute_force(spark, block):
    rng = random.Random(block)
    convs = {c: [("user" if i % 2 else "assistant", rng.choice(["a", "bé", "ccc", ""])) for i in range(rng.randint(0, 5))]
             for c in rng.sample(range(-50, 5000), 150)}
    convs |= {c: [("user", "hello"), ("assistant", "hello to you")] for c in range(6000, 6060)}  # a large group of copies
    convs |= {7000: [("user", "hello")] * 80, 7001: [("user", "hello")] * 80, 7002: [("user", "hello")] * 79}
    rows = rows_of(convs)
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURN)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, ids, block).collect()), key=lambda r: (r[:2], str(r)))
    assert got == sorted(brute(convs), key=lambda r: (r[:2], str(r)))


def test_odd_rows(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 5, "user", "x"), (1, 0, "user", "y"), (2, 0, "", ""),
                                   (None, 0, "user", "x"), (3, 1, "user", "x"), (3, 1, "user", "x")], TURN)
    want = brute({1: [("", ""), ("user", "y"), ("user", "x")], 2: [("", "")], 3: [("user", "x")] * 2})
    key = lambda r: (r[:2], str(r))
    assert sorted((tuple(r) for r in prefix_trie.prefix_trie(turns).collect()), key=key) == sorted(want, key=key)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    alone = prefix_trie.prefix_trie(turns.limit(0), spark.createDataFrame([(4,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == brute({4: [], 9: []})
