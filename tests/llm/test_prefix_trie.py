"""The trie of conversation beginnings against one that plain loops build. All conversations are made up."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from lotwatch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def wanted(talks: dict[int, list[tuple[str, str]]]) -> collections.Counter:
    members = collections.defaultdict(list)
    for conv_id, talk in talks.items():
        for k in range(len(talk) + 1):
            members[tuple(talk[:k])].append(conv_id)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, ids in members.items():
        for k in range(len(path) + 1):
            leaves[path[:k]] += not children[path]
            saved[path[:k]] += (len(ids) - 1) * (len(path[-1][1]) if path else 0)
    rows = collections.Counter()
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[(min(ids), len(path), parent, len(ids), children[path], leaves[path], saved[path], digest)] += 1
    return rows


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_trie_equals_plain_loops(spark, shard):
    rng = random.Random(shard)
    turns = [("user", "hello"), ("user", "hi ü"), ("assistant", "yes"), ("assistant", ""), ("user", "more")]
    talks: dict[int, list[tuple[str, str]]] = {}
    for conv_id in rng.sample(range(-50, 5000), 150):
        talks[conv_id] = [turns[min(rng.randrange(6), 4)] for _ in range(rng.choice([0, 1, 2, 3, 4, 6]))]
    for conv_id in range(6000, 6080):  # one conversation that many repeat
        talks[conv_id] = [turns[0], turns[2], turns[4]]
    talks[7000] = [turns[0]] * 300
    rows = [(c, k, role, text, 7, "own") for c, talk in talks.items() for k, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(c,) for c in talks], "conv_id long"), shard)
    assert collections.Counter(map(tuple, got.collect())) == wanted(talks)


def test_trie_of_odd_turns(spark):
    rows = [(1, None, None, None, 0, ""), (1, 0, "user", "b", 0, ""), (1, 0, "user", "b", 0, ""), (2, 5, "", "", 0, ""), (None, 1, "user", "x", 0, "")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert collections.Counter(map(tuple, got.collect())) == wanted({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
