"""The prefix trie compared with one made of dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def slow_trie(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                below[turns[:d - 1]].add(turns[:d])
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] += sum(saved[child] for child in below[node])
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(ids) if conversations[c] == node).encode()).hexdigest())
                  for node, ids in members.items())


@pytest.mark.parametrize("block", [16, 256, prefix_trie.BLOCK])
def test_trie_matches_dictionaries(spark, block):
    # Made-up chat turns: many conversations share their first ones, a third is all the same.
    rng = random.Random(block)
    turns = [("user", "a b c"), ("assistant", "a b c"), ("user", ""), ("", "x  y"), ("user", "ü")]
    conversations = {i: (turns[0], turns[1], turns[3]) if i % 3 == 0 else tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 3, 4, 7]))) for i in range(500)}
    conversations[501] = tuple(turns[0] for _ in range(400))
    conversations[502] = conversations[501][:300]
    rows = [(c, None if i == 0 else i * 3, r or None, t or None, "clash") for c, own in conversations.items() for i, (r, t) in enumerate(own)]
    rng.shuffle(rows)
    rows += [(None, 1, "user", "belongs to no conversation", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").withColumn("sums", F.lit(1))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(table, ids, block)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(slow_trie(conversations), key=lambda r: r[:2])


def test_repeated_rows_and_empty_table(spark):
    # Made-up chat turns.
    long = "word " * 500_000
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", long)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r[:2]: r[2:7] for r in map(tuple, prefix_trie.prefix_trie(table).collect())}
    assert got == {(1, 0): (None, 2, 1, 2, 1), (1, 1): (1, 2, 2, 2, 1), (1, 2): (1, 1, 0, 1, 0), (2, 2): (1, 1, 0, 1, 0)}
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
