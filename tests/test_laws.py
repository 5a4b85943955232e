"""Merging, partitioning and counting laws on the test tables."""

import pytest

from tallyspark.functions.text import tokenize
from tallyspark.operators.aggregate import merge_counts, merge_means
from tallyspark.plans import partials
from tallyspark.plans.tables import table


def test_merging_merged_splits_gives_the_whole(spark, sf001):
    parts = table(spark, sf001, "partial_means")
    whole = {r.key: (r.average, r.n) for r in partials.merge_partial_means(parts).collect()}
    halves = [partials.merge_partial_means(parts.filter(cond)) for cond in ["shard_id % 2 = 0", "shard_id % 2 = 1"]]
    again = {r.key: (r.average, r.n) for r in merge_means(halves[0].unionByName(halves[1]), "key").collect()}
    assert whole.keys() == again.keys()
    for k, (avg, n) in whole.items():
        assert again[k][1] == n
        assert (avg is None and again[k][0] is None) or again[k][0] == pytest.approx(avg, rel=1e-12)


def test_rounds_equal_one_merge(spark, sf001, tmp_dir):
    parts = table(spark, sf001, "partial_means")
    whole = {r.key: (r.average, r.n) for r in partials.merge_partial_means(parts).collect()}
    rounds = partials.merge_means_by_rounds(spark, parts, f"{tmp_dir}/rounds", fan_in=3)
    got = {r.key: (r.average, r.n) for r in rounds.collect()}
    assert got.keys() == whole.keys()
    for k, (avg, n) in whole.items():
        assert got[k][1] == n and ((avg is None and got[k][0] is None) or got[k][0] == pytest.approx(avg, rel=1e-12))


def test_counts_merge_the_same_in_any_split(spark, sf001):
    parts = table(spark, sf001, "partial_counts")
    whole = {r.key: r.n for r in partials.merge_word_counts(parts).collect()}
    split = [merge_counts(parts.filter(f"shard_id % 3 = {i}"), "key") for i in range(3)]
    merged = merge_counts(split[0].unionByName(split[1]).unionByName(split[2]), "key")
    assert {r.key: r.n for r in merged.collect()} == whole
