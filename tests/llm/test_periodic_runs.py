"""Periodic runs compared with a search of every start and period."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import periodic_runs


def slow_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            if end > start and length >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("seed", range(15))
def test_runs_match_a_full_search(seed):
    # Made-up words with planted runs, some of them inside longer ones.
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = rng.choices("ab" if seed % 3 == 0 else "abcdefgh", k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            part = rng.choices("abcdefghijkl", k=rng.randint(1, 40))
            if rng.random() < 0.3:
                part = part[:5] * 5 + part
            words += (part * 7)[:int(len(part) * rng.uniform(3.5, 7))] + rng.choices("abc", k=rng.randint(0, 5))
        texts.append(" ".join(words))
    for text, (words, runs) in zip(texts, periodic_runs.runs_in_texts(texts), strict=True):
        assert words == text.split() and [tuple(r) for r in runs.tolist()] == slow_runs(words)


def test_window_minimum():
    x = np.random.default_rng(1).integers(0, 9, 50).astype(np.uint64)
    for width in (1, 2, 7, 50):
        assert periodic_runs.window_min(x, width).tolist() == [min(x[i:i + width]) for i in range(51 - width)]


def test_odd_documents(spark):
    # Made-up texts; the last one is several MB long.
    long = " ".join(f"w{i % 100_000}" for i in range(420_000)) + " x" * 300_000
    rows = [(1, None), (2, ""), (None, "a " * 6), (3, "\x1c \tb\nb b b b b c"), (3, "\x1c \tb\nb b b b b c"), (4, "a b c"), (5, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"runs": F.lit(1), "doc": F.lit("clash"), "n_words": F.lit(0)})
    got = sorted(map(tuple, periodic_runs.periodic_runs(docs).select("doc", "n_words", "runs", F.length("collapsed")).collect()), key=repr)
    assert got == sorted([(1, 0, [], 0), (2, 0, [], 0), (None, 6, [(0, 6, 1)], 1), (3, 8, [(1, 6, 1)], 5), (3, 8, [(1, 6, 1)], 5),
                          (4, 3, [], 5), (5, 720_000, [(0, 420_000, 100_000), (420_000, 300_000, 1)], 688_891)], key=repr)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(digests[1]) == (1, 0, None, None, None, None, empty, empty)
    assert tuple(digests[None])[1:6] == (1, 0, 6, 1, 6000)
    assert digests[None].runs_sha256 == hashlib.sha256(b"0,6,1\n").hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
