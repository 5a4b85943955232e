"""Near copies, near vectors and their components against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import near_copies, near_vectors
from tallyspark.operators.components import components
from tallyspark.session import stored


def groups(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(i, i + 1) for i in range(100, 130)] + [(200, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [(a, b) for a, b in links if a != b]
    assert got == groups({i for link in links for i in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_known_components_cost_no_further_round(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (40, 35)], "a long, b long")
    known = stored(components(links), "known")
    written = []
    monkeypatch.setattr("tallyspark.operators.components.stored", lambda df, name: written.append(name) or stored(df, name))
    assert sorted(components(known.toDF("a", "b")).collect()) == sorted(known.collect())
    assert len(written) == 1


def texts():
    """Invented words: 12 copies of one text with a word changed in each, a
    pair of exact copies, unrelated texts and odd rows."""
    rng = random.Random(5)

    def word():
        return "".join(rng.choices("abcdefgh", k=6))

    base = [word() for _ in range(200)]
    rows = [(i, " ".join([*base[:i * 9], word(), *base[i * 9 + 1:]])) for i in range(12)]
    rows += [(20 + i, " ".join(word() for _ in range(80))) for i in range(10)]
    return [*rows, (40, rows[15][1]), (50, None), (51, ""), (52, "one"), (53, "one"), (54, "x " * 5000)]


def test_near_copies(spark):
    docs = spark.createDataFrame(texts(), "doc_id long, text string").withColumn("doc", F.lit("clash"))
    got = {r.doc: (r.group_id, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert {i: g for i, (g, _) in got.items()} == groups(
        got, [*((0, i) for i in range(12)), (23, 40), (50, 51), (52, 53)])
    assert all(kept == (i == g) for i, (g, kept) in got.items())
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_copies_of_a_text_that_are_less_alike_among_themselves(spark):
    """Invented words: each copy is over 0.8 like the first text, most pairs of copies are not."""
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = [(500, " ".join(base))]
    for i in range(60):
        copy = list(base)
        for at in rng.sample(range(0, 300, 10), 5):
            copy[at] = f"new{i}x{at}"
        rows.append((i if i % 2 else 1000 + i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.group_id for r in near_copies.near_copies(docs).collect()} == {1}


@pytest.mark.parametrize("block", [near_copies.BLOCK, 50])
def test_pairs_among_texts_with_much_in_common(spark, monkeypatch, block):
    """Invented words: all texts share most of their words, and every two are near copies."""
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = random.Random(9)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(320)]
    rows = []
    for i in range(200):
        own = [f"own{i}x{k}" for k in range(40)]
        rows += [(i, " ".join(common + own)), (1000 + i, " ".join([*common, *own[:28], *(f"new{i}x{k}" for k in range(12))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc: r.group_id for r in near_copies.near_copies(docs).collect()}
    rarity = near_copies.word_rarity(docs)
    text, hashes, weight = near_copies.shingles([t for _, t in rows], rarity)
    sets = [(hashes[text == i], weight[text == i]) for i in range(len(rows))]
    links = [(rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(i) if near_copies.similarity(sets[i], sets[j]) >= 0.8]
    wanted = groups(got, links)
    assert len(set(wanted.values())) == 200
    assert sum(got[i] != wanted[i] for i in got) <= 2


def test_common_weights():
    rng = np.random.default_rng(3)
    sets = [(np.sort(rng.choice(400, 120, replace=False)).astype(np.uint64), rng.integers(1, 4, 120).astype(np.float32)) for _ in range(30)]
    text = np.repeat(np.arange(30), 120)
    common = near_copies.common_weights(text, *map(np.concatenate, zip(*sets)), 30, 12)
    whole = [w.sum() for _, w in sets]
    assert all(math.isclose(common[i, j] / (whole[i] + whole[12 + j] - common[i, j]), near_copies.similarity(sets[i], sets[12 + j]))
               for i in range(12) for j in range(18))


def test_weighted_similarity_is_estimated_by_samples():
    a, b = ([w for w in t.split()] for _, t in texts()[:2])
    rarity = np.ones(near_copies.WORD_BINS, np.float32)
    text, hashes, weight = near_copies.shingles([" ".join(a), " ".join(b)], rarity)
    one, two = ((hashes[text == i], weight[text == i]) for i in (0, 1))
    plain = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a, b)]
    assert math.isclose(near_copies.similarity(one, two), len(plain[0] & plain[1]) / len(plain[0] | plain[1]), rel_tol=1e-5)


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 7])
def test_near_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    base = rng.standard_normal(64)
    rows = [(base + 0.02 * rng.standard_normal(64)).tolist() for _ in range(30)] + rng.standard_normal((40, 64)).tolist()
    rows += [rows[0], rows[0], (3 * np.array(rows[1])).tolist()]
    good = len(rows)
    rows += [None, [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64, [], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    unit = np.array(rows[:good]) / np.linalg.norm(rows[:good], axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(rows))] == [*(close.sum(1) - 1), *[0] * 7]
    wanted = groups(range(len(rows)), zip(*map(np.ndarray.tolist, np.nonzero(close))))
    assert {i: r.component_id for i, r in got.items()} == wanted
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 3, 16, 64, 300])
@pytest.mark.parametrize("cosine", [0.9, 0.92, 0.95])
@pytest.mark.parametrize("code", [64, 256])
def test_isolated_near_vectors_meet_in_a_filter(size, cosine, code):
    one, two = np.random.default_rng(size + 1).standard_normal((2, 400, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two -= (one * two).sum(1, keepdims=True) * one
    two = cosine * one + math.sqrt(1 - cosine**2) * two / np.linalg.norm(two, axis=1, keepdims=True)
    met = [len(np.intersect1d(a, b)) > 0 for a, b in zip(*(near_vectors.filters_of(v, code) for v in (one, two)))]
    assert np.mean(met) >= 0.96


def test_more_vectors_get_more_filters():
    assert [near_vectors.code_size(n) for n in (0, 1, 65_536, 65_537, 262_144, 1_000_000, 10**12)] == [64, 64, 64, 128, 128, 256, 4096]
    vectors = np.random.default_rng(3).standard_normal((500, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    kept = [sum(map(len, near_vectors.filters_of(vectors, code))) for code in (64, 256)]
    assert kept[1] < 2 * kept[0]  # of 16 times as many filters
    # The last filter and the largest block numbers still fit in one key.
    assert (near_vectors.TURNS * near_vectors.LARGEST_CODE**2 << 2 * near_vectors.PAIR_BITS) < 2**63


def test_links_with_more_filters(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CODE_ROWS", 20)
    test_isolated_near_vectors_are_linked(spark)


def test_isolated_near_vectors_are_linked(spark):
    """Every vector has one near copy, at cosines from 0.9 to 0.95."""
    random = np.random.default_rng(4)
    one, two = random.standard_normal((2, 400, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two -= (one * two).sum(1, keepdims=True) * one
    cosine = random.uniform(0.9, 0.95, (400, 1))
    two = cosine * one + np.sqrt(1 - cosine**2) * two / np.linalg.norm(two, axis=1, keepdims=True)
    rows = np.r_[one, two]
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    links = sum(r.n_links for r in near_vectors.near_vectors(frame).collect())
    wanted = (rows @ rows.T >= near_vectors.SIMILAR).sum() - len(rows)
    assert 0.97 * wanted <= links <= wanted
