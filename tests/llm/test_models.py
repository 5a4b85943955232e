"""Whole document tables compared with plain Python versions of each job."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyspark.llm import fingerprints, mixing, quality, secrets, sharding


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, base):
    return {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def test_secret_spans(spark, base, docs):
    patterns = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
                ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    got = {r.doc_id: r for r in secrets.document_secrets_table(spark, base).collect()}
    assert got.keys() == docs.keys()
    for i, r in got.items():
        found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(patterns)
                 for m in pattern.finditer(docs[i].text or "") if len(m[group]) >= least]
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        counts = Counter(kind for _, _, kind, _ in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s.split(":")[0] in secrets.BASE] == spans


def test_targets_of_the_mix(spark, base, docs):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    sources = Counter()
    for i, r in docs.items():
        sources[r.source] += size[i]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    # Water rises at the pace of the weights until all of it is dealt.
    low, high = 0.0, 2.0 * sum(sources.values())
    for _ in range(200):
        level = (low + high) / 2
        dealt = sum(min(weight[s] * level, 2 * n) for s, n in sources.items())
        low, high = (level, high) if dealt < 1.5 * sum(sources.values()) else (low, level)
    taken = Counter()
    for r in mixing.document_mix_table(spark, base).collect():
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], sources[source]) and r.taken <= 2 * r.size
        assert math.isclose(r.target, min(weight[source] * low, 2 * sources[source]), rel_tol=1e-9, abs_tol=1e-6)
        taken[source] += r.taken
        sources[source, "target"] = r.target
    assert all(abs(taken[s] - sources[s, "target"]) <= 1 for s in order)


def test_shards_of_documents(spark, base, docs):
    rows = sharding.document_shards_table(spark, base).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    largest, ideal = max(r.size for r in rows), sum(sizes.values()) / 40
    assert all(0 <= s < 40 for s in sizes) and all(abs(sizes[s] - ideal) <= largest + 0.002 * ideal for s in range(40))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_entropy_and_leading_windows(docs):
    for text in sorted({r.text or "" for r in docs.values()}, key=len)[::20]:
        data = np.frombuffer(text[:3000].encode(), np.uint8)
        if len(data) < fingerprints.WINDOW:
            continue
        windows = np.lib.stride_tricks.sliding_window_view(data, fingerprints.WINDOW)
        wanted = [-sum(n / len(w) * math.log2(n / len(w)) for n in Counter(w.tolist()).values()) for w in windows]
        assert np.allclose(fingerprints.entropies(data), wanted, atol=1e-4)
        # The leader of a run of windows is the least of the ranks that each has on its own.
        alone = np.array([fingerprints.leading_ranks(w)[0] for w in windows])
        reach = 2 ** int(math.log2(min(fingerprints.AROUND, len(alone))))
        assert (fingerprints.leading_ranks(data) == [alone[i:i + reach].min() for i in range(len(alone) - reach + 1)]).all()


def test_likeness_follows_shared_passages():
    # Made-up texts that share a growing part.
    rng = np.random.default_rng(5)
    one, two = (rng.choice(list(b"aeinrst  "), 20_000).astype(np.uint8) for _ in range(2))
    def likeness(share):
        mixed = np.r_[one[:int(share * len(one))], two[int(share * len(one)):]]
        return fingerprints.likeness(*(fingerprints.fingerprint(fingerprints.leading_ranks(x)) for x in (one, mixed)))

    found = [likeness(share) for share in (0, 0.25, 0.5, 0.75, 1)]
    assert found == sorted(found) and found[0] < 0.15 and found[4] == 1 and 0.35 < found[2] < 0.75


def test_scores_of_the_discriminant(spark):
    # Made-up statistics of two classes, scored by the textbook formula.
    d, rng = len(quality.STATISTICS), np.random.default_rng(6)
    groups = [rng.standard_normal((n, d)) @ rng.standard_normal((d, d)) + shift for n, shift in ((80, 0), (120, 1))]
    rows = [(x.tolist(), label) for label, group in enumerate(groups) for x in group]
    model = quality.fit(spark.createDataFrame(rows, "stats array<double>, label int"), to_pooled=0.1, to_identity=0.02)
    covariances = [np.cov(g.T, bias=True) for g in groups]
    pooled = 0.4 * covariances[0] + 0.6 * covariances[1]
    every, densities = np.concatenate(groups), []
    for group, covariance, prior in zip(groups, covariances, (0.4, 0.6)):
        shrunk = 0.9 * covariance + 0.1 * pooled
        shrunk = 0.98 * shrunk + 0.02 * np.trace(shrunk) / d * np.eye(d)
        apart = every - group.mean(0)
        distance = (apart @ np.linalg.inv(shrunk) * apart).sum(1)
        densities.append(math.log(prior) - 0.5 * np.linalg.slogdet(shrunk)[1] - 0.5 * distance)
    assert np.allclose(model.score(every), 1 / (1 + np.exp((densities[0] - densities[1]) / d)), atol=1e-9)
