"""Approximate aggregates stay within their stated error."""

import re

from pyspark.sql import functions as F

from tallyspark.operators.approx import heavy_hitters
from tallyspark.plans import logs, meteorites, prices
from tallyspark.plans.tables import table


def test_heavy_hitters_on_a_skewed_key(spark):
    # made-up keys: one key holds a third of the rows, the rest are spread thin
    rows = spark.range(0, 90000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("k")
    ).repartition(7)
    got = {r.k: r.estimated_count for r in heavy_hitters(rows, "k", k=5, capacity=200).collect()}
    exact = {r.k: r["count"] for r in rows.groupBy("k").count().collect()}
    bound = 90000 / 201
    assert "hot" in got
    for key, est in got.items():
        assert exact[key] - bound <= est <= exact[key]


def test_approx_top_urls_error(spark, sf001):
    log = table(spark, sf001, "access_log")
    exact = {r.url: r.access_count for r in logs.url_counts(log).collect()}
    n = sum(exact.values())
    got = {r.url: r.estimated_count for r in logs.approx_top_urls(log).collect()}
    assert len(got) == 20
    assert all(abs(exact[u] - c) <= 0.001 * n for u, c in got.items())
    least = min(got.values())
    assert all(u in got or c - 0.001 * n <= least for u, c in exact.items())


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    slack = max(1, 0.01 * n)
    return below - slack <= q * n <= at_most + slack


def test_quantiles_are_members_within_rank_error(spark, sf001):
    rows = meteorites.masses(table(spark, sf001, "meteorites")).collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r.category, []).append(r.mass)
    for r in meteorites.mass_quantiles_table(spark, sf001).collect():
        vals = by_class[r.category]
        assert r.n == len(vals) and r.median in vals and r.p90 in vals
        assert _rank_ok(vals, r.median, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_yearly_median(spark, sf001):
    closes = {}
    for r in table(spark, sf001, "price_quotes").filter("date <> 'Date'").collect():
        if re.fullmatch(r"\s*[0-9]+(\.[0-9]*)?\s*", r.close or ""):
            closes.setdefault((r.ticker, r.date[:4]), []).append(float(r.close))
    got = prices.median_close_table(spark, sf001).collect()
    assert {(r.ticker, r.year): r.n for r in got} == {k: len(v) for k, v in closes.items()}
    assert all(r.median in closes[r.ticker, r.year] and _rank_ok(closes[r.ticker, r.year], r.median, 0.5) for r in got)
