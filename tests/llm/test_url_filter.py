"""URL verdicts compared with a plain look at every entry of the list."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import url_filter

ODD = [None, "", "no scheme/en/", "http://", "HTTPS://WWW.Example.NET/en/1?x=/de/", "http://example.net", "http://net/", "a://b://example.net/en/",
       "http://example.net?/en/", "http://notexample.net/EN/", "http://example.com.org/fr", "http://example.org/fr/#/", "http://ÉXAMPLE.Net/é/",
       "http://" + "a." * 200 + "net" + "/x" * 300, "http://example.com//de/", "http://x\ny.net/\n"]


def slow_verdict(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and (path.startswith(p) if p.endswith("/") else path == p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


@pytest.mark.parametrize("blocks", [8, url_filter.BLOCKS])
def test_verdicts_match_a_full_search(spark, blocks):
    # Made-up sites; a filter of eight blocks lets many others pass to the exact join.
    rng = random.Random(5)
    hosts = [".".join(rng.choices(["a", "b", "www", "example", "net", "org"], k=rng.randint(1, 4))) for _ in range(300)]
    rules = tuple({(h, rng.choice(["/", "/en/", "/en/a/", "/de"])): (h, rng.choice(["/", "/en/", "/en/a/", "/de"]), "block") for h in hosts[:60]}.values())
    rules = tuple({r[:2]: r for r in [*rules, *url_filter.RULES]}.values())
    urls = ODD + [f"http://{h}{''.join(rng.choices(['/en', '/a', '/de', '/', 'x'], k=3))}" for h in hosts]
    rows = [(None if i % 50 == 7 else i // 2, u, "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string").withColumn("row", F.lit(0))
    got = url_filter.judged_urls(pages, url_filter.rule_entries(spark, rules), blocks=blocks).drop("rank").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((p, *slow_verdict(u, rules))) for p, u, _ in rows)


def test_ranks_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://junk.example.net/en/1"), (2, "http://junk.example.net/de/1"), (3, "http://a.b/")], "page_id long, url string")
    first = url_filter.rule_entries(spark, (("example.net", "/en/", "allow"),))
    second = url_filter.rule_entries(spark, (("junk.example.net", "/", "block"),), 0)
    got = {r.page: (r.entry, r.verdict) for r in url_filter.judged_urls(pages, first.union(second)).collect()}
    assert got == {1: ("example.net/en/", "allow"), 2: ("junk.example.net/", "block"), 3: (None, None)}
    assert url_filter.judged_urls(pages.limit(0), first).count() == 0
    assert [r.verdict for r in url_filter.judged_urls(pages, first.limit(0)).collect()] == [None] * 3


def test_filter_keeps_most_others_out(spark):
    listed, others = (spark.range(a, a + 50_000).select(F.concat(F.lit("site"), "id").alias("key")) for a in (0, 10**6))
    bloom = url_filter.bloom_filter(listed, 1 << 14)
    assert bloom.count() <= 1 << 14
    assert url_filter.possible(listed, bloom, 1 << 14).count() == 50_000
    assert url_filter.possible(others, bloom, 1 << 14).count() < 2500
