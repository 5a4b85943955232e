"""Request URLs, counts and rankings on a small access log."""

import pytest

from tallyspark.plans import logs as L

# Invented log lines for the test, covering quoting and request edge cases.
LOG = [
    'h - - [01/Mar/2026:10:00:00 +0000] "GET /a?x=1 HTTP/1.1" 200 5',
    'h - - [01/Mar/2026:10:00:00 +0000] "POST /a HTTP/1.1" 404 5',
    'h - - [01/Mar/2026:23:30:00 -0100] "GET /A HTTP/1.1" 200 5',
    'h - - [02/Mar/2026:00:30:00 +0100] "GET /b#f HTTP/1.1" 200 5 "-" "agent 1"',
    "no request here",
    'h - - [01/Mar/2026:10:00:00 +0000] "-" 408 0',
    'h - - [01/Mar/2026:10:00:00 +0000] "-" 408 0 "-" "-"',
]


@pytest.fixture()
def log(spark):
    rows = [(i, "s1" if i % 2 else "s2", line) for i, line in enumerate(LOG)]
    return spark.createDataFrame(rows, "log_id long, server string, line string")


def pairs(df):
    return [(r[0], r[1]) for r in df.collect()]


def test_top_urls(log):
    assert pairs(L.top_urls(log)) == [("/a", 2), ("/A", 1), ("/b#f", 1), ("408", 1)]


def test_top_urls_case_folded(log):
    assert pairs(L.top_urls(log, fold_case=True)) == [("/a", 3), ("/b#f", 1), ("408", 1)]


def test_top_urls_keep_unparsed(log):
    assert pairs(L.top_urls(log, keep_unparsed=True)) == [(None, 2), ("/a", 2), ("/A", 1), ("/b#f", 1), ("408", 1)]


def test_top_urls_limit_and_ascending(log):
    assert pairs(L.top_urls(log, k=2)) == [("/a", 2), ("/A", 1)]
    assert pairs(L.top_urls_ascending(log, k=2)) == [("408", 1), ("/a", 2)]


def test_unparsed_lines_and_urls_cover_the_table(log):
    unparsed = L.unparsed_lines(log.withColumn("received_at", log.log_id.cast("timestamp")))
    assert sorted(r.log_id for r in unparsed.collect()) == [4, 5]
    counts = L.url_counts(log).groupBy().sum("access_count").first()[0]
    assert counts + unparsed.count() == log.count()


def test_empty_target_is_a_url(spark):
    df = spark.createDataFrame([('x "GET  /a HTTP/1.1" 200',)], "line string")
    assert pairs(L.url_counts(df)) == [("", 1)]


def test_days_use_the_offset(log):
    got = sorted((str(r.day), r.url, r.access_count) for r in L.top_urls_per_day(log).collect())
    assert ("2026-03-02", "/A", 1) in got and ("2026-03-01", "/b#f", 1) in got


def test_top_urls_per_server(log):
    got = sorted((r.server, r.url, r.access_count) for r in L.top_urls_per_server(log).collect())
    assert ("s1", "/a", 1) in got and ("s2", "/a", 1) in got


def test_record_lines(spark):
    df = spark.createDataFrame([('x "GET /it\'s HTTP/1.1" 200',), ('x "GET /a\\b HTTP/1.1" 200',)], "line string")
    got = sorted(r.value for r in L.top_url_records(df).collect())
    assert got == sorted(f"({u!r}, 1)" for u in ["/it's", "/a\\b"])


def test_grep_lines(log):
    assert sorted(r.log_id for r in L.grep_lines(log, "post|put").collect()) == [1]


def test_url_counts_by_status(spark, log):
    got = sorted((r.url, r.status, r.access_count) for r in L.url_counts_by_status(log).collect())
    assert got == [("/A", 200, 1), ("/a", 200, 1), ("/a", 404, 1), ("/b#f", 200, 1), ("408", 408, 1)]
    # Invented lines: a four-digit code, no code, a double space before it.
    odd = ['h "GET /c HTTP/1.1" 2000 5', 'h "GET /c HTTP/1.1"', 'h "GET /c HTTP/1.1"  503', 'h "GET /c HTTP/1.1" 503']
    df = spark.createDataFrame([(x,) for x in odd], "line string")
    got = sorted((r.url, str(r.status), r.access_count) for r in L.url_counts_by_status(df).collect())
    assert got == [("/c", "503", 2), ("/c", "None", 2)]


def test_error_share_per_server(spark):
    # Invented lines: errors, a success, a line without a status, no request.
    rows = [("a", 'h "GET /x HTTP/1.1" 404 1'), ("a", 'h "GET /x HTTP/1.1" 200 1'), ("a", 'h "GET /y HTTP/1.1" 503 1'),
            ("a", 'h "GET /y HTTP/1.1" -'), ("b", "junk"), ("c", 'h "GET / HTTP/1.1" 301 0')]
    df = spark.createDataFrame(rows, "server string, line string")
    got = sorted(tuple(r) for r in L.error_share_per_server(df).collect())
    assert got == [("a", 3, 2, pytest.approx(2 / 3)), ("b", 0, 0, None), ("c", 1, 0, 0.0)]
