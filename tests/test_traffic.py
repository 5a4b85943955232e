"""Visits, typed log lines, stock risk and keywords on small made-up tables."""

import datetime
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import prices, traffic

UTC = datetime.timezone.utc


def log_line(client, second, rest='"GET / HTTP/1.1" 200 1'):
    at = datetime.datetime(2026, 3, 1, tzinfo=UTC) + datetime.timedelta(seconds=second)
    return f"{client} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] {rest}"


def test_visits_match_a_walk_through_time(spark):
    # Made-up requests; client a has most of them, some exactly half an hour apart.
    rng = random.Random(3)
    at = {"a": [rng.randrange(0, 400_000) for _ in range(800)], "b": [0, 1800, 3601, 3601, 5401, 7202], "c": [1799, 1800, 86399, 86400]}
    lines = [(log_line(c, t),) for c, times in at.items() for t in times] + [("d no time",), ("e [31/Feb/2026:00:00:00 +0000]",), ("",)]
    wanted = []
    for client, times in at.items():
        for t in sorted(times):
            if wanted and wanted[-1][0] == client and t - wanted[-1][2] <= 1800:
                wanted[-1][2:] = [t, wanted[-1][3] + 1]
            else:
                wanted.append([client, t, t, 1])
    start = int(datetime.datetime(2026, 3, 1, tzinfo=UTC).timestamp())
    got = traffic.client_visits(spark.createDataFrame(lines, "line string")).select(
        "client", F.unix_seconds("visit_start") - start, F.unix_seconds("visit_end") - start, "requests").collect()
    assert sorted(map(list, got)) == sorted(wanted)


def test_bursts_and_next_urls_match_a_walk_through_time(spark):
    # Made-up requests: client a has most of them, copies of lines, equal times, and times around the hour.
    rng = random.Random(8)
    hits = [(i, rng.choice("aaaaab"), rng.choice([rng.randrange(0, 60_000), 7200 * rng.randrange(8) + rng.randrange(-70, 70)]) + 100, rng.choice("uvwxyz"))
            for i in range(1500)]
    rows = [(i, log_line(c, t, f'"GET /{u}?q HTTP/1.1" 200 1')) for i, c, t, u in hits]
    df = spark.createDataFrame(rows + rows[:300] + [(-1, "d no time"), (-2, log_line("e", 5, "no target"))], "log_id long, line string")
    start = int(datetime.datetime(2026, 3, 1, tzinfo=UTC).timestamp())
    bursts, steps = {"e": (1, 5)}, Counter()
    for client in "ab":
        mine = sorted((t, i, u) for i, c, t, u in hits if c == client)
        counts = {t: sum(t <= other < t + 60 for other, _, _ in mine) for t, _, _ in mine}
        bursts[client] = max((n, -t) for t, n in counts.items())
        bursts[client] = (bursts[client][0], -bursts[client][1])
        steps.update((f"/{u}", f"/{v}") for (t, _, u), (later, _, v) in zip(mine, mine[1:]) if later - t <= 1800)
    got = traffic.request_bursts(df).select("client", "most_requests", F.unix_seconds("burst_start") - start).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == bursts
    got = {(r.url, r.next_url): (r.steps, r.share) for r in traffic.next_urls(df, k=3).collect()}
    wanted = {}
    for url in {u for u, _ in steps}:
        mine = sorted(((-n, v) for (u, v), n in steps.items() if u == url))
        wanted |= {(url, v): (-n, pytest.approx(n / sum(m for m, _ in mine))) for n, v in mine[:3]}
    assert got == wanted


def test_log_lines_are_typed_or_set_aside(spark, tmp_dir):
    # Made-up lines.
    good = {
        log_line("c", 0): ("GET / HTTP/1.1", "/", 200, 1, None, None),
        log_line("c", 0, '"-" 408 -'): ("-", None, 408, None, None, None),
        log_line("c", 0, '"GET  /x?a HTTP" 200 5 "-" "agent "x" 1.0"'): ("GET  /x?a HTTP", "", 200, 5, None, 'agent "x" 1.0'),
        log_line("c", 0, '"a" 200 1 "b" "c" 200 1 "r" "s"'): ("a", None, 200, 1, "b", 'c" 200 1 "r" "s'),
        log_line("c", 0, '"GET /é?q=" HTTP" 200 1 "" ""'): ('GET /é?q=" HTTP', "/é", 200, 1, None, None),
    }
    bad = ["", "junk", log_line("c", 0) + " ", log_line("c", 0, '"GET /" 20 1'), log_line("c", 0, '"GET /" 200 1 "only"'),
           log_line("c", 0).replace("01/Mar", "31/Feb"), " " + log_line("c", 0), log_line("c", 0) + "\n"]
    df = spark.createDataFrame([(i, "s", line) for i, line in enumerate([*good, *bad, bad[1]])], "log_id long, server string, line string")
    traffic.run_clean_access_log(spark, df, f"{tmp_dir}/good", f"{tmp_dir}/bad")
    typed = {r.log_id: r for r in spark.read.parquet(f"{tmp_dir}/good").collect()}
    assert [tuple(typed[i])[4:] for i in sorted(typed)] == list(good.values())
    assert {r.client for r in typed.values()} == {"c"}
    aside = spark.read.parquet(f"{tmp_dir}/bad")
    assert aside.columns == df.columns and sorted(r.line for r in aside.collect()) == sorted([*bad, bad[1]])


def test_stock_risk(spark):
    # Made-up quotes: repeated and restated ones, three ways to write a date, equal peaks and falls.
    rng = random.Random(6)
    series = {"UP": [1, 2, 3], "ONE": [5], "TWO": [5, 4], "TIES": [4, 8, 8, 4, 8, 4, 6], "WALK": [rng.randint(1, 40) for _ in range(200)]}
    rows = []
    for ticker, closes in series.items():
        for i, close in enumerate(closes):
            day = datetime.date(2020, 1, 1) + datetime.timedelta(days=i * 2)
            rows += [(ticker, f"{day:{rng.choice(['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y'])}}", f" {close + d}") for d in (-0.5, 0.5)]
    rows += [("UP", "2020-02-30", "1"), ("UP", "2020-03-01", "0"), ("UP", "2020-03-02", "-1"), ("UP", "2020-03-03", "NaN"), ("NONE", "Date", "Close")]
    rng.shuffle(rows)
    got = {r.ticker: r for r in prices.stock_risk(spark.createDataFrame(rows, "ticker string, date string, close string")).collect()}
    assert got.keys() == series.keys()
    for ticker, closes in series.items():
        falls = [c / max(closes[:i + 1]) - 1 for i, c in enumerate(closes)]
        trough = falls.index(min(falls))
        peak = closes.index(max(closes[:trough + 1]))
        days = [datetime.date(2020, 1, 1) + datetime.timedelta(days=2 * i) for i in (peak, trough)] if min(falls) < 0 else [None, None]
        changes = [math.log(b / a) for a, b in zip(closes, closes[1:])]
        r = got[ticker]
        assert (r.days, r.peak_date, r.trough_date) == (len(closes), *days) and math.isclose(r.max_drawdown, min(falls), abs_tol=1e-12)
        assert (r.volatility is None) if len(closes) < 3 else math.isclose(r.volatility, statistics.stdev(changes), abs_tol=1e-12)
