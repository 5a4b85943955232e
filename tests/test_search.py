"""Searched phrases, the files that match them, and common phrases, against
plain Python."""

import math
import os
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest

from tallyspark.plans import search
from tallyspark.plans.tables import table


def phrase_of(line):
    if line.count('"') < 2:
        return None
    fields = line[line.index('"') + 1:line.rindex('"')].split(" ")
    found = re.search("[?&]q=([^&#]*)", fields[1]) if len(fields) > 1 else None
    if not found or re.search("%(?![0-9A-Fa-f]{2})", found[1]):
        return None
    try:
        return unquote_to_bytes(found[1].replace("+", " ")).decode()
    except UnicodeDecodeError:
        return None


def test_searched_phrase(spark):
    # Made-up request lines, some of them badly encoded.
    values = ["casa", "La+Casa", "ni%C3%B1o", "ni%c3%b1o%20", "%F1", "%E2%82%AC", "%E2%82", "%ED%A0%80", "%F0%9F%98%80", "%F4%90%80%80",
              "%C0%80", "%", "%4", "%zz", "%25", "a%2Bb", "ñ", "%2525", "x&q=y", "x#y", "%+1", ""]
    lines = [f'c - - [t] "GET /s?p=1&q={v}&z=2 HTTP/1.1" 200 5 "r" "agent"' for v in values]
    lines += ['"GET /s?q=a?q=b H"', '"GET /s?xq=a H"', "GET /s?q=a", '"/s?q=a"', '"GET  /s?q=a H"']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.phrase for r in rows.select("i", search.searched_phrase("line").alias("phrase")).collect()}
    assert {lines[i]: p or None for i, p in got.items()} == {x: phrase_of(x) or None for x in lines}


def test_no_files_or_phrases(spark):
    log = spark.createDataFrame([('"GET /s?q=casa H"',)], "line string")
    files = spark.createDataFrame([("a", "casa"), ("b", "...")], "path string, line string")
    assert search.site_search_results(log, files.limit(0)).count() == 0
    assert search.site_search_results(log.limit(0), files).count() == 0
    assert [r.path for r in search.site_search_results(log, files).collect()] == ["a"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_site_search(spark, data_root, name):
    base = os.path.join(data_root, name)
    counts = defaultdict(Counter)
    for r in table(spark, base, "text_lines").select("path", "line").collect():
        counts[r.path].update(w.lower() for w in words_of(r.line))
    counts = {p: c for p, c in counts.items() if c}
    holding = Counter(w for c in counts.values() for w in c)
    length = {p: sum(c.values()) for p, c in counts.items()}
    mean = sum(length.values()) / len(length)
    got = defaultdict(dict)
    for r in search.site_search_results_table(spark, base).collect():
        assert r.path not in got[r.phrase]
        got[r.phrase][r.path] = r.score
    phrases = {phrase_of(r.line) for r in table(spark, base, "access_log").select("line").collect()} - {None}
    wanted = {}
    for phrase in phrases:
        scores = Counter()
        for w in {w.lower() for w in words_of(phrase)} & holding.keys():
            d = holding[w]
            for p, c in counts.items():
                if c[w]:
                    scores[p] += math.log(1 + (len(counts) - d + 0.5) / (d + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * length[p] / mean)
        if scores:
            wanted[phrase] = scores
    assert got.keys() == wanted.keys() and got
    for phrase, found in got.items():
        best = sorted(wanted[phrase].values())[-10:]
        assert all(math.isclose(s, wanted[phrase][p], rel_tol=1e-9) for p, s in found.items())
        assert len(found) == len(best) and all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(sorted(found.values()), best))


def words_of(text):
    """Runs of letters, numbers and underscores."""
    import regex

    return regex.findall(r"[\p{L}\p{N}_]+", text)
