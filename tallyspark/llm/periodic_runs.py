"""Periodic runs: passages that say the same few words over and over.

A run is a longest stretch of words that repeats with some period at least
four times.  Periods of a few words are found by comparing every word with the
one a fixed lag later.  Longer ones are searched in scales, each twice the one
before.  A scale hashes every passage of its size and keeps the least hash of
each window.  Inside a run those minima come back at the distance of one
period, so two neighbouring equal minima give a place and a period to extend.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_TIMES = 6, 4  # a run has so many words, and its period so often
SHORT = 4  # periods up to this are found by lag scans
CHUNK = 4 << 20  # characters handled at once
RUN = "struct<start:long,length:long,period:long>"


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def window_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours: the least from the window's
    start to the end of its block, and from there to the window's end."""
    n = len(x)
    blocks = np.r_[x, np.full(-n % width, np.iinfo(x.dtype).max, x.dtype)].reshape(-1, width)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(onwards[:n - width + 1], upto[width - 1:n])


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """All places that hold the minimum of some window around them."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    edge = np.zeros(width - 1, hashes.dtype)
    highest = ~window_min(~np.r_[edge, window_min(hashes, width), edge], width)
    return np.flatnonzero(hashes == highest)


def seeds(hashes: np.ndarray, size: int) -> np.ndarray:
    """``(period, place)`` in this order for periods from ``size / 2`` (not
    included) to ``size``, given the hashes of all passages of ``size`` words.

    Passages of at least one period are unique within a period, and a window
    of half the size fits into the run twice, one period apart.  So every run
    of four periods has two neighbouring equal minima at that distance.
    """
    at = minimizers(hashes, size // 2)
    at = at[np.argsort(hashes[at], kind="stable")]
    period = np.diff(at)
    found = (hashes[at[1:]] == hashes[at[:-1]]) & (period > size // 2) & (period <= size)
    pairs = np.c_[period[found], at[:-1][found]]
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def equal_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays are equal, read in growing steps."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def primitive(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run has no shorter period, which would divide this one."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            lag = period // factor
            if np.array_equal(words[start:start + 2 * period - lag], words[start + lag:start + 2 * period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of all runs in an array of word numbers,
    sorted.  It holds texts of these ``lengths``, the longest first, each with
    a number of its own behind it; only long texts take part in large scales."""
    found, whole = [], words
    for period in range(1, SHORT + 1):
        same = np.r_[False, words[period:] == words[:-period], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + period
        enough = length >= max(LEAST_WORDS, LEAST_TIMES * period)
        found += [(s, n, period) for s, n in zip(start[enough].tolist(), length[enough].tolist())]
    size, hashes = 1, mixed(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    while used := int((lengths[lengths >= LEAST_TIMES * (max(size // 2, SHORT) + 1)] + 1).sum()):
        words, hashes = words[:used], hashes[:max(used - size + 1, 0)]
        if size > SHORT:
            last, end = 0, 0
            for period, place in seeds(hashes, size).tolist():
                if period == last and place < end:
                    continue  # lies in the stretch extended before
                later = equal_until(words[place:], words[place + period:])
                earlier = equal_until(words[:place][::-1], words[:place + period][::-1]) if later else 0
                last, end = period, place + later
                found.append((place - earlier, earlier + later + period, period))
        hashes = mixed(hashes[:-size] * np.uint64(3) + mixed(hashes[size:]))
        size *= 2
    return np.array(sorted((s, n, p) for s, n, p in found if n >= LEAST_TIMES * p and primitive(whole, s, p)), np.int64).reshape(-1, 3)


def runs_in_texts(texts: list[str]) -> list[tuple[list[str], np.ndarray]]:
    """The words and the runs of every text.  The texts are searched in one
    array, with a number of its own behind each so that no run spans two."""
    words = [WORD.findall(text) for text in texts]
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    lengths = np.array([len(words[i]) for i in order], np.int64)
    ends = np.cumsum(lengths + 1)
    numbers, known = pd.factorize(np.array([w for i in order for w in words[i]], object))
    joined = len(known) + np.arange(len(numbers) + len(texts))
    inside = np.ones(len(joined), bool)
    inside[ends - 1] = False
    joined[inside] = numbers
    found = runs_of(joined, lengths)
    cuts = np.searchsorted(found[:, 0], np.r_[0, ends])
    runs = {i: found[cuts[k]:cuts[k + 1]] - [ends[k] - lengths[k] - 1, 0, 0] for k, i in enumerate(order)}
    return [(text, runs[i]) for i, text in enumerate(words)]


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words with one period left of each run, joined by single blanks."""
    if not len(runs):
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, n_words, runs, collapsed)`` for every row of ``docs``: its runs
    by start and period, and its words with one period left of each run.

    Every row is judged on its own, whatever its id: NULL and repeated ids are
    kept as they are.  NULL and empty texts have no words and no runs.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = batch["text"].str.len().cumsum() // CHUNK
            for _, piece in batch.groupby(pieces.to_numpy(), sort=False):
                out = [(len(words), [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()], collapsed(words, runs))
                       for words, runs in runs_in_texts(piece["text"].tolist())]
                yield pd.DataFrame(out, columns=["n_words", "runs", "collapsed"]).assign(doc=piece["doc"].to_numpy())

    kind = docs.schema[doc].dataType.simpleString()
    whole = docs.select(F.col(doc).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return whole.mapInPandas(rows, f"doc {kind}, n_words long, runs array<{RUN}>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: the first, then
    the shortest period) with how often its period fits in thousandths, and
    digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("best.col2"), F.col("best.length"), -F.col("best.col3")
    return periodic_runs(docs).withColumn("best", best).select(
        F.col("doc").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
