"""Document fingerprints from improbable features.

Every window of 32 bytes gets a rank from its entropy: windows with an entropy
that is rare in texts rank first.  Windows that lead their surroundings are
the features of the text.  They go into a chain of small Bloom filters, and
the likeness of two fingerprints is the overlap of their filters' bits beyond
what chance explains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored
from tallyspark.plans.tables import table

WINDOW = 32  # bytes of a feature
AROUND = 64  # a feature ranks first among so many neighbouring windows
BITS = 2048  # of one filter
HASHES = 5
PER_FILTER = 160  # features that a filter holds
# Windows of texts mostly have entropies near 3.5 bits; the further away, the rarer.
USUAL_ENTROPY = 3.5
SCALE = 1 << 20  # entropies are summed as integers, so that equal windows have equal ranks anywhere
C_LOG_C = np.rint(np.r_[0.0, np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))] * SCALE).astype(np.int64)
REACH = AROUND + WINDOW - 1  # bytes that decide which window leads
STEP = np.r_[0, np.diff(C_LOG_C)]  # what the last of so many equal bytes adds


def entropies(data: np.ndarray) -> np.ndarray:
    """Bits of entropy of every window.  Sliding on by one byte changes the
    counts of two byte values only: how often the leaving byte stands in the
    window it opens, and the entering one in the window it closes."""
    n = len(data)
    order = np.argsort(data, kind="stable")
    keys = data[order].astype(np.int64) * (n + WINDOW) + order
    index = np.arange(n)
    opened, closed = np.empty(n, np.int64), np.empty(n, np.int64)
    opened[order] = np.searchsorted(keys, keys + WINDOW) - index
    closed[order] = index - np.searchsorted(keys, keys - WINDOW, side="right") + 1
    leaving, entering = opened[: n - WINDOW], closed[WINDOW:]
    change = STEP[entering] - STEP[leaving]
    # a byte that replaces its equal changes nothing
    change[data[: n - WINDOW] == data[WINDOW:]] = 0
    total = np.cumsum(np.r_[C_LOG_C[np.bincount(data[:WINDOW], minlength=256)].sum(), change])
    return np.log2(WINDOW) - total / (SCALE * WINDOW)


def leading_ranks(data: np.ndarray) -> np.ndarray:
    """For every run of AROUND windows, the rank of the one that leads it: the
    rarest entropy first, equal ones ordered by content.  The rank also serves
    as the feature's hash.  A text shorter than a window has one rank for all
    of it, an empty one has none."""
    n, count = len(data), len(data) - WINDOW + 1
    if count < 1:
        return np.frombuffer(hashlib.sha256(data.tobytes()).digest()[:8], np.uint64)[: min(n, 1)]
    words = np.ndarray(n - 7, np.uint64, data.tobytes(), strides=(1,))
    content = np.zeros(count, np.uint64)
    for i in range(0, WINDOW, 8):
        content ^= words[i:i + count]
        content *= np.uint64(0x9E3779B97F4A7C15)
        content ^= content >> np.uint64(29)
    rare = np.minimum(np.abs(entropies(data) - USUAL_ENTROPY) * 16, 63).astype(np.uint64)
    least, width = ((np.uint64(63) - rare) << np.uint64(58)) | (content >> np.uint64(6)), 1
    while width * 2 <= min(AROUND, count):
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    return least


def spliced_ranks(a: np.ndarray, ranks_a: np.ndarray, b: np.ndarray, ranks_b: np.ndarray, kept: int, taken: int) -> np.ndarray:
    """``leading_ranks`` of the first ``kept`` bytes of ``a`` followed by the
    first ``taken`` bytes of ``b``, from the ranks of both.  A rank depends on
    REACH bytes only, so just those across the seam are new."""
    if min(kept, taken) < REACH:
        return leading_ranks(np.r_[a[:kept], b[:taken]])
    seam = leading_ranks(np.r_[a[kept - REACH + 1:kept], b[:REACH - 1]])
    return np.r_[ranks_a[:kept - REACH + 1], seam, ranks_b[:taken - REACH + 1]]


def fingerprint(ranks: np.ndarray) -> np.ndarray:
    """The filters of a text in text order, one row of packed bits each."""
    leaders = ranks[np.r_[True, ranks[1:] != ranks[:-1]]] if len(ranks) else ranks
    found = leaders[np.sort(np.unique(leaders, return_index=True)[1])]
    filters = np.zeros((-(-len(found) // PER_FILTER), BITS), np.uint8)
    row = np.arange(len(found)) // PER_FILTER
    for i in range(HASHES):
        filters[row, ((found >> np.uint64(11 * i)) % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how well the filters of the shorter fingerprint are found in the
    other one, weighted by their number of bits.  A filter's best match counts
    the common bits beyond those expected by chance, as a share of its own."""
    x, y = (v.view(np.uint64) for v in sorted((a, b), key=len))
    if not len(x):
        return float(len(x) == len(y))
    in_y, best, weights = np.bitwise_count(y).sum(1, dtype=np.float64), [], []
    for row in x:
        in_row = float(np.bitwise_count(row).sum())
        common = np.bitwise_count(row & y).sum(1, dtype=np.float64)
        chance = in_row * in_y / BITS
        best.append(((common - chance) / np.maximum(in_row - chance, 1)).max())
        weights.append(in_row)
    return float(np.average(np.clip(best, 0, 1), weights=weights))


def in_runs(docs: DataFrame) -> DataFrame:
    """``(run, doc_id, text, extra)``: documents cut into runs of ascending
    ids.  The document after each run is added to it as an ``extra`` row, so
    that every document meets its successor while texts are moved once."""
    spark = docs.sparkSession
    ids = docs.select("doc_id", F.length("text").alias("n"))
    runs = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = ids.agg(F.percentile_approx("doc_id", [i / runs for i in range(1, runs)], 10_000)).first()[0] if runs > 1 else None
    cuts = sorted(set(cuts or ()))
    run = F.lit(0)
    if cuts:
        run = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("doc_id")))
    firsts = ids.select("doc_id", run.alias("run")).groupBy("run").agg(F.min("doc_id").alias("first"))
    firsts = firsts.select("first", F.lag("run").over(Window.orderBy("run")).alias("before"))  # a row per run
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), run.alias("run")).join(
        F.broadcast(firsts), F.col("doc_id") == F.col("first"), "left")
    places = F.array_compact(F.array(F.struct("run", F.lit(False).alias("extra")), F.when(
        F.col("before").isNotNull(), F.struct(F.col("before").alias("run"), F.lit(True).alias("extra")))))
    return placed.select("doc_id", "text", F.explode(places).alias("place")).select(
        "place.run", "doc_id", "text", "place.extra")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike
    they are.

    The edited text ends in the start of the next document by ``doc_id``; the
    last document is followed by the first.  ``near_edited`` and ``near_next``
    compare the document with its edited text and with the next document.
    NULL texts count as empty, equal texts have equal fingerprints, and a lone
    document follows itself.  ``doc_id`` must be unique and not NULL.
    """
    first = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).orderBy("doc_id").limit(1).collect()
    opening = first[0].text if first else ""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None

        def ranked(text: str) -> tuple:
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            ranks = leading_ranks(data)
            return text, data, ranks, fingerprint(ranks)

        def compared(doc: int, own: tuple, following: tuple) -> tuple:
            text, data, ranks, mine = own
            half = len(text) // 2
            start, end = text[: len(text) - half], following[0][:half]
            new = fingerprint(spliced_ranks(data, ranks, following[1], following[2], len(start.encode("utf-8", "replace")),
                                            len(end.encode("utf-8", "replace"))))
            return (doc, len(text), hashlib.sha256((start + end).encode("utf-8", "replace")).hexdigest(),
                    base64.b64encode(mine).decode(), base64.b64encode(new).decode(), likeness(mine, new),
                    likeness(mine, following[3]))

        for batch in batches:
            out = []
            for run, doc, text, extra in zip(batch["run"], batch["doc_id"], batch["text"], batch["extra"], strict=True):
                own = ranked(text)
                if held:
                    out.append(compared(*held[1:], own if held[0] == run else ranked(opening)))
                held = None if extra else (run, doc, own)
            yield pd.DataFrame(out, columns=NAMES)
        if held:
            yield pd.DataFrame([compared(*held[1:], ranked(opening))], columns=NAMES)

    runs = in_runs(docs)
    return runs.repartition("run").sortWithinPartitions("run", "doc_id").mapInPandas(
        rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def document_fingerprints_table(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited and next texts."""
    return compare_with_next(table(spark, base, "documents"))
