"""Removes passages that occur more than once in a corpus.

Two equal strings of LEAST bytes have the same lowest-ranked k-gram at the same
place, so only texts around equal k-grams (anchors) need comparing.  Around an
anchor, surroundings that are equal as a whole are found by their hashes.  The
different ones are put into one text, whose Burrows-Wheeler transform is
searched breadth first: intervals of suffixes are extended backwards one byte
a round, which yields the common prefixes of neighbouring suffixes by
increasing length.  The search stops at LEAST; what is still undivided then
repeats.  An anchor with more than MOST different surroundings is not gathered
in one task: the hashes of all its strings of LEAST bytes are counted instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored, whole_groups
from tallyspark.plans.tables import table

LEAST = 200  # bytes of a repeated string
GRAM = 128  # bytes of an anchor; longer than most lines, so common lines alone bring nothing together
MOST = 4096  # different surroundings of an anchor that are searched together
CHUNK = 2 << 20  # bytes handled at once, or one text if it is longer
EMPTY = hashlib.sha256(b"").hexdigest()

_random = np.random.default_rng(10)
BYTE = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, lo, hi, anchor, content)`` of every anchor in texts that
    are laid end to end and stop at ``ends``.  ``lo`` and ``hi`` bound all
    strings of LEAST bytes that can have this anchor; ``content`` is a hash of
    those bytes and of the anchor's place among them."""
    starts = np.r_[0, ends[:-1]]
    n = len(data)
    undo = powers(BASE_INVERSE, n)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE[data] * powers(BASE, n - 1))]
    gram = mixed((sums[GRAM:] - sums[:-GRAM]) * undo[:n - GRAM + 1])
    # rank by hash, then from left to right
    least = (gram & ~np.uint64((1 << 31) - 1)) | np.arange(len(gram), dtype=np.uint64)
    width, span = 1, LEAST - GRAM + 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    whole = [np.arange(a, b - LEAST + 1) for a, b in zip(starts, ends) if b - a >= LEAST]
    inside = least[np.concatenate(whole)] if whole else least[:0]
    at = np.unique((inside & np.uint64((1 << 31) - 1)).astype(np.int64))
    text = np.searchsorted(ends, at, side="right")
    lo, hi = np.maximum(at - (LEAST - GRAM), starts[text]), np.minimum(at + LEAST, ends[text])
    content = mixed((sums[hi] - sums[lo]) * undo[lo] + (at - lo).astype(np.uint64) * BYTE[0])
    return text, lo - starts[text], hi - starts[text], gram[at], content


def text_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows with their texts as bytes, about CHUNK bytes at a time."""
    for batch in batches:
        sizes = batch["text"].str.len().cumsum() // CHUNK
        for _, piece in batch.groupby(sizes.to_numpy(), sort=False):
            yield piece, [t.encode("utf-8", "replace") for t in piece["text"]]


def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All anchors of all texts that are long enough to repeat."""
    for piece, texts in text_chunks(batches):
        texts = [(doc, t) for doc, t in zip(piece["doc"], texts) if len(t) >= LEAST]
        if texts:
            data = np.frombuffer(b"".join(t for _, t in texts), np.uint8)
            text, lo, hi, anchor, content = anchors(data, np.cumsum([len(t) for _, t in texts]))
            yield pd.DataFrame({"doc": np.array([d for d, _ in texts])[text], "lo": lo, "hi": hi,
                                "anchor": anchor.view(np.int64), "content": content.view(np.int64)})


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Rotations of ``data`` in order of at least their first LEAST bytes, by
    doubling the length that is ordered."""
    n = len(data)
    rank, length = np.zeros(n, np.int64), 7
    for i in range(length):
        rank = rank << 8 | np.roll(data, -i)
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        if length >= LEAST:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        rank = rank * n + np.roll(rank, -length)
        length *= 2


def ranks_by_bit(symbols: np.ndarray, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each bit from the highest, how many ones stand before every place
    when the symbols are ordered by the bits above it, and the final order."""
    ranks = []
    for bit in reversed(range(bits)):
        one = (symbols >> bit & 1).astype(bool)
        ranks.append(np.r_[0, np.cumsum(one, dtype=np.int32)].astype(np.int32))
        symbols = np.r_[symbols[~one], symbols[one]]
    return ranks, symbols


def undivided(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each suffix in ``order``; neighbours have the same one if
    they share LEAST bytes.

    Round by round, the interval of all suffixes that start with a string is
    split by the byte before them into the intervals of the strings one byte
    longer.  The first interval to end at a place tells the common prefix
    there, and only such intervals are extended further, so all rounds
    together extend at most one interval for each suffix."""
    n = len(data)
    used, before = np.unique(data[order - 1], return_inverse=True)
    ranks, final = ranks_by_bit(before.astype(np.uint8), max(1, int(len(used) - 1).bit_length()))
    # from a symbol's place in the final order to that of the suffix it starts
    counts = np.bincount(final, minlength=len(used))
    new = np.flatnonzero(np.r_[True, final[1:] != final[:-1]])
    shift = np.zeros(len(used), np.int32)
    shift[final[new]] = (np.cumsum(counts) - counts)[final[new]] - new
    ended = np.zeros(n + 1, bool)
    ended[n] = True
    lo, hi = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(LEAST):
        symbol = np.zeros(len(lo), np.int32)
        for ones in ranks:
            lo_one, hi_one = ones[lo], ones[hi]
            lo_zero, hi_zero = lo - lo_one, hi - hi_one
            zero, one = hi_zero > lo_zero, hi_one > lo_one
            zeros = n - ones[-1]
            lo = np.concatenate([lo_zero[zero], lo_one[one] + zeros])
            hi = np.concatenate([hi_zero[zero], hi_one[one] + zeros])
            symbol = np.concatenate([symbol[zero] * 2, symbol[one] * 2 + 1])
        lo, hi = lo + shift[symbol], hi + shift[symbol]
        fresh = ~ended[hi]
        lo, hi = lo[fresh], hi[fresh]
        if not len(lo):
            break
        ended[hi] = True
    return np.cumsum(ended[:n])


def repeated_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans ``(doc, lo, hi)`` of ``rows`` (``doc``, ``lo``, ``bytes``) that are
    covered by strings of LEAST bytes that also start at another place."""
    sizes = rows["bytes"].str.len().to_numpy()
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    order = suffix_order(data)
    group = undivided(data, order)
    row = np.searchsorted(ends, order, side="right")
    whole = order + LEAST <= ends[row]  # strings that end within their row
    order, group, row = order[whole], group[whole], row[whole]
    if not len(order):
        return pd.DataFrame({"doc": [], "lo": [], "hi": []}, dtype="int64")
    doc, lo = rows["doc"].to_numpy(), rows["lo"].to_numpy()
    at = order - (ends - sizes)[row] + lo[row]
    cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    place = np.unique(doc, return_inverse=True)[1][row] * (int(at.max()) + 1) + at
    again = np.minimum.reduceat(place, cuts) != np.maximum.reduceat(place, cuts)
    hit = np.repeat(again, np.diff(np.r_[cuts, len(group)]))
    row, at = row[hit], at[hit]
    by_row = np.lexsort((at, row))
    row, at = row[by_row], at[by_row]
    if not len(row):
        return pd.DataFrame({"doc": [], "lo": [], "hi": []}, dtype="int64")
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (at[1:] > at[:-1] + LEAST)])
    return pd.DataFrame({"doc": doc[row[new]], "lo": at[new], "hi": at[np.r_[new[1:], len(at)] - 1] + LEAST})


def compare_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated strings among rows that are sorted by ``anchor``.  Whole
    anchors, none of more than MOST rows, are put together up to CHUNK bytes."""
    for rows in whole_groups(batches, "anchor"):
        sizes = rows.groupby("anchor", sort=False)["bytes"].agg(lambda b: b.str.len().sum())
        together = (sizes.cumsum() // CHUNK).reindex(rows["anchor"]).to_numpy()
        for _, some in rows.groupby(together, sort=False):
            yield repeated_strings(some)


def string_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(anchor, doc, lo, string)``: every start of a string of LEAST bytes in
    the rows, and a hash of the string."""
    for rows in batches:
        sizes = rows["bytes"].str.len().to_numpy()
        if not len(rows):
            continue
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        sums = np.r_[np.uint64(0), np.cumsum(BYTE[data] * powers(BASE, len(data) - 1))]
        starts = sizes - LEAST + 1
        row = np.repeat(np.arange(len(rows)), starts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        at = (np.cumsum(sizes) - sizes)[row] + within
        string = mixed((sums[at + LEAST] - sums[at]) * powers(BASE_INVERSE, len(data))[at])
        yield pd.DataFrame({"anchor": rows["anchor"].to_numpy()[row], "doc": rows["doc"].to_numpy()[row],
                            "lo": rows["lo"].to_numpy()[row] + within, "string": string.view(np.int64)})


def counted_strings(pieces: DataFrame) -> DataFrame:
    """Repeated strings ``(doc, lo, hi)`` among ``pieces`` by counts of their
    hashes, which are summed before the shuffle, so an anchor of any size is
    spread over all tasks."""
    strings = stored(pieces.mapInPandas(string_hashes, "anchor long, doc long, lo long, string long"), "strings")
    place = F.xxhash64("doc", "lo")
    again = strings.groupBy("anchor", "string").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b")
    return strings.join(again.select("anchor", "string"), ["anchor", "string"]).select("doc", "lo", (F.col("lo") + LEAST).alias("hi"))


def repeated_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans ``(doc, lo, hi)`` of repeated strings in ``docs`` (``doc``,
    ``text``), and the documents that share an anchor with any text."""
    found = stored(docs.mapInPandas(find_anchors, "doc long, lo long, hi long, anchor long, content long"), "anchors")
    shared = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    found = stored(found.join(shared, "anchor"), "shared-anchors")
    contents = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "lo", "hi")).alias("place")), "surroundings")
    equal = found.join(contents.filter("n > 1").select("anchor", "content"), ["anchor", "content"]).select("doc", "lo", "hi")
    several = contents.groupBy("anchor").count().filter("count > 1").select("anchor", (F.col("count") > MOST).alias("many"))
    wanted = contents.join(several, "anchor").groupBy(F.col("place.doc").alias("doc")).agg(
        F.collect_list(F.struct("anchor", "many", "place.lo", "place.hi")).alias("wanted"))
    concerned = found.select("doc").distinct().join(wanted, "doc", "left")
    texts = stored(docs.join(concerned, "doc"), "texts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece, data in text_chunks(batches):
            yield pd.DataFrame([(w["anchor"], doc, w["lo"], t[w["lo"]:w["hi"]]) for doc, t, wanted in
                                zip(piece["doc"], data, piece["wanted"], strict=True) for w in wanted],
                               columns=["anchor", "doc", "lo", "bytes"])

    def pieces(many: bool) -> DataFrame:
        chosen = texts.withColumn("wanted", F.filter("wanted", lambda w: w["many"] == many))
        return chosen.filter(F.size("wanted") > 0).mapInPandas(cut, "anchor long, doc long, lo long, bytes binary")

    partly = pieces(False).repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        compare_surroundings, "doc long, lo long, hi long")
    return equal.union(partly).union(counted_strings(pieces(True))), texts.select("doc", "text")


def without_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, n_bytes, spans, kept)`` for every document: the repeated runs
    ``(lo, hi)`` in ascending order, and the bytes left when they are removed.
    ``kept`` is NULL where nothing is removed.

    A run is every byte covered by a string of LEAST bytes that also starts
    anywhere else, in the same document too.  Strings do not cross documents.
    NULL counts as empty, and shorter texts lose nothing.  ``doc`` must be
    unique and not NULL.
    """
    whole = docs.select(F.col(doc).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans, texts = repeated_spans(whole)
    by_doc = spans.distinct().groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("spans"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(batch["doc"], batch["text"], batch["spans"], strict=True):
                data, runs = text.encode("utf-8", "replace"), []
                for span in spans:
                    if runs and span["lo"] <= runs[-1]["hi"]:
                        runs[-1]["hi"] = max(runs[-1]["hi"], span["hi"])
                    else:
                        runs.append(dict(span))
                cuts = [0, *(x for r in runs for x in (r["lo"], r["hi"])), len(data)]
                out.append((doc, runs, b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))))
            yield pd.DataFrame(out, columns=["doc", "spans", "kept"])

    changed = texts.join(by_doc, "doc").mapInPandas(removed, "doc long, spans array<struct<lo:long,hi:long>>, kept binary")
    return whole.select("doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")).join(
        changed, "doc", "left")


def document_repeats_table(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses when repeated passages are removed."""
    runs = F.coalesce(F.col("spans"), F.array().cast("array<struct<lo:long,hi:long>>"))
    lost = F.aggregate(runs, F.lit(0).cast("long"), lambda total, r: total + r["hi"] - r["lo"])
    return without_repeats(table(spark, base, "documents")).select(
        F.col("doc").alias("doc_id"), "n_bytes", lost.alias("n_removed"), F.size(runs).cast("long").alias("n_spans"),
        F.coalesce(F.sha2("kept", 256), F.col("sha256")).alias("kept_sha256"))
