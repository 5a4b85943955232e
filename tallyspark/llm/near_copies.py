"""Near copies among texts by consistent weighted sampling.

A text is a set of five-word shingles, weighted by how often each occurs and
by how rare its words are in the corpus.  Improved consistent weighted samples
of two texts agree with the probability of their weighted Jaccard similarity.
Texts that agree in all samples of a band are compared in full, and what is
similar enough is joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bloom import bloom_filter, possible
from tallyspark.llm.tables import stored, whole_groups
from tallyspark.operators.components import components
from tallyspark.plans.tables import table

SHINGLE = 5  # words
SIMILAR = 0.8
BANDS, ROWS = 8, 3  # two texts at 0.8 share a band with a probability of 0.997
SMALL = 8  # candidates that are paired with each other at once
BLOCK, BLOCK_CHARS = 1024, 4 << 20  # texts, and their characters, on each side of a comparison in one task
WORD_BINS = 1 << 18  # document frequencies are kept for so many hashed words
ALIKE = 11  # equal samples of a pair worth comparing: at 0.8 all but 4 in 100,000 pairs have them
CHUNK = 2 << 20  # characters handled at once

_random = np.random.default_rng(20)
BYTE = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = _random.integers(1, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
SEED = _random.integers(1, 2**63, BANDS * ROWS, np.uint64)
# Tables of the distributions that the sampling draws from, looked up by 12 bits of a hash.
RATE = _random.permutation(np.sort(_random.gamma(2, 1, (4096, 64)).ravel())[32::64]).astype(np.float32)
LOG_C = np.log(_random.permutation(RATE))
SHIFT = ((np.arange(4096) + 0.5) / 4096).astype(np.float32)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the text that each stands in."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    inside = data > 32
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ends = np.flatnonzero(~inside & np.r_[False, inside[:-1]])
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = (np.arange(lengths.sum()) - np.repeat(first, lengths)) % len(PLACE)
    hashes = mixed(np.add.reduceat(BYTE[data[inside]] * PLACE[place], first))
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return hashes, np.searchsorted(begins, starts, side="right") - 1


def shingles(texts: list[str], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, hash, weight)`` of every distinct shingle, sorted by text and
    hash.  A text of fewer words than a shingle is one shorter shingle."""
    hashes, text = words(texts)
    n = len(hashes)
    if not n:
        return text, hashes, np.empty(0, np.float32)
    weight, total = np.zeros(n, np.float32), np.zeros(n, np.uint64)
    full = np.zeros(n, np.int64)
    rare = rarity[(hashes % np.uint64(WORD_BINS)).astype(np.int64)]
    for j in range(min(SHINGLE, n)):
        same = text[j:] == text[:n - j]
        total[:n - j] += np.where(same, hashes[j:] * PLACE[j], np.uint64(0))
        weight[:n - j] += np.where(same, rare[j:], 0)
        full[:n - j] += same
    kept = (full == SHINGLE) | np.r_[True, text[1:] != text[:-1]]
    text, total, weight = text[kept], mixed(total[kept]), weight[kept] / full[kept]
    order = np.lexsort((total, text))
    text, total, weight = text[order], total[order], weight[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (total[1:] != total[:-1])])
    return text[new], total[new], np.add.reduceat(weight, new)


def samples_of(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of samples, BANDS * ROWS numbers, for each text that has shingles."""
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.empty(0, np.int64)
    samples = np.zeros((len(starts), BANDS * ROWS), np.int32)
    if not len(starts):
        return text, samples
    lengths, log_weight, low = np.diff(np.r_[starts, len(text)]), np.log(weight), np.uint64(4095)
    for i, seed in enumerate(SEED):
        drawn = (hashes ^ seed) * np.uint64(0x9E3779B97F4A7C15)
        rate = RATE[(drawn >> np.uint64(52)).astype(np.int64)]
        shift = SHIFT[((drawn >> np.uint64(40)) & low).astype(np.int64)]
        step = np.floor(log_weight / rate + shift)
        arrival = LOG_C[((drawn >> np.uint64(28)) & low).astype(np.int64)] - rate * (step - shift + 1)
        at = np.flatnonzero(arrival == np.repeat(np.minimum.reduceat(arrival, starts), lengths))
        at = at[np.searchsorted(at, starts)]
        samples[:, i] = mixed(hashes[at] + step[at].astype(np.int64).astype(np.uint64)).astype(np.uint32).view(np.int32)
    return text[starts], samples


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two sets of ``(hashes, weights)``."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64)
    whole = a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - common
    return float(common / whole) if whole else 1.0


def chunks(batches: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of the batches in pieces of about CHUNK characters."""
    for batch in batches:
        sizes = batch[column].str.len().cumsum() // CHUNK
        for _, piece in batch.groupby(sizes.to_numpy(), sort=False):
            yield piece.reset_index(drop=True)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """A weight from 1 (in every text) to 2 (in a single text) for each hashed
    word, from the document frequencies over all texts.  The narrow range
    keeps the weighted similarity close to the plain one."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, rows = np.zeros(WORD_BINS, np.int64), 0
        for piece in chunks(batches):
            hashes, text = words(piece["text"].tolist())
            pairs = np.unique(text * WORD_BINS + (hashes % np.uint64(WORD_BINS)).astype(np.int64))
            bins += np.bincount(pairs % WORD_BINS, minlength=WORD_BINS)
            rows += len(piece)
        used = np.flatnonzero(bins)
        yield pd.DataFrame({"bin": np.r_[-1, used], "n": np.r_[rows, bins[used]]})

    found = docs.select("text").mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    numbers = np.zeros(WORD_BINS + 1)  # the last one, at -1, counts the texts
    numbers[found["bin"].to_numpy(int)] = found["n"]
    texts = max(numbers[-1], 2)
    return (1 + np.log(texts / np.clip(numbers[:-1], 1, texts)) / np.log(texts)).astype(np.float32)


def signed(docs: DataFrame, rarity) -> DataFrame:
    """``(doc, content, samples)``: a digest and the samples of every text."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in chunks(batches):
            texts = piece["text"].tolist()
            samples = [[]] * len(texts)
            for i, row in zip(*samples_of(*shingles(texts, rarity.value)), strict=True):
                samples[i] = row
            yield pd.DataFrame({"doc": piece["doc"], "samples": samples, "content": [
                xxhash.xxh3_128_digest(t.encode("utf-8", "replace")) for t in texts]})

    return docs.mapInPandas(rows, "doc long, content binary, samples array<int>")


def buckets_of(signatures: DataFrame) -> DataFrame:
    """``(doc, bucket)`` for every band of the samples; none without shingles."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice("samples", b * ROWS + 1, ROWS)))
    return signatures.filter(F.size("samples") > 0).select("doc", F.explode(bands).alias("bucket")).distinct()


def bucket_sizes(members: DataFrame) -> DataFrame:
    """``(bucket, n, lo, hi, hub)``: the size of every bucket, its first and
    last document and its most central one."""
    return members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc").alias("lo"),
                                         F.max("doc").alias("hi"), F.max_by("doc", "central").alias("hub"))


def central_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of every text with the most central one of each of its
    buckets.  They join most near copies at little cost."""
    met = members.join(bucket_sizes(members).filter("n > 1"), "bucket").filter("doc <> hub")
    return met.select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct()


def further_pairs(members: DataFrame) -> DataFrame:
    """All other pairs ``(a, b)`` of small buckets.  In a larger one every text
    meets the first and the last one; ``links_across`` compares the rest."""
    known = members.select("bucket", "doc").join(bucket_sizes(members).filter("n > 1"), "bucket")
    small = known.filter(F.col("n") <= SMALL)
    pairs = small.select("bucket", F.col("doc").alias("a")).join(small.select("bucket", F.col("doc").alias("b")), "bucket").filter("a < b")
    met = known.filter(F.col("n") > SMALL).select(F.col("doc").alias("b"), F.explode(F.array("lo", "hi")).alias("a")).filter("a <> b")
    return pairs.select("a", "b").union(met.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


def promising(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The ``pairs`` that have enough samples in common.  Only the samples
    move, a fraction of the texts."""
    with_a = pairs.join(signatures.select(F.col("doc").alias("a"), F.col("samples").alias("of_a")), "a")
    both = with_a.join(signatures.select(F.col("doc").alias("b"), F.col("samples").alias("of_b")), "b")
    return both.filter(sum((F.get("of_a", i) == F.get("of_b", i)).cast("int") for i in range(BANDS * ROWS)) >= ALIKE).select("a", "b")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The ``groups`` (``id``, ``component``) after further ``links``."""
    return stored(components(links.union(groups.select("id", "component"))), "groups")


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` whose ends are in two of the ``groups``."""
    with_a = pairs.join(groups.select(F.col("id").alias("a"), F.col("component").alias("of_a")), "a", "left")
    both = with_a.join(groups.select(F.col("id").alias("b"), F.col("component").alias("of_b")), "b", "left")
    return both.filter("coalesce(of_a, a) <> coalesce(of_b, b)").select("a", "b")


def texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc`` is in ``ids``, and a few others.
    The rest is dropped where it is read."""
    bloom = bloom_filter(ids.select(F.col("doc").alias("key")))
    return possible(texts.withColumn("key", F.col("doc")), bloom).drop("key")


def verified(pairs: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """The ``pairs`` whose texts are similar enough."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in chunks(batches, "text_a"):
            sets = []
            for side in ("text_a", "text_b"):
                text, hashes, weight = shingles(piece[side].tolist(), rarity.value)
                cuts = np.searchsorted(text, np.arange(len(piece) + 1))
                sets.append([(hashes[i:j], weight[i:j]) for i, j in zip(cuts, cuts[1:])])
            alike = np.array([similarity(a, b) >= SIMILAR for a, b in zip(*sets, strict=True)], bool)
            yield piece.loc[alike, ["a", "b"]]

    of_a, of_b = (texts_of(pairs.select(F.col(c).alias("doc")), texts) for c in ("a", "b"))
    with_a = pairs.join(of_a.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
    return with_a.join(of_b.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b").mapInPandas(rows, "a long, b long")


def common_weights(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray, n: int, split: int) -> np.ndarray:
    """The weight that each of the first ``split`` of ``n`` texts has in common
    with each of the others.  A shingle makes one column for every weight it
    occurs with, so that the smaller of two weights is a sum of columns."""
    order = np.lexsort((weight, hashes))
    text, hashes, weight = text[order], hashes[order], weight[order].astype(float)
    first = np.r_[True, hashes[1:] != hashes[:-1]]
    new = first | np.r_[True, weight[1:] != weight[:-1]]
    level = np.cumsum(new) - 1
    lowest = level[first][np.cumsum(first) - 1]
    step = weight[new] - np.where(first[new], 0, np.r_[0, weight[new][:-1]])
    times = level - lowest + 1
    column = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(lowest, times)
    text = np.repeat(text, times)
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    one = text < split
    (a, a_column), (b, b_column) = (text[one], column[one]), (text[~one] - split, column[~one])
    a_count, b_count = (np.bincount(c, minlength=len(step)) for c in (a_column, b_column))
    common = np.zeros((split, n - split))
    # columns of many texts are multiplied as matrices, the others pair by pair
    many = a_count * b_count * 100 >= common.size
    used = np.flatnonzero(many)
    for at in range(0, len(used), BLOCK):
        place = np.full(len(step), -1)
        place[used[at:at + BLOCK]] = np.arange(len(used[at:at + BLOCK]))
        sides = [np.zeros((size, BLOCK)) for size in common.shape]
        for side, rows, columns in zip(sides, (a, b), (place[a_column], place[b_column])):
            side[rows[columns >= 0], columns[columns >= 0]] = 1
        sides[0][:, :len(used[at:at + BLOCK])] *= step[used[at:at + BLOCK]]
        common += sides[0] @ sides[1].T
    few = ~many[a_column] & (b_count[a_column] > 0)
    a, a_column = a[few], a_column[few]
    start = (np.cumsum(b_count) - b_count)[a_column]
    ends = np.cumsum(b_count[a_column])
    for i, j in zip(cuts := np.searchsorted(ends, np.arange(0, ends[-1] + CHUNK if len(ends) else 0, CHUNK)), [*cuts[1:], len(ends)]):
        times = b_count[a_column[i:j]]
        other = b[np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(start[i:j], times)]
        common += np.bincount(np.repeat(a[i:j], times) * (n - split) + other, np.repeat(step[a_column[i:j]], times),
                              common.size).reshape(common.shape)
    return common


def links_between(rows: pd.DataFrame, rarity: np.ndarray) -> np.ndarray:
    """Links ``(a, b)`` that join what is similar enough between the texts with
    ``own`` and the others: each text with the smallest one that it reaches."""
    rows = pd.concat([rows[rows["own"]], rows[~rows["own"]]])
    n, split, docs = len(rows), int(rows["own"].sum()), rows["doc"].to_numpy()
    text, hashes, weight = shingles(rows["text"].tolist(), rarity)
    common, whole = common_weights(text, hashes, weight, n, split), np.bincount(text, weight, n)
    alike = common >= SIMILAR * (whole[:split, None] + whole[split:] - common)
    root, most = docs.copy(), np.iinfo(np.int64).max
    while True:
        new = root.copy()
        new[split:] = np.minimum(root[split:], np.where(alike, root[:split, None], most).min(0, initial=most))
        new[:split] = np.minimum(root[:split], np.where(alike, new[split:], most).min(1, initial=most))
        if (new == root).all():
            return np.c_[docs, root][docs != root]
        root = new


def links_across(members: DataFrame, groups: DataFrame, texts: DataFrame, rarity) -> DataFrame:
    """Further links in buckets of more than SMALL texts that are in several of
    the ``groups``.  All texts outside the largest group of a bucket are compared
    with the whole bucket, in blocks that are dealt out on their own."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in whole_groups(batches, "pair"):
            for _, group in piece.groupby("pair", sort=False):
                yield pd.DataFrame(links_between(group, rarity.value), columns=["a", "b"])

    groups = groups.withColumnRenamed("id", "doc")
    large = bucket_sizes(members).filter(F.col("n") > SMALL).select("bucket")
    placed = members.select("bucket", "doc").join(large, "bucket").join(texts.select("doc", F.length("text").alias("size")), "doc").join(
        groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("doc")).alias("docs"))
    main = F.max(F.struct("n", "size", "component"))
    open_buckets = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                                               F.bit_xor("docs").alias("docs"), main.alias("main")).filter("parts > 1")

    def blocks(n, size):
        return F.ceil(F.greatest(n / BLOCK, size / BLOCK_CHARS, F.lit(1)))

    # buckets of the same texts are compared once
    cut = open_buckets.groupBy("docs", "n").agg(F.min(F.struct("bucket", "size", "main")).alias("one")).select(
        "one.bucket", F.col("one.main.component").alias("main"), blocks(F.col("n"), F.col("one.size")).alias("others"),
        blocks(F.col("n") - F.col("one.main.n"), F.col("one.size") - F.col("one.main.size")).alias("owns"))
    dealt = stored(placed.join(cut, "bucket"), "open-buckets")

    def side(own: bool, blocks: str, against: str) -> DataFrame:
        block = F.pmod(F.xxhash64("doc"), F.col(blocks))
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(against) - 1))
        placed = dealt.filter("component <> main") if own else dealt
        placed = placed.withColumn("block", block).withColumn("other", other)
        pair = F.xxhash64("bucket", *(("block", "other") if own else ("other", "block")))
        return placed.select("doc", pair.alias("pair"), F.lit(own).alias("own"))

    return side(True, "owns", "others").union(side(False, "others", "owns")).join(texts.select("doc", "text"), "doc").repartition(
        "pair").sortWithinPartitions("pair").mapInPandas(rows, "a long, b long")


def near_copies(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, group_id, kept)`` for every document: its group of near copies
    is named after the smallest id in it, and that document is kept.

    Equal texts are one group whatever their length; NULL counts as empty, so
    empty texts are copies of each other.  Only one text of each kind is
    compared.  All texts that share a bucket are compared, unless other links
    have joined them already.
    """
    spark = docs.sparkSession
    whole = docs.select(F.col(doc).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rarity = spark.sparkContext.broadcast(word_rarity(whole))  # WORD_BINS numbers
    signatures = stored(signed(whole, rarity), "signatures")
    first = signatures.groupBy("content").agg(F.min("doc").alias("first"))
    copies = stored(signatures.select("doc", "content").join(first, "content").select("doc", "first"), "copies")
    own = stored(signatures.join(copies.filter("doc = first").select("doc").distinct(), "doc").select("doc", "samples"), "own-samples")
    bands = buckets_of(own)
    shared = stored(bands.join(bands.groupBy("bucket").count().filter("count > 1"), "bucket"), "shared-bands")
    # a text is central if many others share its bands; a hash decides between equals
    central = shared.groupBy("doc").agg((F.sum("count") * (1 << 20) + F.pmod(F.xxhash64("doc"), F.lit(1 << 20))).alias("central"))
    members = stored(shared.drop("count").join(central, "doc"), "buckets")
    texts = stored(texts_of(members, whole).join(members.select("doc").distinct(), "doc").dropDuplicates(["doc"]), "candidates")
    pairs = stored(promising(central_pairs(members), own), "pairs")
    groups = stored(components(verified(pairs, texts, rarity)), "groups")
    pairs = stored(promising(between_groups(further_pairs(members), groups), own), "pairs")
    groups = joined(groups, verified(pairs, texts, rarity))
    found = joined(groups, links_across(members, groups, texts, rarity)).select(F.col("id").alias("first"), "component")
    groups = copies.join(found, "first", "left").withColumn("group_id", F.coalesce("component", "first"))
    return groups.select("doc", "group_id", (F.col("doc") == F.col("group_id")).alias("kept"))


def document_groups_table(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(table(spark, base, "documents")).withColumnRenamed("doc", "doc_id")
