"""Near copies among embeddings by spherical-cap filters.

A filter is a direction that keeps the vectors pointing its way.  Directions
are pairs from two small random codes, one for each half of a rotated vector,
so a vector finds all filters that keep it without trying each one.  Several
rotations with codes of their own make the filters more independent.  Vectors
that meet in a filter are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored, whole_groups
from tallyspark.operators.components import components
from tallyspark.plans.tables import table

SIMILAR = 0.9
TURNS, CODE = 16, 64  # rotations, and directions for each half in a small table; filters are all pairs of a rotation
CODE_ROWS = 2**16  # vectors up to which CODE directions do
LARGEST_CODE = 4096  # enough for 250 million vectors
BEST = 64  # directions of each half that are paired to find the least sum
MISSED = 0.01  # share of pairs at SIMILAR that may meet in no filter
BLOCK = 1024  # vectors of a filter that are compared at once
PAIR_BITS = 17  # a filter and two block numbers share one key
PAIR_BITS_SET = (1 << PAIR_BITS) - 1


def code_size(vectors: int) -> int:
    """Directions for each half in a table of so many vectors.  The number of
    filters grows with the table, so that the vectors in each, and the work for
    each vector, hardly grow."""
    doublings = max(0, math.ceil(math.log2(max(vectors, 1) / CODE_ROWS) / 2))
    return min(CODE << doublings, LARGEST_CODE)


@cache
def directions(d: int, code: int) -> tuple[np.ndarray, np.ndarray, float]:
    """``code`` directions for both halves of vectors with ``d`` components, and
    the least sum of two products at which a filter keeps a vector.  Random
    pairs at SIMILAR set it: all but MISSED of them meet in a filter."""
    random = np.random.default_rng(d)
    half, halves = max(1, d // 2), ([], [])
    size = min(code, 2**half)  # short vectors need few
    for _ in range(TURNS):
        rotation = np.linalg.qr(random.standard_normal((d, d)))[0]
        for side, part in zip(halves, (rotation[:, :half], rotation[:, half:])):
            drawn = random.standard_normal((part.shape[1], size))
            side.append(part @ (drawn / np.maximum(np.linalg.norm(drawn, axis=0), 1e-300)))
    a, b = random.standard_normal((2, 1000, d))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b *= np.sqrt(1 - SIMILAR**2) / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b += SIMILAR * a
    best = np.full(len(a), -np.inf)
    for one, two in zip(*halves):
        (a1, b1), (a2, b2) = (nearest_both(a @ side, b @ side) for side in (one, two))
        sums = np.minimum(a1[:, :, None] + a2[:, None], b1[:, :, None] + b2[:, None])
        best = np.maximum(best, sums.max((1, 2)))
    return np.hstack(halves[0]), np.hstack(halves[1]), float(np.quantile(best, MISSED))


def nearest_both(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns, BEST at most, in which the smaller of both values is largest."""
    if a.shape[1] <= BEST:
        return a, b
    columns = np.argpartition(-np.minimum(a, b), BEST, axis=1)[:, :BEST]
    return np.take_along_axis(a, columns, 1), np.take_along_axis(b, columns, 1)


def filters_of(vectors: np.ndarray, code: int = CODE) -> list[np.ndarray]:
    """The filters that keep each of the unit vectors, in ascending order.
    First-half directions that cannot reach the cap with the best second half
    are left out before the pairs are looked at."""
    first, second, least = directions(vectors.shape[1], code)
    one, two = ((vectors @ side).reshape(len(vectors) * TURNS, -1) for side in (first, second))
    row, i = np.nonzero(one >= least - two.max(1)[:, None])
    at, j = np.nonzero(one[row, i][:, None] + two[row] >= least)
    vector, turn = np.divmod(row[at], TURNS)
    return np.split((turn * code + i[at]) * code + j, np.searchsorted(vector, np.arange(1, len(vectors))))


def kept_by_filters(vectors: DataFrame, code: int) -> DataFrame:
    """Adds the array ``filters`` to ``vectors`` (``id``, ``n``, ``vector``)."""
    step = max(1, BLOCK * CODE**2 // code**2)  # as many sums at once for any code

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), step):
                piece = batch.iloc[at:at + step]
                by_length = piece.groupby(piece["vector"].str.len(), sort=False)
                yield pd.concat([p.assign(filters=filters_of(unit(p["vector"]), code)) for _, p in by_length])

    return vectors.mapInPandas(rows, "id long, n long, vector array<double>, filters array<long>")


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1.  Scaling by the largest component first keeps squares
    from overflowing or vanishing."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def links_between(close: np.ndarray, ids: np.ndarray, n: np.ndarray, filters: np.ndarray, at: int, split: int) -> np.ndarray:
    """Rows ``(id, n_links, root)`` for the vectors of two blocks that are
    ``close``: how many vectors an id is linked with, and the smallest id it
    reaches here.  ``split`` parts the vectors into the blocks; both are the
    same block if it is 0.  A pair that already met in a filter before ``at``
    is counted there."""
    a, b = (slice(split), slice(split, None)) if split else (slice(None), slice(None))
    lists = [f[f < at] for f in filters]
    used, column = np.unique(np.concatenate(lists), return_inverse=True)
    member = np.zeros((len(ids), len(used)), np.float32)
    member[np.repeat(np.arange(len(ids)), list(map(len, lists))), column] = 1
    fresh = close & (member[a] @ member[b].T == 0)
    counts = np.r_[fresh @ n[b], fresh.T @ n[a]] if split else fresh @ n
    root, most = ids.copy(), np.iinfo(np.int64).max
    while True:
        new = root.copy()
        new[a] = np.minimum(new[a], np.where(close, root[b], most).min(1))
        new[b] = np.minimum(new[b], np.where(close, root[a][:, None], most).min(0))
        if (new == root).all():
            return np.c_[ids, counts, root]
        root = new


def compare_filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among rows that are sorted by ``pair``, the filter and the two
    blocks of it that are compared."""
    for piece in whole_groups(batches, "pair"):
        out = [np.empty((0, 3), np.int64)]
        for _, rows in piece.groupby(piece["vector"].str.len()):
            vectors, pair, second = unit(rows["vector"]), rows["pair"].to_numpy(), rows["second"].to_numpy()
            ids, n, filters = rows["id"].to_numpy(), rows["n"].to_numpy(), rows["filters"].to_numpy()
            cuts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1], True])
            for i, j in zip(cuts, cuts[1:]):
                lo, hi = int(pair[i]) >> PAIR_BITS & PAIR_BITS_SET, int(pair[i]) & PAIR_BITS_SET
                a = b = np.arange(i, j)
                if lo != hi:
                    a, b = a[~second[i:j]], a[second[i:j]]
                close = vectors[a] @ vectors[b].T >= SIMILAR
                if lo == hi:
                    np.fill_diagonal(close, False)
                if close.any():
                    a, b, close = a[close.any(1)], b[close.any(0)], close[np.ix_(close.any(1), close.any(0))]
                    both = a if lo == hi else np.r_[a, b]
                    out.append(links_between(close, ids[both], n[both], filters[both], int(pair[i]) >> 2 * PAIR_BITS,
                                             0 if lo == hi else len(a)))
        yield pd.DataFrame(np.concatenate(out), columns=["id", "n_links", "root"])


def compared(kept: DataFrame) -> DataFrame:
    """``(id, n_links, root)`` from all filters.  A filter with more than BLOCK
    vectors is cut into blocks, and pairs of blocks are dealt out on their own."""
    dealt = kept.withColumn("filter", F.explode("filters"))
    sizes = dealt.groupBy("filter").count().filter("count > 1").select("filter", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = dealt.join(sizes, "filter").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).withColumn("other", other)
    pair = F.shiftleft("filter", 2 * PAIR_BITS) + F.shiftleft(F.least("block", "other"), PAIR_BITS) + F.greatest("block", "other")
    return placed.select("id", "n", "vector", "filters", pair.alias("pair"), (F.col("block") > F.col("other")).alias("second")).repartition(
        "pair").sortWithinPartitions("pair").mapInPandas(compare_filters, "id long, n_links long, root long")


def near_vectors(vectors: DataFrame, vec: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Two vectors are linked at a cosine of SIMILAR or more.  ``component_id``
    is the smallest id that links reach, and that vector is kept.  Equal
    vectors are compared once and counted as often as they occur.  NULL and
    zero vectors and those with NULL or non-finite components link with
    nothing, as do vectors of different lengths.
    """
    rows = vectors.select(F.col(vec).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    whole = stored(rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0)))), "vectors")
    known = whole.filter("vector is not null")
    distinct = stored(known.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "distinct-vectors")
    found = stored(compared(kept_by_filters(distinct.select("id", "n", "vector"), code_size(distinct.count()))), "vector-links")
    linked = found.groupBy("id").agg(F.sum("n_links").alias("others"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "group")
    summary = (distinct.join(linked, "id", "left").join(groups, F.col("id") == F.col("group"), "left")
               .select("vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return whole.join(summary, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links_table(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_vectors(table(spark, base, "embeddings"))
