"""Approximate aggregates: distinct counts and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
sketches are merged by the partial/final aggregate pair.  Heavy hitters use
Misra-Gries summaries: each task keeps at most ``capacity`` counters over its
rows, and the summaries are added up by key.  A Misra-Gries counter never
overestimates and underestimates by at most ``rows / (capacity + 1)``; the
sum of the per-task summaries keeps that bound for the whole input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.topk import top_k

# Relative standard deviation requested from HyperLogLog++.
DISTINCT_RSD = 0.01
# Counters kept per task by the heavy-hitter summary: error <= rows / 2001.
HEAVY_HITTER_CAPACITY = 2000


def approx_distinct(df: DataFrame, value: str, group: str | None = None, out: str = "distinct") -> DataFrame:
    """Estimated number of distinct non-NULL values, overall or per group."""
    est = F.approx_count_distinct(value, DISTINCT_RSD).cast("bigint").alias(out)
    return df.groupBy(group).agg(est) if group else df.agg(est)


def _misra_gries(capacity: int, key: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[key].value_counts(sort=False)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype(object), "count": counters.to_numpy(dtype="int64")})

    return summarize


def heavy_hitters(
    df: DataFrame, key: str, k: int = 20, capacity: int = HEAVY_HITTER_CAPACITY, out: str = "estimated_count"
) -> DataFrame:
    """The k keys with the largest estimated counts, in one pass over the
    rows with memory bounded by ``capacity`` counters per task.

    Each estimate is at most the exact count and at least the exact count
    minus ``rows / (capacity + 1)``.  NULL keys are ignored, where the counters
    are made: a filter before would compute a derived key twice.
    """
    keys = df.select(F.col(key).cast("string").alias(key))
    summaries = keys.mapInPandas(_misra_gries(capacity, key), schema=f"`{key}` string, count bigint")
    merged = summaries.groupBy(key).agg(F.sum("count").cast("bigint").alias(out))
    return top_k(merged, key, out, k)
