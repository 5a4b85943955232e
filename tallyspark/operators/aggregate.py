"""Counts and means, including the mergeable partial forms.

Every aggregate here is algebraic, so Spark plans it as a partial
``HashAggregate`` before the exchange and a final one after it: a hot key is
collapsed to one row per map task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def count_by(df: DataFrame, key: str | Sequence[str], n: str = "n") -> DataFrame:
    """Rows per key; a NULL key is an ordinary group."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(n))


def merge_counts(df: DataFrame, key: str | Sequence[str], n: str = "n", out: str | None = None) -> DataFrame:
    """Sum of integer partial counts per key; the inputs need not be 1."""
    return df.groupBy(*_keys(key)).agg(F.sum(F.col(n)).cast("bigint").alias(out or n))


def _mean(value: Column, scale: int | None) -> Column:
    if scale is None:
        return F.avg(value)
    # Summing as DECIMAL makes the mean independent of the order in which
    # partial sums meet; values are rounded to ``scale`` places first.
    total = F.sum(value.cast(f"decimal(28,{scale})"))
    return F.try_divide(total.cast("double"), F.count(value).cast("double"))


def mean_by(
    df: DataFrame, key: str | Sequence[str], value: str, average: str = "average", scale: int | None = None
) -> DataFrame:
    """Arithmetic mean of the non-NULL values per key (NULL if none).

    With ``scale`` the values are summed exactly as decimals with that many
    places, so the result does not depend on partitioning.
    """
    return df.groupBy(*_keys(key)).agg(_mean(F.col(value), scale).alias(average))


def partial_mean_columns(value: Column, average: str = "average", n: str = "n", scale: int | None = None) -> list[Column]:
    """Aggregate expressions of a mergeable mean: the mean and its count."""
    return [_mean(value, scale).alias(average), F.count(value).alias(n)]


def partial_mean(
    df: DataFrame, key: str | Sequence[str], value: str, average: str = "average", n: str = "n",
    scale: int | None = None,
) -> DataFrame:
    """Mean with its count per key, so that it can be merged later.  A group
    without values keeps a NULL mean and a count of 0."""
    return df.groupBy(*_keys(key)).agg(*partial_mean_columns(F.col(value), average, n, scale))


def merge_means(
    df: DataFrame, key: str | Sequence[str], average: str = "average", n: str = "n"
) -> DataFrame:
    """Count-weighted mean of partial means; input and output share one shape,
    so the result can be merged again.

    Rows with a NULL mean contribute to neither sum; a key where nothing
    contributes, or whose counts sum to 0, gets a NULL mean and n = 0.
    """
    contributes = F.col(average).isNotNull()
    weight = F.when(contributes, F.col(n))
    total = F.sum(weight)
    merged = df.groupBy(*_keys(key)).agg(
        F.sum(F.col(average) * weight).alias("_weighted"), total.alias("_n")
    )
    return merged.select(
        *_keys(key),
        F.when(F.col("_n") > 0, F.col("_weighted") / F.col("_n")).alias(average),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(n),
    )


def latest_mean(
    df: DataFrame, key: str | Sequence[str], order: str, value: str, out: str = "latest",
    order_out: str | None = None,
) -> DataFrame:
    """Per key, the mean of the non-NULL ``value`` over the rows with the
    greatest ``order`` (NULL when none of those rows has a value).

    Built from two aggregates instead of a window: the values are summed per
    key and order value, then the sum and count at the greatest order of each
    key are kept with ``max_by`` (exact, as each order value occurs once per
    key by then).  Both aggregates are partial hash aggregates, so a key with
    a flood of rows is collapsed on every map task before the shuffle instead
    of being sorted whole in one task.  With ``order_out`` the greatest order
    is returned under that name, before the mean.
    """
    keys = _keys(key)
    per_order = df.groupBy(*keys, order).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    last = per_order.groupBy(*keys).agg(
        F.max(order).alias("_last"), F.max_by("_s", order).alias("_s"), F.max_by("_c", order).alias("_c")
    )
    mean = F.when(F.col("_c") > 0, F.col("_s") / F.col("_c"))
    cols = [*keys]
    if order_out:
        cols.append(F.col("_last").alias(order_out))
    return last.select(*cols, mean.alias(out))
