"""Top-k, globally and per group.

Global top-k becomes ``TakeOrderedAndProject``: each task keeps its own k best
rows and only those reach the final merge.  Per-group top-k uses a
``row_number`` filter, which Spark plans with a partial ``WindowGroupLimit``
before the exchange, so a hot group sends at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, key: str, n: str, k: int = 20) -> DataFrame:
    """The k rows with the largest ``n``, largest first; ties broken by the
    key in ascending byte order (NULL first)."""
    return df.orderBy(F.col(n).desc(), F.col(key).asc_nulls_first()).limit(k)


def top_k_ascending(df: DataFrame, key: str, n: str, k: int = 20) -> DataFrame:
    """The k largest counts listed smallest first.  Among keys tied at the
    cut, the later ones in byte order win; rows come in ascending order of
    count, then key."""
    best = df.orderBy(F.col(n).desc(), F.col(key).desc_nulls_last()).limit(k)
    return best.orderBy(F.col(n).asc(), F.col(key).asc_nulls_first()).coalesce(1)


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], key: str, n: str, k: int = 20, rank: str | None = None
) -> DataFrame:
    """The k rows with the largest ``n`` in every group, ties broken by key."""
    groups = [group] if isinstance(group, str) else list(group)
    order = Window.partitionBy(*groups).orderBy(F.col(n).desc(), F.col(key).asc_nulls_first())
    ranked = df.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")
