"""Stored intermediate tables and distributed running totals."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import stored


def numbered(df: DataFrame) -> DataFrame:
    """``(row, whole)``: every row of ``df`` as a struct, with a number of its
    own.  Rows can then be joined back whatever their ids, NULL and repeated
    ones too, and whatever columns they have.  ``df`` must give its rows in the
    same partitions each time it is read, as a stored table does."""
    return df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("whole"))


def with_running_total(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows that come before the
    row in the global order.  Rows are dealt by ranges of the order, summed
    within each range and shifted by the totals of the ranges before it, so no
    task holds more than its range.  ``order`` must be total for the result to
    be repeatable."""
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range, at most spark.sql.shuffle.partitions of them
    starts = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_range", "_start"))


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, dealt out so that no key is in two pieces."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[key].iloc[-1]
        if held and held[-1][key].iloc[-1] != batch[key].iloc[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        done = batch[key] != last
        if done.any():
            yield pd.concat([*held, batch[done]], ignore_index=True)
            held = []
        held.append(batch[~done])
    if held:
        yield pd.concat(held, ignore_index=True)
