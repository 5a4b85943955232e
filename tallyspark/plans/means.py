"""Mean jobs over any table: column names are parameters.

These are the general forms of the price, rating and landing jobs: a mean of
a text or numeric measure per date prefix, per item with a range label, or
per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.values import ceil_label, range_label, text_prefix, to_number
from tallyspark.operators.aggregate import mean_by, partial_mean_columns


def yearly_mean(df: DataFrame, date: str, value: str, scale: int | None = None, group: str | None = None) -> DataFrame:
    """``[group,] year, average, n``: mean of ``value`` per first four
    characters of ``date`` (text, unvalidated).  A year without a usable
    value keeps a NULL mean and n = 0."""
    keys = ([group] if group else []) + ["year"]
    rows = df.select(*([group] if group else []), text_prefix(date, 4).alias("year"), to_number(value).alias("_v"))
    return rows.groupBy(*keys).agg(*partial_mean_columns(F.col("_v"), scale=scale))


def rating_ranges(df: DataFrame, item: str, rating: str, clamp: bool = True, scale: int | None = None) -> DataFrame:
    """``item, rating_label, average``: mean rating per item with its range
    (clamped ranges, or the unclamped ceiling label)."""
    rows = df.select(item, to_number(rating).alias("_r"))
    means = mean_by(rows, item, "_r", scale=scale)
    label = range_label("average") if clamp else ceil_label("average")
    return means.select(item, label.alias("rating_label"), "average")


def class_mean(df: DataFrame, category: str, value: str, scale: int | None = None) -> DataFrame:
    """``category, average, n``: rows without a usable measure are dropped
    first, so a class without one is absent."""
    rows = df.select(F.col(category).alias("category"), to_number(value).alias("_v")).filter(F.col("_v").isNotNull())
    return rows.groupBy("category").agg(*partial_mean_columns(F.col("_v"), scale=scale))
