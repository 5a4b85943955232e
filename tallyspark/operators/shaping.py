"""Projections, filters and other narrow row operations (no shuffle)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import tokenize


def explode_tokens(
    df: DataFrame, text: str, word: str = "word", fold: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per word occurrence of column ``text`` (split, then
    lower-cased when ``fold``); ``keep`` names columns carried along.

    Each word is lower-cased after the explode, in a plain projection that
    stays in generated code, rather than by a lambda over the word array.
    """
    exploded = df.select(*keep, F.explode(tokenize(text)).alias("_word"))
    return exploded.select(*keep, (F.lower("_word") if fold else F.col("_word")).alias(word))


def drop_header_rows(df: DataFrame, first: str, name: str) -> DataFrame:
    """Drops every row whose ``first`` column equals the header text, wherever
    it sits in the data."""
    return df.filter(~F.col(first).eqNullSafe(name))


def drop_unparsed(df: DataFrame, c: str) -> DataFrame:
    """Drops rows whose parsed column is NULL."""
    return df.filter(F.col(c).isNotNull())


def drop_missing(df: DataFrame, value: str) -> DataFrame:
    """Drops rows without a measure; a measure of 0 stays."""
    return df.filter(F.col(value).isNotNull())


def select_positions(df: DataFrame, positions: Mapping[str, int], fields: str = "fields") -> DataFrame:
    """Picks elements of an array column by zero-based position; a position
    beyond the end gives NULL."""
    return df.select(*[F.get(F.col(fields), i).alias(name) for name, i in positions.items()])


def project(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Derives, renames and selects named columns in one projection."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def replace_value(df: DataFrame, old: str, new: str | None, subset: Sequence[str]) -> DataFrame:
    """Replaces whole cell values in the named string columns only, with NULL
    if ``new`` is None."""
    return df.replace(old, new, subset=list(subset))


def cap_partitions(df: DataFrame, n: int = 4, shuffle: bool = False) -> DataFrame:
    """Limits partitions, and so output files, to ``n``.

    Without ``shuffle`` no data moves, but the stage that feeds it also runs
    in at most ``n`` tasks, so use it on small results.  With ``shuffle`` the
    rows are spread over ``n`` partitions by a round-robin exchange: the scan
    and filters before it keep their full parallelism and only the surviving
    rows move.
    """
    return df.repartition(n) if shuffle else df.coalesce(n)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows in ascending text order of the key (by code point, ``10`` before
    ``2``), as a sorted batch output leaves them.  A range-partitioned global
    sort, so it scales with the number of keys."""
    return df.orderBy(F.col(key).cast("string").asc_nulls_first())
