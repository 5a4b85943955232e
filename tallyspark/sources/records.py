"""Tuple-style text records such as ``('/a', 3)``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def python_literal(s: pd.Series) -> pd.Series:
    """A string written as a Python string literal: single quotes unless it
    holds a single quote and no double quote, with backslashes and
    non-printable characters escaped.

    Arrow-batched, and used only on small, already-limited results.
    """
    return s.map(lambda v: None if v is None else repr(v))


def record_lines(df: DataFrame, key: str, n: str) -> DataFrame:
    """``(literal, n)`` text lines (column ``value``) for key/count rows."""
    key_text: Column = F.coalesce(python_literal(F.col(key)), F.lit("None"))
    return df.select(F.concat(F.lit("("), key_text, F.lit(", "), F.col(n).cast("string"), F.lit(")")).alias("value"))


def write_records(df: DataFrame, path: str, key: str, n: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Writes tuple-style lines; ``single_file`` gathers them into one file,
    which is meant for top-k sized results."""
    lines = record_lines(df, key, n)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).option("lineSep", "\n").text(path)
