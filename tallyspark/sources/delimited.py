"""Delimited tables: quote-aware CSV and literal field splitting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.sources.text import read_lines


def text_schema(names: Sequence[str]) -> StructType:
    """A schema of nullable string fields."""
    return StructType([StructField(n, StringType(), True) for n in names])


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    sep: str = ",",
    header: bool = True,
    recursive: bool = True,
) -> DataFrame:
    """Quote-aware delimited files with an explicit schema (no inference).

    Doubled quotes inside a quoted field stand for one quote, blanks are kept
    as written and an empty field reads as NULL.  The header line of every
    file is skipped.  With ``recursive`` the files of every folder below
    ``path`` are read, whatever the folders are named.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return (
        reader.schema(schema)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .csv(path)
    )


def read_delimited(
    spark: SparkSession, path: str | list[str], sep: str, fields: str = "fields"
) -> DataFrame:
    """Lines split on every literal ``sep``, quotes ignored, as an array column
    ``fields`` next to the raw ``value``."""
    lines = read_lines(spark, path)
    return lines.select("value", F.split(F.col("value"), re.escape(sep), -1).alias(fields))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",") -> None:
    """CSV with a header, replacing earlier output by default.  Blanks are
    kept and quotes doubled, so ``read_csv`` reads the values back."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
