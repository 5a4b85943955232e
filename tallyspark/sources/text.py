"""Plain text files: one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_text(c: Column) -> Column:
    """A file or folder name from ``_metadata`` as it is on storage: percent
    codes are decoded and a plus sign stays one."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """One row per line (column ``value``) of a file, a glob, or all files of a
    folder tree; with ``recursive`` off, subfolders are left out.

    Lines end at ``\\n`` only, so a carriage return inside or at the end of a
    line is kept as text.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.text(path)


def read_lines_with_folder(spark: SparkSession, root: str, folder: str = "folder") -> DataFrame:
    """Every line of every file below ``root`` with the name of the folder that
    holds its file (column ``folder``) and the line itself (``line``)."""
    lines = read_lines(spark, root, recursive=True)
    parent = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]*$", 1)
    return lines.select(file_text(parent).alias(folder), F.col("value").alias("line"))


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a single string column as text lines; by default it fails when
    the output already exists."""
    df.write.mode(mode).option("lineSep", "\n").text(path)
