"""Header-less tab-separated partial results (counts or means) that later runs
read back and merge.

Each line is ``key<TAB>n`` or ``key<TAB>average<TAB>n``.  A NULL average is an
empty field, an empty key stays empty, and doubles are printed so that they
parse back to the same value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.text import read_lines

# Field names and types of the two partial formats, in file order.
COUNT_FIELDS = (("key", "string"), ("n", "bigint"))
MEAN_FIELDS = (("key", "string"), ("average", "double"), ("n", "bigint"))


def read_partials(
    spark: SparkSession, path: str | list[str], fields: Sequence[tuple[str, str]] = MEAN_FIELDS
) -> DataFrame:
    """Reads tab-separated partials with the given ``(name, type)`` fields.

    Parsed from the raw line rather than with the CSV reader, so that an
    empty text field stays '' while an empty number is NULL.  Tabs beyond the
    number of fields belong to the first text field.
    """
    parts = F.split(F.col("value"), "\t", -1)
    tabs = F.greatest(F.size(parts) - len(fields), F.lit(0))
    text = next((i for i, (_, dtype) in enumerate(fields) if dtype == "string"), len(fields))
    cols = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i + tabs if i > text else F.lit(i))
        if i == text:
            cols.append(F.when(tabs > 0, F.array_join(F.slice(parts, i + 1, tabs + 1), "\t")).otherwise(raw).alias(name))
        elif dtype == "string":
            cols.append(raw.alias(name))
        else:
            cols.append(F.nullif(raw, F.lit("")).try_cast(dtype).alias(name))
    return read_lines(spark, path).select(*cols)


def partial_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One tab-separated text line per row (column ``value``); NULL is an
    empty field."""
    return df.select(
        F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")
    )


def write_partials(df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "overwrite") -> None:
    """Writes header-less tab-separated partials that ``read_partials`` reads."""
    partial_lines(df, columns or df.columns).write.mode(mode).option("lineSep", "\n").text(path)
