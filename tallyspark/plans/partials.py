"""Merging of partial results left by earlier runs.

Partial counts are ``key, n``; partial means are ``key, average, n``.  Both
merges keep their input's shape, so outputs can be merged again in any
grouping and the result does not change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.aggregate import merge_counts, merge_means
from tallyspark.plans.tables import table
from tallyspark.session import work_dir
from tallyspark.sources.partials import COUNT_FIELDS, MEAN_FIELDS, read_partials, write_partials

# Shard outputs merged together in one round.
ROUND_FAN_IN = 4


def merge_word_counts(df: DataFrame) -> DataFrame:
    """``key, n``: one total per exact key; a total of 0 stays."""
    return merge_counts(df.select("key", "n"), "key", "n")


def merge_partial_means(df: DataFrame) -> DataFrame:
    """``key, average, n``: one count-weighted mean per exact key."""
    return merge_means(df.select("key", "average", "n"), "key")


def merge_means_by_rounds(
    spark: SparkSession, df: DataFrame, out_dir: str, fan_in: int = ROUND_FAN_IN, shard: str = "shard_id"
) -> DataFrame:
    """Merges partial means round by round, each round combining groups of
    ``fan_in`` shard outputs into one, until one output remains.

    Every round is written under ``out_dir/round=<i>`` as header-less
    tab-separated lines (``shard<TAB>key<TAB>average<TAB>n``) and read back,
    so each round starts from stored data with a short lineage.  The number
    of rounds is logarithmic in the number of shards; the shard numbers are
    read with one small aggregate.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    current = df.select(F.col(shard).cast("bigint").alias("shard"), "key", "average", "n")
    bounds = current.agg(F.min("shard").alias("lo"), F.max("shard").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return merge_partial_means(df)
    lo, hi = bounds["lo"], bounds["hi"]
    # rows without a shard merge with the first one
    current = current.withColumn("shard", F.coalesce("shard", F.lit(lo)) - F.lit(lo))
    span = hi - lo
    fields = (("shard", "bigint"),) + MEAN_FIELDS
    round_no = 0
    while True:
        round_no += 1
        grouped = current.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("bigint"))
        merged = merge_means(grouped, ["shard", "key"])
        path = f"{out_dir.rstrip('/')}/round={round_no}"
        write_partials(merged, path, ["shard", "key", "average", "n"])
        current = read_partials(spark, path, fields)
        span //= fan_in
        if span == 0:
            break
    return current.select("key", "average", "n")


# --- table queries ----------------------------------------------------------


def merge_word_counts_table(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the partial_counts table."""
    return merge_word_counts(table(spark, base, "partial_counts"))


def merge_means_table(spark: SparkSession, base: str) -> DataFrame:
    """Merged means of the partial_means table."""
    return merge_partial_means(table(spark, base, "partial_means"))


def merge_means_by_rounds_table(spark: SparkSession, base: str) -> DataFrame:
    """Merged means of partial_means, merged round by round; the rounds are
    written below the session's shared work folder."""
    out = f"{work_dir(spark)}/merge_rounds-{uuid.uuid4().hex}"
    return merge_means_by_rounds(spark, table(spark, base, "partial_means"), out)


# --- file-to-file jobs ------------------------------------------------------


def run_merge_means(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Merges ``key<TAB>average<TAB>n`` files into the same format."""
    write_partials(merge_partial_means(read_partials(spark, input_path, MEAN_FIELDS)), output_path)


def run_merge_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Merges ``key<TAB>n`` files into the same format."""
    write_partials(merge_word_counts(read_partials(spark, input_path, COUNT_FIELDS)), output_path)


# --- reference SQL ----------------------------------------------------------

MERGE_WORD_COUNTS_SQL = "SELECT key, sum(n)::BIGINT AS n FROM partial_counts GROUP BY key"

MERGE_MEANS_SQL = """
SELECT key,
       CASE WHEN coalesce(sum(n) FILTER (WHERE average IS NOT NULL), 0) > 0
            THEN sum(average * n) FILTER (WHERE average IS NOT NULL)
                 / sum(n) FILTER (WHERE average IS NOT NULL) END AS average,
       coalesce(sum(n) FILTER (WHERE average IS NOT NULL), 0)::BIGINT AS n
FROM partial_means GROUP BY key
"""
