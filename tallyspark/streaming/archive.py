"""An archive of access-log lines that holds every line once, however often a
collector delivers it.

Each micro-batch drops its own copies and the lines that the archive already
has, then adds the rest below ``request_day=<day>``.  Copies of a line are of
one day, so only the days of the batch are looked up, and only their ids are
read.  No state is kept in memory for lines of the past.  Below its day a batch
has a folder of its own, named after the stream and the batch; running it again
after a failure replaces that folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyspark.functions.logs import log_time
from tallyspark.streaming.runner import read_stream, run_batches

COLUMNS = "log_id bigint, server string, received_at timestamp, line string, request_day date, stream string, batch bigint"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL


def _stored(spark: SparkSession, path: str, days: list) -> DataFrame:
    """The archived rows of the given days; other days aren't even listed."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f"{path}/request_day={NO_DAY if day is None else day}" for day in days]
    there = [f for f in folders if fs.exists(hadoop.Path(f))]
    reader = spark.read.schema(COLUMNS)
    return reader.option("basePath", path).parquet(*there) if there else spark.createDataFrame([], COLUMNS)


def add_lines(lines: DataFrame, path: str, stream: str, batch: int) -> None:
    """Adds the lines (``log_id, server, received_at, line``) that the archive
    lacks.  ``stream`` and ``batch`` name the attempt: a repeated one replaces
    what the first had written."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(log_time("line")) / 86400).cast("int"))
    rows = lines.select("log_id", "server", "received_at", "line", day.alias("request_day"))
    days = [r[0] for r in rows.select("request_day").distinct().collect()]  # as many as the calendar has
    others = _stored(lines.sparkSession, path, days).filter((F.col("stream") != stream) | (F.col("batch") != batch))
    fresh = rows.dropDuplicates(["log_id"]).join(others.select("log_id"), "log_id", "left_anti")
    fresh = fresh.withColumns({"stream": F.lit(stream), "batch": F.lit(batch).cast("bigint")})
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("request_day", "stream", "batch").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``log_id, server, received_at, line, request_day`` of every line; a
    filter on ``request_day`` opens only the folders of those days."""
    return spark.read.schema(COLUMNS).parquet(path).drop("stream", "batch")


def run_log_archive(spark: SparkSession, source: str, schema: StructType, path: str, checkpoint: str,
                    files_per_batch: int | None = None, trigger: str | None = "availableNow") -> StreamingQuery:
    """Starts the stream from the Parquet files arriving in ``source``.  Only one
    stream may write to an archive at a time."""
    def write(batch: DataFrame, number: int) -> None:
        # the id that Spark gives a stream for as long as its checkpoint lives
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        add_lines(batch, path.rstrip("/"), stream, number)

    return run_batches(read_stream(spark, source, schema, files_per_batch), write, checkpoint, trigger)
