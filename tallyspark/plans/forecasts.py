"""Forecast of the requests that each server gets per hour, to plan capacity.

    forecast = the server's lines per day
               x the share of them that falls in this hour of the day
               x how busy this day of the week is

A server's own shares are mixed with those of all servers, which count like
``PRIOR_LINES`` more lines; so a quiet server follows the others, and a busy one
its own habits, such as those of another time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.logs import log_time
from tallyspark.operators.aggregate import count_by
from tallyspark.plans.tables import table
from tallyspark.session import stored

DAYS_AHEAD = 7
PRIOR_LINES = 1000


def hourly_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """``server, hour, n``: lines of every server per hour since 1970 (UTC).
    Lines without a valid time are left out."""
    rows = df.select("server", F.floor(F.unix_seconds(log_time(line)) / 3600).alias("hour"))
    return count_by(rows, ["server", "hour"], "n").filter("hour is not null")


def split_days(hourly: DataFrame, days: int = DAYS_AHEAD) -> tuple[DataFrame, DataFrame, int]:
    """The hours before the last ``days`` days, those of these days, and the
    first hour of them.  The day of the latest line is the last day."""
    latest = hourly.agg(F.max("hour")).first()[0] or 0
    start = (latest // 24 - days + 1) * 24
    return hourly.filter(F.col("hour") < start), hourly.filter(F.col("hour") >= start), start


def forecast_hours(train: DataFrame, start: int, days: int = DAYS_AHEAD, prior: float = PRIOR_LINES) -> DataFrame:
    """``server, hour_start, requests`` for every server of ``train`` and every
    hour of the ``days`` days from the hour ``start`` on, learned from ``train``
    alone (``server, hour, n``).

    All tables here have at most one row per server and hour of the day.
    """
    first, total = train.agg(F.min("hour"), F.sum("n")).first()
    known = (start - first // 24 * 24) // 24 if total else 1  # days to learn from
    total = total or 1
    of_day, weekday = F.col("hour") % 24, F.floor(F.col("hour") / 24) % 7
    servers = train.groupBy("server").agg(F.sum("n").alias("lines"))
    own = train.groupBy("server", of_day.alias("of_day")).agg(F.sum("n").alias("own"))
    shares = train.groupBy(of_day.alias("of_day")).agg((F.sum("n") / total).alias("share"))
    # A day of the week counts as seen once more, with as many lines as the mean day.
    last = start // 24 - 1
    seen = F.floor((last - F.col("weekday")) / 7) - F.floor((last - known - F.col("weekday")) / 7)
    busy = train.groupBy(weekday.alias("weekday")).agg(F.sum("n").alias("n")).select("weekday", ((F.col("n") * known / total + 1) / (seen + 1)).alias("busy"))
    grid = servers.withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + 24 * days - 1)))).withColumns({"of_day": of_day, "weekday": weekday})
    joined = grid.join(own, ["server", "of_day"], "left").join(F.broadcast(shares), "of_day", "left").join(F.broadcast(busy), "weekday", "left")
    share = (F.coalesce("own", F.lit(0)) + prior * F.coalesce("share", F.lit(0.0))) / (F.col("lines") + prior)
    requests = F.col("lines") / known * share * F.coalesce("busy", F.lit(1.0))
    return joined.select("server", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), requests.alias("requests"))


def traffic_forecast(df: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """The forecast for the last ``days`` days of the log, learned from the days
    before them, so that it can be compared with what happened."""
    train, _, start = split_days(stored(hourly_lines(df), "hourly-lines"), days)
    return forecast_hours(train, start, days)


def traffic_forecast_table(spark: SparkSession, base: str) -> DataFrame:
    """Forecast for the last seven days of access_log."""
    return traffic_forecast(table(spark, base, "access_log"))
