"""The traffic forecast against what happened, and on made-up logs."""

import math
import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import forecasts
from tallyspark.plans.tables import table


def errors(hourly, forecast, days=7):
    """Root mean squared error of the forecast and of each server's mean."""
    train, held, start = forecasts.split_days(hourly, days)
    first = train.agg(F.min("hour")).first()[0] // 24 * 24
    mean = {r.server: r.n / (start - first) for r in train.groupBy("server").agg(F.sum("n").alias("n")).collect()}
    true = {(r.server, r.hour): r.n for r in held.collect()}
    rows = {(r.server, r.hour): r.requests for r in forecast.select("server", "requests", F.floor(F.unix_seconds("hour_start") / 3600).alias("hour")).collect()}
    assert rows.keys() == {(s, h) for s in mean for h in range(start, start + 24 * days)} and min(rows.values()) >= 0
    return tuple(math.sqrt(sum((guess - true.get(k, 0)) ** 2 for k, guess in g.items()) / len(g)) for g in (rows, {k: mean[k[0]] for k in rows}))


@pytest.mark.parametrize("name,factor", [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_forecast_beats_the_mean(spark, data_root, name, factor):
    log = table(spark, os.path.join(data_root, name), "access_log")
    ours, plain = errors(forecasts.hourly_lines(log), forecasts.traffic_forecast(log))
    print("error", ours, "of the mean", plain)
    assert ours <= factor * plain


def test_habits_of_days_and_hours(spark):
    # A made-up log: four weeks of two servers, one busy at noon, the other at night, both quiet on two days a week.
    rows = [(s, 24 * d + h, (2 if d % 7 in (2, 3) else 20) * (5 if h == peak else 1)) for s, peak in (("a", 12), ("b", 0)) for d in range(28) for h in range(24)]
    hourly = spark.createDataFrame(rows, "server string, hour long, n long")
    train, _, start = forecasts.split_days(hourly)
    ours, plain = errors(hourly, forecasts.forecast_hours(train, start))
    assert start == 21 * 24 and ours < 0.35 * plain


def test_later_lines_are_not_learned_from(spark):
    begin = datetime(2026, 3, 1)
    stamps = Counter({begin + timedelta(hours=7 * i): 1 for i in range(60)})

    def log(extra):
        lines = [f'1.1.1.1 - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET / H" 200 1' for t in stamps]
        return spark.createDataFrame([("a", x) for x in lines + extra + ["no time"]], "server string, line string")

    late = f'1.1.1.1 - - [{max(stamps):%d/%b/%Y} :x] [{max(stamps):%d/%b/%Y:%H:%M:%S} +0000] "GET / H" 200 1'
    plain, more = (sorted(map(tuple, forecasts.traffic_forecast(log(extra)).collect())) for extra in ([], [late] * 50))
    assert plain == more and len(plain) == 168
    assert forecasts.traffic_forecast(log([]).limit(0)).count() == 0
