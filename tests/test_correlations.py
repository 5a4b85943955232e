"""Correlations of stocks against plain Python."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import prices
from tallyspark.plans.tables import table


def by_pair(rows):
    return {(r.ticker_a, r.ticker_b): (r.days, r.correlation) for r in rows}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_correlations(spark, data_root, name):
    quotes = table(spark, os.path.join(data_root, name), "price_quotes")
    days = defaultdict(dict)
    for r in prices.daily_prices(quotes).collect():
        days[r.ticker][r.day] = r.price
    returns = {}
    for ticker, price in days.items():
        order = sorted(price)
        returns[ticker] = {(x, y): math.log(price[y] / price[x]) for x, y in zip(order, order[1:])}
    wanted = {}
    for a in returns:
        for b in returns:
            shared = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(shared) >= 3:
                x, y = (np.array([returns[t][s] for s in shared]) for t in (a, b))
                wanted[a, b] = len(shared), None if min(np.ptp(x), np.ptp(y)) <= 1e-12 else np.corrcoef(x, y)[0, 1]
    got = by_pair(prices.stock_correlations(quotes).collect())
    assert got.keys() == wanted.keys() and got
    for pair, (n, value) in got.items():
        assert n == wanted[pair][0] and (value is None) == (wanted[pair][1] is None)
        assert value is None or math.isclose(value, wanted[pair][1], abs_tol=1e-9)


def test_constant_growth_and_scale(spark):
    # Made-up closes: a doubles daily, b and c vary, d misses a day.
    closes = {"a": [1, 2, 4, 8, 16], "b": [3, 5, 4, 6, 9], "c": [9, 5, 7, 4, 4], "d": [1, 2, None, 3, 1]}
    rows = [(t, f"2024-01-0{i + 1}", str(p)) for t, given in closes.items() for i, p in enumerate(given)]
    quotes = spark.createDataFrame(rows, "ticker string, date string, close string")
    got = by_pair(prices.stock_correlations(quotes).collect())
    assert got.keys() == {("a", "b"), ("a", "c"), ("b", "c")}
    assert got["a", "b"] == (4, None) and got["b", "c"][1] < 0
    tenfold = quotes.withColumn("close", F.when(F.col("ticker") == "b", F.col("close").try_cast("double") * 10).otherwise(F.col("close").try_cast("double")).cast("string"))
    again = by_pair(prices.stock_correlations(tenfold).collect())
    assert math.isclose(again["b", "c"][1], got["b", "c"][1], abs_tol=1e-12)
