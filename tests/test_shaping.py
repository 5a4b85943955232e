"""Narrow row operations on small made-up tables."""

from pyspark.sql import functions as F

from tallyspark.functions.logs import quoted_span
from tallyspark.operators import shaping


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rows_are_dropped_by_value(spark):
    df = spark.createDataFrame([("name", None), ("a", 0.0), (None, 1.0), ("Name", 2.0)], "name string, mass double")
    assert rows(shaping.drop_header_rows(df, "name", "name")) == [("a", 0.0), (None, 1.0), ("Name", 2.0)]
    assert rows(shaping.drop_missing(df, "mass")) == [("a", 0.0), (None, 1.0), ("Name", 2.0)]
    assert rows(shaping.drop_unparsed(df, "name")) == [("name", None), ("a", 0.0), ("Name", 2.0)]


def test_columns_are_picked_and_derived(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["d"],), ([],), (None,)], "fields array<string>")
    assert rows(shaping.select_positions(df, {"last": 2, "first": 0})) == [("c", "a"), (None, "d"), (None, None), (None, None)]
    sizes = shaping.project(df, {"n": F.size("fields"), "again": F.col("fields")})
    assert sizes.columns == ["n", "again"] and sizes.first().n == 3


def test_whole_cells_are_replaced(spark):
    df = spark.createDataFrame([("", "", 1), ("x", "x y", 2), (None, "x", 3)], "a string, b string, n int")
    assert rows(shaping.replace_value(df, "", None, ["a"])) == [(None, "", 1), ("x", "x y", 2), (None, "x", 3)]
    assert rows(shaping.replace_value(df, "x", "z", ["a", "b"])) == [("", "", 1), ("z", "x y", 2), (None, "z", 3)]


def test_quoted_span(spark):
    lines = ['a "b c" d', 'a "b" c "d" e', '""', 'one "quote', "none", "", None, 'x "two\nlines" y']
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(quoted_span("line"))
    assert [r[0] for r in df.collect()] == ["b c", 'b" c "d', "", None, None, None, None, "two\nlines"]


def test_partitions_and_order(spark):
    df = spark.range(0, 100, numPartitions=8).withColumn("key", F.col("id") % 12)
    assert all(shaping.cap_partitions(df, 4, shuffle).rdd.getNumPartitions() == 4 for shuffle in (True, False))
    assert [r.key for r in shaping.sort_by_key(df.select("key").distinct(), "key").collect()] == [0, 1, 10, 11, *range(2, 10)]
