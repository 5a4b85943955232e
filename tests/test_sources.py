"""Writers and readers round-trip their data."""

import os

from pyspark.sql import functions as F

from tallyspark.plans import prices
from tallyspark.sources import (
    COUNT_FIELDS,
    MEAN_FIELDS,
    read_csv,
    read_lines,
    read_lines_with_folder,
    read_partials,
    write_csv,
    write_lines,
    write_partials,
    write_records,
)
from tallyspark.sources.delimited import text_schema


def test_partial_means_round_trip(spark, tmp_dir):
    rows = [("a", 0.1, 3), ("", None, 0), ("b c", 1.2345678901234567e7, 9), ("d", 1 / 3, 1)]
    df = spark.createDataFrame(rows, "key string, average double, n long")
    write_partials(df, f"{tmp_dir}/means")
    back = read_partials(spark, f"{tmp_dir}/means", MEAN_FIELDS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_partial_counts_round_trip(spark, tmp_dir):
    rows = [("a", 2), ("", 0), ("Ñ", 5)]
    write_partials(spark.createDataFrame(rows, "key string, n long"), f"{tmp_dir}/counts")
    back = read_partials(spark, f"{tmp_dir}/counts", COUNT_FIELDS)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_round_trip_keeps_blanks_and_quotes(spark, tmp_dir):
    rows = [(" a ", 'say "hi"', "x;y"), ("b", None, ""), ("c", "d,e", "f")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, f"{tmp_dir}/csv", sep=";")
    back = read_csv(spark, f"{tmp_dir}/csv", text_schema(["a", "b", "c"]), sep=";")
    expected = [(" a ", 'say "hi"', "x;y"), ("b", None, None), ("c", "d,e", "f")]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)


def test_lines_round_trip_and_refuse_to_overwrite(spark, tmp_dir):
    df = spark.createDataFrame([("a\r",), ("",), ("b\tc",)], "value string")
    write_lines(df, f"{tmp_dir}/lines")
    assert sorted(r.value for r in read_lines(spark, f"{tmp_dir}/lines").collect()) == ["", "a\r", "b\tc"]
    try:
        write_lines(df, f"{tmp_dir}/lines")
        raise AssertionError("second write should fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)


def test_lines_keep_their_folder(spark, tmp_dir):
    for server, lines in {"edge-1": ["x", "y"], "edge-2": ["z"]}.items():
        os.makedirs(f"{tmp_dir}/logs/{server}")
        with open(f"{tmp_dir}/logs/{server}/part.log", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in read_lines_with_folder(spark, f"{tmp_dir}/logs", "server").collect())
    assert got == [("edge-1", "x"), ("edge-1", "y"), ("edge-2", "z")]


def test_records_in_one_file(spark, tmp_dir):
    df = spark.createDataFrame([("/a", 3), ("/it's", 1)], "url string, n long")
    write_records(df.repartition(3), f"{tmp_dir}/rec", "url", "n", single_file=True)
    files = [f for f in os.listdir(f"{tmp_dir}/rec") if f.startswith("part-")]
    assert len(files) == 1
    text = open(f"{tmp_dir}/rec/{files[0]}").read().splitlines()
    assert sorted(text) == sorted(["('/a', 3)", '("/it\'s", 1)'])


def test_quote_files_take_the_ticker_from_the_name(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/q")
    with open(f"{tmp_dir}/q/ABC.csv", "w") as fh:
        fh.write('Date,Open,High,Low,Close,Adj Close,Volume\n2020-01-02,1,2,0,"1,5", 3 ,\n')
    got = prices.read_quote_files(spark, f"{tmp_dir}/q").collect()
    assert [tuple(r) for r in got] == [("ABC", "2020-01-02", "1", "2", "0", "1,5", " 3 ", None)]
    assert prices.read_quote_files(spark, f"{tmp_dir}/q").select(F.col("ticker")).first()[0] == "ABC"
