"""Readers over folder trees, with odd names and odd keys."""

import os
import subprocess

import pyspark
import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import has_token
from tallyspark.plans.prices import read_quote_files
from tallyspark.sources.delimited import read_csv, read_delimited, text_schema
from tallyspark.sources.partials import COUNT_FIELDS, MEAN_FIELDS, read_partials, write_partials
from tallyspark.sources.text import read_lines, read_lines_with_folder


def put(root, name, text):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8") as f:
        f.write(text)


@pytest.mark.parametrize("read", [
    read_lines, lambda s, p: read_delimited(s, p, ";"), lambda s, p: read_csv(s, p, text_schema(["a"]), header=False),
    lambda s, p: read_partials(s, p, COUNT_FIELDS)])
def test_files_at_any_depth_are_read(spark, tmp_dir, read):
    put(tmp_dir, "top.txt", "a\n")
    put(tmp_dir, "one/two/deep.txt", "b\n")
    assert sorted(r[0] for r in read(spark, tmp_dir).collect()) == ["a", "b"]


def test_names_are_kept_as_on_storage(spark, tmp_dir):
    put(tmp_dir, "web 1+é/log.txt", "x\n")
    assert read_lines_with_folder(spark, tmp_dir).first().folder == "web 1+é"
    put(tmp_dir, "quotes/BRK B.csv", "Date,Open,High,Low,Close,Adj Close,Volume\n2020-01-02,1,1,1,1,1,1\n")
    assert read_quote_files(spark, f"{tmp_dir}/quotes").first().ticker == "BRK B"


def test_keys_with_tabs_read_back(spark, tmp_dir):
    rows = [("a\tb", 1.5, 2), ("", None, 0), ("\t", 2.0, 1)]
    write_partials(spark.createDataFrame(rows, "key string, average double, n long"), f"{tmp_dir}/p")
    assert sorted(map(tuple, read_partials(spark, f"{tmp_dir}/p", MEAN_FIELDS).collect()), key=str) == sorted(rows, key=str)


def test_a_term_must_be_one_word_after_lower_casing(spark):
    assert not spark.range(1).select(has_token(F.lit("x İz y"), "İz")).first()[0]


def test_a_job_runs_through_spark_submit(tmp_dir):
    put(tmp_dir, "in/a/t.txt", "one two\none\n")
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "submit.py")
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    subprocess.run([submit, "--master", "local[2]", script, "word-count", f"{tmp_dir}/in", f"{tmp_dir}/out"],
                   check=True, timeout=120)
    lines = [line for f in os.listdir(f"{tmp_dir}/out") if f.startswith("part-") for line in open(f"{tmp_dir}/out/{f}")]
    assert sorted(lines) == ["one\t2\n", "two\t1\n"]
