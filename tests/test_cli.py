"""File-to-file jobs run from the command line."""

import os

import pytest

from tallyspark import cli


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def _read_dir(path, suffix=""):
    out = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-") and f.endswith(suffix):
            out += open(os.path.join(path, f)).read().splitlines()
    return out


def test_word_count_job(spark, tmp_dir):
    _write(f"{tmp_dir}/in/a.txt", ["Hola hola", "x"])
    _write(f"{tmp_dir}/in/a copy.txt", ["hola"])
    cli.main(["word-count", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    assert sorted(_read_dir(f"{tmp_dir}/out")) == ["hola\t3", "x\t1"]


def test_grep_jobs_refuse_empty_terms_and_existing_output(spark, tmp_dir):
    _write(f"{tmp_dir}/in/a.txt", ["Que tal", "quesito", "QUE"])
    cli.main(["grep-word", "que", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    assert sorted(_read_dir(f"{tmp_dir}/out")) == ["QUE", "Que tal"]
    assert len([f for f in os.listdir(f"{tmp_dir}/out") if f.startswith("part-")]) <= 4
    with pytest.raises(Exception):
        cli.main(["grep-word", "que", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    with pytest.raises(ValueError):
        cli.main(["grep-pattern", "", f"{tmp_dir}/in", f"{tmp_dir}/out2"])


def test_top_urls_job_writes_csv(spark, tmp_dir):
    # invented log lines for the test
    _write(f"{tmp_dir}/in/log", ['h - - [t] "GET /a HTTP/1.1" 200 5', 'h - - [t] "GET /a?q HTTP/1.1" 200 5', "junk"])
    cli.main(["top-urls", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    cli.main(["top-urls", f"{tmp_dir}/in", f"{tmp_dir}/out"])  # replaces earlier output
    assert _read_dir(f"{tmp_dir}/out", ".csv") == ["url,access_count", "/a,2"]


def test_merge_means_job(spark, tmp_dir):
    _write(f"{tmp_dir}/in/p1", ["a\t2.0\t3", "b\t\t0"])
    _write(f"{tmp_dir}/in/p2", ["a\t10.0\t1"])
    cli.main(["merge-means", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    assert sorted(_read_dir(f"{tmp_dir}/out")) == ["a\t4.0\t4", "b\t\t0"]


def test_error_share_job_reads_server_folders(spark, tmp_dir):
    # invented log lines for the test
    _write(f"{tmp_dir}/in/web1/a.log", ['h "GET /a HTTP/1.1" 200 5', 'h "GET /b HTTP/1.1" 404 5'])
    _write(f"{tmp_dir}/in/web2/b.log", ['h "GET /a HTTP/1.1" 500 5', "junk"])
    cli.main(["error-share", f"{tmp_dir}/in", f"{tmp_dir}/out"])
    rows = _read_dir(f"{tmp_dir}/out", ".csv")
    header = "server,requests,errors,error_share"
    assert rows[0] == header
    assert sorted(r for r in rows if r != header) == ["web1,2,1,0.5", "web2,1,1,1.0"]


def test_cleaning_jobs_write_typed_rows_and_a_quarantine(spark, tmp_dir):
    # made-up rows: one usable and one not in each file
    _write(f"{tmp_dir}/quotes/AB.csv", ["Date,Open,High,Low,Close,Adj Close,Volume", "2020-01-02,1,2,1,1.5,1.5,10", "2020-01-03,1,2,1,null,1,10"])
    _write(f"{tmp_dir}/ratings/r.csv", ["userId,movieId,rating,timestamp", "1,2,3.5,100", "1,3,9,100"])
    _write(f"{tmp_dir}/landings/m.csv", ["name;id;nametype;recclass;mass (g);fall;year;reclat;reclong;GeoLocation",
                                         "Aachen;1;Valid;L5;21;Fell;1880;50.7;6.0;x", "None;2;Valid;L5;;Fell;1880;50.7;6.0;x"])
    for job, source in (("clean-quotes", "quotes"), ("clean-ratings", "ratings"), ("clean-meteorites", "landings")):
        cli.main([job, f"{tmp_dir}/{source}", f"{tmp_dir}/{job}/good", f"{tmp_dir}/{job}/bad"])
        assert [spark.read.parquet(f"{tmp_dir}/{job}/{part}").count() for part in ("good", "bad")] == [1, 1]
