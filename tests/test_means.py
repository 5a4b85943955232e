"""Means of prices, masses and ratings on small inputs."""

import pytest

from tallyspark.operators.aggregate import merge_means
from tallyspark.plans import meteorites as M
from tallyspark.plans import prices as P
from tallyspark.plans import ratings as R


def test_yearly_mean_close(spark):
    rows = [("T", "2020-01-02", "10"), ("T", "2020-12-31", " 20 "), ("T", "2021-01-04", "0.1"),
            ("T", "2021-01-05", "null"), ("T", "2022-01-03", ""), ("T", "Date", "Close"), ("T", "2022-02-01", "NaN"),
            ("T", "2022-02-02", "3,5")]
    df = spark.createDataFrame(rows, "ticker string, date string, close string")
    got = sorted((r.year, r.average, r.n) for r in P.yearly_mean_close(df).collect())
    assert got == [("2020", 15.0, 2), ("2021", 0.1, 1), ("2022", None, 0)]
    via = sorted((r.year, r.average, r.n) for r in P.yearly_close_via_monthly_partials(df).collect())
    assert via == got


def test_yearly_mean_close_by_trade_date(spark):
    rows = [("T", "2020-01-02", "10"), ("T", "12/31/2020", "20"), ("T", "2021/01/04", "1"), ("T", "2021-02-30", "5"),
            ("T", "Date", "Close"), ("T", "13/01/2021", "7"), ("T", "2021-06-01", "NaN")]
    df = spark.createDataFrame(rows, "ticker string, date string, close string")
    got = sorted((str(r.year), r.average, r.n) for r in P.yearly_mean_close_by_trade_date(df).collect())
    assert got == [("2020", 15.0, 2), ("2021", 1.0, 1), ("None", 6.0, 2)]


def test_clean_quotes(spark):
    cols = "ticker string, date string, open string, high string, low string, close string, adj_close string, volume string"
    rows = [("T", "2020-01-02", "1", "2", "0.5", "1.5", "", "100"), ("T", "2021-02-30", "1", "1", "1", "1", "1", "1"),
            ("T", "2020/01/03", "1", "1", "1", "1", "1", "1"), ("T", "Date", "Open", "High", "Low", "Close", "Adj", "Volume"),
            ("T", "2020-01-06", "1", "1", "1", "NaN", "1", "x")]
    good, bad = P.clean_quotes(spark.createDataFrame(rows, cols))
    g = good.collect()
    assert len(g) == 1 and g[0].adj_close is None and g[0].volume == 100 and str(g[0].trade_date) == "2020-01-02"
    assert sorted(r.date for r in bad.collect()) == ["2020-01-06", "2020/01/03", "2021-02-30"]


def test_class_mean_mass(spark):
    rows = [("a", "L5", "10"), ("b;c", "L5", "0"), ("d", "L5", "NaN"), ("e", "H6", ""), ("f", "Iron, IVA", "7.5"),
            ("g", "", "3"), ("name", "recclass", "mass (g)"), ("h", None, " 1e1 ")]
    df = spark.createDataFrame(rows, "name string, recclass string, mass_g string")
    got = sorted((str(r.category), r.average, r.n) for r in M.class_mean_mass(df).collect())
    assert got == [("Iron, IVA", 7.5, 1), ("L5", 5.0, 2), ("None", 6.5, 2)]


def test_split_field_reading_shifts_fields(spark):
    lines = spark.createDataFrame([("a;1;V;L5;10;F;2000;;",), ("b;c;2;V;L5;4;F;;;",), ("name;id;t;recclass;mass (g)",),
                                   ("short;1",), ("e;3;V;;2;F;;;",)], "value string")
    got = sorted((r.category, r.average, r.n) for r in M.class_mean_mass_of_lines(lines).collect())
    assert got == [("", 2.0, 1), ("L5", 10.0, 1)]


def test_landings_per_year(spark):
    rows = [("a", "1998"), ("b", "01/01/1998 12:00:00 AM"), ("c", ""), ("d", None), ("name", "year"), ("e", "98")]
    df = spark.createDataFrame(rows, "name string, year string")
    assert sorted((str(r.year), r.n) for r in M.landings_per_year(df).collect()) == [("1998", 2), ("None", 3)]


RATINGS = [(1, 1, "0.5", 0), (2, 1, "1.5", 0), (1, 2, "4.0", 0), (2, 2, "4.5", 0), (1, 3, "0", 0), (1, 4, "5.5", 0),
           (1, 5, "", 0), (1, 6, "-1.5", 0), (1, 7, "n/a", 0)]


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating string, ts long")


def test_rating_ranges(ratings):
    got = {r.movie_id: (r.average, r.rating_label) for r in R.rating_ranges(ratings).collect()}
    assert got == {1: (1.0, "Range-1"), 2: (4.25, "Range-5"), 3: (0.0, "Range-1"), 4: (5.5, "Range-5"),
                   5: (None, None), 6: (-1.5, "Range-1"), 7: (None, None)}
    loose = {r.movie_id: r.rating_label for r in R.rating_ranges(ratings, clamp=False).collect()}
    assert loose[4] == "Range-6" and loose[6] == "Range--1" and loose[3] == "Range-1" and loose[5] is None


def test_range_labels_agree_on_valid_means(spark):
    from pyspark.sql import functions as F

    from tallyspark.functions.values import ceil_label, range_label

    df = spark.range(0, 501).select((F.col("id") / 100.0).alias("v"))
    assert df.filter(range_label("v") != ceil_label("v")).count() == 0


def test_histogram_counts_every_movie(ratings):
    got = {r.rating_label: r.movies for r in R.rating_range_histogram(ratings).collect()}
    assert got == {"Range-1": 3, "Range-5": 2, None: 2}


def test_latest_only(spark):
    rows = [(1, 1, "1.0", 5), (1, 1, "5.0", 9), (1, 1, "5.0", 9), (2, 1, "3.0", 1), (2, 1, "4.0", 1), (3, 1, "x", 7)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating string, ts long")
    got = R.rating_ranges_latest_only(df).collect()
    assert got[0].average == pytest.approx((5.0 + 3.5) / 2)


def test_genres_count_each_rating_once_per_genre(spark, ratings):
    movies = spark.createDataFrame([(1, "A", "Drama|Comedy"), (2, "B", "Drama"), (9, "C", "(no genres listed)")],
                                   "movie_id long, title string, genres string")
    got = {r.genre: (r.average, r.n) for r in R.genre_rating_ranges(ratings, movies).collect()}
    assert got == {"Drama": (2.625, 4), "Comedy": (1.0, 2)}


def test_most_rated_keeps_unknown_titles(spark, ratings):
    movies = spark.createDataFrame([(1, "A", "Drama")], "movie_id long, title string, genres string")
    got = [(r.movie_id, r.title, r.n) for r in R.most_rated_movies(ratings, movies, k=2).collect()]
    assert got == [(1, "A", 2), (2, None, 2)]


def test_clean_ratings(spark):
    rows = [(1, 1, "4", 0), (1, 2, " 3.50 ", 0), (1, 3, "4,5", 0), (1, 4, "0", 0), (1, 5, "5.5", 0), (1, 6, "NaN", 0),
            (1, 7, None, 0), (1, 8, "4.2", 0)]
    good, bad = R.clean_ratings(spark.createDataFrame(rows, "user_id long, movie_id long, rating string, ts long"))
    assert sorted((r.movie_id, r.rating) for r in good.collect()) == [(1, 4.0), (2, 3.5)]
    assert bad.count() == 6


def test_merge_means_weights_by_count(spark):
    df = spark.createDataFrame([("a", 2.0, 3), ("a", 10.0, 1), ("b", None, 0), ("c", None, 4), ("c", 1.0, 0)],
                               "key string, average double, n long")
    got = {r.key: (r.average, r.n) for r in merge_means(df, "key").collect()}
    assert got == {"a": (4.0, 4), "b": (None, 0), "c": (None, 0)}
    assert merge_means(df.limit(0), "key").count() == 0


def test_general_mean_jobs(spark):
    from tallyspark.plans import means

    df = spark.createDataFrame([("2020-01-01", "x", "1.5"), ("2020-05-01", "x", "2.5"), ("2021-01-01", "y", "bad")],
                               "d string, c string, v string")
    assert sorted(map(tuple, means.yearly_mean(df, "d", "v").collect())) == [("2020", 2.0, 2), ("2021", None, 0)]
    assert sorted(map(tuple, means.class_mean(df, "c", "v", scale=2).collect())) == [("x", 2.0, 2)]
    got = sorted(map(tuple, means.rating_ranges(df, "c", "v").collect()), key=repr)
    assert got == [("x", "Range-2", 2.0), ("y", None, None)]


def test_decimal_scale_is_order_independent(spark):
    from tallyspark.operators.aggregate import mean_by

    rows = [("k", v) for v in [0.1, 0.2, 0.3, 1e6, 0.7] * 50]
    df = spark.createDataFrame(rows, "k string, v double")
    a = mean_by(df.repartition(1), "k", "v", scale=2).first().average
    b = mean_by(df.repartition(7), "k", "v", scale=2).first().average
    assert a == b == pytest.approx(sum(v for _, v in rows) / len(rows))


def test_latest_mean_matches_brute_force(spark):
    import random

    from tallyspark.operators.aggregate import latest_mean

    rnd = random.Random(7)
    rows = []
    # One hot key holds a third of the rows; values may be NULL, latest
    # order values may repeat, and some keys have no value at their latest.
    for i in range(900):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"
        value = None if rnd.random() < 0.2 else float(rnd.randrange(10))
        rows.append((key, rnd.randrange(6), value))
    rows += [("empty", 5, None), ("empty", 1, 2.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(5)
    got = {r.k: (r.t, r.latest) for r in latest_mean(df, "k", "t", "v", order_out="t").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        last = max(r[1] for r in rows if r[0] == key)
        vals = [r[2] for r in rows if r[0] == key and r[1] == last and r[2] is not None]
        want[key] = (last, sum(vals) / len(vals) if vals else None)
    assert got.keys() == want.keys()
    for key, (t, mean) in want.items():
        assert got[key][0] == t
        assert (got[key][1] is None and mean is None) or got[key][1] == pytest.approx(mean)


def test_top_movies_by_mean_rating(spark):
    # Movie 1: 5.0 twice plus an off-scale 10 that must not count; movie 2:
    # 5.0 twice (tie on mean and count, smaller id wins); movie 3: 4.5 three
    # times; movie 4: one rating only; movie 5 absent from the catalogue.
    rows = [(1, "5.0"), (1, " 5 "), (1, "10"), (1, None), (2, "5.0"), (2, "5.0"), (3, "4.5"), (3, "4.5"),
            (3, "4.5"), (4, "5.0"), (5, "1.0"), (5, "2.0")]
    ratings = spark.createDataFrame([(i, m, v, i) for i, (m, v) in enumerate(rows)],
                                    "user_id long, movie_id long, rating string, ts long")
    movies = spark.createDataFrame([(m, f"M{m} (2000)", "Drama") for m in range(1, 5)],
                                   "movie_id long, title string, genres string")
    got = [tuple(r) for r in R.top_movies_by_mean_rating(ratings, movies, k=3, min_ratings=2).collect()]
    assert got == [(1, "M1 (2000)", 5.0, 2), (2, "M2 (2000)", 5.0, 2), (3, "M3 (2000)", 4.5, 3)]
    low = [tuple(r) for r in R.top_movies_by_mean_rating(ratings, movies, k=5, min_ratings=2).collect()]
    assert low[-1] == (5, None, 1.5, 2) and len(low) == 4


def test_mean_rating_by_release_year(spark):
    movies = spark.createDataFrame(
        [(1, "Uno (1995)", "Drama"), (2, "Dos, The (1995) ", "Comedy"), (3, "Tres (a.k.a. 3) (2001)", "War"),
         (4, "Cuatro", "Drama"), (5, "Cinco (19955)", "Drama")],
        "movie_id long, title string, genres string")
    rows = [(1, "4.0"), (1, "2"), (2, " 3 "), (3, "5.0"), (3, "n/a"), (4, "1.5"), (5, "2.5"), (9, "5.0")]
    ratings = spark.createDataFrame([(i, m, v, i) for i, (m, v) in enumerate(rows)],
                                    "user_id long, movie_id long, rating string, ts long")
    got = sorted((str(r.release_year), r.average, r.n) for r in R.mean_rating_by_release_year(ratings, movies).collect())
    assert got == [("1995", 3.0, 3), ("2001", 5.0, 1), ("None", 2.0, 2)]


def test_yearly_close_change(spark):
    rows = [("T", "2020-01-03", "12"), ("T", "2020-01-02", "10"), ("T", "2020-01-02", "14"), ("T", "12/31/2020", "18"),
            ("T", "2020-06-01", "NaN"), ("T", "Date", "Close"), ("T", "2021-02-30", "5"), ("T", "2021/03/01", "8"),
            ("Z", "2020-01-02", "0"), ("Z", "2020-05-05", "3"), ("Z", "2020-05-06", "")]
    df = spark.createDataFrame(rows, "ticker string, date string, close string")
    got = sorted((r.ticker, r.year, str(r.first_date), r.first_close, str(r.last_date), r.last_close, r.change)
                 for r in P.yearly_close_change(df).collect())
    assert got == [("T", 2020, "2020-01-02", 12.0, "2020-12-31", 18.0, 0.5),
                   ("T", 2021, "2021-03-01", 8.0, "2021-03-01", 8.0, 0.0),
                   ("Z", 2020, "2020-01-02", 0.0, "2020-05-05", 3.0, None)]


def test_heaviest_landings(spark):
    cols = "name string, landing_id long, name_type string, recclass string, mass_g string, fall string, year string, reclat string, reclong string"
    rows = [("b", 2, "Valid", "L6", "100", "Fell", "1990", "", ""), ("a", 1, "Valid", "H5", " 100 ", "Found", "01/01/1991 12:00:00 AM", "", ""),
            ("name", None, "nametype", "recclass", "1e9", "fall", "year", "", ""), ("c", 3, "Valid", "", "NaN", "Fell", "", "", ""),
            ("d", None, "Relict", "Iron, IVA", "7,5", "Found", "2001", "", ""), ("e", 5, "Valid", "L5", "50.5", "Fell", "2001", "", "")]
    got = [(r.name, r.mass_g, r.year) for r in M.heaviest_landings(spark.createDataFrame(rows, cols), k=2).collect()]
    assert got == [("a", 100.0, 1991), ("b", 100.0, 1990)]
