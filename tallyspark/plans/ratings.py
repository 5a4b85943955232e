"""Movie rating jobs: mean ratings per movie, user, genre and year, labelled
with one of five ranges.

A rating is usable when its trimmed text is a decimal number; values outside
0.5 to 5 are kept for the means (and fall in the outer ranges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyspark.functions.values import ceil_label, range_label, to_number
from tallyspark.operators.aggregate import count_by, latest_mean, partial_mean_columns
from tallyspark.operators.topk import top_k
from tallyspark.plans.tables import table
from tallyspark.sources.delimited import read_csv, write_csv

TOP_K = 20
# Half-star ratings a movie needs before it is ranked by its mean.
MIN_RATINGS = 10
# Column layout of a ratings file, in file order.
RATING_FILE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", StringType()),
        StructField("ts", LongType()),
    ]
)


def _ratings(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, to_number("rating").alias("r"))


def labelled(df: DataFrame, clamp: bool = True, average: str = "average") -> DataFrame:
    """Adds ``rating_label`` for the unrounded mean: the five clamped ranges,
    or with ``clamp=False`` the ceiling label (Range-6, Range--1 possible)."""
    label = range_label(average) if clamp else ceil_label(average)
    return df.withColumn("rating_label", label)


def movie_means(df: DataFrame) -> DataFrame:
    """``movie_id, average, n`` over every row, NULL mean when none usable."""
    return _ratings(df, "movie_id").groupBy("movie_id").agg(*partial_mean_columns(F.col("r")))


def rating_ranges(df: DataFrame, clamp: bool = True) -> DataFrame:
    """``movie_id, rating_label, average``: one row per movie present."""
    return labelled(movie_means(df), clamp).select("movie_id", "rating_label", "average")


def rating_range_histogram(df: DataFrame) -> DataFrame:
    """``rating_label, movies``: movies per range, NULL label included."""
    return count_by(rating_ranges(df), "rating_label", "movies")


def user_rating_ranges(df: DataFrame) -> DataFrame:
    """``user_id, rating_label, average, n``: one row per user present."""
    means = _ratings(df, "user_id").groupBy("user_id").agg(*partial_mean_columns(F.col("r")))
    return labelled(means).select("user_id", "rating_label", "average", "n")


def yearly_mean_rating(df: DataFrame) -> DataFrame:
    """``year, average, n`` per UTC calendar year of the rating time."""
    year = F.year(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")))
    rows = df.select(year.alias("year"), to_number("rating").alias("r"))
    return rows.groupBy("year").agg(*partial_mean_columns(F.col("r")))


def genre_rating_ranges(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, rating_label, average, n`` over the ratings of catalogued
    movies, each rating counted once for each genre of its movie.

    Ratings are first reduced to one ``(sum, count)`` per movie, so the join
    with the catalogue and the genre fan-out work on one row per movie
    instead of one per rating; the mean per genre is the ratio of the summed
    sums and counts, the same value as averaging the ratings directly.
    """
    per_movie = _ratings(ratings, "movie_id").groupBy("movie_id").agg(
        F.sum("r").alias("s"), F.count("r").alias("c")
    )
    genres = movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|", -1)).alias("genre"))
    joined = per_movie.join(genres, "movie_id")
    agg = joined.groupBy("genre").agg(F.sum("s").alias("s"), F.sum("c").alias("n"))
    means = agg.select("genre", F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("average"), "n")
    return labelled(means).select("genre", "rating_label", "average", F.col("n").cast("bigint"))


def release_year(c: str):
    """Release year of a catalogue title: the four digits in parentheses at
    its end, trailing blanks allowed; NULL when the title has none."""
    return F.regexp_extract(F.col(c), r"\(([0-9]{4})\)\s*$", 1).try_cast("int")


def mean_rating_by_release_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``release_year, average, n``: mean rating of the catalogued movies of
    each release year, over all their usable ratings; titles without a year
    form a NULL year.

    As in ``genre_rating_ranges`` the ratings are first reduced to one
    ``(sum, count)`` per movie, so the join with the catalogue works on one
    row per movie however many ratings it has.
    """
    per_movie = _ratings(ratings, "movie_id").groupBy("movie_id").agg(F.sum("r").alias("s"), F.count("r").alias("c"))
    years = movies.select("movie_id", release_year("title").alias("release_year"))
    agg = per_movie.join(years, "movie_id").groupBy("release_year").agg(F.sum("s").alias("s"), F.sum("c").alias("n"))
    return agg.select(
        "release_year", F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("average"), F.col("n").cast("bigint")
    )


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = TOP_K) -> DataFrame:
    """``movie_id, title, n``: the k movies with the most usable ratings.

    The title lookup joins only the k winners, broadcast since their number
    is bounded by k, so the catalogue is never shuffled.
    """
    usable = _ratings(ratings, "movie_id").filter(F.col("r").isNotNull())
    best = top_k(count_by(usable, "movie_id", "n"), "movie_id", "n", k)
    titled = movies.select("movie_id", "title").join(F.broadcast(best), "movie_id", "right")
    return titled.select("movie_id", "title", "n").orderBy(F.col("n").desc(), F.col("movie_id"))


def top_movies_by_mean_rating(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_K, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """``movie_id, title, average, n``: the k movies with the highest mean
    half-star rating among those with at least ``min_ratings`` of them.

    Only ratings on the half-star scale count (as in ``clean_ratings``), so
    an off-scale value cannot lift a movie.  Ties go to more ratings, then
    the smaller movie id.  As in ``most_rated_movies`` only the k winners are
    joined with the catalogue, broadcast; a movie missing from the catalogue
    keeps a NULL title.
    """
    stars = ratings.select("movie_id", half_star("rating").alias("r"))
    means = stars.groupBy("movie_id").agg(*partial_mean_columns(F.col("r"))).filter(F.col("n") >= min_ratings)
    order = [F.col("average").desc(), F.col("n").desc(), F.col("movie_id")]
    best = means.orderBy(*order).limit(k)
    titled = movies.select("movie_id", "title").join(F.broadcast(best), "movie_id", "right")
    return titled.select("movie_id", "title", "average", "n").orderBy(*order)


def latest_pair_ratings(df: DataFrame) -> DataFrame:
    """``user_id, movie_id, r``: each user's contribution to a movie, from
    only the rows with the latest ``ts`` of the pair, equal rows once; if the
    kept rows still differ, the mean of their usable ratings."""
    # Equal rows are removed first; the latest rows of each pair are then
    # found by partial aggregates, so no pair is ever gathered in one task.
    rows = _ratings(df.select("user_id", "movie_id", "rating", "ts").distinct(), "user_id", "movie_id", "ts")
    return latest_mean(rows, ["user_id", "movie_id"], "ts", "r", out="r")


def rating_ranges_latest_only(df: DataFrame) -> DataFrame:
    """Per-movie mean over users of their latest rating, with its range."""
    means = latest_pair_ratings(df).groupBy("movie_id").agg(F.avg("r").alias("average"))
    return labelled(means).select("movie_id", "rating_label", "average")


# The half-star scale: twice each allowed rating, 1 to 10.
HALF_STAR_DOUBLES = range(1, 11)


def half_star(c: str):
    """The rating when its trimmed text is a multiple of 0.5 from 0.5 to 5.0.

    Twice the value is looked up in a map from the doubled ratings to the
    ratings, so the text is parsed once per row."""
    scale = F.create_map(*[x for k in HALF_STAR_DOUBLES for x in (F.lit(float(k)), F.lit(k / 2))])
    return F.try_element_at(scale, to_number(c) * 2)


def clean_ratings(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows with a half-star rating, and the other rows unchanged."""
    rows = df.withColumn("_r", half_star("rating"))
    good = rows.filter(F.col("_r").isNotNull()).select(
        "user_id", "movie_id", F.col("_r").alias("rating"), F.timestamp_seconds("ts").alias("rated_at")
    )
    bad = rows.filter(F.col("_r").isNull()).drop("_r")
    return good, bad


def read_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reads comma-separated rating files with a header, with an explicit
    schema: ids and time as whole numbers, the rating as text."""
    raw = read_csv(spark, folder, RATING_FILE_SCHEMA, sep=",")
    return raw.select("user_id", "movie_id", "rating", "ts")


# --- table queries ----------------------------------------------------------


def rating_ranges_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and range of every movie in ratings."""
    return rating_ranges(table(spark, base, "ratings"))


def rating_ranges_unclamped_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating of every movie labelled by its ceiling."""
    return rating_ranges(table(spark, base, "ratings"), clamp=False)


def rating_range_histogram_table(spark: SparkSession, base: str) -> DataFrame:
    """Movies per rating range."""
    return rating_range_histogram(table(spark, base, "ratings"))


def user_rating_ranges_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and range of every user in ratings."""
    return user_rating_ranges(table(spark, base, "ratings"))


def yearly_mean_rating_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating per year in which ratings were given."""
    return yearly_mean_rating(table(spark, base, "ratings"))


def genre_rating_ranges_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and range of every genre of the catalogue."""
    return genre_rating_ranges(table(spark, base, "ratings"), table(spark, base, "movies"))


def mean_rating_by_release_year_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating of the catalogue's movies per release year."""
    return mean_rating_by_release_year(table(spark, base, "ratings"), table(spark, base, "movies"))


def most_rated_movies_table(spark: SparkSession, base: str) -> DataFrame:
    """The 20 movies with the most usable ratings, with titles."""
    return most_rated_movies(table(spark, base, "ratings"), table(spark, base, "movies"))


def top_movies_by_mean_rating_table(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best-rated movies with enough half-star ratings, with titles."""
    return top_movies_by_mean_rating(table(spark, base, "ratings"), table(spark, base, "movies"))


def rating_ranges_latest_only_table(spark: SparkSession, base: str) -> DataFrame:
    """Per-movie mean of each user's latest rating."""
    return rating_ranges_latest_only(table(spark, base, "ratings"))


def clean_ratings_table(spark: SparkSession, base: str) -> DataFrame:
    """The typed half-star rows of ratings."""
    return clean_ratings(table(spark, base, "ratings"))[0]


# --- file-to-file jobs ------------------------------------------------------


def run_rating_ranges(spark: SparkSession, input_path: str, output_path: str, clamp: bool = True) -> None:
    """Reads rating CSV files and writes per-movie means and ranges as CSV
    with a header, replacing earlier output."""
    write_csv(rating_ranges(read_rating_files(spark, input_path), clamp), output_path, mode="overwrite")


def run_clean_ratings(spark: SparkSession, ratings: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Writes the typed ratings and the quarantined rows as Parquet."""
    good, bad = clean_ratings(ratings)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


# --- reference SQL ----------------------------------------------------------

# A rating parsed as in to_number: trimmed decimal text, anything else NULL.
_R = (
    "CASE WHEN regexp_full_match(rating, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN CAST(trim(rating, ' \t\n\r') AS DOUBLE) END"
)
_LABEL = (
    "CASE WHEN {a} <= 1 THEN 'Range-1' WHEN {a} <= 2 THEN 'Range-2' WHEN {a} <= 3 THEN 'Range-3' "
    "WHEN {a} <= 4 THEN 'Range-4' WHEN {a} > 4 THEN 'Range-5' END"
)

_MOVIE_MEANS = f"SELECT movie_id, avg({_R}) AS average FROM ratings GROUP BY movie_id"

RATING_RANGES_SQL = f"SELECT movie_id, {_LABEL.format(a='average')} AS rating_label, average FROM ({_MOVIE_MEANS})"

RATING_RANGES_UNCLAMPED_SQL = f"""
SELECT movie_id,
       CASE WHEN average IS NOT NULL THEN 'Range-' ||
            CAST(CASE WHEN ceil(average) = 0 THEN 1 ELSE CAST(ceil(average) AS BIGINT) END AS VARCHAR) END
         AS rating_label,
       average
FROM ({_MOVIE_MEANS})
"""

RATING_RANGE_HISTOGRAM_SQL = f"""
SELECT rating_label, count(*)::BIGINT AS movies FROM ({RATING_RANGES_SQL}) GROUP BY 1
"""

USER_RATING_RANGES_SQL = f"""
SELECT user_id, {_LABEL.format(a='average')} AS rating_label, average, n FROM (
  SELECT user_id, avg({_R}) AS average, count({_R})::BIGINT AS n FROM ratings GROUP BY user_id)
"""

YEARLY_MEAN_RATING_SQL = f"""
SELECT year(make_timestamp(ts * 1000000)) AS year, avg({_R}) AS average, count({_R})::BIGINT AS n
FROM ratings GROUP BY 1
"""

GENRE_RATING_RANGES_SQL = f"""
SELECT genre, {_LABEL.format(a='average')} AS rating_label, average, n FROM (
  SELECT g.genre, avg(r.v) AS average, count(r.v)::BIGINT AS n
  FROM (SELECT movie_id, {_R} AS v FROM ratings) AS r
  JOIN (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) AS g USING (movie_id)
  GROUP BY g.genre)
"""

MEAN_RATING_BY_RELEASE_YEAR_SQL = f"""
SELECT TRY_CAST(nullif(regexp_extract(m.title, '\\(([0-9]{{4}})\\)\\s*$', 1), '') AS INTEGER) AS release_year,
       avg(r.v) AS average, count(r.v)::BIGINT AS n
FROM (SELECT movie_id, {_R} AS v FROM ratings) AS r JOIN movies AS m USING (movie_id)
GROUP BY 1
"""

MOST_RATED_MOVIES_SQL = f"""
SELECT c.movie_id, m.title, c.n FROM (
  SELECT movie_id, count(*)::BIGINT AS n FROM ratings WHERE {_R} IS NOT NULL GROUP BY movie_id
  ORDER BY n DESC, movie_id ASC LIMIT 20) AS c
LEFT JOIN movies AS m USING (movie_id)
ORDER BY c.n DESC, c.movie_id ASC
"""

TOP_MOVIES_BY_MEAN_RATING_SQL = f"""
WITH stars AS (
  SELECT movie_id, v FROM (SELECT movie_id, {_R} AS v FROM ratings)
  WHERE v BETWEEN 0.5 AND 5.0 AND floor(v * 2) = v * 2),
means AS (
  SELECT movie_id, avg(v) AS average, count(v)::BIGINT AS n FROM stars GROUP BY movie_id HAVING count(v) >= 10
  ORDER BY average DESC, n DESC, movie_id ASC LIMIT 20)
SELECT c.movie_id, m.title, c.average, c.n FROM means AS c LEFT JOIN movies AS m USING (movie_id)
ORDER BY c.average DESC, c.n DESC, c.movie_id ASC
"""

RATING_RANGES_LATEST_ONLY_SQL = f"""
WITH kept AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
  QUALIFY ts = max(ts) OVER (PARTITION BY user_id, movie_id)),
pairs AS (SELECT user_id, movie_id, avg({_R}) AS v FROM kept GROUP BY 1, 2),
means AS (SELECT movie_id, avg(v) AS average FROM pairs GROUP BY 1)
SELECT movie_id, {_LABEL.format(a='average')} AS rating_label, average FROM means
"""

CLEAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, v AS rating, make_timestamp(ts * 1000000) AS rated_at
FROM (SELECT *, {_R} AS v FROM ratings)
WHERE v BETWEEN 0.5 AND 5.0 AND floor(v * 2) = v * 2
"""
