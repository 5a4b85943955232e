"""Groups of users with like taste, by the genres they rate above or below
their own average."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.prediction import usable_pairs
from tallyspark.plans.tables import table
from tallyspark.session import stored

GROUPS = 8
STARTS = 5  # k-means runs, of which the tightest one counts
STEPS = 200


def genre_tastes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, taste``: per genre of the catalogue, in order of its name, the
    mean of a user's ratings of its movies minus the mean of all their ratings,
    and 0 for genres without any.

    One aggregate per user finds all genres at once: no rating is repeated per
    genre, and a very active user is summed up before anything is moved.
    """
    catalogue = movies.select("movie_id", F.split("genres", r"\|").alias("genres"))
    names = [r[0] for r in catalogue.select(F.explode("genres").alias("g")).distinct().orderBy("g").collect()]  # a few dozen
    rated = usable_pairs(ratings.join(catalogue.select("movie_id"), "movie_id", "left_semi")).join(catalogue, "movie_id")
    liked = [F.coalesce(F.avg(F.when(F.array_contains("genres", g), F.col("rating"))) - F.avg("rating"), F.lit(0.0)) for g in names]
    return rated.groupBy("user_id").agg(F.array(*liked).alias("taste"))


def taste_groups(tastes: DataFrame, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """``user_id, taste_group``: users divided into groups numbered from 1, each
    user in the group whose mean taste is nearest.  An empty table gives an
    empty one; fewer different tastes than groups leave some groups unused."""
    users = stored(tastes.select("user_id", array_to_vector("taste").alias("features")), "tastes")
    if users.isEmpty():
        return users.select("user_id", F.lit(1).alias("taste_group"))
    models = [KMeans(k=groups, seed=seed, maxIter=STEPS, tol=1e-6).fit(users) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(users).select("user_id", (F.col("prediction") + 1).alias("taste_group"))


def taste_groups_table(spark: SparkSession, base: str) -> DataFrame:
    """Eight taste groups of the users of ratings."""
    return taste_groups(genre_tastes(table(spark, base, "ratings"), table(spark, base, "movies")))
