"""Rating prediction: a regularised baseline model of user and movie biases.

    predicted rating = global mean + user bias + movie bias,  clipped to 0.5..5

The biases are fitted by alternating least squares on the two bias tables:
each step is one join and one aggregate over the training pairs, so the work
is spread over the cluster and a hot user or movie is absorbed by partial
aggregation (and by adaptive skew-join splitting in the join).  Each step's
table is checkpointed, which keeps the lineage short over the iterations.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.aggregate import latest_mean
from tallyspark.plans.ratings import half_star
from tallyspark.plans.tables import table
from tallyspark.session import work_dir

# Users need this many usable pairs to have their latest one held out.
MIN_PAIRS_FOR_HOLDOUT = 5
# Regularisation of user and movie biases (pseudo-counts toward 0), and
# the number of alternating steps.
USER_SHRINK = 3.0
MOVIE_SHRINK = 5.0
ITERATIONS = 5
LOWEST, HIGHEST = 0.5, 5.0


@dataclass
class BiasModel:
    """A fitted model: the global mean and the two bias tables."""

    mean: float
    users: DataFrame  # user_id, user_bias
    movies: DataFrame  # movie_id, movie_bias

    def save(self, path: str) -> None:
        """Stores the model as Parquet tables under ``path``."""
        spark = self.users.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").write.mode("overwrite").parquet(f"{path}/mean")
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.movies.write.mode("overwrite").parquet(f"{path}/movies")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BiasModel":
        mean = spark.read.parquet(f"{path}/mean").first()["mean"]
        return BiasModel(mean, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/movies"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Adds ``prediction`` to rows with ``user_id`` and ``movie_id``;
        unknown users or movies have a bias of 0."""
        joined = pairs.join(self.users, "user_id", "left").join(self.movies, "movie_id", "left")
        raw = F.lit(self.mean) + F.coalesce("user_bias", F.lit(0.0)) + F.coalesce("movie_bias", F.lit(0.0))
        clipped = F.least(F.lit(HIGHEST), F.greatest(F.lit(LOWEST), raw))
        return joined.withColumn("prediction", clipped).drop("user_bias", "movie_bias")


def usable_pairs(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, ts, rating``: one row per user and movie from the
    half-star ratings with the pair's latest ``ts`` (equal rows once; if they
    still differ, their mean)."""
    raw = ratings.select("user_id", "movie_id", "ts", "rating").distinct()
    rows = raw.select("user_id", "movie_id", "ts", half_star("rating").alias("rating"))
    rows = rows.filter(F.col("rating").isNotNull())
    return latest_mean(rows, ["user_id", "movie_id"], "ts", "rating", out="rating", order_out="ts")


def split_holdout(pairs: DataFrame, min_pairs: int = MIN_PAIRS_FOR_HOLDOUT) -> tuple[DataFrame, DataFrame]:
    """Training pairs and held-out pairs: for each user with at least
    ``min_pairs`` pairs, the pair with the greatest ``ts`` (ties to the larger
    movie id) is held out.  Found with an aggregate per user rather than a
    window, so a very active user is never sorted in one task."""
    last = pairs.groupBy("user_id").agg(
        F.max(F.struct("ts", "movie_id")).alias("_last"), F.count(F.lit(1)).alias("_pairs")
    )
    held = last.filter(F.col("_pairs") >= min_pairs).select("user_id", F.col("_last.movie_id").alias("movie_id"))
    test = pairs.join(held, ["user_id", "movie_id"], "left_semi")
    train = pairs.join(held, ["user_id", "movie_id"], "left_anti")
    return train, test


def fit_biases(
    train: DataFrame,
    iterations: int = ITERATIONS,
    user_shrink: float = USER_SHRINK,
    movie_shrink: float = MOVIE_SHRINK,
) -> BiasModel:
    """Fits global mean, user and movie biases by alternating steps.

    The training pairs are checkpointed once, so that every step reads them
    back instead of recomputing them from the raw ratings.
    """
    work_dir(train.sparkSession)
    train = train.select("user_id", "movie_id", "rating").checkpoint()
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        raise ValueError("no training ratings")
    users = train.select("user_id").distinct().withColumn("user_bias", F.lit(0.0))
    movies = None
    for _ in range(iterations):
        movies = (
            train.join(users, "user_id")
            .groupBy("movie_id")
            .agg((F.sum(F.col("rating") - mean - F.col("user_bias")) / (F.count(F.lit(1)) + movie_shrink)).alias("movie_bias"))
            .checkpoint()
        )
        users = (
            train.join(movies, "movie_id")
            .groupBy("user_id")
            .agg((F.sum(F.col("rating") - mean - F.col("movie_bias")) / (F.count(F.lit(1)) + user_shrink)).alias("user_bias"))
            .checkpoint()
        )
    return BiasModel(mean, users, movies)


def movie_mean_baseline(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """The baseline predictor: the movie's mean training rating, or the
    global training mean for movies without one."""
    mean = train.agg(F.avg("rating")).first()[0]
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("_m"))
    return pairs.join(means, "movie_id", "left").withColumn("prediction", F.coalesce("_m", F.lit(mean))).drop("_m")


def rmse(predicted: DataFrame, actual: str = "rating", prediction: str = "prediction") -> float:
    """Root mean squared error of ``prediction`` against ``actual``."""
    return predicted.agg(F.sqrt(F.avg((F.col(prediction) - F.col(actual)) ** 2))).first()[0]


def predict_latest_ratings(spark: SparkSession, ratings: DataFrame, model_path: str) -> DataFrame:
    """Trains on all but each user's latest pair, saves the model under
    ``model_path`` and returns ``user_id, movie_id, prediction`` for the
    held-out pairs.  The usable pairs are stored once for both sets."""
    work_dir(spark)
    train, test = split_holdout(usable_pairs(ratings).checkpoint())
    model = fit_biases(train)
    model.save(model_path)
    stored = BiasModel.load(spark, model_path)
    return stored.predict(test.select("user_id", "movie_id")).select("user_id", "movie_id", "prediction")


def rating_prediction_table(spark: SparkSession, base: str) -> DataFrame:
    """Predicted latest rating of each user with enough ratings; the model is
    saved below the session's shared work folder."""
    path = f"{work_dir(spark)}/rating_model-{uuid.uuid4().hex}"
    return predict_latest_ratings(spark, table(spark, base, "ratings"), path)
