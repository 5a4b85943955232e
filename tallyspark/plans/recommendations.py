"""Movies that the same users rate: similar ones, and what to watch next."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.topk import top_k_per_group
from tallyspark.plans.prediction import split_holdout, usable_pairs
from tallyspark.plans.tables import table
from tallyspark.session import stored, work_dir

TOP_K = 10
COMMON_USERS = 10  # users that two movies must share
CHUNK = 2048  # movies of a block; every two blocks are compared at once
SHARE = 2_000_000  # ratings for which a table gets one more pair of blocks
PRODUCTS = 1 << 20  # products, or finished sums, that are held at once
NEIGHBOURS = 50  # movies kept with each movie of the model
TASTE = 4.0  # weight of a user's own ratings against what everybody watches


def add_up_products(blocks: int, width: int) -> Callable[..., Iterator[pa.RecordBatch]]:
    """For two blocks of movies: sums up the products of the ratings that each
    user gave in both, in one table of ``width`` times ``width`` sums.  Users
    stream through it, so their number takes no memory."""

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = (k.as_py() for k in key)
        dot, common = np.zeros(width * width), np.zeros(width * width, "int64")
        for batch in batches:
            at_i, at_j = (batch.column(c).flatten().to_numpy() // blocks for c in ("of_i", "of_j"))
            by_i, by_j = (batch.column(c).flatten().to_numpy() for c in ("by_i", "by_j"))
            n_i, n_j = (pc.list_value_length(batch.column(c)).to_numpy() for c in ("of_i", "of_j"))
            # every rating in block i meets the user's run of ratings in block j
            meets, first = np.repeat(n_j, n_i), np.repeat(np.cumsum(n_j) - n_j, n_i)
            done = np.cumsum(meets, dtype="int64")
            cuts = np.searchsorted(done, np.arange(0, done[-1], PRODUCTS), "right")
            for lo, hi in zip(cuts, [*cuts[1:], len(meets)]):
                n = meets[lo:hi]
                x = np.repeat(np.arange(lo, hi), n)
                y = np.arange(len(x)) + np.repeat(first[lo:hi] - (np.cumsum(n) - n), n)
                cell = at_i[x] * width + at_j[y]
                np.add.at(dot, cell, by_i[x] * by_j[y])
                np.add.at(common, cell, 1)
        cells = np.flatnonzero(common)
        if i == j:
            cells = cells[cells // width < cells % width]
        for lo in range(0, len(cells), PRODUCTS):
            part = cells[lo:lo + PRODUCTS]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part // width * blocks + i, part % width * blocks + j, dot[part], common[part])], ["x", "y", "dot", "common"])

    return add_up


def rated_together(pairs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``a, b, dot, common``: for every two movies with a user in common, the
    sum of the products of their ratings and the number of those users.

    Movies are dealt into blocks of about ``chunk``, and every two blocks meet
    on their own.  What is moved are the ratings, once for each block, and the
    finished sums, never the products.  More ratings make more blocks, so that
    the work of one task stays the same.
    """
    rated = pairs.groupBy("movie_id").agg(F.count("*").alias("n"))
    movies, ratings = rated.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = max(1, math.ceil(movies / chunk), math.ceil(math.sqrt(ratings / SHARE)))
    dealt = rated.select("movie_id", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).alias("block"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    numbers = stored(dealt.select("movie_id", (place * blocks + F.col("block")).alias("number")), "movie-numbers")
    width = (numbers.agg(F.max("number")).first()[0] or 0) // blocks + 1

    parts = pairs.join(numbers, "movie_id").groupBy("user_id", (F.col("number") % blocks).alias("block")).agg(F.collect_list(F.struct("number", "rating")).alias("rated"))
    parts = parts.select("user_id", "block", F.col("rated.number").alias("of"), F.col("rated.rating").alias("by"))
    one, two = (parts.select("user_id", F.col("block").alias(c), F.col("of").alias(f"of_{c}"), F.col("by").alias(f"by_{c}")) for c in "ij")
    met = one.join(two, "user_id").filter("i <= j").drop("user_id")
    sums = met.groupBy("i", "j").applyInArrow(add_up_products(blocks, width), "x long, y long, dot double, common long")
    of_x, of_y = (numbers.select(F.col("number").alias(c), F.col("movie_id").alias(f"movie_{c}")) for c in "xy")
    return sums.join(of_x, "x").join(of_y, "y").select(F.least("movie_x", "movie_y").alias("a"), F.greatest("movie_x", "movie_y").alias("b"), "dot", "common")


def both_ways(together: DataFrame) -> DataFrame:
    """Every pair ``(a, b)`` also as ``(b, a)``, from one pass over the pairs."""
    rest = [c for c in together.columns if c not in "ab"]
    turned = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return together.select(F.explode(turned).alias("pair"), *rest).select("pair.a", "pair.b", *rest)


def similar_movies(ratings: DataFrame, k: int = TOP_K, least_common: int = COMMON_USERS) -> DataFrame:
    """``movie_id, similar_id, similarity, common_users``: for every movie the k
    others with the largest cosine of their ratings, among those that share at
    least ``least_common`` users.  Movies with fewer users can't and are left
    out before any two are paired."""
    pairs = stored(usable_pairs(ratings).select("user_id", "movie_id", "rating"), "usable-ratings")
    norms = stored(pairs.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"), F.count("*").alias("users"))
                   .filter(F.col("users") >= least_common), "norms")
    together = rated_together(pairs.join(norms.select("movie_id"), "movie_id")).filter(F.col("common") >= least_common)
    of_a, of_b = (norms.select(F.col("movie_id").alias(c), F.col("norm").alias(f"norm_{c}")) for c in "ab")
    cosine = F.col("dot") / (F.col("norm_a") * F.col("norm_b"))
    found = stored(together.join(of_a, "a").join(of_b, "b").select("a", "b", cosine.alias("similarity"), F.col("common").alias("common_users")), "similarities")
    return top_k_per_group(both_ways(found).toDF("movie_id", "similar_id", "similarity", "common_users"), "movie_id", "similar_id", "similarity", k)


@dataclass
class TasteModel:
    """What everybody watches, and what those who watched a movie watch more."""

    popular: DataFrame  # movie_id, share of all users, rank from 1
    neighbours: DataFrame  # movie_id, next_id, lift: how much larger next_id's share is among the movie's users

    def save(self, path: str) -> None:
        """Stores the model as Parquet tables below ``path``."""
        self.popular.write.parquet(f"{path}/popular")
        self.neighbours.write.parquet(f"{path}/neighbours")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TasteModel":
        return TasteModel(spark.read.parquet(f"{path}/popular"), spark.read.parquet(f"{path}/neighbours"))

    def recommend(self, seen: DataFrame, k: int = TOP_K, taste: float = TASTE) -> DataFrame:
        """``user_id, rank, movie_id``: k movies for every user of ``seen``
        (``user_id``, ``movie_id``) that are not among the user's own.

        Candidates are the neighbours of what a user has seen, and as many of
        the most popular movies as leave k after taking out the seen ones, so
        their number grows with the ratings and not with users times movies.
        """
        users = seen.groupBy("user_id").agg(F.count("*").alias("n"))
        lifts = seen.join(self.neighbours, "movie_id").groupBy("user_id", F.col("next_id").alias("movie_id")).agg(F.sum("lift").alias("lift"))
        known = users.withColumn("rank", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int")))).join(self.popular, "rank")
        candidates = lifts.union(known.select("user_id", "movie_id", F.lit(0.0))).groupBy("user_id", "movie_id").agg(F.sum("lift").alias("lift"))
        fresh = candidates.join(seen, ["user_id", "movie_id"], "left_anti").join(users, "user_id").join(self.popular.drop("rank"), "movie_id")
        scored = fresh.select("user_id", "movie_id", (F.col("share") + taste * F.col("lift") / (F.col("n") + 5)).alias("score"))
        return top_k_per_group(scored, "user_id", "movie_id", "score", k, rank="rank").select("user_id", F.col("rank").cast("int"), "movie_id")


def fit_taste(train: DataFrame, movies: DataFrame, neighbours: int = NEIGHBOURS) -> TasteModel:
    """Learns the model from training pairs and the catalogue.  Movies without
    a rating are the least popular ones; ties go to the smaller id."""
    users = max(train.select("user_id").distinct().count(), 1)
    counts = train.groupBy("movie_id").agg(F.count("*").alias("n"))
    shares = movies.select("movie_id").distinct().join(counts, "movie_id", "left").select("movie_id", (F.coalesce("n", F.lit(0)) / users).alias("share"))
    popular = stored(shares.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("share"), "movie_id"))), "popular")  # the catalogue has a fixed size
    together = both_ways(rated_together(train).select("a", "b", "common"))
    of_a, of_b = (popular.select(F.col("movie_id").alias(c), F.col("share").alias(f"share_{c}")) for c in "ab")
    lift = F.col("common") / (F.col("share_a") * users + COMMON_USERS) - F.col("share_b")
    lifts = together.join(of_a, "a").join(of_b, "b").select(F.col("a").alias("movie_id"), F.col("b").alias("next_id"), lift.alias("lift")).filter("lift > 0")
    return TasteModel(popular, top_k_per_group(lifts, "movie_id", "next_id", "lift", neighbours))


def movie_recommendations(spark: SparkSession, ratings: DataFrame, movies: DataFrame, model_path: str) -> DataFrame:
    """Ten movies for every user, learned from all but each user's latest
    rating.  The model is saved below ``model_path`` and applied from there."""
    train, _ = split_holdout(stored(usable_pairs(ratings), "usable-ratings"))
    train = stored(train.select("user_id", "movie_id", "rating"), "training-ratings")
    fit_taste(train, movies).save(model_path)
    return TasteModel.load(spark, model_path).recommend(train.select("user_id", "movie_id"))


# --- table queries ----------------------------------------------------------


def similar_movies_table(spark: SparkSession, base: str) -> DataFrame:
    """The ten movies rated most alike to each movie of the ratings table."""
    return similar_movies(table(spark, base, "ratings"))


def movie_recommendations_table(spark: SparkSession, base: str) -> DataFrame:
    """Ten movies for every user of the ratings table; the model is saved below
    the session's shared work folder."""
    path = f"{work_dir(spark)}/taste_model-{uuid.uuid4().hex}"
    return movie_recommendations(spark, table(spark, base, "ratings"), table(spark, base, "movies"), path)
