"""Taste groups: genre tastes against plain Python, groups by their tightness."""

import os
from collections import defaultdict

import numpy as np
import pytest

from tallyspark.plans import tastes
from tallyspark.plans.prediction import usable_pairs
from tallyspark.plans.tables import table


def k_means(points, rng, k=8):
    """Squared distances to the group means after a plain run from random users."""
    means, old = points[rng.choice(len(points), k, replace=False)], None
    while True:
        near = ((points[:, None] - means) ** 2).sum(2).argmin(1)
        if old is not None and (near == old).all():
            return ((points - means[near]) ** 2).sum()
        means, old = np.array([points[near == i].mean(0) if (near == i).any() else means[i] for i in range(k)]), near


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_groups(spark, data_root, name):
    base = os.path.join(data_root, name)
    ratings, movies = table(spark, base, "ratings"), table(spark, base, "movies")
    genres = {r.movie_id: set(r.genres.split("|")) for r in movies.collect()}
    names = sorted(set().union(*genres.values()))
    rated = defaultdict(list)
    for r in usable_pairs(ratings).collect():
        if r.movie_id in genres:
            rated[r.user_id].append((r.rating, genres[r.movie_id]))
    wanted = {}
    for user, given in rated.items():
        mean = np.mean([x for x, _ in given])
        wanted[user] = [np.mean(own) - mean if (own := [x for x, of in given if g in of]) else 0 for g in names]
    found = tastes.genre_tastes(ratings, movies)
    got = {r.user_id: r.taste for r in found.collect()}
    assert got.keys() == wanted.keys() and all(np.allclose(got[u], wanted[u]) for u in got)
    groups = {r.user_id: r.taste_group for r in tastes.taste_groups(found).collect()}
    assert groups.keys() == wanted.keys() and set(groups.values()) == set(range(1, 9))
    points, group = np.array([wanted[u] for u in groups]), np.array(list(groups.values())) - 1
    means = np.array([points[group == i].mean(0) for i in range(8)])
    apart = ((points[:, None] - means) ** 2).sum(2)
    own = apart[np.arange(len(points)), group]
    assert (apart.min(1) < own - 1e-9).sum() <= len(points) / 1000
    rng = np.random.default_rng(1)
    assert own.sum() <= 1.1 * min(k_means(points, rng) for _ in range(10))


def test_few_users(spark):
    # Made-up ratings: fewer users than groups, one without a usable rating.
    ratings = spark.createDataFrame([(1, 1, "4.0", 1), (1, 2, "5", 2), (2, 9, "3.5", 1), (3, 2, "2", 1), (4, 1, "x", 1)],
                                    "user_id long, movie_id long, rating string, ts long")
    movies = spark.createDataFrame([(1, "War|Drama"), (2, "Drama")], "movie_id long, genres string")
    found = tastes.genre_tastes(ratings, movies)
    assert {r.user_id: r.taste for r in found.collect()} == {1: [0.0, -0.5], 3: [0.0, 0.0]}
    assert {r.user_id for r in tastes.taste_groups(found).collect()} == {1, 3}
    assert tastes.taste_groups(found.limit(0)).count() == 0
