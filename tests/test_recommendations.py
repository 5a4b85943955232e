"""Similar movies against brute force, recommendations by their hits."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import recommendations
from tallyspark.plans.prediction import split_holdout, usable_pairs
from tallyspark.plans.tables import table


@pytest.mark.parametrize("chunk", [7, recommendations.CHUNK])
def test_pairs_of_movies(spark, chunk):
    # Made-up ratings; user 0 has rated nearly everything.
    rng = random.Random(1)
    rated = {(u, m): rng.randint(1, 10) / 2 for u in range(60) for m in rng.sample(range(40), 38 if u == 0 else rng.randint(1, 12))}
    pairs = spark.createDataFrame([(u, m, r) for (u, m), r in rated.items()], "user_id long, movie_id long, rating double")
    wanted = defaultdict(lambda: [0.0, 0])
    for (u, a), x in rated.items():
        for (v, b), y in rated.items():
            if u == v and a < b:
                wanted[a, b][0] += x * y
                wanted[a, b][1] += 1
    assert {(r.a, r.b): [r.dot, r.common] for r in recommendations.rated_together(pairs, chunk).collect()} == wanted


def test_products_are_added_up_before_anything_is_moved(spark):
    # Made-up ratings of 30 movies by 400 users; whatever is shuffled after pairing are sums.
    pairs = spark.range(400 * 30).selectExpr("id div 30 user_id", "id % 30 movie_id", "1.0D rating")
    plan = recommendations.rated_together(pairs, 10)._jdf.queryExecution().executedPlan().toString()
    after = plan[:plan.index("FlatMapGroupsInArrow")]
    assert "HashAggregate" not in after and "hashpartitioning(a" not in after


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_similar_movies(spark, data_root, name):
    ratings = table(spark, os.path.join(data_root, name), "ratings")
    users, norm = defaultdict(dict), Counter()
    for r in usable_pairs(ratings).collect():
        users[r.user_id][r.movie_id] = r.rating
        norm[r.movie_id] += r.rating**2
    dot, common = Counter(), Counter()
    for rated in users.values():
        for a, x in rated.items():
            for b, y in rated.items():
                if a != b:
                    dot[a, b] += x * y
                    common[a, b] += 1
    best = defaultdict(list)
    for (a, b), n in common.items():
        if n >= 10:
            best[a].append(dot[a, b] / math.sqrt(norm[a] * norm[b]))
    got = defaultdict(list)
    for r in recommendations.similar_movies(ratings).collect():
        assert r.common_users == common[r.movie_id, r.similar_id]
        assert math.isclose(r.similarity, dot[r.movie_id, r.similar_id] / math.sqrt(norm[r.movie_id] * norm[r.similar_id]))
        got[r.movie_id].append(r.similarity)
    assert got.keys() == best.keys()
    assert all(all(map(math.isclose, sorted(got[m]), sorted(best[m])[-10:])) and len(got[m]) == min(10, len(best[m])) for m in best)


def hits(train, test, movies, given):
    """Held-out movies among the recommended ones, and among the ten most
    popular ones that a user hasn't rated."""
    seen = defaultdict(set)
    for u, m in train:
        seen[u].add(m)
    order = [m for m, _ in sorted(Counter({m: 0 for m in movies} | Counter(m for _, m in train if m in movies)).items(), key=lambda x: (-x[1], x[0]))]
    plain = sum(m in [x for x in order[:10 + len(seen[u])] if x not in seen[u]][:10] for u, m in test)
    return sum((u, m) in given for u, m in test), plain


def test_recommendations(spark, data_root, tmp_dir):
    base = os.path.join(data_root, "sf0.1")
    ratings, movies = table(spark, base, "ratings"), table(spark, base, "movies")
    rows = recommendations.movie_recommendations(spark, ratings, movies, f"{tmp_dir}/model").collect()
    train, test = ({(r.user_id, r.movie_id) for r in part.collect()} for part in split_holdout(usable_pairs(ratings)))
    catalogue = {r.movie_id for r in movies.collect()}
    given = {(r.user_id, r.movie_id) for r in rows}
    assert len(given) == len(rows) and not given & train and {m for _, m in given} <= catalogue
    assert Counter(r.user_id for r in rows) == {u: 10 for u, _ in train}
    assert {r["rank"] for r in rows} == set(range(1, 11))
    found, plain = hits(train, test, catalogue, given)
    print("hits", found, "of the most popular", plain)
    assert found >= 0.8 * plain
    assert len({tuple(sorted(m for m in group)) for group in _lists(rows)}) > 100
    model = recommendations.TasteModel.load(spark, f"{tmp_dir}/model")
    assert model.neighbours.groupBy("movie_id").count().filter(F.col("count") > recommendations.NEIGHBOURS).count() == 0


def _lists(rows):
    lists = defaultdict(list)
    for r in rows:
        lists[r.user_id].append(r.movie_id)
    return lists.values()


def test_few_movies(spark, tmp_dir):
    # Made-up ratings of a small catalogue.
    ratings = spark.createDataFrame([(1, 1, "4.0", 1), (1, 2, "5", 2), (2, 9, "3.5", 1)], "user_id long, movie_id long, rating string, ts long")
    movies = spark.createDataFrame([(i,) for i in range(1, 5)], "movie_id long")
    got = recommendations.movie_recommendations(spark, ratings, movies, f"{tmp_dir}/model").collect()
    assert {(r.user_id, r.movie_id) for r in got} == {(1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4)}
