"""The rating model beats per-movie means on held-out latest ratings."""

from pyspark.sql import functions as F

from tallyspark.plans import prediction as P
from tallyspark.plans.tables import table


def test_model_beats_movie_means(spark, sf001, tmp_dir):
    ratings = table(spark, sf001, "ratings")
    train, test = P.split_holdout(P.usable_pairs(ratings))
    assert train.join(test, ["user_id", "movie_id"], "inner").count() == 0
    out = P.predict_latest_ratings(spark, ratings, f"{tmp_dir}/model")
    assert out.count() == test.count()
    assert out.filter((F.col("prediction") < 0.5) | (F.col("prediction") > 5.0)).count() == 0
    model_rmse = P.rmse(out.join(test, ["user_id", "movie_id"]))
    base_rmse = P.rmse(P.movie_mean_baseline(train, test))
    assert model_rmse <= 0.95 * base_rmse
    assert P.BiasModel.load(spark, f"{tmp_dir}/model").users.count() > 0
