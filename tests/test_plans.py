"""Physical plans: scans are pruned, aggregates shuffle once, no Python runs
on the hot path."""

import re

from tallyspark.plans import logs, meteorites, prices, ratings


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def nodes(text, name):
    return len(re.findall(rf"^\(\d+\) {name}", text, re.M))


def test_top_urls_plan(spark, sf001):
    df = logs.top_urls_table(spark, sf001)
    text = formatted(df)
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<line:string>" in text
    assert nodes(text, "Exchange") == 1
    assert "Python" not in text


def test_mean_jobs_prune_columns(spark, sf001):
    text = formatted(prices.yearly_mean_close_table(spark, sf001))
    assert "ReadSchema: struct<ticker:string,date:string,close:string>" in text
    assert "PushedFilters" in text
    text = formatted(meteorites.class_mean_mass_table(spark, sf001))
    assert "ReadSchema: struct<recclass:string,mass_g:string>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    text = formatted(logs.top_urls_per_server_table(spark, sf001))
    assert "WindowGroupLimit" in text


def test_genre_join_works_on_per_movie_rows(spark, sf001):
    text = formatted(ratings.genre_rating_ranges_table(spark, sf001))
    # ratings are aggregated per movie before the join, then per genre after it
    assert nodes(text, "HashAggregate") >= 4 and "Python" not in text


def test_latest_ratings_use_hash_aggregates_only(spark, sf001):
    text = formatted(ratings.rating_ranges_latest_only_table(spark, sf001))
    # no window or sort aggregate gathers a (user, movie) pair in one task
    assert "Window" not in text and "SortAggregate" not in text and "Sort " not in text
    assert "partial_max_by" in text and "Python" not in text


def test_rating_text_is_parsed_once_per_row(spark, sf001):
    text = plan(ratings.top_movies_by_mean_rating_table(spark, sf001))
    assert text.count("regexp_extract(rating") == 1 and "RLIKE(rating" not in text


def test_per_day_top_k_limits_each_map_task(spark, sf001):
    text = formatted(logs.top_urls_per_day_table(spark, sf001))
    # a partial limit per task runs before the exchange on the day
    first_limit = text.index("WindowGroupLimit")
    assert nodes(text, "WindowGroupLimit") == 2 and "Exchange" in text[first_limit:]


def test_yearly_close_change_uses_hash_aggregates(spark, sf001):
    text = formatted(prices.yearly_close_change_table(spark, sf001))
    assert "SortAggregate" not in text and "Window" not in text
    assert "partial_min_by" in text and "partial_max_by" in text
