"""Command line for the file-to-file jobs.

    spark-submit submit.py <job> [args...]
    python -m tallyspark.cli word-count /data/texts /out/counts

Every job reads its input location and writes its output location; the
Spark session comes from the environment (``spark-submit`` settings or a
local session when run with plain ``python``).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from tallyspark.plans import logs, meteorites, partials, prices, ratings, traffic, words
from tallyspark.session import build_session
from tallyspark.streaming import archive, jobs
from tallyspark.streaming.runner import run_to_end


def cleaning(read: Callable, clean: Callable) -> tuple[Callable, list[str]]:
    """A job that reads raw files and writes the typed rows and the quarantine."""
    return lambda spark, source, output, quarantine: clean(spark, read(spark, source), output, quarantine), ["input", "output", "quarantine"]


def streaming(start: Callable) -> tuple[Callable, list[str]]:
    """A job that streams in the Parquet files that have arrived since it last
    ran with the same checkpoint, and stops."""
    def run(spark: SparkSession, source: str, output: str, checkpoint: str) -> None:
        started = start(spark, source, spark.read.parquet(source).schema, output, checkpoint)
        run_to_end(started[0] if isinstance(started, tuple) else started)

    return run, ["input", "output", "checkpoint"]


# Job name -> (function, argument names after the session).
JOBS = {
    "word-count": (words.run_word_count, ["input", "output"]),
    "word-count-sorted": (lambda s, i, o: words.run_word_count(s, i, o, sort=True), ["input", "output"]),
    "grep-word": (words.run_grep_word, ["word", "input", "output"]),
    "grep-pattern": (words.run_grep_pattern, ["pattern", "input", "output"]),
    "word-totals": (words.run_word_totals, ["input", "earlier", "output"]),
    "merge-counts": (partials.run_merge_counts, ["input", "output"]),
    "merge-means": (partials.run_merge_means, ["input", "output"]),
    "top-urls": (logs.run_top_urls, ["input", "output"]),
    "top-urls-ascending": (logs.run_top_urls_ascending, ["input", "output"]),
    "url-counts": (logs.run_url_counts, ["input", "output"]),
    "error-share": (logs.run_error_share, ["input", "output"]),
    "top-url-records": (logs.run_top_url_records, ["input", "output"]),
    "yearly-mean-close": (prices.run_yearly_mean_close, ["input", "output"]),
    "monthly-close-partials": (prices.run_monthly_close_partials, ["input", "output"]),
    "class-mean-mass": (meteorites.run_class_mean_mass, ["input", "output"]),
    "class-mean-mass-split-fields": (meteorites.run_class_mean_mass_split_fields, ["input", "output"]),
    "rating-ranges": (ratings.run_rating_ranges, ["input", "output"]),
    "rating-ranges-unclamped": (lambda s, i, o: ratings.run_rating_ranges(s, i, o, clamp=False), ["input", "output"]),
    "clean-quotes": cleaning(prices.read_quote_files, prices.run_clean_quotes),
    "clean-ratings": cleaning(ratings.read_rating_files, ratings.run_clean_ratings),
    "clean-meteorites": cleaning(meteorites.read_landing_files, meteorites.run_clean_landings),
    "clean-access-log": cleaning(lambda spark, path: spark.read.parquet(path), traffic.run_clean_access_log),
    "stream-url-counts": streaming(jobs.run_url_counts),
    "stream-hourly-url-counts": streaming(jobs.run_hourly_url_counts),
    "stream-top-urls": streaming(jobs.run_top_urls),
    "stream-error-share": streaming(jobs.run_error_share),
    "stream-word-count": streaming(jobs.run_word_count),
    "stream-merge-counts": streaming(jobs.run_merge_counts),
    "stream-rating-ranges": streaming(jobs.run_rating_ranges),
    "stream-class-mean-mass": streaming(jobs.run_class_mean_mass),
    "stream-log-archive": streaming(archive.run_log_archive),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyspark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, args) in JOBS.items():
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
    ns = parser.parse_args(argv)
    fn, args = JOBS[ns.job]
    spark = build_session()
    fn(spark, *[getattr(ns, a) for a in args])


if __name__ == "__main__":
    main()
