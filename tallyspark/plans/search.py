"""Search over text files: the files that match what visitors searched for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.logs import quoted_span, split_field
from tallyspark.functions.text import tokenize_then_fold
from tallyspark.operators.shaping import drop_unparsed
from tallyspark.operators.topk import top_k_per_group
from tallyspark.plans.tables import table
from tallyspark.plans.words import word_count_per_path
from tallyspark.session import stored

TOP_K = 10
SATURATION = 1.2  # how soon more occurrences of a word stop to matter
LENGTH_WEIGHT = 0.75  # how much a file's length counts against it
# One character in UTF-8, each byte written as % and two hexadecimal digits.
_NEXT = "%[89AB][0-9A-F]"
ENCODED_CHARACTER = (
    "(?i)%[0-7][0-9A-F]"
    f"|%(?:C[2-9A-F]|D[0-9A-F]){_NEXT}"
    f"|%(?:E0%[AB][0-9A-F]|E[1-9ABCEF]{_NEXT}|ED%[89][0-9A-F]){_NEXT}"
    f"|%(?:F0%[9AB][0-9A-F]|F[1-3]{_NEXT}|F4%8[0-9A-F]){_NEXT}{_NEXT}"
)


def searched_phrase(line: Column | str) -> Column:
    """The phrase that a request looks for: the value of the first parameter
    ``q`` of its target, decoded as web forms are; NULL without one or when it
    is not encoded UTF-8, and empty text when there is no such parameter."""
    target = split_field(quoted_span(line), " ", 1)
    encoded = F.regexp_extract(target, "[?&]q=([^&#]*)", 1)
    return F.when(~F.regexp_replace(encoded, ENCODED_CHARACTER, "").contains("%"), F.try_url_decode(encoded))


def word_weights(df: DataFrame, text: str = "line", path: str = "path") -> DataFrame:
    """``word, path, weight``: how well each file answers a search for each of
    its words.  The weight (BM25) grows with the word's occurrences in the file
    and falls with the number of files that hold it and with the file's length."""
    counts = stored(word_count_per_path(df, text, path), "word-counts")
    lengths = counts.groupBy(path).agg(F.sum("n").alias("length"))
    files, mean = lengths.agg(F.count("*"), F.avg("length")).first()
    holding = counts.groupBy("word").agg(F.count("*").alias("files"))
    rarity = F.log(1 + (files - F.col("files") + 0.5) / (F.col("files") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean))
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + damping)
    return counts.join(lengths, path).join(holding, "word").select("word", path, weight.alias("weight"))


def best_files(phrases: DataFrame, weights: DataFrame, path: str = "path", k: int = TOP_K) -> DataFrame:
    """``phrase, path, score``: for every distinct phrase the k files with the
    largest sum of weights over its distinct words, ties by path.

    Phrases of the same words share their answer, so files are ranked once per
    set of words, and the k best of each are joined back to the phrases.
    Distinct phrases are stored before any is dropped, so that each line is
    taken apart once.
    """
    words = F.array_sort(F.array_distinct(tokenize_then_fold("phrase")))
    asked = drop_unparsed(stored(phrases.select("phrase").distinct(), "phrases"), "phrase").select("phrase", words.alias("words"))
    sets = asked.select("words").distinct().select("words", F.explode("words").alias("word"))
    scores = sets.join(weights, "word").groupBy("words", path).agg(F.sum("weight").alias("score"))
    return asked.join(top_k_per_group(scores, "words", path, "score", k), "words").select("phrase", path, "score")


def site_search_results(log: DataFrame, files: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k files of ``files`` (``path, line``) that best match each phrase
    searched for in the access log ``log`` (``line``)."""
    return best_files(log.select(searched_phrase("line").alias("phrase")), word_weights(files), k=k)


def site_search_results_table(spark: SparkSession, base: str) -> DataFrame:
    """The ten files of text_lines for every phrase searched in access_log."""
    return site_search_results(table(spark, base, "access_log"), table(spark, base, "text_lines"))
