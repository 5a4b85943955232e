"""Quality scores from a regularised quadratic discriminant.

Every text is reduced to a few transformed statistics.  Each class is one
normal distribution whose covariance is shrunk towards the pooled covariance
and towards a multiple of the identity.  The score compares the two log
densities, computed from Mahalanobis distances with the Cholesky factors that
the fitted model keeps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored
from tallyspark.plans.tables import table

STATISTICS = ("length", "word_length", "short_words", "vocabulary", "top_word", "repeats", "upper", "symbols",
              "stops", "digits", "lines")
KEPT_SCORE = 0.3
SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
STOPS = np.frombuffer(b".,;:?", np.uint8)


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of STATISTICS.
    Shares enter as square roots and sizes as logarithms, which makes their
    distributions closer to normal.  NULL counts as empty."""
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    common = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    shares = [(lengths <= 3).sum() / n, max(common.values(), default=0) / n, sum(map(eq, words, words[1:])) / n,
              counts[65:91].sum() / size, counts[SYMBOLS].sum() / size, counts[STOPS].sum() / size,
              counts[48:58].sum() / size, counts[10] / size]
    short, top, repeats, upper, symbols, stops, digits, lines = np.sqrt(shares).tolist()
    return [float(np.log1p(len(words))), float(np.log1p(lengths.sum() / n)), short,
            float(np.log1p(len(common)) / np.log1p(n)), top, repeats, upper, symbols, stops, digits, lines]


def with_statistics(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, stats)`` for every row of ``docs``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "stats": [statistics(t) for t in batch["text"]]})

    kind = docs.schema[doc].dataType.simpleString()
    return docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")).mapInPandas(
        rows, f"doc {kind}, stats array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two fitted classes: their means, the inverses of their Cholesky factors
    and the constant parts of their log densities."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """0 to 1 per row; higher means that class 1 is likelier.  The log
        density difference is divided by the number of statistics, which keeps
        the order and stops the scores from piling up at 0 and 1."""
        z = np.einsum("kij,knj->kni", self.whiten, stats[None] - self.means[:, None])
        density = self.constants[:, None] - 0.5 * (z * z).sum(2)
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / stats.shape[1], -500, 500)))


def fit(labelled: DataFrame, to_pooled: float = 0.1, to_identity: float = 0.02) -> Discriminant:
    """Fits the discriminant to ``(stats, label)`` rows with labels 0 and 1.
    Spark adds up the moments of each class, so every labelled row counts and
    only two small matrices reach the driver.  A class without rows takes the
    moments of the other; without any rows all scores are 0.5."""
    d = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(d)]
    products = [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    rows = {r[0]: r[1:] for r in labelled.filter("label in (0, 1)").groupBy("label").agg(
        F.count("*"), *map(F.sum, x), *products).collect()}
    sums = np.zeros((2, d + 1 + len(products)))
    for label, values in rows.items():
        sums[label] = values
    sums[sums[:, 0] == 0] = sums.sum(0) if len(rows) else np.r_[1.0, np.zeros(sums.shape[1] - 1)]
    n, means = sums[:, 0], sums[:, 1:d + 1] / sums[:, :1]
    second = np.zeros((2, d, d))
    second[:, *np.tril_indices(d)] = sums[:, d + 1:] / sums[:, :1]
    second += np.tril(second, -1).transpose(0, 2, 1)
    covariance = second - means[:, :, None] * means[:, None]
    pooled = np.tensordot(n / n.sum(), covariance, 1)
    shrunk = (1 - to_pooled) * covariance + to_pooled * pooled
    level = np.maximum(np.trace(shrunk, axis1=1, axis2=2) / d, 1e-6)[:, None, None]
    factors = np.linalg.cholesky((1 - to_identity) * shrunk + to_identity * level * np.eye(d))
    constants = np.log(n / n.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(factors), constants)


def score(stats: DataFrame, model: Discriminant) -> DataFrame:
    """Adds ``score`` and ``predicted`` to rows with ``stats``."""
    @F.pandas_udf("double")
    def scored(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_numpy())) if len(values) else [], dtype="float64")

    return stats.withColumn("score", scored("stats")).withColumn("predicted", (F.col("score") >= KEPT_SCORE).cast("int"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    The model learns from ``labels`` (``doc_id``, ``quality``) of documents
    that are not held out; a fifth of all ids, chosen by their CRC-32, is held
    out.  NULL and empty texts are scored like any other; rows with equal
    texts get equal scores; labels that are NULL are left out.
    """
    stats = stored(with_statistics(docs), "statistics").withColumn(
        "held_out", F.crc32(F.encode(F.col("doc").cast("string"), "UTF-8")) % 5 == 0)
    known = labels.select(F.col("doc_id").alias("doc"), F.col("quality").cast("int").alias("label"))
    model = fit(stats.filter(~F.col("held_out")).join(known, "doc"))
    return score(stats, model).select(F.col("doc").alias("doc_id"), "held_out", "score", "predicted")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any others) that score at
    least KEPT_SCORE.  The model learns from all labelled documents; texts are
    scored where they are read instead of being moved to their scores."""
    known = labels.select(F.col("doc_id").alias("doc"), F.col("quality").cast("int").alias("label"))
    model = fit(stored(with_statistics(docs), "statistics").join(known, "doc"))

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        stats = np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(model.score(stats) >= KEPT_SCORE)

    return docs.filter(good("text"))


def document_quality_table(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents, learned from their labels."""
    return quality_scores(table(spark, base, "documents"), table(spark, base, "labels"))
