"""The corpus pipeline from end to end on documents that the test makes up."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, row int, whole string, spans int, examples string, keep boolean"


def documents():
    """Invented prose, near and exact copies, junk, invented credentials, NULL and repeated ids."""
    rng = random.Random(2)

    def prose(n=120):
        words = ["the", "of", "and", *("".join(rng.choices("aeinrstlomd", k=rng.randint(2, 9))) for _ in range(n))]
        return ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(n // 12)) + "."

    good = [prose() for _ in range(60)]
    texts = [*good, good[0], good[1] + " More.", *(f"{t} password = Zk3v9Qp2Lx7{i:02d}w" for i, t in enumerate(prose() for _ in range(6)))]
    junk = ["$$$ !!! 0000 " * 40 + str(i) for i in range(40)]
    rows = [(None if i % 7 == 3 else i // 2, t, None if i % 5 == 4 else f"s{i % 3}") for i, t in enumerate([*texts, *junk, None, ""])]
    return [(d, t, s, len(t or ""), 1, "clash", 2, "clash", True) for d, t, s in rows], texts, junk


def run_stages(spark, docs, folder):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(folder, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        results.append(docs)
    return results


def test_every_stage_on_odd_rows(spark, tmp_dir):
    rows, texts, junk = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    # Labelled rows have ids of their own, as a repeated id would carry its label to both rows.
    labelled = [(1000 + i, t, "s0", len(t), 1, "", 2, "", True) for i, t in enumerate([*texts[5:50], *(j + " x" for j in junk)])]
    spark.createDataFrame([(r[0], int(i < 45)) for i, r in enumerate(labelled)], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = docs.union(spark.createDataFrame(labelled, SCHEMA))
    good, single, clean, mixed, packed = run_stages(spark, docs, tmp_dir)
    assert all(stage.columns == docs.columns for stage in (good, single, clean, mixed))
    kept = [r.text for r in good.collect()]
    assert set(texts) <= set(kept) and not set(junk) & set(kept)
    left = [r.text for r in single.collect()]
    assert len(left) == len(set(left)) and set(texts[2:60]) <= set(left) and (texts[0] in left)
    masked = [r.text for r in clean.collect()]
    assert len(masked) == len(left) and sum("password = <secret>" in t for t in masked if t) == 6 and not any("Zk3v9" in t for t in masked if t)
    assert {r.text for r in mixed.collect()} <= set(masked) and mixed.filter("doc_id is null").count() > 0
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert places and all(r.n == r.end <= 4096 for r in places)
    assert packed.filter("size(ids) <> length").count() == 0


def test_empty_table(spark, tmp_dir):
    rows, _, _ = documents()
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert [stage.count() for stage in run_stages(spark, spark.createDataFrame(rows, SCHEMA).limit(0), tmp_dir)] == [0] * 5
