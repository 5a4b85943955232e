"""Streaming jobs resume from their checkpoint and end with the batch result."""

import datetime
import os
import shutil
from tallyspark.streaming import archive


def _parts(df, order, folder, n):
    df.repartitionByRange(n, order).sortWithinPartitions(order).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_600_000_000 + i,) * 2)
    return [os.path.join(folder, f) for f in files]


def _feed(files, source, upto):
    os.makedirs(source, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(source, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy2(f, target)


def test_a_repeated_archive_batch_replaces_itself(spark, tmp_dir):
    # Made-up lines without a time.
    log = spark.range(20).selectExpr("id AS log_id", "'s' AS server", "timestamp'2026-03-01' AS received_at", "'junk' AS line")
    for _ in range(2):
        archive.add_lines(log, f"{tmp_dir}/archive", "x", 3)
    assert sorted(r.log_id for r in archive.read_archive(spark, f"{tmp_dir}/archive").collect()) == list(range(20))
