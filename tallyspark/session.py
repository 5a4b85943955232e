"""Session helpers: a configured session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tallyspark", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``conf`` entries are passed through as Spark settings (use their full
    names, e.g. ``{"spark.sql.shuffle.partitions": "8"}``).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint
    folder (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).

    Jobs that store intermediate rounds, models or checkpoints write below
    it, each run in its own new subfolder.  A local session without one gets a
    ``checkpoints`` folder below its warehouse directory; on a cluster it must
    be set, since only shared storage serves all executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/checkpoints")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the session's shared work folder
    and read back.  It cuts the lineage: a lost executor costs a re-read, not
    a recomputation.  The folder is new for every call and stays until the
    work folder is cleared."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
