"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, stored as Parquet: good texts,
one of each group of near copies, secrets masked, sources mixed by weight, and
finally token ids packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.mixing import mixed_documents
from tallyspark.llm.near_copies import near_copies
from tallyspark.llm.packing import default_tokenizer, pack, token_pieces
from tallyspark.llm.quality import good_documents
from tallyspark.llm.secrets import redact
from tallyspark.llm.tables import numbered, stored
from tallyspark.plans.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  NULL and empty texts are
    scored like any other; without labels every score is 0.5, which passes."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies.  Rows count one by one:
    of two with one id and equal texts one stays, a NULL id is no reason to go."""
    rows = numbered(docs)
    kept = near_copies(rows.select("row", "whole.text"), "row").filter("kept").select(F.col("doc").alias("row"))
    return rows.join(kept, "row", "left_semi").select("whole.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the values of secrets masked, whatever their ids."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for;
    those without words drop out.  A NULL source is a source."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in packed sequences.  An
    empty table gives an empty one."""
    return pack(token_pieces(docs, default_tokenizer())).withColumnRenamed("content", "ids")


STAGES = [("quality classifier", keep_good), ("near-copy removal", drop_near_copies), ("secret masking", mask_secrets),
          ("source mixing", mix_sources), ("sequence packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
