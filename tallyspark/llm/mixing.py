"""Mixes sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal word count.  Slot n goes to the source
whose share of the unit interval holds the fractional part of n times the
golden ratio, so every stretch of the mix is close to the target weights.  The
k-th slot of a source takes the k-th block of that source's documents, laid
end to end in shuffled order; the stream starts again at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import numbered, stored, with_running_total
from tallyspark.plans.tables import table

GOLDEN = (5**0.5 - 1) / 2
BLOCK_WORDS = 1024
SEGMENT = 1 << 16  # slots are ranked in segments of so many
WEIGHTS = (3, 1, 2)


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and
    ``weight``: ``share`` of all sizes dealt by weight; a source stops at
    ``most`` times its size and the rest is dealt again by weight."""
    ceiling = most * F.col("source_size")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, open_sources = 0.0, -1
    while True:
        over = F.col("weight") * level > ceiling
        capped, weight, n = sources.agg(F.sum(F.when(over, ceiling)), F.sum(F.when(~over, F.col("weight"))),
                                        F.count(F.when(~over, 1))).first()
        if n == open_sources or not weight:
            break
        level, open_sources = (total - (capped or 0)) / weight, n
    return sources.withColumn("target", F.least(F.col("weight") * level, ceiling).cast("double"))


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """``(rank, block_no, slot)``: the slot of every block of every source.
    Golden-ratio points pick the source of each slot, and slots are ranked per
    source.  The few blocks beyond a source's last point follow at the end."""
    blocks = F.ceil(F.floor("target") / block)
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    n_slots, n_sources = sources.agg(F.sum(blocks), F.count("*")).first()
    n_slots = int(n_slots or 0)
    shares = (sources.withColumn("n", blocks).withColumn("lo", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .filter("n > 0").withColumn("hi", F.col("lo") + F.col("n")))

    def cell(at: Column) -> Column:
        return F.floor(at * n_sources / max(n_slots, 1))

    cells = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("lo")), cell(F.col("hi")))))
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), (F.pmod(F.col("id") * GOLDEN, F.lit(1.0)) * n_slots).alias("at"))
    picked = (points.withColumn("cell", cell(F.col("at"))).join(cells, "cell")
              .filter("at >= lo and at < hi").select("slot", "rank", F.floor(F.col("slot") / SEGMENT).alias("segment")))
    earlier = Window.partitionBy("rank").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = picked.groupBy("rank", "segment").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    within = Window.partitionBy("rank", "segment").orderBy("slot")
    ranked = picked.withColumn("k", F.row_number().over(within) - 1).join(starts, ["rank", "segment"])
    ranked = ranked.select("rank", (F.col("start") + F.col("k")).alias("block_no"), "slot")
    wanted = shares.select("rank", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("block_no"))
    return wanted.join(ranked, ["rank", "block_no"], "left").withColumn(
        "slot", F.coalesce("slot", F.lit(n_slots) + F.col("block_no")))


def mix(docs: DataFrame, doc: str, source: str, size: Column, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
        most: float = 2.0, block: int = BLOCK_WORDS, name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix as spans, and the documents with their source's figures.

    Spans are ``(slot, doc, start, length)``: ``length`` words of the document
    from word ``start`` on stand in that slot.  The documents carry ``size``,
    ``source_size`` and ``target``.  Sources in code point order, NULL last,
    get the ``weights`` in turn.  Together they make ``share`` times all
    words, and no document is used more than ``most`` times (rounded up to
    whole passes).  Empty documents have no span; an empty table gives two
    empty tables.  ``doc`` tells documents apart; they are shuffled by
    ``name``, which is ``doc`` unless given.
    """
    sized = stored(docs.select(F.col(doc).alias("doc"), F.xxhash64(name or doc).alias("place"), F.col(source).alias("source"),
                               size.cast("long").alias("size")), "sizes")
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    before = by_source.rowsBetween(Window.unboundedPreceding, -1)
    sources = stored(sources.select(  # one row per source
        "source", "source_size", (F.row_number().over(by_source) - 1).alias("rank"),
        F.coalesce(F.sum("source_size").over(before), F.lit(0)).alias("source_start")), "sources")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(targets(sources.withColumn("weight", turn), share, most), "targets")
    placed = with_running_total(sized, [F.col("source").asc_nulls_last(), F.col("place"), F.col("doc")], "size", "start")
    known = placed.withColumnRenamed("source", "doc_source").join(
        sources, F.col("doc_source").eqNullSafe(F.col("source"))).drop("doc_source")
    passes = F.explode(F.sequence(F.lit(0), F.lit(max(0, -int(-most // 1) - 1)))).alias("pass")
    laid = (known.filter("size > 0").select("*", passes)
            .withColumn("from", F.col("start") - F.col("source_start") + F.col("pass") * F.col("source_size"))
            .withColumn("to", F.least(F.col("from") + F.col("size"), F.floor("target"))).filter("to > from"))
    cut = (laid.withColumn("block_no", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
           .withColumn("a", F.greatest("from", F.col("block_no") * block))
           .withColumn("b", F.least("to", (F.col("block_no") + 1) * block)))
    spans = cut.join(schedule(sources, block), ["rank", "block_no"]).select(
        "slot", "doc", (F.col("a") - F.col("from")).alias("start"), (F.col("b") - F.col("a")).alias("length"))
    return spans, known.select("doc", "source", "size", "source_size", "target")


def word_count(text: str = "text") -> Column:
    """Runs of characters other than blank space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every document as often as the mix uses it: not at all,
    once or twice.  A document that the mix uses in part stays whole, which
    happens at most once per source.  Texts without words drop out.  Rows with
    NULL or repeated ids are documents like any other."""
    rows = numbered(docs)
    spans, sizes = mix(rows, "row", "whole.source", word_count("whole.text"), name="whole.doc_id")
    taken = spans.groupBy("doc").agg(F.sum("length").alias("taken")).join(sizes, "doc")
    times = taken.select(F.col("doc").alias("row"), F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("time"))
    return rows.join(times, "row").select("whole.*")


def document_mix_table(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    spans, docs = mix(table(spark, base, "documents"), "doc_id", "source", word_count())
    taken = spans.groupBy("doc").agg(F.sum("length").alias("taken"))
    return docs.join(taken, "doc", "left").select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
