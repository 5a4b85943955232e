"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their group and then a hash of their id.  Exact
byte counts below candidate boundaries are taken over all rows; only the bins
that hold a wanted boundary are counted again with finer boundaries, until
every boundary is within tolerance.  Then the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored
from tallyspark.plans.tables import table

LOW, HIGH = -(2**63), 2**63 - 1
BITS = 10  # each round splits a bin into 2**BITS finer ones
BLOCKS = 256  # slots are numbered in so many blocks per shard


def _bins(keyed: DataFrame, wanted: list[tuple[int | None, int, int]]) -> dict:
    """Bytes, rows and key range of every finer bin of the ``wanted`` bins.  A
    bin is ``(group or None, prefix, shift)``: all rows whose key, shifted
    right, equals the prefix; with a group, the key is the row hash there."""
    found: dict = {}
    for by_row, shift in sorted({(g is not None, s) for g, _, s in wanted}):
        key, finer = F.col("_row" if by_row else "_group"), max(0, shift - BITS)
        prefix = F.shiftright(key, shift) if shift < 64 else F.lit(0)
        mine = [(g, p) for g, p, s in wanted if s == shift and (g is not None) == by_row]
        if by_row:
            inside = F.struct(F.col("_group"), prefix.cast("long")).isin(
                [F.struct(F.lit(g).cast("long"), F.lit(p).cast("long")) for g, p in mine])
        else:
            inside = prefix.cast("long").isin([p for _, p in mine])
        group = F.col("_group") if by_row else F.lit(None).cast("long")
        rows = (keyed.filter(inside)
                .groupBy(group.alias("g"), prefix.cast("long").alias("p"), F.shiftright(key, finer).alias("bin"))
                .agg(F.sum("_size").alias("size"), F.count("*").alias("n"), F.min(key).alias("lo"),
                     F.max(key).alias("hi")).collect())  # at most 2**BITS rows for each boundary
        for r in sorted(rows, key=lambda r: r.bin):
            found.setdefault((r.g, r.p, shift), []).append((r, finer))
    return found


def splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The last ``(_group, _row)`` key of every shard but the last one.  Each
    boundary is off by at most ``tolerance`` of a shard's bytes, or by half a
    row where a single row is larger than that."""
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    ideal = total / shards
    open_at = {i: ((None, 0, 64), 0) for i in range(1, shards)} if total else {}
    cuts: dict[int, tuple[int, int]] = dict.fromkeys(range(1, shards), (HIGH, HIGH))
    while open_at:
        bins = _bins(keyed, list({where for where, _ in open_at.values()}))
        for i, (where, below) in list(open_at.items()):
            for r, shift in bins[where]:
                if below + r.size >= i * ideal:
                    break
                below += r.size
            by_row = where[0] is not None
            first = (where[0], r.lo - 1) if by_row and r.lo > LOW else (max(r.lo, LOW + 1) - 1, HIGH)
            if by_row and r.lo == LOW:
                first = (where[0] - 1, HIGH)
            last = (where[0], r.hi) if by_row else (r.hi, HIGH)
            left, right = i * ideal - below, below + r.size - i * ideal
            single = r.lo == r.hi and (by_row or r.n == 1)
            if min(left, right) <= tolerance * ideal or single:
                cuts[i] = first if left < right else last
                del open_at[i]
            elif r.lo == r.hi:  # one group larger than the tolerance: split it by row
                open_at[i] = ((r.lo, 0, 64), below)
            else:
                open_at[i] = ((where[0], r.bin, shift), below)
    return [cuts[i] for i in range(1, shards)]


def shard(df: DataFrame, size: Column, group: Column, row: Column, shards: int = 40,
          tolerance: float = 0.001) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the
    shard without gaps).  Shards have near-equal sums of ``size``; rows of one
    ``group`` stay together unless a boundary has to cut them.

    A NULL size counts as 0, NULL groups and ids as values of their own, and
    repeated rows go to neighbouring slots.  An empty table gives no rows.
    Columns whose names start with an underscore are reserved.
    """
    keyed = stored(df.withColumns({"_size": F.coalesce(size, F.lit(0)).cast("long"),
                                   "_group": F.xxhash64(group), "_row": F.xxhash64(row)}), "shard-keys")
    number = F.lit(0)
    for g, r in splitters(keyed, shards, tolerance):
        after = (F.col("_group") > g) | ((F.col("_group") == g) & (F.col("_row") > r))
        number = number + after.cast("int")
    keyed = keyed.withColumns({"shard": number.cast("int"), "_block": F.pmod(F.xxhash64("_row"), F.lit(BLOCKS))})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # shards * BLOCKS rows, whatever the input
    starts = keyed.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy("_group", "_row")
    return (keyed.join(F.broadcast(starts), ["shard", "_block"])
            .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1)
            .drop("_size", "_group", "_row", "_block", "_start"))


def document_shards_table(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes.  A document
    weighs its UTF-8 bytes plus 16; equal texts are one group."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    placed = shard(docs, F.col("size"), F.col("text_hash"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
