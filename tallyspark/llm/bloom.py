"""A blocked Bloom filter as a small table.

Each key sets its bits in one 64-bit block.  The table of all blocks has a fixed
greatest size, so it can go to every task, where it drops most rows whose keys
are not in it before they are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 20  # rows of the filter at most: 16 MB to broadcast
BITS = 4  # set for each key


def block(key: str, blocks: int) -> Column:
    """The block of the filter that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bits(key: str) -> Column:
    """The bits that a key sets in its block."""
    drawn, mask = F.xxhash64(key, F.lit("bits")), F.lit(0).cast("long")
    for i in range(BITS):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(drawn, 6 * i).bitwiseAND(63).cast("int")))
    return mask


def bloom_filter(keys: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``(block, word)`` for the column ``key`` of ``keys``: the blocks in which
    any bit is set, at most ``blocks`` rows whatever the number of keys."""
    return keys.groupBy(block("key", blocks).alias("block")).agg(F.bit_or(bits("key")).alias("word"))


def possible(rows: DataFrame, bloom: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The ``rows`` whose ``key`` may be in the filter."""
    found = rows.withColumn("block", block("key", blocks)).join(F.broadcast(bloom), "block")
    return found.filter(F.col("word").bitwiseAND(bits("key")) == bits("key")).drop("block", "word")
