"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import stored


def in_stars(edges: DataFrame) -> bool:
    """Whether every id either hangs directly below one smaller id, and has
    nothing below itself, or is the top of such ids."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("below")),
                                         F.struct(F.col("b").alias("id"), F.lit(0).alias("below")))))
    return not ends.groupBy("id").agg(F.max("below").alias("below"), F.count("*").alias("n")).filter("below = 1 and n > 1").count()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id that each linked id reaches.

    ``links`` holds pairs of ids ``a`` and ``b`` in any order.  Alternating
    star steps hang every id below the smallest one known to its neighbours;
    the number of rounds grows with the logarithm of the longest path.  The
    neighbours of an id are never gathered: a partial aggregate finds the
    smallest, and a join that Spark can split hands it out.  Ids without a
    link to another id do not appear.

    The result can be given again as links, with further ones: groups that
    those leave alone cost no round.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not in_stars(edges):
        # larger neighbours move below the smallest neighbour
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
        edges = edges.join(least, "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        # then smaller neighbours do
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        edges = stored(edges.join(least, "a").select(moved).filter("a > b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
