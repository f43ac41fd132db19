"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component``, its component's smallest id, for both ends ``a`` and ``b`` of all links.

    In turns, every node joins its larger neighbours and then its smaller ones to the smallest node it
    knows, until every link leads straight to its component's smallest node.  The number of turns grows
    with the logarithm of the longest path, and a turn never adds links.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        following = stored(small.where("a <> b").distinct(), "links")
        # A forest of stars: no smaller end is the larger end of another link.
        tops = following.select(F.col("b").alias("a"))
        settled = following.join(tops, "a", "left_semi").isEmpty() and following.groupBy("a").count().where("count > 1").isEmpty()
        edges = following
        if settled:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
