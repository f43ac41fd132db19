"""Suppliers ranked by how well they undercut rivals on the same parts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85


def supplier_price_ranking(supply_offers: DataFrame, store: Callable[[DataFrame], DataFrame], tolerance: float = 1e-5) -> DataFrame:
    """``supplier_key`` and ``price_rank``: a supplier hands its rank on to those that offer the same parts for less.

    Each rival gets a share for every part on which it is cheaper; 15% of all rank, and that of suppliers nobody undercuts,
    is spread evenly.  Ranks add up to 1.  Steps repeat until no rank changes by more than ``tolerance`` of itself.

    What a supplier receives for a part is the sum over all dearer offers of it, a running sum over the part's offers in order
    of cost.  So rivals never meet in pairs, however many offer a part.  ``store`` keeps a table between steps.
    """
    costs = (supply_offers.where("ps_supplycost is not null and ps_suppkey is not null and ps_partkey is not null")
             .groupBy(F.col("ps_partkey").alias("part_key"), F.col("ps_suppkey").alias("supplier_key")).agg(F.min("ps_supplycost").alias("cost")))
    # Rivals with a lower cost: the rank of a cost is one more than how many are below it.
    cheaper = F.rank().over(Window.partitionBy("part_key").orderBy("cost")) - 1
    costs = store(costs.withColumn("cheaper", cheaper))
    suppliers = store(costs.groupBy("supplier_key").agg(F.sum("cheaper").alias("undercut")))
    n = suppliers.count()
    ranks = suppliers.select("supplier_key", "undercut", F.lit(1 / max(n, 1)).alias("price_rank"))
    # In cents, so that offers of equal cost fall out of the range.
    dearer = Window.partitionBy("part_key").orderBy(F.desc(F.col("cost") * 100)).rangeBetween(Window.unboundedPreceding, -1)
    while n:
        even = ranks.agg(F.sum(F.when(F.col("undercut") == 0, F.col("price_rank")))).first()[0] or 0.0
        shares = ranks.where("undercut > 0").select("supplier_key", (F.col("price_rank") / F.col("undercut")).alias("share"))
        received = (costs.join(shares, "supplier_key", "left").withColumn("received", F.sum("share").over(dearer))
                    .groupBy("supplier_key").agg(F.coalesce(F.sum("received"), F.lit(0)).alias("received")))
        following = store(ranks.join(received, "supplier_key").select(
            "supplier_key", "undercut", F.col("price_rank").alias("last"),
            (F.lit((1 - DAMPING + DAMPING * even) / n) + DAMPING * F.col("received")).alias("price_rank")))
        change = following.agg(F.max(F.abs(F.col("price_rank") - F.col("last")) / F.col("price_rank"))).first()[0]
        ranks = following.drop("last")
        if change <= tolerance:
            break
    return ranks.select("supplier_key", "price_rank")
