"""Groups of parts that are bought together, without listing all subsets of an order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many additions to groups one task counts; it bounds the memory of a task whatever the number of orders.
ADDITIONS_PER_TASK = 500_000


def part_groups(fct_order_items: DataFrame, store: Callable[[DataFrame], DataFrame], min_orders: int = 2, min_parts: int = 3) -> DataFrame:
    """``part_keys`` and ``orders_together`` of groups of parts that at least ``min_orders`` orders hold.

    Only closed groups are returned: no further part could join one without lowering its number of orders.

    Groups grow level by level from single parts.  A further part is added to a group, and all parts that the orders
    of both share join at once.  A result counts only if that brought in no part before the added one, so each closed
    group is found exactly once, from one smaller group.  Work and storage grow with the orders of the groups found, not
    with the subsets of an order.  ``store`` keeps a table between levels.
    """
    orders = store(fct_order_items.where("part_key is not null").groupBy("order_key")
                   .agg(F.array_sort(F.collect_set("part_key")).alias("parts"))
                   .select(F.monotonically_increasing_id().alias("basket"), "parts"))
    # Each group (``held``) beside the parts of each order that holds it; further parts come after the one added last.
    if min_parts > 1:
        members = orders.select("*", F.explode("parts").alias("added")).withColumn("held", F.array("added"))
    else:  # Single parts may be results too, so they are additions to the empty group.
        members = orders.withColumns({"held": F.array().cast("array<bigint>"), "added": F.lit(None).cast("bigint")})
    found = []
    while True:
        later = F.filter(F.array_except("parts", "held"), lambda p: F.coalesce(p > F.col("added"), F.lit(True)))
        # An order counts for an addition only if enough parts follow to reach ``min_parts``.
        missing = F.greatest(min_parts - 1 - F.size("held"), F.lit(0))
        additions = members.select("basket", "held", later.alias("later"), missing.alias("missing")).select(
            "basket", "held", F.slice("later", 1, F.greatest(F.size("later") - F.col("missing"), F.lit(0))).alias("parts"))
        tasks = 1 + (additions.agg(F.sum(F.size("parts"))).first()[0] or 0) // ADDITIONS_PER_TASK
        # Most additions are too rare to count.  They go before the other parts of their orders are looked at.
        wider = (additions.select("basket", "held", F.explode("parts").alias("part")).repartition(tasks, "held", "part")
                 .withColumn("orders", F.count(F.lit(1)).over(Window.partitionBy("part", "held"))).where(F.col("orders") >= min_orders))
        wider = store(wider.join(orders, "basket"))
        shared = (wider.select("held", "part", "orders", F.explode("parts").alias("other"))
                  .groupBy("held", "part", "orders", "other").agg(F.count(F.lit(1)).alias("n")).where("n = orders")
                  .groupBy("held", "part", "orders").agg(F.array_sort(F.collect_list("other")).alias("closed")))
        before = [F.size(F.filter(c, lambda p: p < F.col("part"))) for c in ("closed", "held")]
        groups = store(shared.where(before[0] == before[1]))
        if groups.isEmpty():
            break
        found.append(groups.where(F.size("closed") >= min_parts).select(F.col("closed").alias("part_keys"), F.col("orders").alias("orders_together")))
        members = store(wider.join(groups.drop("orders"), ["held", "part"])
                        .select("basket", "parts", F.col("closed").alias("held"), F.col("part").alias("added")))
    result = found[0] if found else orders.select(F.col("parts").alias("part_keys"), F.lit(0).cast("bigint").alias("orders_together")).limit(0)
    for level in found[1:]:
        result = result.union(level)
    return result
