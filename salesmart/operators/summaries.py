"""Small stored summaries of orders from which any period can be answered without reading orders again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buyers of a month are counted exactly up to 2**14, and within about 1% beyond.
BUYER_DETAIL = 14
# Rank error of order value quantiles is about 0.3%.
VALUE_DETAIL = 1000


def buyers_by_month(fct_orders: DataFrame) -> DataFrame:
    """``month`` and a sketch of its distinct ``buyers``; orders without a buyer or time are left out."""
    return (fct_orders.where("customer_key is not null and order_time is not null")
            .groupBy(F.trunc(F.col("order_time").cast("date"), "month").alias("month"))
            .agg(F.theta_sketch_agg("customer_key", BUYER_DETAIL).alias("buyers")))


def buyers_won_kept_lost(summaries: DataFrame) -> DataFrame:
    """Compare each month's buyers with those of the month before.

    ``summaries`` are those of :func:`buyers_by_month`.  Months between the first and the last without orders are
    included; in the first month all buyers are won.
    """
    months = summaries.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    # One row for each calendar month.
    pairs = months.join(summaries, "month", "left").withColumn("before", F.lag("buyers").over(Window.orderBy("month")))

    def without(a: str, b: str):
        only = F.when(F.col(b).isNull(), F.col(a)).otherwise(F.theta_difference(a, b))
        return F.coalesce(F.theta_sketch_estimate(F.when(F.col(a).isNotNull(), only)), F.lit(0)).cast("double")

    both = F.when(F.col("buyers").isNotNull() & F.col("before").isNotNull(), F.theta_intersection("buyers", "before"))
    return pairs.select(F.col("month").alias("metric_time__month"), without("buyers", "before").alias("won_buyers"),
                        F.coalesce(F.theta_sketch_estimate(both), F.lit(0)).cast("double").alias("kept_buyers"),
                        without("before", "buyers").alias("lost_buyers"))


def order_values_by_day(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """``day``, buyer ``region``, ``order_count`` and a sketch of order ``values``.

    Orders of buyers missing from the dimension have a null region, and those without a time a null day.
    """
    regions = dim_customers.select("customer_key", "region")
    return (fct_orders.select("customer_key", "order_time", "gross_item_sales_amount").join(regions, "customer_key", "left")
            .groupBy(F.col("order_time").cast("date").alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.kll_sketch_agg_double(F.col("gross_item_sales_amount").cast("double"), VALUE_DETAIL).alias("values")))


def order_value_quantiles(summaries: DataFrame, period: str = "month") -> DataFrame:
    """Orders and the 10%, 50% and 90% quantiles of their values for each period and region, from daily summaries."""
    merged = (summaries.groupBy(F.trunc("day", period).alias(f"metric_time__{period}"), F.col("region").alias("customer__customer_region"))
              .agg(F.sum("order_count").alias("order_count"), F.kll_merge_agg_double("values", VALUE_DETAIL).alias("values")))
    return merged.select(f"metric_time__{period}", "customer__customer_region", "order_count",
                         *[F.kll_sketch_get_quantile_double("values", F.lit(q / 100)).alias(f"p{q}") for q in (10, 50, 90)])
