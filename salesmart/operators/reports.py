"""Aggregate reports over the line fact and balance bands over the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import customer_balance_segment, supplier_account_balance


def monthly_gross_revenue(fct_order_items: DataFrame) -> DataFrame:
    """Gross line revenue per calendar month of the order date."""
    return (fct_order_items
            .groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.sum("gross_item_sales_amount").alias("gross_revenue")))


def agg_returned_orders_by_month(fct_order_items: DataFrame) -> DataFrame:
    """Returned lines, return rate and line count per order month, newest first.

    Unknown return flags count as returns, and lines (not orders) are counted.
    The rate divides after aggregating, as doubles, and is NULL on a zero count.
    """
    return (fct_order_items
            .groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.count_if(F.col("is_return")).alias("returned_orders"),
                 F.count("order_item_key").alias("keyed_rows"),
                 F.count(F.lit(1)).alias("row_count"))
            .select("order_month", "returned_orders",
                    F.try_divide(F.col("returned_orders").cast("double"),
                                 F.nullif(F.col("keyed_rows"), F.lit(0)).cast("double"))
                    .alias("return_rate"),
                    "row_count")
            .orderBy(F.col("order_month").desc()))


# Ship modes that get their own column, in column order, with the column names.
SHIP_MODE_COLUMNS = (
    ("AIR", "air"), ("REG AIR", "reg_air"), ("FOB", "fob"), ("RAIL", "rail"),
    ("MAIL", "mail"), ("SHIP", "ship"), ("TRUCK", "truck"),
)


def agg_ship_modes_pivot(fct_order_items: DataFrame) -> DataFrame:
    """Yearly gross line sales with one column per known ship mode.

    The mode list is fixed, so the pivot needs no job to discover values.  Modes
    match exactly (case and blanks count); other modes add to no cell but their
    year still gets a row.
    """
    modes = [mode for mode, _ in SHIP_MODE_COLUMNS]
    pivoted = (fct_order_items
               .groupBy(F.year("order_date").alias("order_year"))
               .pivot("ship_mode", modes)
               .agg(F.sum("gross_item_sales_amount")))
    return (pivoted.select("order_year", *[F.col(f"`{mode}`").alias(name)
                                           for mode, name in SHIP_MODE_COLUMNS])
            .orderBy("order_year"))


def customer_balance_segments(dim_customers: DataFrame) -> DataFrame:
    """Buyer dimension rows with the band of their whole-number balance."""
    return dim_customers.select(
        "customer_key", "account_balance",
        customer_balance_segment(F.col("account_balance")).alias("customer_balance_segment"))


def supplier_balance_segments(dim_suppliers: DataFrame) -> DataFrame:
    """Supplier dimension rows with the band of their unrounded balance."""
    return dim_suppliers.select(
        "supplier_key", "account_balance",
        supplier_account_balance(F.col("account_balance")).alias("supplier_account_balance"))


def late_receipt_rate_by_ship_mode(fact: DataFrame) -> DataFrame:
    """Lines received, lines received after their commit date, and their ratio, per month and ship mode.

    Lines without both dates count in neither number; the rate is NULL where no line counts.
    """
    late = F.col("receipt_date") > F.col("commit_date")  # NULL unless both dates are known
    counts = fact.groupBy(F.trunc("order_date", "month").alias("metric_time__month"), "ship_mode").agg(
        F.count(late).alias("received_lines"), F.count_if(late).alias("late_lines"))
    return counts.withColumn("late_receipt_rate", F.try_divide(F.col("late_lines").cast("double"),
                                                               F.col("received_lines").cast("double")))


def buyer_retention_by_cohort(fct_orders: DataFrame) -> DataFrame:
    """Buyers of each first-order month who ordered again so many months later, and their revenue.

    Orders without a buyer or an order time are left out.  Orders are summed per buyer and month
    first, so the window over a buyer holds one row for each month with orders.
    """
    monthly = (fct_orders.where("customer_key is not null and order_time is not null")
               .groupBy("customer_key", F.to_date("order_month").alias("month"))
               .agg(F.sum("gross_item_sales_amount").alias("revenue"))
               .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key"))))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    cells = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("revenue").cast("decimal(35,2)").alias("total_revenue"))
    # Every buyer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_buyers",
        (F.col("active_buyers").cast("double") / F.col("cohort_size").cast("double")).alias("retention_rate"),
        "total_revenue")


def revenue_completeness_by_load_month(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Revenue of each order month that was known by the end of each load month.

    A line is known once both it and its order are loaded; lines of unknown orders are left out.
    The share is NULL for an order month without revenue.
    """
    orders = order_headers.select(F.col("o_orderkey").alias("order_key"), F.col("loaded_at").alias("order_loaded"),
                                  F.to_date(F.trunc("o_orderdate", "month")).alias("order_month"))
    lines = order_lines.select(F.col("l_orderkey").alias("order_key"), F.col("loaded_at").alias("line_loaded"),
                               F.col("l_extendedprice").cast("decimal(15,2)").alias("price"))
    known = F.trunc(F.greatest("order_loaded", "line_loaded"), "month").alias("load_month")
    arrived = (lines.join(orders, "order_key").groupBy("order_month", known)
               .agg(F.sum("price").cast("decimal(35,2)").alias("arrived_revenue")))
    month = Window.partitionBy("order_month")
    so_far = F.sum("arrived_revenue").over(month.orderBy("load_month")).cast("decimal(35,2)")
    whole = F.sum("arrived_revenue").over(month).cast("double")
    return arrived.select("order_month", "load_month", "arrived_revenue", so_far.alias("known_revenue"),
                          F.when(whole != 0, so_far.cast("double") / whole).alias("known_share"))


def parts_ordered_together(fct_order_items: DataFrame) -> DataFrame:
    """Orders that hold both of two parts, and how many times more often that is than by chance.

    Each pair appears once, under its smaller part key first.  The pairs that meet are those within
    one order, so work grows with the number of orders.  Parts take their number of orders along into the pairs.
    Nearly all pairs are rare, so they go straight to where they are counted: counting them before as well would
    hold all pairs of a task in memory.
    """
    held = fct_order_items.select("order_key", "part_key").distinct()
    sizes = held.groupBy("part_key").agg(F.count(F.lit(1)).alias("orders"))
    total = held.select("order_key").distinct().agg(F.count(F.lit(1)).cast("double").alias("all_orders"))
    baskets = held.join(sizes, "part_key").groupBy("order_key").agg(F.collect_list(F.struct("part_key", "orders")).alias("parts"))
    pairs = (baskets.select("parts", F.explode("parts").alias("one"))
             .select("one", F.explode(F.filter("parts", lambda p: p["part_key"] > F.col("one.part_key"))).alias("other"))
             .select("one.part_key", "one.orders", F.col("other.part_key").alias("other_part_key"), F.col("other.orders").alias("other_orders"))
             .repartition("part_key", "other_part_key"))
    return (pairs.groupBy("part_key", "other_part_key", "orders", "other_orders").agg(F.count(F.lit(1)).alias("orders_together"))
            .withColumn("all_orders", total.scalar())
            .select("part_key", "other_part_key", "orders_together",
                    (F.col("orders_together") * F.col("all_orders")
                     / (F.col("orders").cast("double") * F.col("other_orders").cast("double"))).alias("lift")))


def revenue_per_order(revenue_and_orders: DataFrame) -> DataFrame:
    """Add ``revenue_per_order`` to rows with ``total_revenue`` and ``order_count``."""
    return revenue_and_orders.withColumn(
        "revenue_per_order", F.col("total_revenue").cast("double") / F.col("order_count").cast("double"))


def savings_by_supplier(fct_order_items: DataFrame, part_suppliers: DataFrame) -> DataFrame:
    """What each part's lowest offered cost would have saved, per year and supplier.

    Unit cost counts once for each line, as in the metric ``total_expense``; lines without a cost add nothing.  Lines are
    summed per year, supplier and part before they meet the parts' lowest costs.
    """
    lowest = part_suppliers.groupBy("part_key").agg(F.min("cost").alias("lowest"))
    spent = (fct_order_items.groupBy(F.trunc("order_date", "year").alias("metric_time__year"), "supplier_key", "part_key")
             .agg(F.sum("supplier_cost").alias("expense"), F.count("supplier_cost").alias("lines")))
    totals = (spent.join(lowest, "part_key", "left").groupBy("metric_time__year", "supplier_key")
              .agg(F.sum("expense").cast("decimal(25,2)").alias("total_expense"),
                   F.sum(F.when(F.col("lines") > 0, F.col("lowest") * F.col("lines"))).cast("decimal(25,2)").alias("lowest_expense")))
    return totals.withColumn("possible_saving", (F.col("total_expense") - F.col("lowest_expense")).cast("decimal(26,2)"))
