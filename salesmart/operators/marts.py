"""Core star schema: buyer, part and supplier dimensions, an order fact and a line fact.

Nations and regions are tiny fixed lookup tables; the planner broadcasts them
on its own size statistics, while the buyer, supplier, offer and fact tables,
which grow with the business, are joined by shuffling on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import month_start_ntz
from salesmart.operators.intermediate import OF_ORDER, PLACED_LINE_COLUMNS, complete_lines, price_lines


def _nation_region(nations: DataFrame, regions: DataFrame) -> DataFrame:
    """nation_key, nation name and region name for nations whose region exists."""
    return (nations.select("nation_key", F.col("name").alias("nation"), "region_key")
            .join(regions.select("region_key", F.col("name").alias("region")), "region_key", "inner")
            .select("nation_key", "nation", "region"))


DIM_CUSTOMERS_COLUMNS = (
    "customer_key", "region", "name", "address", "nation", "phone_number", "account_balance",
    "market_segment", "lifetime_value", "is_high_value", "is_mid_value", "is_low_value",
)


def dim_customers(customers: DataFrame, nations: DataFrame, regions: DataFrame,
                  customer_flags: DataFrame) -> DataFrame:
    """Buyer rows whose nation and region exist, with lifetime value and flags.

    Buyers without orders keep NULL value and flags.  account_balance and
    lifetime_value are rounded to whole numbers (ties away from zero); the
    flags keep the meaning of the unrounded value.
    """
    located = customers.join(_nation_region(nations, regions), "nation_key", "inner")
    flags = customer_flags.select("customer_key", "lifetime_value", "is_high_value",
                                  "is_mid_value", "is_low_value")
    return (located.join(flags, "customer_key", "left")
            .withColumns({
                "account_balance": F.round("account_balance", 0).cast("decimal(38,0)"),
                "lifetime_value": F.round("lifetime_value", 0).cast("bigint"),
            })
            .select(*DIM_CUSTOMERS_COLUMNS))


def dim_parts(parts: DataFrame) -> DataFrame:
    return parts.select("part_key", "manufacturer", "name", "brand", "type", "size", "container",
                        "retail_price")


def dim_suppliers(suppliers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Supplier rows whose nation and region exist, with nation and region names."""
    return (suppliers.join(_nation_region(nations, regions), "nation_key", "inner")
            .select("supplier_key", "supplier_name", "supplier_address", "nation", "region",
                    "phone_number", "account_balance"))


FCT_ORDER_ITEMS_COLUMNS = (
    "order_item_key", "order_key", "order_date", "customer_key", "part_key", "supplier_key",
    "order_item_status_code", "is_return", "line_number", "ship_date", "commit_date",
    "receipt_date", "ship_mode", "supplier_cost", "base_price", "discount_percentage",
    "discounted_price", "tax_rate", "nation_key", "order_item_count", "quantity",
    "gross_item_sales_amount", "discounted_item_sales_amount", "item_discount_amount",
    "item_tax_amount", "net_item_sales_amount",
)


def fct_order_items(order_items: DataFrame, part_suppliers: DataFrame) -> DataFrame:
    """Priced lines whose (part, supplier) pair is on offer, with unit cost and supplier nation.

    Attributes that the lines took along from their orders follow the fact's own columns.

    The join shuffles on (part_key, supplier_key), and keys and amounts of the lines are computed after it.  A dominant supplier or part
    makes some of those partitions far larger than the rest; adaptive execution
    splits such partitions and replicates the matching offer rows.
    """
    offers = part_suppliers.select("part_key", "supplier_key",
                                   F.col("cost").alias("supplier_cost"), "nation_key")
    attributes = [c for c in order_items.columns if c.startswith(OF_ORDER)]
    placed = order_items.select(*PLACED_LINE_COLUMNS, *attributes)
    return (complete_lines(placed.join(offers, ["part_key", "supplier_key"], "inner"))
            .withColumn("order_item_count", F.lit(1))
            .select(*FCT_ORDER_ITEMS_COLUMNS, *attributes))


FCT_ORDERS_COLUMNS = (
    "order_key", "order_date", "order_time", "order_month", "customer_key", "status_code",
    "priority_code", "clerk_name", "ship_priority", "order_count", "return_count",
    "gross_item_sales_amount", "item_discount_amount", "item_tax_amount", "net_item_sales_amount",
)


def fct_orders(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """One row per order with at least one line, with the totals of its priced lines.

    Staged lines are priced and summed per order before they meet the header, so
    both tables are read and shuffled once.  Where headers repeat an order key,
    every line counts once for each of them, as in the line-to-order join.
    """
    totals = price_lines(line_items).groupBy("order_key").agg(
        F.count_if(F.col("is_return")).alias("return_count"),
        F.sum("gross_item_sales_amount").alias("gross_item_sales_amount"),
        F.sum("item_discount_amount").alias("item_discount_amount"),
        F.sum("item_tax_amount").alias("item_tax_amount"),
        F.sum("net_item_sales_amount").alias("net_item_sales_amount"),
    )
    header = orders.where(F.col("order_key").isNotNull()).select(
        "order_key", "order_date", "order_time", "customer_key", "status_code", "priority_code",
        "clerk_name", "ship_priority",
        F.count(F.lit(1)).over(Window.partitionBy("order_key")).cast("int").alias("_listings"))
    return (header.join(totals, "order_key", "inner")
            .withColumns({f.name: (F.col(f.name) * F.col("_listings")).cast(f.dataType)
                          for f in totals.schema.fields if f.name != "order_key"})
            .withColumns({"order_month": month_start_ntz(F.col("order_time")),
                          "order_count": F.lit(1)})
            .select(*FCT_ORDERS_COLUMNS))
