"""Intermediate models: priced order lines, enriched offers and buyer lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import money, surrogate_key, yes_no


def price_lines(lines: DataFrame) -> DataFrame:
    """Add the line pricing columns; each step reads the rounded result of the one before.

    All arithmetic is exact decimal arithmetic and each amount is rounded once to
    three decimals, ties away from zero.  A NULL operand gives NULL.
    """
    ext = F.col("extended_price")
    disc = F.col("discount_percentage")
    base_price = money(F.when(F.col("quantity") != 0, ext / F.col("quantity")))
    item_discount = money(-ext * disc)
    return (lines
            .withColumns({
                "base_price": base_price,
                "gross_item_sales_amount": ext,
                "discounted_item_sales_amount": money(ext * (1 - disc)),
                "item_discount_amount": item_discount,
            })
            .withColumns({
                "discounted_price": money(F.col("base_price") * (1 - disc)),
                "item_tax_amount": money((F.col("gross_item_sales_amount")
                                          + F.col("item_discount_amount")) * F.col("tax_rate")),
            })
            .withColumn("net_item_sales_amount",
                        money(F.col("gross_item_sales_amount") + F.col("item_discount_amount")
                              + F.col("item_tax_amount"))))


ORDER_ITEM_COLUMNS = (
    "order_item_key", "order_key", "customer_key", "part_key", "supplier_key", "order_date",
    "order_status_code", "is_return", "line_number", "order_item_status_code", "ship_date",
    "commit_date", "receipt_date", "ship_mode", "extended_price", "quantity", "base_price",
    "discount_percentage", "discounted_price", "gross_item_sales_amount",
    "discounted_item_sales_amount", "item_discount_amount", "tax_rate", "item_tax_amount",
    "net_item_sales_amount",
)


# What the other columns of a priced line are computed from.
PLACED_LINE_COLUMNS = (
    "order_key", "customer_key", "part_key", "supplier_key", "order_date", "order_status_code",
    "is_return", "line_number", "order_item_status_code", "ship_date", "commit_date",
    "receipt_date", "ship_mode", "extended_price", "quantity", "discount_percentage", "tax_rate",
)


def complete_lines(placed: DataFrame) -> DataFrame:
    """Add the line key and the pricing columns.

    They follow from columns that are far smaller, so lines are joined and stored first and completed last.
    """
    return price_lines(placed).withColumn("order_item_key", surrogate_key("order_key", "line_number"))


# What a line may take along from its order, and the prefix of these columns.
ORDER_ATTRIBUTES = ("status_code", "priority_code", "clerk_name", "order_time")
OF_ORDER = "of_order_"


def order_items(orders: DataFrame, line_items: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Each staged line whose order exists, with its order's buyer and date, priced.

    Lines of unknown orders drop out of the inner join; repeated lines all stay.
    Both sides are shuffled on order_key; the order fact later aggregates on the
    same key and reuses that partitioning.  ``attributes`` of the order follow as
    further columns, so that lines need not meet their orders again.
    """
    taken = [F.col(name).alias(OF_ORDER + name) for name in attributes]
    order_side = orders.select("order_key", "customer_key", "order_date",
                               F.col("status_code").alias("order_status_code"), *taken)
    lines = line_items.select(
        "order_key", "part_key", "supplier_key", "is_return", "line_number",
        F.col("status_code").alias("order_item_status_code"), "ship_date", "commit_date",
        "receipt_date", "ship_mode", "extended_price", "quantity", "discount_percentage",
        "tax_rate")
    joined = lines.join(order_side, "order_key", "inner")
    return complete_lines(joined).select(*ORDER_ITEM_COLUMNS, *[OF_ORDER + name for name in attributes])


def part_suppliers(parts: DataFrame, part_suppliers_: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each supply offer with its catalog part and supplier firm.

    Offers whose part or supplier is missing drop out; repeated rows on any side
    multiply, as an inner join does.
    """
    offers = part_suppliers_.select("part_supplier_key", "part_key", "supplier_key",
                                    "available_quantity", "cost")
    part_side = parts.select(
        "part_key", F.col("name").alias("part_name"), "manufacturer", "brand",
        F.col("type").alias("part_type"), F.col("size").alias("part_size"), "container",
        "retail_price")
    supplier_side = suppliers.select("supplier_key", "supplier_name", "supplier_address",
                                     "phone_number", "account_balance", "nation_key")
    return (offers.join(part_side, "part_key", "inner")
            .join(supplier_side, "supplier_key", "inner")
            .select("part_supplier_key", "part_key", "part_name", "manufacturer", "brand",
                    "part_type", "part_size", "container", "retail_price", "supplier_key",
                    "supplier_name", "supplier_address", "phone_number", "account_balance",
                    "nation_key", "available_quantity", "cost"))


def _lifetime_sums(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """customer_key, lifetime sum of total_price over every (buyer row, order) pair.

    Orders are summed per buyer before the join (map-side partial aggregation,
    so a buyer holding a large share of all orders never lands in one task as
    raw rows), then multiplied by how often the buyer key is listed, which is
    what pairing every buyer row with every order adds up to.
    """
    per_buyer = orders.groupBy("customer_key").agg(F.sum("total_price").alias("order_sum"))
    listings = customers.groupBy("customer_key").agg(F.count(F.lit(1)).alias("listings"))
    return (per_buyer.join(listings, "customer_key", "inner")
            .select("customer_key",
                    (F.col("order_sum") * F.col("listings")).cast("decimal(25,2)")
                    .alias("lifetime_value")))


def customer_flags(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime order value per buyer with orders, and high, mid and low Y/N flags.

    A buyer whose order prices are all NULL gets 0.  The bands leave gaps, and
    values in a gap or below zero get three 'N'.
    """
    value = F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(25,2)"))
    sums = _lifetime_sums(customers, orders).withColumn("lifetime_value", value)
    v = F.col("lifetime_value")
    return sums.select(
        "customer_key", "lifetime_value",
        yes_no(v > 3000000).alias("is_high_value"),
        yes_no(v.between(1000000, 2999999)).alias("is_mid_value"),
        yes_no(v.between(0, 999999)).alias("is_low_value"),
    )


def customer_tier(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime order value per buyer with orders and its tier; the first matching rule wins.

    The rules are checked in the order tier1, tier2, tier3, tier4, so tier
    numbers do not follow value order, negative values are tier1, and values in
    the gaps between rules (or a NULL sum) get no tier.
    """
    v = F.col("lifetime_value")
    tier = (F.when(v <= 200000, "tier1")
            .when(v > 2000000, "tier2")
            .when(v.between(1000000, 1999999), "tier3")
            .when(v.between(0, 999999), "tier4"))
    return _lifetime_sums(customers, orders).select("customer_key", "lifetime_value",
                                                    tier.alias("tier_name"))
