"""Staging models: raw sources under business column names, every row kept.

Staging never filters, trims or deduplicates; it renames, decodes the two line
codes and adds surrogate keys.  Outputs are lazy, so later joins prune the
columns they do not read straight back to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import decode_line_status, decode_return_flag, surrogate_key


def stg_customers(buyer_accounts: DataFrame) -> DataFrame:
    return buyer_accounts.select(
        F.col("c_custkey").alias("customer_key"),
        F.col("c_name").alias("name"),
        F.col("c_address").alias("address"),
        F.col("c_nationkey").alias("nation_key"),
        F.col("c_phone").alias("phone_number"),
        F.col("c_acctbal").alias("account_balance"),
        F.col("c_mktsegment").alias("market_segment"),
        F.col("c_comment").alias("comment"),
    )


def stg_line_items(order_lines: DataFrame) -> DataFrame:
    return_flag = decode_return_flag(F.col("l_returnflag"))
    return order_lines.select(
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_suppkey").alias("supplier_key"),
        F.col("l_linenumber").alias("line_number"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extended_price"),
        F.col("l_discount").alias("discount_percentage"),
        F.col("l_tax").alias("tax_rate"),
        return_flag.alias("return_flag"),
        (return_flag != "accepted").alias("is_return"),
        decode_line_status(F.col("l_linestatus")).alias("status_code"),
        F.col("l_shipdate").alias("ship_date"),
        F.col("l_commitdate").alias("commit_date"),
        F.col("l_receiptdate").alias("receipt_date"),
        F.col("l_shipinstruct").alias("ship_instructions"),
        F.col("l_shipmode").alias("ship_mode"),
        F.col("l_comment").alias("comment"),
    )


def stg_nations(geo_nations: DataFrame) -> DataFrame:
    return geo_nations.select(
        F.col("n_nationkey").alias("nation_key"),
        F.col("n_name").alias("name"),
        F.col("n_regionkey").alias("region_key"),
        F.col("n_comment").alias("comment"),
    )


def stg_orders(order_headers: DataFrame) -> DataFrame:
    return order_headers.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderstatus").alias("status_code"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderdate").alias("order_date"),
        F.col("o_ordertime").alias("order_time"),
        F.col("o_orderpriority").alias("priority_code"),
        F.col("o_clerk").alias("clerk_name"),
        F.col("o_shippriority").alias("ship_priority"),
        F.col("o_comment").alias("comment"),
    )


def stg_part_suppliers(supply_offers: DataFrame) -> DataFrame:
    return supply_offers.select(
        surrogate_key("ps_partkey", "ps_suppkey").alias("part_supplier_key"),
        F.col("ps_partkey").alias("part_key"),
        F.col("ps_suppkey").alias("supplier_key"),
        F.col("ps_availqty").alias("available_quantity"),
        F.col("ps_supplycost").alias("cost"),
        F.col("ps_comment").alias("comment"),
    )


def stg_parts(catalog_parts: DataFrame) -> DataFrame:
    return catalog_parts.select(
        F.col("p_partkey").alias("part_key"),
        F.col("p_name").alias("name"),
        F.col("p_mfgr").alias("manufacturer"),
        F.col("p_brand").alias("brand"),
        F.col("p_type").alias("type"),
        F.col("p_size").alias("size"),
        F.col("p_container").alias("container"),
        F.col("p_retailprice").alias("retail_price"),
        F.col("p_comment").alias("comment"),
    )


def stg_regions(geo_regions: DataFrame) -> DataFrame:
    return geo_regions.select(
        F.col("r_regionkey").alias("region_key"),
        F.col("r_name").alias("name"),
        F.col("r_comment").alias("comment"),
    )


def stg_suppliers(supplier_firms: DataFrame) -> DataFrame:
    return supplier_firms.select(
        F.col("s_suppkey").alias("supplier_key"),
        F.col("s_name").alias("supplier_name"),
        F.col("s_address").alias("supplier_address"),
        F.col("s_nationkey").alias("nation_key"),
        F.col("s_phone").alias("phone_number"),
        F.col("s_acctbal").alias("account_balance"),
        F.col("s_comment").alias("comment"),
    )
