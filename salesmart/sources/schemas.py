"""Declared schemas of the eight raw sources.

Names are the raw source names.  Keys are bigint (small lookup keys int),
money, rates and quantities decimal(15,2), dates date and times timestamp
without zone.  Sources fall in two groups with their own storage locations: a
static group (regions, nations, buyers, suppliers, parts, offers) and a
continuously loaded order group (order headers and lines).
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(15, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "geo_regions": _schema(
        ("r_regionkey", IntegerType()), ("r_name", StringType()), ("r_comment", StringType())),
    "geo_nations": _schema(
        ("n_nationkey", IntegerType()), ("n_name", StringType()), ("n_regionkey", IntegerType()),
        ("n_comment", StringType())),
    "buyer_accounts": _schema(
        ("c_custkey", LongType()), ("c_name", StringType()), ("c_address", StringType()),
        ("c_nationkey", IntegerType()), ("c_phone", StringType()), ("c_acctbal", MONEY),
        ("c_mktsegment", StringType()), ("c_comment", StringType())),
    "supplier_firms": _schema(
        ("s_suppkey", LongType()), ("s_name", StringType()), ("s_address", StringType()),
        ("s_nationkey", IntegerType()), ("s_phone", StringType()), ("s_acctbal", MONEY),
        ("s_comment", StringType())),
    "catalog_parts": _schema(
        ("p_partkey", LongType()), ("p_name", StringType()), ("p_mfgr", StringType()),
        ("p_brand", StringType()), ("p_type", StringType()), ("p_size", IntegerType()),
        ("p_container", StringType()), ("p_retailprice", MONEY), ("p_comment", StringType())),
    "supply_offers": _schema(
        ("ps_partkey", LongType()), ("ps_suppkey", LongType()), ("ps_availqty", IntegerType()),
        ("ps_supplycost", MONEY), ("ps_comment", StringType())),
    "order_headers": _schema(
        ("o_orderkey", LongType()), ("o_custkey", LongType()), ("o_orderstatus", StringType()),
        ("o_totalprice", MONEY), ("o_orderdate", DateType()), ("o_ordertime", TimestampNTZType()),
        ("o_orderpriority", StringType()), ("o_clerk", StringType()),
        ("o_shippriority", IntegerType()), ("o_comment", StringType())),
    "order_lines": _schema(
        ("l_orderkey", LongType()), ("l_partkey", LongType()), ("l_suppkey", LongType()),
        ("l_linenumber", IntegerType()), ("l_quantity", MONEY), ("l_extendedprice", MONEY),
        ("l_discount", MONEY), ("l_tax", MONEY), ("l_returnflag", StringType()),
        ("l_linestatus", StringType()), ("l_shipdate", DateType()), ("l_commitdate", DateType()),
        ("l_receiptdate", DateType()), ("l_shipinstruct", StringType()),
        ("l_shipmode", StringType()), ("l_comment", StringType())),
}

STATIC_SOURCES = ("geo_regions", "geo_nations", "buyer_accounts", "supplier_firms",
                  "catalog_parts", "supply_offers")
LOADED_SOURCES = ("order_headers", "order_lines")

# Column holding each loaded row's arrival time, in the loaded group.
LOAD_TIME_COLUMN = "loaded_at"
