"""Small hand-built source tables for boundary tests; every name, key and amount is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructField, StructType, TimestampNTZType

from salesmart.plans.models import Models
from salesmart.sources.scan import Sources
from salesmart.sources.schemas import LOADED_SOURCES, SOURCE_SCHEMAS

LOAD = dt.datetime(2030, 1, 1)


def schema_of(table: str) -> StructType:
    schema = SOURCE_SCHEMAS[table]
    if table in LOADED_SOURCES:
        schema = StructType(schema.fields + [StructField("loaded_at", TimestampNTZType(), True)])
    return schema


def frame(spark, table: str, rows: list[dict]):
    schema = schema_of(table)
    defaults = {"loaded_at": LOAD}
    data = [tuple(_value(r.get(f.name, defaults.get(f.name)), f) for f in schema.fields)
            for r in rows]
    return spark.createDataFrame(data, schema)


def _value(v, field):
    if isinstance(v, (int, float, str)) and field.dataType.typeName() == "decimal":
        return Decimal(str(v))
    return v


def make_models(spark, **tables) -> Models:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
    return Models(spark, Sources(frames=frames))


def region(key=0, name="EUROPE"):
    return {"r_regionkey": key, "r_name": name}


def nation(key=0, region_key=0, name="NATION_0"):
    return {"n_nationkey": key, "n_name": name, "n_regionkey": region_key}


def buyer(key, nation_key=0, balance=0, segment="RETAIL", **kw):
    return {"c_custkey": key, "c_name": f"Buyer#{key:09d}", "c_nationkey": nation_key,
            "c_acctbal": balance, "c_mktsegment": segment, **kw}


def supplier(key, nation_key=0, balance=0):
    return {"s_suppkey": key, "s_name": f"Firm#{key:09d}", "s_nationkey": nation_key,
            "s_acctbal": balance}


def part(key, price=10):
    return {"p_partkey": key, "p_name": "red blue green", "p_retailprice": price}


def offer(part_key, supp_key, cost=1):
    return {"ps_partkey": part_key, "ps_suppkey": supp_key, "ps_supplycost": cost}


def order(key, cust, when, price=100, status="F", **kw):
    when = when if isinstance(when, dt.datetime) else dt.datetime.fromisoformat(when)
    return {"o_orderkey": key, "o_custkey": cust, "o_orderstatus": status, "o_totalprice": price,
            "o_orderdate": when.date(), "o_ordertime": when, **kw}


def line(order_key, number=1, part_key=1, supp_key=1, quantity=1, price=10, discount=0, tax=0,
         flag="A", status="F", mode="AIR", **kw):
    return {"l_orderkey": order_key, "l_partkey": part_key, "l_suppkey": supp_key,
            "l_linenumber": number, "l_quantity": quantity, "l_extendedprice": price,
            "l_discount": discount, "l_tax": tax, "l_returnflag": flag, "l_linestatus": status,
            "l_shipdate": dt.date(2020, 1, 1), "l_shipmode": mode, **kw}
