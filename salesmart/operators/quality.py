"""Data tests, the buyer dimension's schema contract and source freshness.

A check returns its violations as a DataFrame; no rows means it passes.  The
report runs every declared test and grades it, counting each test's violation
rows in one Spark job: row-level counts of a table share a single aggregate,
and duplicate and orphan counts come from grouped and anti-join plans that
Spark runs side by side.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StringType, StructField, StructType

from salesmart.functions.columns import ntz_literal


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with n_records."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact match), with n_records."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``field`` value of ``parent``.

    A left anti join: it never multiplies child rows, however often a parent key
    repeats, and adaptive execution splits a hot child key across tasks.
    """
    keys = parent.select(F.col(field).alias("_parent_key"))
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def assert_positive_order_price(stg_orders: DataFrame) -> DataFrame:
    """Orders priced below zero (zero passes, NULL is not reported)."""
    return stg_orders.where(F.col("total_price") < 0).select("order_key", "total_price")


def returned_orders_threshold(monthly_returns: DataFrame, limit: float = 0.5) -> DataFrame:
    """The latest month and its return rate, when that rate exceeds ``limit``."""
    latest = monthly_returns.agg(F.max(F.struct("order_month", "return_rate")).alias("latest")).select("latest.*")
    return latest.where(F.col("order_month").isNotNull() & (F.col("return_rate") > limit))


# --- Schema contract ---------------------------------------------------------

@dataclass(frozen=True)
class ContractColumn:
    name: str
    family: str  # integer, number or text
    max_length: int | None = None


# The buyer dimension's declared contract, in declared column order.
DIM_CUSTOMERS_CONTRACT: tuple[ContractColumn, ...] = (
    ContractColumn("customer_key", "integer"),
    ContractColumn("region", "text", 25),
    ContractColumn("name", "text", 25),
    ContractColumn("address", "text", 40),
    ContractColumn("nation", "text", 25),
    ContractColumn("phone_number", "text", 15),
    ContractColumn("account_balance", "number"),
    ContractColumn("market_segment", "text", 10),
    ContractColumn("lifetime_value", "integer"),
    ContractColumn("is_high_value", "text", 1),
    ContractColumn("is_mid_value", "text", 1),
    ContractColumn("is_low_value", "text", 1),
)

# Spark types the contract publishes for each family.
CONTRACT_TYPES = {"integer": "bigint", "number": "decimal(38,0)", "text": "string"}

VIOLATION_SCHEMA = StructType([StructField("column_name", StringType()),
                               StructField("rule", StringType()),
                               StructField("violations", LongType())])


def _family_ok(dtype, family: str) -> bool:
    """Whether a column's type is in the declared family (numbers are rounded on publish)."""
    if family in ("integer", "number"):
        return isinstance(dtype, NumericType)
    return isinstance(dtype, StringType)


def contract_violations(df: DataFrame, contract=DIM_CUSTOMERS_CONTRACT) -> DataFrame:
    """One row per (column_name, rule) that breaks the contract.

    Rules: 'missing' and 'extra' columns and a wrong 'type' family come from the
    schema (violations 1); 'length' counts rows longer than the limit, in
    characters, with one aggregate over the table.
    """
    spark = df.sparkSession
    fields = {f.name: f.dataType for f in df.schema.fields}
    declared = {c.name for c in contract}
    schema_rows = [(c.name, "missing", 1) for c in contract if c.name not in fields]
    schema_rows += [(name, "extra", 1) for name in df.columns if name not in declared]
    schema_rows += [(c.name, "type", 1) for c in contract
                    if c.name in fields and not _family_ok(fields[c.name], c.family)]
    out = spark.createDataFrame(schema_rows, VIOLATION_SCHEMA)
    checked = [c for c in contract if c.max_length is not None and c.name in fields
               and isinstance(fields[c.name], StringType)]
    if checked:
        counts = df.agg(*[F.count_if(F.char_length(F.col(c.name)) > c.max_length).alias(c.name)
                          for c in checked])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("column_name"), F.lit("length").alias("rule"),
                     F.col(c.name).cast("bigint").alias("violations")) for c in checked]))
            .alias("v")).select("v.*").where(F.col("violations") > 0)
        out = out.unionByName(stacked)
    return out


class ContractViolation(ValueError):
    """The table breaks its declared contract; nothing was published."""


def conform_to_contract(df: DataFrame, contract=DIM_CUSTOMERS_CONTRACT) -> DataFrame:
    """The table in declared column order and types, whole numbers rounded first."""
    cols = []
    for c in contract:
        col = F.col(c.name)
        if c.family in ("integer", "number"):
            col = F.round(col, 0)
        cols.append(col.cast(CONTRACT_TYPES[c.family]).alias(c.name))
    return df.select(*cols)


def enforce_contract(df: DataFrame, contract=DIM_CUSTOMERS_CONTRACT) -> DataFrame:
    """The conformed table, or ContractViolation listing every broken rule."""
    broken = contract_violations(df, contract).collect()
    if broken:
        detail = ", ".join(f"{r.column_name} {r.rule} ({r.violations})" for r in broken)
        raise ContractViolation(f"contract broken: {detail}")
    return conform_to_contract(df, contract)


# --- Freshness -------------------------------------------------------------------

FRESHNESS_SCHEMA = "table_name string, max_loaded_at timestamp_ntz, age_hours double, status string"


def source_freshness(df: DataFrame, table_name: str, loaded_at: str | Column = "loaded_at",
                     warn_after_hours: float = 12.0, now: dt.datetime | None = None) -> DataFrame:
    """One row: newest load time, its age in hours at ``now``, and 'pass' or 'warn'.

    ``loaded_at`` may be a column name or any timestamp expression.  ``now``
    defaults to the current time; pass a fixed value for repeatable results.
    """
    col = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    now_col = (ntz_literal(now) if now is not None
               else F.current_timestamp().cast("timestamp_ntz"))
    newest = df.agg(F.max(col.cast("timestamp_ntz")).alias("max_loaded_at"))
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_col) / 3.6e9
    return newest.select(
        F.lit(table_name).alias("table_name"), "max_loaded_at", age.alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull() | (age > warn_after_hours), "warn")
        .otherwise("pass").alias("status"))


def check_rows_equal(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows that differ between two tables, compared on the expected columns only.

    Output: the expected columns plus ``diff``: 'missing' for expected rows absent
    from ``actual`` and 'surplus' for rows of ``actual`` not expected, counted
    as bags (a row expected twice but present once is missing once).  No rows
    means the tables agree.
    """
    cols = expected.columns
    # Both tables are counted together, so each row is moved once.
    both = expected.withColumn("_missing", F.lit(1)).union(actual.select(*cols, F.lit(-1)))
    counts = both.groupBy(*cols).agg(F.sum("_missing").alias("_missing")).where("_missing != 0")
    return (counts.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_missing"))))
            .select(*cols, F.when(F.col("_missing") > 0, "missing").otherwise("surplus").alias("diff")))
