"""The declared data tests of sources and models, and the graded test report."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import quality

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "severity", "failures", "status")


@dataclass(frozen=True)
class DataTest:
    table: str
    column: str | None
    check: str  # unique, not_null, accepted_values, relationships, or a singular test name
    severity: str = "error"
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None  # (table, column) for relationships
    reads: tuple[str, ...] = field(default=())  # other tables the test reads

    @property
    def key(self) -> tuple[str, str | None, str]:
        return (self.table, self.column, self.check)


def _key_tests(table: str, column: str, severity: str = "error") -> list[DataTest]:
    return [DataTest(table, column, "unique", severity), DataTest(table, column, "not_null", severity)]


# Accepted region names of the buyer dimension.
REGION_NAMES = ("AFRICA", "MIDDLE EAST", "ASIA", "EUROPE", "AMERICA")

DATA_TESTS: tuple[DataTest, ...] = tuple(
    # Raw static sources: key tests at warn level.
    _key_tests("buyer_accounts", "c_custkey", "warn")
    + _key_tests("geo_nations", "n_nationkey", "warn")
    + [DataTest("geo_nations", "n_regionkey", "relationships", parent=("geo_regions", "r_regionkey"))]
    + _key_tests("catalog_parts", "p_partkey", "warn")
    + [DataTest("supply_offers", "ps_partkey", "relationships", parent=("catalog_parts", "p_partkey")),
       DataTest("supply_offers", "ps_suppkey", "relationships", parent=("supplier_firms", "s_suppkey"))]
    + _key_tests("geo_regions", "r_regionkey", "warn")
    + _key_tests("supplier_firms", "s_suppkey", "warn")
    + [DataTest("supplier_firms", "s_nationkey", "relationships", parent=("geo_nations", "n_nationkey"))]
    # Raw loaded sources.
    + _key_tests("order_headers", "o_orderkey")
    + [DataTest("order_headers", "o_custkey", "relationships", parent=("buyer_accounts", "c_custkey")),
       DataTest("order_lines", "l_orderkey", "relationships", parent=("order_headers", "o_orderkey")),
       DataTest("order_lines", "l_partkey", "relationships", parent=("catalog_parts", "p_partkey")),
       DataTest("order_lines", "l_suppkey", "relationships", parent=("supplier_firms", "s_suppkey")),
       DataTest("order_lines", "l_returnflag", "accepted_values", "warn", ("R", "A")),
       DataTest("order_lines", "l_linestatus", "accepted_values", "error", ("P", "F", "O"))]
    # Staging models.
    + _key_tests("stg_customers", "customer_key")
    + _key_tests("stg_line_items", "order_item_key")
    + [DataTest("stg_line_items", "return_flag", "accepted_values", "warn", ("returned", "accepted")),
       DataTest("stg_line_items", "status_code", "accepted_values", "error",
                ("returned", "billed", "shipped"))]
    + _key_tests("stg_nations", "nation_key")
    + _key_tests("stg_orders", "order_key")
    + _key_tests("stg_part_suppliers", "part_supplier_key")
    + _key_tests("stg_parts", "part_key")
    + _key_tests("stg_regions", "region_key")
    + _key_tests("stg_suppliers", "supplier_key")
    # Intermediate models.
    + _key_tests("order_items", "order_item_key")
    + _key_tests("part_suppliers", "part_supplier_key")
    + [DataTest("customer_tier", "customer_key", "unique")]
    # Core models.
    + _key_tests("dim_customers", "customer_key")
    + [DataTest("dim_customers", "region", "accepted_values", "warn", REGION_NAMES)]
    + _key_tests("dim_parts", "part_key")
    + _key_tests("dim_suppliers", "supplier_key")
    + _key_tests("fct_order_items", "order_item_key")
    + [DataTest("fct_order_items", "nation_key", "not_null")]
    + _key_tests("fct_orders", "order_key")
    + [DataTest("fct_orders", "customer_key", "relationships", parent=("dim_customers", "customer_key"))]
    # Aggregates and singular tests.
    + [DataTest("monthly_gross_revenue", "order_month", "unique"),
       DataTest("stg_orders", None, "assert_positive_order_price"),
       DataTest("agg_returned_orders_by_month", None, "returned_orders_threshold", "warn")]
)


def tests_on(table: str) -> list[DataTest]:
    return [t for t in DATA_TESTS if t.table == table]


def violations(test: DataTest, lookup) -> DataFrame:
    """The violation rows of one test; ``lookup(name)`` returns a table or model."""
    df = lookup(test.table)
    if test.check == "unique":
        return quality.check_unique(df, test.column)
    if test.check == "not_null":
        return quality.check_not_null(df, test.column)
    if test.check == "accepted_values":
        return quality.check_accepted_values(df, test.column, test.values)
    if test.check == "relationships":
        parent, field_ = test.parent
        return quality.check_relationships(df, test.column, lookup(parent), field_)
    if test.check == "assert_positive_order_price":
        return quality.assert_positive_order_price(df)
    if test.check == "returned_orders_threshold":
        return quality.returned_orders_threshold(df)
    raise ValueError(f"unknown check {test.check!r}")


# The columns that hashed keys are made of.  Keys repeat exactly where these do, and these are far smaller to move.
KEY_PARTS = {"order_item_key": ("order_key", "line_number"), "part_supplier_key": ("part_key", "supplier_key")}


def _count_violations(test: DataTest, lookup) -> DataFrame:
    """The number of rows of :func:`violations`, from rows that are counted before they are moved."""
    if test.check == "unique" and test.column in KEY_PARTS:
        repeated = lookup(test.table).groupBy(*KEY_PARTS[test.column]).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return repeated.agg(F.count(F.lit(1)).alias("failures"))
    if test.check == "relationships":
        parent, field_ = test.parent
        values = lookup(test.table).groupBy(test.column).agg(F.count(F.lit(1)).alias("n"))
        orphans = quality.check_relationships(values, test.column, lookup(parent), field_)
        return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
    return violations(test, lookup).agg(F.count(F.lit(1)).alias("failures"))


def _failure_count(test: DataTest, lookup) -> DataFrame:
    """A one-row frame: the test's identity and its number of violation rows."""
    return _count_violations(test, lookup).select(
        F.lit(test.table).alias("table_name"),
        F.lit(test.column).cast("string").alias("column_name"),
        F.lit(test.check).alias("check_name"),
        F.lit(test.severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"))


def _row_level_counts(table: str, tests: list[DataTest], lookup) -> DataFrame:
    """not_null and accepted_values failures of one table from a single scan.

    Only rows that fail leave the scan, once for each test; they are counted per test and value first.
    """
    failures = []
    for i, t in enumerate(tests):
        value = F.col(t.column)
        fails = value.isNull() if t.check == "not_null" else value.isNotNull() & ~value.isin(list(t.values))
        failures.append(F.when(fails, F.struct(F.lit(i).alias("test"), value.cast("string").alias("value"))))
    failed = (lookup(table).select(F.explode(F.array_compact(F.array(*failures))).alias("f"))
              .groupBy("f.test", "f.value").agg(F.count(F.lit(1)).alias("n")))
    # A missing value fails once for each row, a value outside the list once in all.
    rows = [F.coalesce(F.sum(F.when(F.col("test") == i, F.col("n") if t.check == "not_null" else 1)), F.lit(0)).alias(f"c{i}")
            for i, t in enumerate(tests)]
    counts = failed.agg(*rows)
    rows = F.array(*[F.struct(F.lit(t.table).alias("table_name"),
                              F.lit(t.column).cast("string").alias("column_name"),
                              F.lit(t.check).alias("check_name"),
                              F.lit(t.severity).alias("severity"),
                              F.col(f"c{i}").cast("bigint").alias("failures"))
                     for i, t in enumerate(tests)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def failure_counts(tests, lookup) -> DataFrame:
    """table_name, column_name, check_name, severity, failures for each test."""
    tests = list(tests)
    frames = []
    row_level: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.check in ("not_null", "accepted_values"):
            row_level.setdefault(t.table, []).append(t)
        else:
            frames.append(_failure_count(t, lookup))
    frames += [_row_level_counts(table, ts, lookup) for table, ts in row_level.items()]
    return reduce(DataFrame.unionByName, frames)


def grade(counts: DataFrame, overrides: dict | None = None) -> DataFrame:
    """Apply severity overrides and add status: 'pass' with no failures, else the severity.

    ``overrides`` maps (table, column, check) to a severity.
    """
    severity = F.col("severity")
    for (table, column, check), level in (overrides or {}).items():
        match = ((F.col("table_name") == table) & F.col("column_name").eqNullSafe(F.lit(column))
                 & (F.col("check_name") == check))
        severity = F.when(match, F.lit(level)).otherwise(severity)
    graded = counts.withColumn("severity", severity)
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return graded.withColumn("status", status).select(*REPORT_COLUMNS)


def data_test_report(lookup, overrides: dict | None = None, tests=DATA_TESTS) -> DataFrame:
    """Run every declared test and grade it; one row per test."""
    return grade(failure_counts(tests, lookup), overrides)
