"""Physical plans: no Python in the hot path, no nested-loop or cartesian joins, pruned scans."""

import contextlib
import io

import pytest

from salesmart import jobs
from salesmart.operators import metrics
from salesmart.plans import data_tests
from salesmart.plans.models import Models

PLANNED = [
    "order_items", "part_suppliers", "customer_flags", "customer_tier", "dim_customers",
    "dim_suppliers", "fct_order_items", "fct_orders", "monthly_gross_revenue",
    "agg_returned_orders_by_month", "agg_ship_modes_pivot", "total_profit",
    "revenue_by_customer_region_month", "supplier_revenue_by_nation", "sales_kpis_by_region_month",
    "metrics_by_dimension", "line_metrics_by_order_priority", "cumulative_revenue_total",
    "cumulative_revenue_ttm", "cumulative_revenue_ttm_by_region", "weekly_customers",
    "monthly_customers", "approx_weekly_customers", "approx_total_customers_by_month",
    "total_profit_yoy_difference", "check_relationships", "check_unique", "source_freshness",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_stays_in_the_jvm_without_range_joins(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"


def test_ungrouped_cross_fact_metric_has_no_cartesian_join(spark, sf0001):
    m = Models.from_location(spark, sf0001)
    df = metrics.metric_frame(m, ["total_revenue", "total_expense", "total_profit"])
    assert "CartesianProduct" not in plan_text(df) and "NestedLoop" not in plan_text(df)
    (row,) = df.collect()
    assert row.total_profit == row.total_revenue - row.total_expense


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.monthly_gross_revenue(spark, sf0001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans
    for word in ("l_comment", "o_comment", "p_comment", "ps_comment", "s_comment", "l_shipinstruct"):
        assert all(word not in line for line in scans), word


@pytest.mark.parametrize("name", ["fct_orders", "returned_orders_threshold", "cumulative_revenue_total",
                                  "cumulative_revenue_ttm"])
def test_lines_are_read_once(spark, sf0001, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which exchanges are reused
    try:
        text = plan_text(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum("Location" in line and "order_lines" in line for line in text.splitlines()) == 1


def test_order_attributes_travel_with_lines(spark, sf0001):
    text = plan_text(jobs.line_metrics_by_order_priority(spark, sf0001))
    assert sum("Location" in line and "order_headers" in line for line in text.splitlines()) == 1


def test_data_tests_copy_no_rows_for_distinct_counts(spark, sf0001):
    m = Models.from_location(spark, sf0001)
    assert "Expand" not in plan_text(data_tests.failure_counts(data_tests.tests_on("order_lines"), m.get))


def moved_columns(spark, df_of) -> list[str]:
    """The columns of each shuffle of a plan, as text."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(df_of())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    blocks = [block.splitlines() for block in text.split("\n\n") if ") Exchange" in block]
    return [line for block in blocks for line in block if line.startswith("Input")]


@pytest.mark.parametrize("name", ["order_items", "fct_order_items", "check_rows_equal"])
def test_keys_and_amounts_are_computed_after_joins(spark, sf0001, name):
    moved = moved_columns(spark, lambda: getattr(jobs, name)(spark, sf0001))
    assert moved
    assert not [line for line in moved if "order_item_key" in line or "net_item_sales_amount" in line]


def test_repeated_keys_are_found_by_their_parts(spark, sf0001):
    m = Models.from_location(spark, sf0001)
    unique = [t for t in data_tests.DATA_TESTS if t.check == "unique" and t.column in data_tests.KEY_PARTS]
    assert not [line for line in moved_columns(spark, lambda: data_tests.failure_counts(unique, m.get)) if "_key_" in line or "item_key" in line]
    counts = {(r["table_name"], r["column_name"]): r["failures"] for r in data_tests.failure_counts(unique, m.get).collect()}
    assert counts == {(t.table, t.column): data_tests.violations(t, m.get).count() for t in unique}


def test_pairs_of_parts_meet_no_further_table(spark, sf0001):
    text = plan_text(jobs.parts_ordered_together(spark, sf0001))
    assert not [line for line in text.splitlines() if "keys [1]: [other_part_key" in line]


def test_rejected_requests(spark, sf0001):
    m = Models.from_location(spark, sf0001)
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_frame(m, ["total_revenue"], "day", ["supplier__supplier_region"])
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_frame(m, ["total_expense"], "hour")
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_frame(m, ["no_such_metric"], "day")
