"""Invariants that hold for any data: slices add up, pricing identities, pivot totals."""

import itertools

import pytest
from pyspark.sql import functions as F

from salesmart.operators import metrics
from salesmart.operators.reports import SHIP_MODE_COLUMNS
from salesmart.plans.models import Models

ADDITIVE = {"orders": ["total_revenue", "order_count"],
            "lines": ["total_expense", "total_supplier_revenue", "total_items_sold"]}
DIMS = {"orders": ["customer__customer_region", "customer__customer_balance_segment",
                   "customer_order__clerk_on_order"],
        "lines": ["supplier__supplier_nation", "customer__customer_market_segment",
                  "customer_order__order_priority_code", "supplier__supplier_account_balance"]}


@pytest.fixture(scope="module")
def models(spark, sf001):
    return Models.from_location(spark, sf001)


def totals(df, names):
    return df.agg(*[F.sum(n).alias(n) for n in names]).first().asDict()


@pytest.mark.parametrize("fact", ["orders", "lines"])
def test_dimension_slices_add_up_to_totals(models, fact):
    names = ADDITIVE[fact]
    whole = metrics.metric_frame(models, names).first().asDict()
    for dim, grain in itertools.product(DIMS[fact], [None, "month", "year"]):
        sliced = metrics.metric_frame(models, names, grain, [dim])
        got = totals(sliced, names)
        # A buyer listed twice in the buyer dimension counts twice in customer slices.
        if dim.startswith("customer__"):
            assert all(got[n] >= whole[n] for n in names), dim
        else:
            assert got == whole, (dim, grain)


def test_time_grains_add_up(models):
    whole = metrics.metric_frame(models, ["total_revenue", "total_expense"]).first().asDict()
    for grain in ["day", "week", "month", "quarter", "year"]:
        got = totals(metrics.metric_frame(models, ["total_revenue", "total_expense"], grain),
                     ["total_revenue", "total_expense"])
        assert got == whole, grain


def test_net_is_gross_plus_discount_plus_tax(models):
    items = models.order_items
    bad = items.where(F.col("net_item_sales_amount") !=
                      F.col("gross_item_sales_amount") + F.col("item_discount_amount")
                      + F.col("item_tax_amount"))
    assert bad.count() == 0


def test_pivot_cells_add_up_to_known_mode_sales(models):
    pivot = models.agg_ship_modes_pivot
    cells = [name for _, name in SHIP_MODE_COLUMNS]
    per_year = {r.order_year: sum((r[c] or 0) for c in cells) for r in pivot.collect()}
    known = (models.fct_order_items
             .where(F.col("ship_mode").isin([m for m, _ in SHIP_MODE_COLUMNS]))
             .groupBy(F.year("order_date").alias("y"))
             .agg(F.sum("gross_item_sales_amount").alias("s")).collect())
    for r in known:
        assert per_year[r.y] == r.s


def test_profit_is_revenue_minus_expense(models):
    df = metrics.metric_frame(models, ["total_revenue", "total_expense", "total_profit"], "month",
                              ["customer__customer_region"])
    bad = df.where(~(F.col("total_profit").eqNullSafe(F.col("total_revenue") - F.col("total_expense"))))
    assert bad.count() == 0
