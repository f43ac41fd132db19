"""Jobs over small stored tables: worked examples, and source files that are replaced in place."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from salesmart import jobs
from salesmart.sources.schemas import SOURCE_SCHEMAS
from tests import builders as b


def store(spark, folder, **tables):
    """Write single Parquet files, over earlier ones of the same names."""
    for name in SOURCE_SCHEMAS:
        pq.write_table(b.frame(spark, name, tables.get(name, [])).toArrow(), f"{folder}/{name}.parquet")
    return str(folder)


TABLES = {
    "geo_regions": [b.region(0)], "geo_nations": [b.nation(0)], "supplier_firms": [b.supplier(1)],
    "buyer_accounts": [b.buyer(1), b.buyer(2)], "catalog_parts": [b.part(1), b.part(2)], "supply_offers": [b.offer(1, 1), b.offer(2, 1)],
    "order_headers": [b.order(1, 1, "2024-01-05", o_clerk="A"), b.order(2, 1, "2024-02-05", o_clerk="A"),
                      b.order(3, 2, "2024-02-06", o_clerk="B", loaded_at=dt.datetime(2030, 3, 1)), b.order(4, 1, "2024-03-05", o_clerk="A")],
    "order_lines": [b.line(1, price=10), b.line(1, 2, part_key=2, price=20), b.line(2, price=40), b.line(3, price=5), b.line(3, 2, part_key=2, price=5),
                    b.line(4, price=100, loaded_at=dt.datetime(2030, 2, 1))],
}
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    return store(spark, tmp_path_factory.mktemp("small"), **TABLES)


def rows(df):
    plain = [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect()]
    return sorted(plain, key=str)


def test_buyer_retention(spark, location):
    assert rows(jobs.buyer_retention_by_cohort(spark, location)) == [
        (JAN, 0, 1, 1, 1.0, 30.0), (JAN, 1, 1, 1, 1.0, 40.0), (JAN, 2, 1, 1, 1.0, 100.0), (FEB, 0, 1, 1, 1.0, 10.0)]


def test_revenue_completeness(spark, location):
    first, second, third = (dt.date(2030, m, 1) for m in (1, 2, 3))
    assert rows(jobs.revenue_completeness_by_load_month(spark, location)) == [
        (JAN, first, 30.0, 30.0, 1.0), (FEB, first, 40.0, 40.0, 0.8), (FEB, third, 10.0, 50.0, 1.0), (MAR, second, 100.0, 100.0, 1.0)]


def test_parts_ordered_together(spark, location):
    # Two of four orders hold both; part 1 is in all four and part 2 in two.
    assert rows(jobs.parts_ordered_together(spark, location)) == [(1, 2, 2, 1.0)]


def test_revenue_per_order_by_clerk(spark, location):
    assert rows(jobs.revenue_per_order_by_clerk_quarter(spark, location)) == [
        (JAN, "A", 3, 170.0, pytest.approx(170 / 3)), (JAN, "B", 1, 10.0, 10.0)]


def test_monthly_business_review(spark, location):
    review = {r["metric_time__month"]: r for r in jobs.monthly_business_review(spark, location).collect()}
    february, march = review[FEB], review[MAR]
    assert (february.total_revenue, february.total_customers, february.average_revenue_per_customer) == (50, 2, 25.0)
    assert (february.total_items_sold, february.total_expense, february.total_profit) == (3, 3, 47)
    # Running and trailing values are those of the first of the month.
    assert (february.cumulative_revenue_total, march.cumulative_revenue_total, march.cumulative_revenue_ttm) == (30, 80, 80)
    assert (march.monthly_customers, march.weekly_customers) == (2, None)


def test_savings(spark, tmp_path):
    offers = [b.offer(1, 1, cost=5), b.offer(1, 2, cost=3), b.offer(2, 1, cost=4), b.offer(2, 2, cost=None)]
    tables = {**TABLES, "supplier_firms": [b.supplier(1), b.supplier(2)], "supply_offers": offers,
              "order_lines": [b.line(1), b.line(1, 2, part_key=2), b.line(2), b.line(3, part_key=2, supp_key=2)]}
    assert rows(jobs.savings_by_supplier(spark, store(spark, tmp_path, **tables))) == [(JAN, 1, 14.0, 10.0, 4.0), (JAN, 2, None, None, None)]


def test_replaced_files_are_read_again(spark, tmp_path):
    def results(price):
        location = store(spark, tmp_path, **{**TABLES, "order_lines": [b.line(1, price=price)] + [b.line(2, price=1)] * (price > 10)})
        sales = jobs.export_sales_metrics_by_region(spark, location)
        built = {r["model_name"]: r["row_count"] for r in jobs.refresh_marts_restart(spark, location).collect()}
        return {r["metric_time__day"].month: int(r["total_revenue"]) for r in sales.collect()}, built["fct_orders"]

    assert results(10) == ({1: 10}, 1)
    assert results(30) == ({1: 30, 2: 1}, 2)
