"""Runnable jobs: each takes a session and the folder holding the raw tables and
returns the job's result as a DataFrame (lazy unless the job stores tables).

These are the entry points a scheduler calls; the work itself lives in
``salesmart.operators`` and ``salesmart.plans``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import surrogate_key
from salesmart.operators import (bundles, markets, metric_sets, metrics, price_ranking, quality, reports, summaries, visits,
                                 windows)
from salesmart.plans import data_tests, exports, incremental, quarantine, refresh
from salesmart.plans.models import Models
from salesmart.session import fresh_folder, job_folder
from salesmart.sources import sinks
from salesmart.sources.scan import read_sources, source_path
from salesmart.sources.scan import source_scan as _source_scan
from salesmart.streaming import corrections
from salesmart.streaming import lines as line_streams


def _models(spark: SparkSession, location: str) -> Models:
    return Models.from_location(spark, location)


# Sources and staging -------------------------------------------------------

def source_scan(spark: SparkSession, location: str) -> DataFrame:
    """The order lines source read with its declared schema."""
    return _source_scan(spark, location, "order_lines")


def stg_customers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_customers


def stg_line_items(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_line_items


def stg_nations(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_nations


def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_orders


def stg_part_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_part_suppliers


def stg_parts(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_parts


def stg_regions(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_regions


def stg_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_suppliers


# Intermediate and core models ----------------------------------------------

def order_items(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).order_items


def part_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).part_suppliers


def customer_flags(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).customer_flags


def customer_tier(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).customer_tier


def dim_customers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).dim_customers


def dim_parts(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).dim_parts


def dim_suppliers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).dim_suppliers


def fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_order_items


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_orders


# Aggregate reports ----------------------------------------------------------

def monthly_gross_revenue(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).monthly_gross_revenue


def agg_returned_orders_by_month(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).agg_returned_orders_by_month


def agg_ship_modes_pivot(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).agg_ship_modes_pivot


def customer_balance_segments(spark: SparkSession, location: str) -> DataFrame:
    return reports.customer_balance_segments(_models(spark, location).dim_customers)


def supplier_balance_segments(spark: SparkSession, location: str) -> DataFrame:
    return reports.supplier_balance_segments(_models(spark, location).dim_suppliers)


# Metrics by time and dimension -----------------------------------------------

def _metric(spark, location, names, grain="day", dimensions=(), time_dimension=None):
    return metrics.metric_frame(_models(spark, location), names, grain, dimensions, time_dimension)


def total_expense(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_expense"])


def total_supplier_revenue(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_supplier_revenue"])


def total_supplier_gross_revenue(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_supplier_gross_revenue"])


def total_items_sold(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_items_sold"])


def total_gross_sales(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_gross_sales"])


def average_gross_sales(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["average_gross_sales"])


def average_items_per_sale(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["average_items_per_sale"])


def total_revenue(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_revenue"])


def total_customers(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_customers"])


def total_revenue_1(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_revenue_1"])


def total_customers_1(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_customers_1"])


def average_revenue_per_customer(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["average_revenue_per_customer"])


def total_profit(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_revenue", "total_expense", "total_profit"])


def order_metrics_by_hour(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_revenue", "total_customers"], "hour")


def revenue_by_customer_region_month(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_revenue", "total_customers"], "month",
                   ["customer__customer_region"])


def supplier_revenue_by_nation(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_supplier_revenue", "total_expense"], "month",
                   ["supplier__supplier_nation", "supplier__supplier_region"])


def gross_sales_by_market_segment(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_gross_sales", "total_items_sold"], "year",
                   ["customer__customer_market_segment"])


def revenue_by_balance_segment(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location,
                   ["total_revenue", "total_customers", "average_revenue_per_customer"], "month",
                   ["customer__customer_balance_segment"])


def supplier_revenue_by_balance_band(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_supplier_revenue", "total_expense"], "quarter",
                   ["supplier__supplier_account_balance"])


def line_metrics_by_order_priority(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_items_sold", "total_gross_sales"], "month",
                   ["customer_order__order_status_code", "customer_order__order_priority_code"])


def revenue_by_clerk_month(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location, ["total_revenue", "order_count"], "month",
                   ["customer_order__clerk_on_order"], time_dimension="order_month")


def sales_kpis_by_region_month(spark: SparkSession, location: str) -> DataFrame:
    return _metric(spark, location,
                   ["total_revenue", "total_expense", "total_supplier_revenue", "total_profit"],
                   "month", ["customer__customer_region"])


def metrics_by_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Line sales and supplier cost by buyer region, supplier region and order priority."""
    return _metric(spark, location, ["total_gross_sales", "total_expense", "average_gross_sales"],
                   None, ["customer__customer_region", "supplier__supplier_region",
                          "customer_order__order_priority_code"])


def metrics_by_time(spark: SparkSession, location: str) -> DataFrame:
    """Order revenue, buyers and revenue per buyer by week (weeks start on Monday)."""
    return _metric(spark, location,
                   ["total_revenue", "total_customers", "average_revenue_per_customer"], "week")


def metrics_across_facts(spark: SparkSession, location: str) -> DataFrame:
    """Order revenue beside line sales, cost and profit by month and buyer market segment."""
    return _metric(spark, location,
                   ["total_revenue", "total_gross_sales", "total_expense", "total_profit"],
                   "month", ["customer__customer_market_segment"])


# Running, trailing and year-over-year metrics ----------------------------------

def cumulative_revenue_total(spark: SparkSession, location: str) -> DataFrame:
    return windows.cumulative_revenue_total(_models(spark, location), "day")


def cumulative_revenue_ttm(spark: SparkSession, location: str) -> DataFrame:
    return windows.cumulative_revenue_ttm(_models(spark, location), "day")


def cumulative_revenue_ttm_by_region(spark: SparkSession, location: str) -> DataFrame:
    return windows.cumulative_revenue_ttm(_models(spark, location), "day",
                                          ["customer__customer_region"])


def weekly_customers(spark: SparkSession, location: str) -> DataFrame:
    return windows.weekly_customers(_models(spark, location), "day")


def monthly_customers(spark: SparkSession, location: str) -> DataFrame:
    return windows.monthly_customers(_models(spark, location), "day")


def approx_weekly_customers(spark: SparkSession, location: str) -> DataFrame:
    return windows.approx_weekly_customers(_models(spark, location))


def approx_total_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return windows.approx_total_customers_by_month(_models(spark, location))


def total_profit_yoy_difference(spark: SparkSession, location: str) -> DataFrame:
    return windows.total_profit_yoy_difference(_models(spark, location), "month")


def total_profit_yoy_pct_change(spark: SparkSession, location: str) -> DataFrame:
    return windows.total_profit_yoy_pct_change(_models(spark, location), "month")


# Data tests -------------------------------------------------------------------

def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Duplicated line keys among staged order lines (a declared error-level test)."""
    return quality.check_unique(_models(spark, location).stg_line_items, "order_item_key")


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Staged orders without an order key."""
    return quality.check_not_null(_models(spark, location).stg_orders, "order_key")


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Decoded return flags other than 'returned' and 'accepted'."""
    return quality.check_accepted_values(_models(spark, location).stg_line_items, "return_flag",
                                         ["returned", "accepted"])


def check_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Staged orders whose buyer key names no staged buyer."""
    m = _models(spark, location)
    return quality.check_relationships(m.stg_orders, "customer_key", m.stg_customers,
                                       "customer_key")


def assert_positive_order_price(spark: SparkSession, location: str) -> DataFrame:
    return quality.assert_positive_order_price(_models(spark, location).stg_orders)


def returned_orders_threshold(spark: SparkSession, location: str) -> DataFrame:
    return quality.returned_orders_threshold(_models(spark, location).agg_returned_orders_by_month)


def check_rows_equal(spark: SparkSession, location: str) -> DataFrame:
    """Priced lines that the line fact lacks or holds more than once.

    Lines are compared by the two columns that their key is made of, and only those that differ get the key.
    """
    m = _models(spark, location)
    columns = ["order_key", "line_number", "part_key", "supplier_key", "gross_item_sales_amount"]
    differing = quality.check_rows_equal(m.fct_order_items, m.order_items.select(*columns))
    return differing.select(F.col("diff").alias("difference"), surrogate_key("order_key", "line_number").alias("order_item_key"),
                            "part_key", "supplier_key",
                            F.col("gross_item_sales_amount").cast("decimal(15,2)").alias("gross_item_sales_amount"))


def enforce_customer_contract(spark: SparkSession, location: str) -> DataFrame:
    """Contract violations of the buyer dimension; with none, the dimension is published
    as table dim_customers_contracted in the declared column order and types."""
    dim = _models(spark, location).dim_customers
    broken = quality.contract_violations(dim)
    if broken.isEmpty():
        sinks.materialize_table(quality.conform_to_contract(dim), "dim_customers_contracted",
                                job_folder(spark, "contracted", "dim_customers"))
    return broken


# A fixed 'now' for freshness, so results repeat: the calendar's end.
FRESHNESS_NOW = dt.datetime(2027, 1, 1)


def source_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Age of the newest loaded order line at a fixed time, warning past 12 hours."""
    lines = _source_scan(spark, location, "order_lines")
    return quality.source_freshness(lines, "order_lines", "loaded_at", 12.0, FRESHNESS_NOW)


# What the tests and the tested reports read of the line fact.  The fact grows with the order lines and takes two
# joins, so these columns are stored once instead of computed for each test; its key is made again from its parts.
# Other models take less to compute than to store.
TESTED_FACT_COLUMNS = ("order_key", "line_number", "order_date", "is_return", "nation_key", "gross_item_sales_amount")


def data_test_report(spark: SparkSession, location: str) -> DataFrame:
    """Run and grade all 61 declared tests, store the report, return it.

    The columns of the line fact that several tests read are written once, as a
    Parquet table in a fresh shared folder, instead of repeating its joins.
    """
    m = _models(spark, location)
    folder = fresh_folder(spark, "reports")
    path = sinks.write_version(m.fct_order_items.select(*TESTED_FACT_COLUMNS), f"{folder}/fct_order_items")
    fact = spark.read.parquet(path).withColumn("order_item_key", surrogate_key("order_key", "line_number"))
    m = Models(spark, m.sources, overrides={"fct_order_items": fact})
    report = data_tests.data_test_report(m.get)
    return sinks.materialize_table(report, "data_test_report", f"{folder}/data_test_report")


# Builds, exports and published tables -------------------------------------------

def refresh_marts(spark: SparkSession, location: str) -> DataFrame:
    """The whole build into a new run folder; returns the per-model status table."""
    run = fresh_folder(spark, "refresh")
    return refresh.refresh_marts(spark, location, run, external_parts_path=f"{run}/external")


def refresh_marts_restart(spark: SparkSession, location: str) -> DataFrame:
    """The whole build in a run folder tied to the files of ``location``: an interrupted earlier
    run over the same files resumes where it stopped, and a finished one is returned as it is."""
    files = read_sources(spark, location).version()
    run = f"{_stable_folder(spark, 'refresh-resumable', location)}/{files}"
    return refresh.refresh_marts(spark, location, run, external_parts_path=f"{run}/external")


def publish_dim_parts_external(spark: SparkSession, location: str) -> DataFrame:
    """Store the part dimension as an external Parquet table and read it back."""
    dim = _models(spark, location).dim_parts
    return sinks.materialize_external_table(dim, "dim_parts_external",
                                            job_folder(spark, "external", "dim_parts"))


def export_sales_metrics_by_region(spark: SparkSession, location: str) -> DataFrame:
    return exports.export_sales_metrics_by_region(_models(spark, location),
                                                  job_folder(spark, "exports"))


def export_cumulative_revenue(spark: SparkSession, location: str) -> DataFrame:
    return exports.export_cumulative_revenue(_models(spark, location), job_folder(spark, "exports"))


def export_profit_yoy_by_month(spark: SparkSession, location: str) -> DataFrame:
    return exports.export_profit_yoy_by_month(_models(spark, location),
                                              job_folder(spark, "exports"))


# Streams and incremental merges ---------------------------------------------------

# Raise this when the format or meaning of stored job state changes; older state is then left alone.
STATE_VERSION = 3


def _stable_folder(spark: SparkSession, job: str, location: str) -> str:
    """A job folder tied to the input ``location``, kept across runs so progress survives restarts."""
    key = hashlib.sha256(location.encode()).hexdigest()[:16]
    return job_folder(spark, job, f"{key}-v{STATE_VERSION}")


def streaming_line_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order-line files of ``location`` into the staged line table."""
    folder = _stable_folder(spark, "streaming-line-ingest", location)
    table = f"{folder}/table"
    line_streams.ingest_staged_lines(spark, location, table, f"{folder}/checkpoint",
                                     file_pattern="order_lines*.parquet")
    return spark.read.parquet(table)


def streaming_monthly_gross_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order-line files of ``location`` into monthly gross line revenue."""
    folder = _stable_folder(spark, "streaming-monthly-gross-revenue", location)
    line_streams.stream_monthly_gross_revenue(spark, location, location, f"{folder}/result",
                                              f"{folder}/checkpoint",
                                              file_pattern="order_lines*.parquet")
    return line_streams.latest_result(spark, f"{folder}/result")


def incremental_fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Merge newly loaded rows of ``location`` into the stored line fact and return it."""
    folder = _stable_folder(spark, "incremental-fct-order-items", location)
    return incremental.merge_fct_order_items(spark, read_sources(spark, location), folder)


# Further slices of the running and rolling metrics ----------------------------------

def cumulative_revenue_total_by_region(spark: SparkSession, location: str) -> DataFrame:
    """All-time running gross order revenue per day and buyer region."""
    return windows.cumulative_revenue_total(_models(spark, location), "day",
                                            ["customer__customer_region"])


def monthly_customers_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Distinct buyers in the trailing calendar month per day and buyer market segment."""
    return windows.monthly_customers(_models(spark, location), "day",
                                     ["customer__customer_market_segment"])


def supplier_expense_yoy_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Year-over-year change of summed supplier unit cost by month and supplier region."""
    return windows.metric_yoy(_models(spark, location), "total_expense", "month",
                              ["supplier__supplier_region"])


def weekly_customers_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Distinct buyers in the trailing seven days per day and buyer region."""
    return windows.weekly_customers(_models(spark, location), "day", ["customer__customer_region"])


def cumulative_revenue_ttm_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Trailing twelve-month gross order revenue at every hour point."""
    return windows.cumulative_revenue_ttm(_models(spark, location), "hour")


def return_rate_by_supplier_nation(spark: SparkSession, location: str) -> DataFrame:
    """Returned lines, keyed lines and return rate per month and supplier nation."""
    return _metric(spark, location, ["returned_lines", "keyed_lines", "return_rate"], "month",
                   ["supplier__supplier_nation"])


def late_receipt_rate_by_ship_mode(spark: SparkSession, location: str) -> DataFrame:
    """Share of lines received after their commit date per order month and ship mode."""
    return reports.late_receipt_rate_by_ship_mode(_models(spark, location).fct_order_items)


def line_metrics_by_order_month(spark: SparkSession, location: str) -> DataFrame:
    """Line metrics by the month dimension of each line's order."""
    return _metric(spark, location,
                   ["total_items_sold", "total_gross_sales", "average_gross_sales", "average_items_per_sale",
                    "total_supplier_revenue", "total_expense"], None, ["customer_order__order_month"])


def revenue_per_order_by_clerk_quarter(spark: SparkSession, location: str) -> DataFrame:
    """Orders, gross revenue and revenue per order for each clerk and quarter."""
    return reports.revenue_per_order(_metric(spark, location, ["order_count", "total_revenue"], "quarter",
                                             ["customer_order__clerk_on_order"]))


def buyer_retention_by_cohort(spark: SparkSession, location: str) -> DataFrame:
    """How many buyers of each first-order month come back in later months, and what they spend."""
    return reports.buyer_retention_by_cohort(_models(spark, location).fct_orders)


def revenue_completeness_by_load_month(spark: SparkSession, location: str) -> DataFrame:
    """How complete each order month's revenue was as late orders and lines arrived."""
    return reports.revenue_completeness_by_load_month(_source_scan(spark, location, "order_headers"),
                                                      _source_scan(spark, location, "order_lines"))


def parts_ordered_together(spark: SparkSession, location: str) -> DataFrame:
    """Which parts are bought in the same order, and how much more often than by chance."""
    return reports.parts_ordered_together(_models(spark, location).fct_order_items)


# What the business review reads of each fact.
REVIEW_COLUMNS = {
    "fct_orders": ["order_key", "customer_key", "order_time", "order_month", "gross_item_sales_amount"],
    "fct_order_items": ["order_date", "quantity", "gross_item_sales_amount", "net_item_sales_amount",
                        "supplier_cost"],
}
REVIEW_METRICS = (
    "total_revenue", "total_customers", "average_revenue_per_customer", "cumulative_revenue_total",
    "cumulative_revenue_ttm", "weekly_customers", "monthly_customers", "total_items_sold",
    "total_gross_sales", "total_supplier_gross_revenue", "average_gross_sales", "average_items_per_sale",
    "total_supplier_revenue", "total_expense", "total_profit", "total_profit_yoy_difference",
    "total_profit_yoy_pct_change",
)


def monthly_business_review(spark: SparkSession, location: str) -> DataFrame:
    """Every business metric side by side per month.

    Several metrics read each fact, so the columns they need are stored once in a fresh shared folder.
    """
    m = _models(spark, location)
    folder = fresh_folder(spark, "reviews")
    facts = {name: spark.read.parquet(sinks.write_version(m.get(name).select(columns), f"{folder}/{name}"))
             for name, columns in REVIEW_COLUMNS.items()}
    return metric_sets.metric_set(Models(spark, m.sources, overrides=facts), REVIEW_METRICS, "month")


# Builds on dirty data and corrected streams ------------------------------------------

def refresh_marts_with_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """The whole build from the rows that keep the rules, into a new run folder; returns rows kept and set aside."""
    run = fresh_folder(spark, "refresh-quarantine")
    return quarantine.refresh_with_quarantine(spark, read_sources(spark, location), run, f"{run}/external")


def streaming_corrected_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order-line files of ``location`` into monthly revenue in which corrections replace what they correct."""
    folder = _stable_folder(spark, "streaming-corrected-revenue", location)
    corrections.stream_corrected_revenue(spark, location, location, folder, file_pattern="order_lines*.parquet")
    return corrections.corrected_revenue(spark, folder)


# Stored summaries ------------------------------------------------------------------------

def _store_in(spark: SparkSession, *parts: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes tables under a new shared folder and reads them back."""
    folder = fresh_folder(spark, *parts)
    return lambda df: spark.read.parquet(sinks.write_version(df, folder))


def buyers_won_kept_lost(spark: SparkSession, location: str) -> DataFrame:
    """Buyers that each month wins, keeps and loses, from one stored summary for each month."""
    months = summaries.buyers_by_month(_models(spark, location).fct_orders)
    return summaries.buyers_won_kept_lost(_store_in(spark, "summaries", "buyers")(months))


def order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Small, typical and large orders per month and buyer region, from one stored summary for each day and region."""
    m = _models(spark, location)
    days = summaries.order_values_by_day(m.fct_orders, m.dim_customers)
    return summaries.order_value_quantiles(_store_in(spark, "summaries", "order-values")(days))


# Visits, bundles, suppliers and markets ----------------------------------------------------

def visit_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Visits per day, and how many of them went from viewing to clicking to buying."""
    return visits.visit_funnel(spark.read.parquet(source_path(location, "events")))


def part_groups_ordered_together(spark: SparkSession, location: str) -> DataFrame:
    """Groups of three or more parts that at least two orders hold."""
    return bundles.part_groups(_models(spark, location).fct_order_items, _store_in(spark, "part-groups"))


def supplier_price_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Suppliers by how well they undercut rivals on the same parts."""
    return price_ranking.supplier_price_ranking(read_sources(spark, location).supply_offers, _store_in(spark, "price-ranking"))


def revenue_subtotals_by_market(spark: SparkSession, location: str) -> DataFrame:
    """Yearly revenue and buyers with subtotals by region, nation and market segment."""
    m = _models(spark, location)
    return markets.revenue_subtotals(m.fct_orders, m.dim_customers)


def revenue_forecast_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue of each buyer region with forecasts for the coming year and past months that were out of line."""
    monthly = revenue_by_customer_region_month(spark, location).where("metric_time__month is not null").select(
        F.col("metric_time__month").alias("month"), F.col("customer__customer_region").alias("region"), "total_revenue")
    forecast = markets.revenue_forecast(_store_in(spark, "region-months")(monthly))
    return forecast.withColumnsRenamed({"month": "metric_time__month", "region": "customer__customer_region"})


def savings_by_supplier(spark: SparkSession, location: str) -> DataFrame:
    """What buying each part at its lowest offered cost would have saved, per year and supplier."""
    m = _models(spark, location)
    return reports.savings_by_supplier(m.fct_order_items, m.part_suppliers)
