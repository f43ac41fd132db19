"""Approximate distinct counts stay within 5% of the exact counts, on the same rows."""

from salesmart import jobs
from salesmart.operators import metrics
from salesmart.plans.models import Models


def test_approx_weekly_customers_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.weekly_customers(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_weekly_customers(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for day, count in exact.items():
        assert abs(approx[day] - count) <= 0.05 * count, day


def test_approx_customers_by_month_within_five_percent(spark, sf001):
    m = Models.from_location(spark, sf001)
    exact = {r[0]: r[1] for r in metrics.metric_frame(m, ["total_customers"], "month").collect()}
    approx = {r[0]: r[1] for r in jobs.approx_total_customers_by_month(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for month, count in exact.items():
        assert abs(approx[month] - count) <= 0.05 * count, month
