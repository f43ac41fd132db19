"""Trailing-window and year-over-year metrics against brute force on built rows
(all rows are made up for the tests)."""

import calendar
import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart.operators import windows
from tests.builders import buyer, line, make_models, nation, offer, order, part, region, supplier


def models_with_orders(spark, orders):
    return make_models(
        spark, geo_regions=[region()], geo_nations=[nation()], supplier_firms=[supplier(1)],
        catalog_parts=[part(1)], supply_offers=[offer(1, 1)],
        buyer_accounts=[buyer(k) for k in {o["o_custkey"] for o in orders if o["o_custkey"]}],
        order_headers=orders,
        order_lines=[line(o["o_orderkey"], 1, price=o["o_totalprice"]) for o in orders])


def days_of(df, value_col):
    return {r[0]: r[value_col] for r in df.collect()}


def test_weekly_window_edges(spark):
    m = models_with_orders(spark, [order(1, 1, "2000-01-01 00:30:00"),
                                   order(2, 2, "2000-01-01 05:00:00")])
    got = days_of(windows.weekly_customers(m), "weekly_customers")
    d = dt.date
    assert got[d(2000, 1, 1)] == 1 and got[d(2000, 1, 7)] == 2 and got[d(2000, 1, 8)] == 1
    assert min(got) == d(2000, 1, 1) and max(got) == d(2000, 1, 8)


def test_monthly_window_edges(spark):
    m = models_with_orders(spark, [order(1, 1, "2001-01-31 00:00:00"),
                                   order(2, 2, "2001-02-28 05:00:00")])
    got = days_of(windows.monthly_customers(m), "monthly_customers")
    d = dt.date
    first = {k for k, v in got.items()}
    assert min(first) == d(2001, 1, 31) and max(first) == d(2001, 3, 31)
    assert got[d(2001, 2, 28)] == 1 and got[d(2001, 3, 1)] == 1 and got[d(2001, 3, 31)] == 1
    assert sorted(first) == [d(2001, 1, 31) + dt.timedelta(days=i) for i in range(60)]


def test_twelve_month_window_over_leap_day(spark):
    m = models_with_orders(spark, [order(1, 1, "2000-02-29 00:00:00", price=5)])
    got = days_of(windows.cumulative_revenue_ttm(m), "cumulative_revenue_ttm")
    assert min(got) == dt.date(2000, 2, 29) and max(got) == dt.date(2001, 2, 28)
    assert set(got.values()) == {D("5.00")}


def _add_months(day: dt.date, months: int) -> dt.date:
    y, mth = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, mth + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def test_month_window_end_rule_against_brute_force(spark):
    start = dt.date(1999, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(3 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.e for r in df.select("d", windows._window_end(F.col("d"), "month").alias("e")).collect()}
    for d in days:
        want = max(c for c in (d + dt.timedelta(days=k) for k in range(40)) if _add_months(c, -1) < d)
        assert got[d] == want, d


def _random_orders(seed, n=120):
    rng = random.Random(seed)
    base = dt.datetime(1999, 12, 20)
    out = []
    for i in range(n):
        when = base + dt.timedelta(hours=rng.randrange(0, 24 * 500))
        when += dt.timedelta(minutes=rng.choice([0, 0, 30]))
        cust = rng.choice([None, 1, 2, 3, 4, 5, 6, 6, 6, 6])
        out.append(order(i + 1, cust, when, price=rng.randrange(1, 500)))
    return out


def _brute(orders, first_day, last_day, inside):
    result = {}
    day = first_day
    while day <= last_day:
        t = dt.datetime.combine(day, dt.time())
        hits = [o for o in orders if inside(o["o_ordertime"].replace(minute=0, second=0), t, day)]
        if hits:
            result[day] = hits
        day += dt.timedelta(days=1)
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_rolling_windows_against_brute_force(spark, seed):
    orders = _random_orders(seed)
    m = models_with_orders(spark, orders)
    lo, hi = dt.date(1999, 12, 1), dt.date(2001, 7, 1)
    week = _brute(orders, lo, hi, lambda h, t, d: t - dt.timedelta(days=7) < h <= t)
    month = _brute(orders, lo, hi, lambda h, t, d: dt.datetime.combine(_add_months(d, -1), dt.time()) < h <= t)
    ttm = _brute(orders, lo, hi, lambda h, t, d: dt.datetime.combine(_add_months(d, -12), dt.time()) < h <= t)

    def distinct(hits):
        return len({o["o_custkey"] for o in hits if o["o_custkey"] is not None})

    got_week = days_of(windows.weekly_customers(m, end=hi), "weekly_customers")
    assert got_week == {d: distinct(h) for d, h in week.items()}
    got_month = days_of(windows.monthly_customers(m, end=hi), "monthly_customers")
    assert got_month == {d: distinct(h) for d, h in month.items()}
    got_ttm = days_of(windows.cumulative_revenue_ttm(m, end=hi), "cumulative_revenue_ttm")
    assert got_ttm == {d: sum(D(o["o_totalprice"]) for o in h) for d, h in ttm.items()}
    got_approx = days_of(windows.approx_weekly_customers(m), "approx_weekly_customers")
    assert {d for d in got_approx if d <= hi} == set(week)
    for d, hits in week.items():
        assert abs(got_approx[d] - distinct(hits)) <= 0.05 * distinct(hits)


def test_running_total_reaches_calendar_end(spark):
    m = models_with_orders(spark, [order(1, 1, "2026-12-30 01:00:00", price=2),
                                   order(2, 1, "2026-12-31 00:00:00", price=3)])
    got = days_of(windows.cumulative_revenue_total(m), "cumulative_revenue_total")
    assert got == {dt.date(2026, 12, 31): D("5.00")}
    (total,) = windows.cumulative_revenue_total(m, grain=None).collect()
    assert total.cumulative_revenue_total == D("5.00")


def test_monthly_grain_takes_first_day_value(spark):
    m = models_with_orders(spark, [order(1, 1, "2020-01-15 10:00:00", price=2),
                                   order(2, 1, "2020-02-01 00:00:00", price=3)])
    got = days_of(windows.cumulative_revenue_total(m, grain="month", end="2020-04-01"),
                  "cumulative_revenue_total")
    assert got == {dt.date(2020, 2, 1): D("5.00"), dt.date(2020, 3, 1): D("5.00"),
                   dt.date(2020, 4, 1): D("5.00")}


def test_year_over_year_cases(spark):
    d = dt.date
    rows = [(d(2019, 1, 1), D("100")), (d(2020, 1, 1), D("150")),
            (d(2019, 2, 1), D("0")), (d(2020, 2, 1), D("50")),
            (d(2019, 3, 1), D("-100")), (d(2020, 3, 1), D("50")),
            (d(2020, 4, 1), D("50"))]
    frame = spark.createDataFrame(rows, "m date, p decimal(36,2)")
    paired = windows.year_over_year(frame, "m", [], "p")
    out = paired.select("m", (F.col("_current") - F.col("_prior")).alias("diff"),
                        windows.yoy_pct_change(F.col("_current"), F.col("_prior")).alias("pct"))
    got = {r.m: (r.diff, r.pct) for r in out.collect()}
    assert got[d(2020, 1, 1)] == (D("50.00"), 50.0)
    assert got[d(2020, 2, 1)] == (D("50.00"), None)
    assert got[d(2020, 3, 1)] == (D("150.00"), -150.0)
    assert got[d(2020, 4, 1)] == (None, None)
    assert got[d(2021, 1, 1)] == (None, None)
    assert got[d(2019, 1, 1)] == (None, None)
    assert len(got) == 11


def _shift_months(t: dt.datetime, months: int) -> dt.datetime:
    return dt.datetime.combine(_add_months(t.date(), months), t.time())


def test_hour_points_against_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2000, 1, 25)
    orders = [order(i + 1, rng.choice([None, 1, 2, 3, 3, 3]),
                    base + dt.timedelta(hours=rng.randrange(0, 24 * 70), minutes=rng.choice([0, 15])),
                    price=rng.randrange(1, 50))
              for i in range(60)]
    m = models_with_orders(spark, orders)
    lo = dt.datetime(2000, 1, 25)
    hi = dt.datetime(2000, 4, 30)
    hours = [lo + dt.timedelta(hours=i) for i in range(int((hi - lo).total_seconds() // 3600) + 1)]
    timed = [(o["o_ordertime"].replace(minute=0, second=0), o) for o in orders]

    def brute(inside):
        out = {}
        for t in hours:
            hits = [o for h, o in timed if inside(h, t)]
            if hits:
                out[t] = hits
        return out

    def distinct(hits):
        return len({o["o_custkey"] for o in hits if o["o_custkey"] is not None})

    week = brute(lambda h, t: t - dt.timedelta(days=7) < h <= t)
    month = brute(lambda h, t: _shift_months(t, -1) < h <= t)
    ttm = brute(lambda h, t: _shift_months(t, -12) < h <= t)
    total = brute(lambda h, t: h <= t)
    assert days_of(windows.weekly_customers(m, "hour", end=hi), "weekly_customers") == \
        {t: distinct(h) for t, h in week.items()}
    assert days_of(windows.monthly_customers(m, "hour", end=hi), "monthly_customers") == \
        {t: distinct(h) for t, h in month.items()}
    assert days_of(windows.cumulative_revenue_ttm(m, "hour", end=hi), "cumulative_revenue_ttm") == \
        {t: sum(D(o["o_totalprice"]) for o in h) for t, h in ttm.items()}
    got_total = days_of(windows.cumulative_revenue_total(m, "hour", end=hi), "cumulative_revenue_total")
    assert got_total == {t: sum(D(o["o_totalprice"]) for o in h) for t, h in total.items()}


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from salesmart import jobs
    from salesmart.plans.models import Models
    names = ["order_metrics_by_hour", "weekly_customers", "fct_orders", "source_freshness",
             "revenue_by_clerk_month", "cumulative_revenue_ttm", "stg_orders"]
    expected = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf0001).collect()), key=repr) for n in names}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        for n in names:
            got = sorted(map(tuple, getattr(jobs, n)(spark, sf0001).collect()), key=repr)
            assert got == expected[n], n
        hourly = windows.cumulative_revenue_total(
            Models.from_location(spark, sf0001), "hour", start="2020-01-01", end="2020-01-02")
        assert [r[0].hour for r in hourly.orderBy(hourly.columns[0]).limit(3).collect()] == [0, 1, 2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
