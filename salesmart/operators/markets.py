"""Revenue of markets: subtotals by region, nation and segment, and forecasts by region."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Levels of the subtotals and what each is grouped by.
LEVELS = {"total": [], "region": ["region"], "nation": ["region", "nation"], "segment": ["market_segment"],
          "region_segment": ["region", "market_segment"], "nation_segment": ["region", "nation", "market_segment"]}
PLACES = ["region", "nation", "market_segment"]


def revenue_subtotals(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Yearly revenue, distinct buyers and revenue per buyer at each of :data:`LEVELS`.

    Orders of buyers missing from the dimension have null places; a buyer listed k times counts k times.  Orders are first
    summed per buyer and year, so each level counts buyers on rows that are already distinct but for repeated listings.
    """
    spent = (fct_orders.groupBy(F.trunc(F.col("order_time").cast("date"), "year").alias("year"), "customer_key")
             .agg(F.sum("gross_item_sales_amount").alias("revenue"))
             .join(dim_customers.select("customer_key", *PLACES), "customer_key", "left"))
    # Bits of the grouping id, from the left, tell which places a level leaves out.
    names = {sum(1 << (2 - i) for i, place in enumerate(PLACES) if place not in used): level for level, used in LEVELS.items()}
    sets = [[F.col(c) for c in ["year", "customer_key", *used]] for used in LEVELS.values()]
    by_buyer = (spent.groupingSets(sets, *map(F.col, ["year", "customer_key", *PLACES]))
                .agg(F.grouping_id().alias("left_out"), F.sum("revenue").alias("revenue")))
    totals = by_buyer.groupBy("year", "left_out", *PLACES).agg(F.sum("revenue").cast("decimal(35,2)").alias("total_revenue"),
                                                              F.count("customer_key").alias("total_customers"))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("left_out").cast("int"))
    return totals.select(F.col("year").alias("metric_time__year"), level.alias("level"),
                         *[F.col(p).alias(f"customer__customer_{p}") for p in PLACES], "total_revenue", "total_customers",
                         F.when(F.col("total_customers") > 0, F.col("total_revenue").cast("double") / F.col("total_customers"))
                         .alias("average_revenue_per_customer"))


# Months of a season, and those that a series needs before its first forecast.
SEASON, FIRST = 12, 24
# How much of last year's growth and of a month's usual season a forecast expects to see again: what a few years show
# of either is mostly chance.
GROWTH, SEASONALITY = 0.25, 0.3
# Bounds lie this many times the usual error away from a forecast.
WIDTH = 4.5


def forecast_series(values: np.ndarray, ahead: int = SEASON) -> tuple[np.ndarray, np.ndarray]:
    """Forecast, and how far its bounds are from it, for each month from ``FIRST`` on and for ``ahead`` coming ones.

    A forecast is the mean of the past year, adjusted for growth and season.  Bounds follow from the median of the errors so
    far, relative to that mean.  Months far beyond them enter the history at their forecast, so one outlier does not
    spoil the next forecasts.
    """
    past = values[:FIRST].astype(float).tolist()
    forecasts, widths, errors = [], [], []
    for t in range(FIRST, len(values) + ahead):
        level, before = np.mean(past[-SEASON:]), np.mean(past[-2 * SEASON:-SEASON])
        growth = np.clip(level / before, 0.5, 2.0) if before > 0 else 1.0
        years = [(past[i], np.mean(past[max(0, i - SEASON // 2):i + SEASON // 2])) for i in range(t % SEASON, t, SEASON)]
        season = np.mean([month / year if year > 0 else 1.0 for month, year in years[-4:]])
        forecast = level * growth ** GROWTH * (1 + SEASONALITY * (season - 1))
        width = WIDTH * level * (np.median(errors[-2 * SEASON:]) if len(errors) > 2 else 0.25)
        forecasts.append(forecast)
        widths.append(width)
        past.append(forecast)
        if t < len(values):
            off = abs(values[t] - forecast)
            errors.append(off / level if level > 0 else 0.0)
            if off <= 2 * width:
                past[-1] = float(values[t])
    return np.array(forecasts), np.array(widths)


def revenue_forecast(monthly: DataFrame, ahead: int = SEASON) -> DataFrame:
    """Forecasts with bounds for each region's months from the 25th on and ``ahead`` coming ones, and past months out of bounds.

    ``monthly`` has ``month``, ``region`` and ``total_revenue``, one row for each region and month with orders.  A region's
    months without orders count as 0.  Each region is one short series, one value for each calendar month.
    """
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    schema = "month date, region string, total_revenue decimal(35,2), forecast double, lower double, upper double, is_outlier boolean"
    months = pd.period_range(first, last, freq="M") if first else pd.PeriodIndex([], freq="M")

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        revenue = dict(zip(pd.PeriodIndex(pd.to_datetime(rows["month"]), freq="M"), rows["total_revenue"]))
        known = [revenue.get(m, 0) for m in months]
        expected, spread = forecast_series(np.array(known, dtype=float), ahead)
        dates = months.append(pd.period_range(months[-1] + 1, periods=ahead, freq="M"))[FIRST:]
        actual = [*known[FIRST:], *[None] * ahead][-len(dates):]
        low, high = np.maximum(expected - spread, 0), expected + spread
        return pd.DataFrame({"month": [d.start_time.date() for d in dates], "region": rows["region"].iloc[0], "total_revenue": actual,
                             "forecast": expected, "lower": low, "upper": high,
                             "is_outlier": [None if a is None else not lo <= float(a) <= hi for a, lo, hi in zip(actual, low, high)]})

    return monthly.groupBy("region").applyInPandas(forecast, schema)
