"""Any set of metrics side by side: simple and ratio, running, trailing and year-over-year."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import windows
from salesmart.operators.metrics import MetricSource, full_join_on_groups, metric_frame, time_column_name

WINDOWED = {
    "cumulative_revenue_total": windows.cumulative_revenue_total,
    "cumulative_revenue_ttm": windows.cumulative_revenue_ttm,
    "weekly_customers": windows.weekly_customers,
    "monthly_customers": windows.monthly_customers,
}
YEAR_OVER_YEAR = ("total_profit_yoy_difference", "total_profit_yoy_pct_change")


def metric_set(source: MetricSource, names, grain: str, dimensions=()) -> DataFrame:
    """The metrics ``names`` by time grain and dimensions, each with the value it has on its own.

    Running and trailing metrics take their value at a period's first day (hour points for the
    hour grain).  A row appears where any metric has a value; the others are NULL there.
    """
    names = list(names)
    plain = [n for n in names if n not in WINDOWED and n not in YEAR_OVER_YEAR]
    frames = [metric_frame(source, plain, grain, dimensions)] if plain else []
    frames += [WINDOWED[n](source, grain, dimensions) for n in names if n in WINDOWED]
    if any(n in YEAR_OVER_YEAR for n in names):
        frames.append(windows.profit_yoy(source, grain, dimensions))
    groups = [time_column_name(grain), *dimensions]
    joined = functools.reduce(lambda a, b: full_join_on_groups(a, b, groups), frames)
    return joined.select(*groups, *names).where(
        functools.reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in names]))
