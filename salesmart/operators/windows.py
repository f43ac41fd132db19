"""Running, trailing and year-over-year metrics evaluated at calendar points.

Points come from the calendar: for a day d the point is t = d at 00:00 (for the
hour grain, every hour is a point).  Orders are placed at h, their order_time
truncated to the hour (NULL times are left out), so an order counts at point t
when h <= t.  Every order therefore first counts at D, the first point at or
after h, and all windows are expressed on D (shown here for day points):

* running total at d: orders with D <= d;
* trailing 12 months at d: orders with add_months(d, -12) < D <= d, which is the
  running total at d minus the running total at add_months(d, -12);
* trailing 7 days at d: orders with d - 7 < D <= d;
* trailing calendar month at d: orders with add_months(d, -1) < D <= d.

No step joins facts against a range of days.  Sums become differences of
running sums over a per-day table, and distinct buyers over a sliding window
become, per buyer, the union of the day intervals its orders cover; interval
starts and ends are +1/-1 changes whose running sum is the count for each day.
Every window and per-day table is bounded by the calendar's length times the
number of groups, never by the number of orders.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import ceil_day, grain_rank, hour_start, ntz_literal, time_bucket
from salesmart.operators.metrics import (ENTITY_KEYS, FACT_LINKS, MetricQueryError, MetricSource,
                                         _entity_table, _split_dimension, full_join_on_groups,
                                         metric_frame, time_column_name)
from salesmart.operators.spines import SPINE_END, SPINE_START, _as_date

POINT = "_point"


def _spine_bounds(spine_start, spine_end) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar (its end is excluded)."""
    return _as_date(spine_start), _as_date(spine_end) - dt.timedelta(days=1)


@dataclass(frozen=True)
class PointUnit:
    """Calendar points at which windows are evaluated: every day at 00:00, or every hour."""

    name: str  # day or hour

    def point(self, hour: Column) -> Column:
        """First point at or after an order's hour: when the order starts to count."""
        return ceil_day(hour) if self.name == "day" else hour

    def step(self, col: Column, n: int) -> Column:
        return F.date_add(col, n) if self.name == "day" else F.timestamp_add("HOUR", F.lit(n), col)

    def shift_months(self, col: Column, months: int) -> Column:
        """Calendar months later (earlier when negative), clamped at month end."""
        if self.name == "day":
            return F.add_months(col, months)
        return col + F.make_ym_interval(F.lit(0), F.lit(months))

    def sequence(self, first: Column, last: Column) -> Column:
        if self.name == "day":
            return F.sequence(first, last)
        return F.sequence(first, last, F.make_dt_interval(F.lit(0), F.lit(1)))

    def bounds(self, spine_start, spine_end):
        """First and last point of the calendar (its end is excluded), as literals."""
        first, end = _as_date(spine_start), _as_date(spine_end)
        if self.name == "day":
            return F.lit(first), F.lit(end - dt.timedelta(days=1))
        start_ts = dt.datetime.combine(first, dt.time())
        last_ts = dt.datetime.combine(end, dt.time()) - dt.timedelta(hours=1)
        return ntz_literal(start_ts), ntz_literal(last_ts)

    def literal(self, value) -> Column:
        if self.name == "day":
            return F.lit(_as_date(value))
        if isinstance(value, dt.datetime):
            return ntz_literal(value)
        return ntz_literal(dt.datetime.combine(_as_date(value), dt.time()))


def _unit_for(grain: str | None) -> PointUnit:
    if grain is None:
        raise MetricQueryError("trailing-window metrics need a grain")
    grain_rank(grain)
    return PointUnit("hour" if grain == "hour" else "day")


def _attach_order_dimensions(frame: DataFrame, source: MetricSource, dimensions) -> DataFrame:
    """Join order-fact dimensions onto ``frame`` (which holds customer_key and order_key)."""
    for name in dimensions:
        entity, _ = _split_dimension(name)
        if entity not in FACT_LINKS["orders"]:
            raise MetricQueryError(f"{name} is not reachable from the orders fact")
    by_entity: dict[str, list[tuple[str, str]]] = {}
    for name in dimensions:
        entity, dim = _split_dimension(name)
        by_entity.setdefault(entity, []).append((name, dim))
    for entity, dims in by_entity.items():
        table, cols = _entity_table(source, entity)
        key = ENTITY_KEYS[entity]
        side = table.select(table[key].alias(f"_key_{entity}"),
                            *[cols[dim].alias(name) for name, dim in dims])
        frame = frame.join(side, frame[key] == side[f"_key_{entity}"], "left")
    return frame


def _timed_orders(source: MetricSource, unit: PointUnit = PointUnit("day")) -> DataFrame:
    """Orders with an order time, with the first point at which each counts."""
    orders = source.fct_orders.where(F.col("order_time").isNotNull())
    return orders.withColumn(POINT, unit.point(hour_start(F.col("order_time"))))


def _needs_order_key(dims) -> bool:
    return any(_split_dimension(d)[0] == "customer_order" for d in dims)


def _point_sums(source: MetricSource, dimensions, unit: PointUnit) -> DataFrame:
    """Per (dimensions, first point): summed gross revenue and number of orders.

    Orders are summed per (point, buyer) before the dimension join so the join
    reads one row per buyer and point rather than one per order.
    """
    dims = list(dimensions)
    orders = _timed_orders(source, unit)
    if not dims:
        return orders.groupBy(POINT).agg(F.sum("gross_item_sales_amount").alias("_v"),
                                       F.count(F.lit(1)).alias("_n"))
    keys = [POINT, "customer_key"] + (["order_key"] if _needs_order_key(dims) else [])
    partial = orders.groupBy(*keys).agg(F.sum("gross_item_sales_amount").alias("_v"),
                                        F.count(F.lit(1)).alias("_n"))
    joined = _attach_order_dimensions(partial, source, dims)
    return joined.groupBy(POINT, *dims).agg(F.sum("_v").alias("_v"), F.sum("_n").alias("_n"))


def _running(sums: DataFrame, dims: list[str], last: Column, unit: PointUnit) -> DataFrame:
    """Dense points per group from its first point to ``last`` with running sums C and N."""
    w = Window.partitionBy(*dims).orderBy(POINT)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = sums.where(F.col(POINT) <= last).select(
        *dims, POINT, F.sum(F.coalesce(F.col("_v"), F.lit(0))).over(so_far).alias("_c"),
        F.sum("_n").over(so_far).alias("_cn"),
        F.coalesce(unit.step(F.lead(POINT).over(w), -1), last).alias("_until"))
    return levels.select(*dims, F.explode(unit.sequence(F.col(POINT), F.col("_until"))).alias(POINT), "_c", "_cn")


def _period_points(frame: DataFrame, grain: str) -> tuple[DataFrame, str]:
    """Name the point column; for grains above day keep each period's first day only,
    as the value of a period is its first point."""
    name = time_column_name(grain)
    if grain in ("hour", "day"):
        return frame.withColumnRenamed(POINT, name), name
    return frame.where(time_bucket(F.col(POINT), grain) == F.col(POINT)).withColumnRenamed(POINT, name), name


def _trim(frame: DataFrame, start, end, unit: PointUnit = PointUnit("day")) -> DataFrame:
    if start is not None:
        frame = frame.where(F.col(POINT) >= unit.literal(start))
    if end is not None:
        frame = frame.where(F.col(POINT) <= unit.literal(end))
    return frame


def cumulative_revenue_total(source: MetricSource, grain: str | None = "day", dimensions=(),
                             start=None, end=None, spine_start=SPINE_START,
                             spine_end=SPINE_END) -> DataFrame:
    """All-time running gross order revenue at each calendar point.

    One row per point (day, or hour for the hour grain) from the first point
    holding an order to the calendar's last point.  Without a grain: one row,
    the revenue of all orders.  ``start`` and ``end`` trim output rows only.
    """
    dims = list(dimensions)
    value_type = "decimal(35,2)"
    if grain is None:
        frame = metric_frame(source, ["total_revenue_1"], None, dims)
        return frame.select(*dims, F.col("total_revenue_1").cast(value_type)
                            .alias("cumulative_revenue_total"))
    unit = _unit_for(grain)
    first, last = unit.bounds(spine_start, spine_end)
    running = _running(_point_sums(source, dims, unit), dims, last, unit)
    out = _trim(running.where(F.col(POINT) >= first), start, end, unit)
    out, tname = _period_points(out, grain)
    return out.select(tname, *dims, F.col("_c").cast(value_type).alias("cumulative_revenue_total"))


def cumulative_revenue_ttm(source: MetricSource, grain: str = "day", dimensions=(), start=None,
                           end=None, spine_start=SPINE_START, spine_end=SPINE_END,
                           months: int = 12) -> DataFrame:
    """Trailing ``months`` calendar months of gross order revenue at each point.

    Window at point t: t shifted back ``months`` months < first point <= t,
    which is the running total at t minus the running total at the shifted
    point.  One row per point (per group) whose window holds an order,
    continuing after the last order until the window empties.
    """
    unit = _unit_for(grain)
    dims = list(dimensions)
    first, last = unit.bounds(spine_start, spine_end)
    running = _running(_point_sums(source, dims, unit), dims, last, unit)
    back = running.select(*[F.col(c).alias(f"_b_{c}") for c in dims],
                          F.col(POINT).alias("_b_day"), F.col("_c").alias("_bc"),
                          F.col("_cn").alias("_bn"))
    cond = [running[c].eqNullSafe(back[f"_b_{c}"]) for c in dims]
    cond.append(unit.shift_months(running[POINT], -months) == back["_b_day"])
    joined = running.join(back, cond, "left")
    in_window = F.col("_cn") - F.coalesce(F.col("_bn"), F.lit(0))
    value = (F.col("_c") - F.coalesce(F.col("_bc"), F.lit(0))).cast("decimal(35,2)")
    out = (joined.where((in_window > 0) & (F.col(POINT) >= first))
           .select(*dims, POINT, value.alias("cumulative_revenue_ttm")))
    out = _trim(out, start, end, unit)
    out, tname = _period_points(out, grain)
    return out.select(tname, *dims, "cumulative_revenue_ttm")


def _month_end_day(day: Column) -> Column:
    """Last day d with add_months(d, -1) < ``day``."""
    candidate = F.add_months(day, 1)
    return F.when(F.add_months(candidate, -1) < day, candidate).otherwise(F.date_sub(candidate, 1))


def _window_end(point: Column, window: str, unit: PointUnit = PointUnit("day")) -> Column:
    """Last point at which an order first counting at ``point`` is still in the window."""
    if window == "week":
        return unit.step(point, 6 if unit.name == "day" else 7 * 24 - 1)
    if window != "month":
        raise MetricQueryError(f"unknown rolling window {window!r}")
    if unit.name == "day":
        return _month_end_day(point)
    # Hour points: t counts while (t minus one month) < point.  Whole days up to
    # the day-level end qualify; days whose shifted date is the point's own day
    # (several when the shift clamps at month end) qualify for hours before the
    # point's hour, so the last of them ends one hour before that hour.
    day, hour = point.cast("date"), F.hour(point)
    whole = _month_end_day(day)
    partial = _month_end_day(F.date_add(day, 1))

    def at(d: Column, h: Column) -> Column:
        return F.timestamp_add("HOUR", h, d.cast("timestamp_ntz"))

    return F.when((hour > 0) & (partial > whole), at(partial, hour - 1)).otherwise(at(whole, F.lit(23)))


def _coverage_changes(pairs: DataFrame, owner: list[str], dims: list[str], window: str,
                      weight: str, unit: PointUnit = PointUnit("day")) -> DataFrame:
    """+1/-1 changes of how many owners cover each point.

    ``pairs`` holds distinct (owner..., first point P).  Each owner covers the
    union of [P, end(P)] over its P values.  As end() never decreases with P,
    the part of each interval not already covered by the previous one is
    [max(P, previous end + 1), end(P)].
    """
    w = Window.partitionBy(*dims, *owner).orderBy(POINT)
    ends = pairs.withColumn("_end", _window_end(F.col(POINT), window, unit))
    ends = ends.withColumn("_prev_end", F.lag("_end").over(w))
    start = F.when(F.col("_prev_end").isNull(), F.col(POINT)) \
        .otherwise(F.greatest(F.col(POINT), unit.step(F.col("_prev_end"), 1)))
    pieces = ends.select(*dims, start.alias("_s"), "_end").where(F.col("_s") <= F.col("_end"))
    plus = pieces.select(*dims, F.col("_s").alias(POINT), F.lit(1).alias(weight))
    minus = pieces.select(*dims, unit.step(F.col("_end"), 1).alias(POINT), F.lit(-1).alias(weight))
    return plus.unionByName(minus)


def _distinct_pairs(source: MetricSource, dims: list[str],
                    unit: PointUnit = PointUnit("day")) -> tuple[DataFrame, DataFrame]:
    """(dims, customer_key, P) for buyers with a key, and (dims, P) for every order."""
    orders = _timed_orders(source, unit)
    keys = [POINT, "customer_key"] + (["order_key"] if _needs_order_key(dims) else [])
    base = orders.select(*keys).distinct()
    if dims:
        base = _attach_order_dimensions(base, source, dims)
    tagged = base.select(*dims, "customer_key", POINT)
    buyers = tagged.where(F.col("customer_key").isNotNull()).distinct()
    present = tagged.select(*dims, POINT).distinct()
    return buyers, present


def rolling_distinct_customers(source: MetricSource, window: str, name: str,
                               grain: str = "day", dimensions=(), start=None, end=None,
                               spine_start=SPINE_START, spine_end=SPINE_END) -> DataFrame:
    """Exact distinct ordering buyers in a trailing week or calendar month, per point.

    One row per point (per group) whose window holds an order; orders without
    a buyer key make the row exist but add no buyer.
    """
    unit = _unit_for(grain)
    dims = list(dimensions)
    first, last = unit.bounds(spine_start, spine_end)
    buyers, present = _distinct_pairs(source, dims, unit)
    changes = (_coverage_changes(buyers, ["customer_key"], dims, window, "_dc", unit)
               .withColumn("_dp", F.lit(0))
               .unionByName(_coverage_changes(present, [], dims, window, "_dp", unit)
                            .withColumn("_dc", F.lit(0))))
    per_point = changes.groupBy(*dims, POINT).agg(F.sum("_dc").alias("_dc"), F.sum("_dp").alias("_dp"))
    w = (Window.partitionBy(*dims) if dims else Window.partitionBy()).orderBy(POINT)
    acc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = per_point.select(*dims, POINT, F.sum("_dc").over(acc).alias("_count"),
                              F.sum("_dp").over(acc).alias("_present"),
                              F.lead(POINT).over(w).alias("_next"))
    segments = levels.where((F.col("_present") > 0) & F.col("_next").isNotNull())
    points = segments.select(*dims, "_count", F.explode(
        unit.sequence(F.col(POINT), unit.step(F.col("_next"), -1))).alias(POINT))
    points = points.where((F.col(POINT) >= first) & (F.col(POINT) <= last))
    points = _trim(points, start, end, unit)
    out, tname = _period_points(points, grain)
    return out.select(tname, *dims, F.col("_count").cast("bigint").alias(name))


def weekly_customers(source: MetricSource, grain: str = "day", dimensions=(), **kw) -> DataFrame:
    """Distinct ordering buyers in the trailing seven days."""
    return rolling_distinct_customers(source, "week", "weekly_customers", grain, dimensions, **kw)


def monthly_customers(source: MetricSource, grain: str = "day", dimensions=(), **kw) -> DataFrame:
    """Distinct ordering buyers in the trailing calendar month."""
    return rolling_distinct_customers(source, "month", "monthly_customers", grain, dimensions, **kw)


# Sketch size for approximate distinct counts: 2^14 registers, about 0.8% relative error.
HLL_LG_CONFIG_K = 14


def approx_weekly_customers(source: MetricSource, dimensions=(), spine_start=SPINE_START,
                            spine_end=SPINE_END, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Approximate distinct buyers in the trailing seven days, per calendar day.

    One HyperLogLog sketch of buyer keys per (group, D); each sketch is sent to
    the seven days whose window holds D and merged there.  Only sketches move,
    so the shuffle is bounded by days times groups.
    """
    dims = list(dimensions)
    first, last = _spine_bounds(spine_start, spine_end)
    orders = _timed_orders(source)
    if dims:
        needs_order = any(_split_dimension(d)[0] == "customer_order" for d in dims)
        keys = [POINT, "customer_key"] + (["order_key"] if needs_order else [])
        base = orders.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        base = _attach_order_dimensions(base, source, dims)
    else:
        base = orders.select(POINT, "customer_key", F.lit(1).alias("_n"))
    daily = base.groupBy(*dims, POINT).agg(
        F.hll_sketch_agg("customer_key", lg_config_k).alias("_sketch"),
        F.sum("_n").alias("_n"))
    spread = daily.select(*dims, "_sketch", "_n",
                          F.explode(F.sequence(F.col(POINT), F.date_add(F.col(POINT), 6))).alias(POINT))
    merged = spread.groupBy(*dims, POINT).agg(F.hll_union_agg("_sketch", True).alias("_sketch"),
                                            F.sum("_n").alias("_n"))
    out = merged.where((F.col("_n") > 0) & (F.col(POINT) >= F.lit(first)) & (F.col(POINT) <= F.lit(last)))
    return out.select(F.col(POINT).alias("metric_time__day"), *dims,
                      F.hll_sketch_estimate("_sketch").cast("double").alias("approx_weekly_customers"))


def approx_total_customers_by_month(source: MetricSource, dimensions=(),
                                    relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering buyers per month of order time (HyperLogLog++)."""
    dims = list(dimensions)
    orders = source.fct_orders
    month = time_bucket(F.col("order_time"), "month").alias("metric_time__month")
    if dims:
        base = orders.groupBy(month, "customer_key", "order_key").agg(F.count(F.lit(1)).alias("_n"))
        base = _attach_order_dimensions(base, source, dims)
        grouped = base.groupBy("metric_time__month", *dims)
    else:
        grouped = orders.groupBy(month)
    return grouped.agg(F.approx_count_distinct("customer_key", relative_sd).cast("double")
                       .alias("approx_customers"))


def profit_by_period(source: MetricSource, grain: str, dimensions=()) -> DataFrame:
    """Gross order revenue (orders with an order time) minus supplier cost, per period."""
    frame = metric_frame(source, ["total_revenue", "total_expense", "total_profit"], grain,
                         dimensions)
    return frame.where(F.col(time_column_name(grain)).isNotNull())


def year_over_year(frame: DataFrame, time_col: str, group_cols: list[str], value: str,
                   months: int = 12) -> DataFrame:
    """Pair each period's ``value`` with that of the period ``months`` earlier.

    Periods are looked up by calendar, not by position, so gaps are respected.
    One row per period where the current or the prior value exists; columns
    time, groups, ``_current``, ``_prior``.
    """
    current = frame.select(time_col, *group_cols, F.col(value).alias("_current"))
    prior = frame.select(F.add_months(F.col(time_col), months).alias(time_col), *group_cols,
                         F.col(value).alias("_prior"))
    return full_join_on_groups(current, prior, [time_col, *group_cols])


def _yoy(source: MetricSource, grain: str, dimensions) -> DataFrame:
    if grain not in ("month", "quarter", "year"):
        raise MetricQueryError("year-over-year needs a month, quarter or year grain")
    dims = list(dimensions)
    tname = time_column_name(grain)
    return year_over_year(profit_by_period(source, grain, dims), tname, dims, "total_profit")


def total_profit_yoy_difference(source: MetricSource, grain: str = "month", dimensions=()) -> DataFrame:
    """Profit minus the profit of the same period a year earlier."""
    dims = list(dimensions)
    paired = _yoy(source, grain, dims)
    return paired.select(time_column_name(grain), *dims,
                         (F.col("_current") - F.col("_prior")).alias("total_profit_yoy_difference"))


def yoy_pct_change(current: Column, prior: Column) -> Column:
    """(current - prior) / prior * 100 as a double; NULL when prior is 0 or either is NULL."""
    return F.when(prior != 0, (current - prior).cast("double") / prior.cast("double") * 100.0)


def total_profit_yoy_pct_change(source: MetricSource, grain: str = "month", dimensions=()) -> DataFrame:
    """Percent change of profit against the same period a year earlier."""
    dims = list(dimensions)
    paired = _yoy(source, grain, dims)
    return paired.select(time_column_name(grain), *dims,
                         yoy_pct_change(F.col("_current"), F.col("_prior"))
                         .alias("total_profit_yoy_pct_change"))


def profit_yoy(source: MetricSource, grain: str = "month", dimensions=()) -> DataFrame:
    """Both year-over-year profit measures side by side."""
    dims = list(dimensions)
    paired = _yoy(source, grain, dims)
    return paired.select(time_column_name(grain), *dims,
                         (F.col("_current") - F.col("_prior")).alias("total_profit_yoy_difference"),
                         yoy_pct_change(F.col("_current"), F.col("_prior"))
                         .alias("total_profit_yoy_pct_change"))


def metric_yoy(source: MetricSource, metric: str, grain: str = "month", dimensions=()) -> DataFrame:
    """Any metric against the same period a year earlier: difference and percent change.

    Periods without a time (orders with no order time) are left out; current
    and prior are paired by calendar within each group, NULL matching NULL.
    """
    if grain not in ("month", "quarter", "year"):
        raise MetricQueryError("year-over-year needs a month, quarter or year grain")
    dims = list(dimensions)
    tname = time_column_name(grain)
    frame = metric_frame(source, [metric], grain, dims).where(F.col(tname).isNotNull())
    paired = year_over_year(frame, tname, dims, metric)
    return paired.select(tname, *dims,
                         (F.col("_current") - F.col("_prior")).alias(f"{metric}_yoy_difference"),
                         yoy_pct_change(F.col("_current"), F.col("_prior"))
                         .alias(f"{metric}_yoy_pct_change"))
