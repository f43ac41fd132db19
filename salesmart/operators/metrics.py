"""Business metrics sliced by time grain and by dimensions.

Two facts carry the metrics: the order fact (``orders``, default time
``order_time`` at hour grain, plus ``order_month``) and the line fact
(``lines``, default time ``order_date`` at day grain).  Dimensions are reached
from a fact through many-to-one entity links and are named
``entity__dimension``:

* ``customer`` (customer_key -> buyer dimension): region, nation, market segment,
  balance segment;
* ``supplier`` (supplier_key -> supplier dimension): nation, region, balance band;
  lines only;
* ``customer_order`` (order_key -> order fact): status, priority, clerk, month.

A fact is aggregated on its own before it meets a dimension: it is first
summed per (time bucket, entity key), which collapses hot keys map-side, then
the much smaller partial result is joined to the dimension and summed again.
A buyer key listed k times in the dimension counts its facts k times, as a
plain join would.  Metrics of both facts are aggregated separately and put side
by side with a full outer join on the shared groups, so a group missing on one
side gives NULL there, not 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from salesmart.functions.columns import (customer_balance_segment, grain_rank, month_start_ntz,
                                         supplier_account_balance, time_bucket)
from salesmart.operators.intermediate import OF_ORDER


class MetricSource(Protocol):
    """What the metrics read: the two facts and the two dimensions."""

    fct_orders: DataFrame
    fct_order_items: DataFrame
    dim_customers: DataFrame
    dim_suppliers: DataFrame


@dataclass(frozen=True)
class Metric:
    name: str
    kind: str  # sum, count, count_true, average, count_distinct, ratio or difference
    fact: str | None = None  # orders or lines; None for metrics built from others
    column: str | None = None
    inputs: tuple[str, ...] = ()


METRICS: dict[str, Metric] = {m.name: m for m in (
    Metric("total_expense", "sum", "lines", "supplier_cost"),
    Metric("total_supplier_revenue", "sum", "lines", "net_item_sales_amount"),
    Metric("total_supplier_gross_revenue", "sum", "lines", "gross_item_sales_amount"),
    Metric("total_items_sold", "sum", "lines", "quantity"),
    Metric("total_gross_sales", "sum", "lines", "gross_item_sales_amount"),
    Metric("average_gross_sales", "average", "lines", "gross_item_sales_amount"),
    Metric("average_items_per_sale", "ratio", inputs=("total_items_sold", "total_gross_sales")),
    Metric("total_revenue", "sum", "orders", "gross_item_sales_amount"),
    Metric("total_customers", "count_distinct", "orders", "customer_key"),
    Metric("total_revenue_1", "sum", "orders", "gross_item_sales_amount"),
    Metric("total_customers_1", "count_distinct", "orders", "customer_key"),
    Metric("order_count", "sum", "orders", "order_count"),
    Metric("average_revenue_per_customer", "ratio", inputs=("total_revenue", "total_customers")),
    Metric("returned_lines", "count_true", "lines", "is_return"),
    Metric("keyed_lines", "count", "lines", "order_item_key"),
    Metric("return_rate", "ratio", inputs=("returned_lines", "keyed_lines")),
    Metric("total_profit", "difference", inputs=("total_revenue", "total_expense")),
)}


@dataclass(frozen=True)
class TimeDimension:
    column: str
    grain: str  # finest grain the column supports
    keep_as_is: bool = False  # already at its grain: output the column unchanged


FACT_TIMES: dict[str, dict[str, TimeDimension]] = {
    "orders": {"order_time": TimeDimension("order_time", "hour"),
               "order_month": TimeDimension("order_month", "month", keep_as_is=True)},
    "lines": {"order_date": TimeDimension("order_date", "day")},
}
DEFAULT_TIME = {"orders": "order_time", "lines": "order_date"}

# Entity links from each fact: entity -> fact column holding its key.  The order
# fact is itself the customer_order entity.
FACT_LINKS: dict[str, dict[str, str | None]] = {
    "orders": {"customer_order": None, "customer": "customer_key"},
    "lines": {"customer_order": "order_key", "customer": "customer_key",
              "supplier": "supplier_key"},
}
ENTITY_KEYS = {"customer": "customer_key", "supplier": "supplier_key", "customer_order": "order_key"}


def _customer_dims(d: DataFrame) -> dict[str, Column]:
    return {"customer_region": d["region"], "customer_nation": d["nation"],
            "customer_market_segment": d["market_segment"],
            "customer_balance_segment": customer_balance_segment(d["account_balance"])}


def _supplier_dims(d: DataFrame) -> dict[str, Column]:
    return {"supplier_nation": d["nation"], "supplier_region": d["region"],
            "supplier_account_balance": supplier_account_balance(d["account_balance"])}


def _order_dims(d: DataFrame, prefix: str = "") -> dict[str, Column]:
    return {"order_status_code": d[f"{prefix}status_code"], "order_priority_code": d[f"{prefix}priority_code"],
            "clerk_on_order": d[f"{prefix}clerk_name"], "order_month": month_start_ntz(d[f"{prefix}order_time"])}


DIMENSIONS = {
    "customer": ("customer_region", "customer_nation", "customer_market_segment",
                 "customer_balance_segment"),
    "supplier": ("supplier_nation", "supplier_region", "supplier_account_balance"),
    "customer_order": ("order_status_code", "order_priority_code", "clerk_on_order", "order_month"),
}


class MetricQueryError(ValueError):
    """A metric request the semantic model cannot answer."""


def _split_dimension(name: str) -> tuple[str, str]:
    entity, _, dim = name.partition("__")
    if entity not in DIMENSIONS or dim not in DIMENSIONS[entity]:
        raise MetricQueryError(f"unknown dimension {name!r}")
    return entity, dim


def _entity_table(source: MetricSource, entity: str) -> tuple[DataFrame, dict[str, Column]]:
    if entity == "customer":
        d = source.dim_customers
        return d, _customer_dims(d)
    if entity == "supplier":
        d = source.dim_suppliers
        return d, _supplier_dims(d)
    # For a stored line fact, order attributes come from the order header: every line in the line
    # fact has its order there, so this equals the order fact without re-aggregating lines.
    d = getattr(source, "stg_orders", None)
    if d is None:
        d = source.fct_orders
    return d, _order_dims(d)


def _fact_frame(source: MetricSource, fact: str) -> DataFrame:
    return source.fct_orders if fact == "orders" else source.fct_order_items


def base_metrics(names) -> list[Metric]:
    """The fact-level metrics that ``names`` are computed from, in first-use order."""
    out: list[Metric] = []

    def visit(name: str):
        if name not in METRICS:
            raise MetricQueryError(f"unknown metric {name!r}")
        metric = METRICS[name]
        if metric.fact is None:
            for part in metric.inputs:
                visit(part)
        elif metric not in out:
            out.append(metric)

    for name in names:
        visit(name)
    return out


def time_column_name(grain: str) -> str:
    return f"metric_time__{grain}"


def _sum_type(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    if isinstance(dtype, DecimalType):
        return DecimalType(min(38, dtype.precision + 10), dtype.scale)
    if isinstance(dtype, IntegralType):
        return "bigint"
    return "double"


def _resolve_time(fact: str, grain: str | None, time_dimension: str | None):
    if grain is None:
        return None
    name = time_dimension or DEFAULT_TIME[fact]
    if name not in FACT_TIMES[fact]:
        raise MetricQueryError(f"fact {fact} has no time dimension {name!r}")
    tdim = FACT_TIMES[fact][name]
    if grain_rank(grain) < grain_rank(tdim.grain):
        raise MetricQueryError(
            f"grain {grain!r} is finer than {fact} time {name!r} ({tdim.grain})")
    if tdim.keep_as_is and grain != tdim.grain:
        raise MetricQueryError(f"time dimension {name!r} only has grain {tdim.grain!r}")
    col = F.col(tdim.column) if tdim.keep_as_is else time_bucket(F.col(tdim.column), grain)
    return col.alias(time_column_name(grain))


def aggregate_fact(source: MetricSource, fact: str, metrics: list[Metric], grain: str | None,
                   dimensions: tuple[str, ...], time_dimension: str | None = None) -> DataFrame:
    """Aggregate metrics of one fact by time grain and dimensions.

    Output: the time column (if a grain is given), the dimension columns in
    order, then one column per metric.
    """
    fact_df = _fact_frame(source, fact)
    time_col = _resolve_time(fact, grain, time_dimension)
    group_names = ([time_column_name(grain)] if grain else []) + list(dimensions)

    own: dict[str, Column] = {}
    joins: dict[str, list[tuple[str, str]]] = {}
    of_order = fact == "lines" and any(_split_dimension(name)[0] == "customer_order" for name in dimensions)
    with_order = getattr(source, "lines_with_order", None) if of_order else None
    if with_order is not None:
        fact_df = with_order
    for name in dimensions:
        entity, dim = _split_dimension(name)
        if entity == "customer_order" and with_order is not None:
            own[name] = _order_dims(with_order, OF_ORDER)[dim]
            continue
        if entity not in FACT_LINKS[fact]:
            raise MetricQueryError(
                f"{name} is not reachable from the {fact} fact through many-to-one links")
        link = FACT_LINKS[fact][entity]
        if link is None:
            own[name] = _entity_table(source, entity)[1][dim]
        else:
            joins.setdefault(entity, []).append((name, dim))

    distinct_cols = sorted({m.column for m in metrics if m.kind == "count_distinct"})
    link_cols = [FACT_LINKS[fact][e] for e in joins]
    keys = ([time_col] if time_col is not None else []) + [c.alias(n) for n, c in own.items()]
    keys += [F.col(c) for c in sorted(set(link_cols) | set(distinct_cols))]

    partial_aggs = {}
    for m in metrics:
        if m.kind in ("sum", "average"):
            partial_aggs[f"_sum_{m.column}"] = F.sum(m.column)
        if m.kind in ("average", "count"):
            partial_aggs[f"_cnt_{m.column}"] = F.count(m.column)
        if m.kind == "count_true":
            partial_aggs[f"_true_{m.column}"] = F.count_if(F.col(m.column))
    if not partial_aggs:
        partial_aggs["_rows"] = F.count(F.lit(1))

    if joins:
        # Sum per (time, entity keys) first; only this partial result is joined.
        frame = fact_df.groupBy(*keys).agg(*[c.alias(n) for n, c in partial_aggs.items()])
        for entity, dims in joins.items():
            table, dim_cols = _entity_table(source, entity)
            key = ENTITY_KEYS[entity]
            link = FACT_LINKS[fact][entity]
            side = table.select(table[key].alias(f"_key_{entity}"),
                                *[dim_cols[dim].alias(name) for name, dim in dims])
            frame = frame.join(side, frame[link] == side[f"_key_{entity}"], "left")
        final = {}
        for m in metrics:
            if m.kind in ("sum", "average"):
                final[f"_sum_{m.column}"] = F.sum(f"_sum_{m.column}")
            if m.kind in ("average", "count"):
                final[f"_cnt_{m.column}"] = F.sum(f"_cnt_{m.column}")
            if m.kind == "count_true":
                final[f"_true_{m.column}"] = F.sum(f"_true_{m.column}")
            if m.kind == "count_distinct":
                final[f"_dst_{m.column}"] = F.count_distinct(m.column)
        if not final:
            final["_rows"] = F.sum("_rows")
        agg = frame.groupBy(*group_names).agg(*[c.alias(n) for n, c in final.items()])
    else:
        direct = {}
        for m in metrics:
            if m.kind in ("sum", "average"):
                direct[f"_sum_{m.column}"] = F.sum(m.column)
            if m.kind in ("average", "count"):
                direct[f"_cnt_{m.column}"] = F.count(m.column)
            if m.kind == "count_true":
                direct[f"_true_{m.column}"] = F.count_if(F.col(m.column))
            if m.kind == "count_distinct":
                direct[f"_dst_{m.column}"] = F.count_distinct(m.column)
        keyed = ([time_col] if time_col is not None else []) + [c.alias(n) for n, c in own.items()]
        if not direct:
            direct["_rows"] = F.count(F.lit(1))
        grouped = fact_df.groupBy(*keyed) if keyed else fact_df.groupBy()
        agg = grouped.agg(*[c.alias(n) for n, c in direct.items()])

    values = []
    for m in metrics:
        if m.kind == "sum":
            values.append(F.col(f"_sum_{m.column}").cast(_sum_type(fact_df, m.column)).alias(m.name))
        elif m.kind == "average":
            values.append(_safe_ratio(F.col(f"_sum_{m.column}"), F.col(f"_cnt_{m.column}"))
                          .alias(m.name))
        elif m.kind == "count":
            values.append(F.col(f"_cnt_{m.column}").cast("bigint").alias(m.name))
        elif m.kind == "count_true":
            values.append(F.col(f"_true_{m.column}").cast("bigint").alias(m.name))
        else:
            values.append(F.col(f"_dst_{m.column}").cast("bigint").alias(m.name))
    return agg.select(*group_names, *values)


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; NULL when the denominator is 0 or NULL."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def _finish(frame: DataFrame, group_names: list[str], names) -> DataFrame:
    """Compute ratio and difference metrics, and order the output columns."""
    out = []
    for name in names:
        metric = METRICS[name]
        if metric.kind == "ratio":
            out.append(_safe_ratio(F.col(metric.inputs[0]), F.col(metric.inputs[1])).alias(name))
        elif metric.kind == "difference":
            out.append((F.col(metric.inputs[0]) - F.col(metric.inputs[1])).alias(name))
        else:
            out.append(F.col(name))
    return frame.select(*group_names, *out)


def metric_frame(source: MetricSource, metrics, grain: str | None = None,
                 dimensions=(), time_dimension: str | None = None) -> DataFrame:
    """Metrics by an optional time grain and dimensions, facts aggregated separately.

    ``metrics`` are metric names, ``grain`` one of hour, day, week, month,
    quarter, year (None for no time), ``dimensions`` names like
    ``customer__customer_region``.  Output columns: ``metric_time__<grain>``,
    the dimensions, then the metrics in the order asked.
    """
    names = list(metrics)
    dimensions = tuple(dimensions)
    group_names = ([time_column_name(grain)] if grain else []) + list(dimensions)
    by_fact: dict[str, list[Metric]] = {}
    for metric in base_metrics(names):
        by_fact.setdefault(metric.fact, []).append(metric)
    frames = [aggregate_fact(source, fact, ms, grain, dimensions,
                             time_dimension if len(by_fact) == 1 else None)
              for fact, ms in by_fact.items()]
    combined = frames[0]
    for other in frames[1:]:
        combined = full_join_on_groups(combined, other, group_names)
    return _finish(combined, group_names, names)


def full_join_on_groups(left: DataFrame, right: DataFrame, group_names: list[str]) -> DataFrame:
    """Full outer join on group columns, NULL matching NULL, keys coalesced.

    Without group columns both sides are single-row totals; they are stacked and
    folded into one row by an aggregate, so no join is planned.
    """
    if not group_names:
        types = {f.name: f.dataType for f in left.schema.fields + right.schema.fields}
        names = left.columns + [c for c in right.columns if c not in left.columns]

        def padded(df):
            return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c)
                               for c in names])
        stacked = padded(left).unionByName(padded(right))
        return stacked.agg(*[F.max(c).alias(c) for c in names])
    lhs = left.select(*[F.col(c).alias(f"_l_{c}") if c in group_names else F.col(c)
                        for c in left.columns])
    rhs = right.select(*[F.col(c).alias(f"_r_{c}") if c in group_names else F.col(c)
                         for c in right.columns])
    cond = None
    for c in group_names:
        term = lhs[f"_l_{c}"].eqNullSafe(rhs[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = lhs.join(rhs, cond, "full")
    keys = [F.coalesce(joined[f"_l_{c}"], joined[f"_r_{c}"]).alias(c) for c in group_names]
    rest = [c for c in left.columns if c not in group_names] + \
           [c for c in right.columns if c not in group_names]
    return joined.select(*keys, *rest)
