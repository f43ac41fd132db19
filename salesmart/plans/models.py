"""The model graph: every staging, intermediate, core, aggregate and calendar model
built lazily from the eight sources, with its layer and upstream models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import intermediate, marts, reports, spines, staging
from salesmart.sources.scan import Sources, read_sources


@dataclass(frozen=True)
class ModelSpec:
    name: str
    layer: str
    upstream: tuple[str, ...]
    stored: bool  # a table (True) or a view (False)
    sort_by: tuple[str, ...] = ()


# Models in build order, with the sources or models each reads.
MODEL_SPECS: tuple[ModelSpec, ...] = (
    ModelSpec("stg_customers", "staging", ("buyer_accounts",), False),
    ModelSpec("stg_line_items", "staging", ("order_lines",), False),
    ModelSpec("stg_nations", "staging", ("geo_nations",), False),
    ModelSpec("stg_orders", "staging", ("order_headers",), False),
    ModelSpec("stg_part_suppliers", "staging", ("supply_offers",), False),
    ModelSpec("stg_parts", "staging", ("catalog_parts",), False),
    ModelSpec("stg_regions", "staging", ("geo_regions",), False),
    ModelSpec("stg_suppliers", "staging", ("supplier_firms",), False),
    ModelSpec("order_items", "intermediate", ("stg_orders", "stg_line_items"), False),
    ModelSpec("part_suppliers", "intermediate",
              ("stg_parts", "stg_part_suppliers", "stg_suppliers"), False),
    ModelSpec("customer_flags", "intermediate", ("stg_customers", "stg_orders"), True),
    ModelSpec("customer_tier", "intermediate", ("stg_customers", "stg_orders"), True),
    ModelSpec("dim_customers", "core",
              ("stg_customers", "stg_nations", "stg_regions", "customer_flags"), True,
              ("customer_key",)),
    ModelSpec("dim_parts", "core", ("stg_parts",), True, ("part_key",)),
    ModelSpec("dim_suppliers", "core", ("stg_suppliers", "stg_nations", "stg_regions"), True),
    ModelSpec("fct_order_items", "core", ("order_items", "part_suppliers"), True, ("order_date",)),
    ModelSpec("fct_orders", "core", ("stg_orders", "order_items"), True),
    ModelSpec("monthly_gross_revenue", "aggregates", ("fct_order_items",), True),
    ModelSpec("agg_returned_orders_by_month", "aggregates", ("fct_order_items",), True),
    ModelSpec("agg_ship_modes_pivot", "aggregates", ("fct_order_items",), True, ("order_year",)),
    ModelSpec("time_spine_daily", "utils", (), True),
    ModelSpec("time_spine_hourly", "utils", (), True),
)

SPEC_BY_NAME = {spec.name: spec for spec in MODEL_SPECS}


class Models:
    """Lazily built models over one set of sources.

    Each attribute is a DataFrame whose plan reaches back to the source scans;
    nothing runs until an action.  ``overrides`` replaces a model by a stored
    copy, so later models read the stored table instead of recomputing it.
    """

    def __init__(self, spark: SparkSession, sources: Sources,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.sources = sources
        self._overrides = dict(overrides or {})

    @classmethod
    def from_location(cls, spark: SparkSession, static_location: str,
                      loaded_location: str | None = None) -> Models:
        return cls(spark, read_sources(spark, static_location, loaded_location))

    @property
    def overrides(self) -> dict[str, DataFrame]:
        return dict(self._overrides)

    def _pick(self, name: str, build) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    def get(self, name: str) -> DataFrame:
        if name in SPEC_BY_NAME:
            return getattr(self, name)
        return self.sources.table(name)

    @cached_property
    def stg_customers(self):
        return self._pick("stg_customers", lambda: staging.stg_customers(self.sources.buyer_accounts))

    @cached_property
    def stg_line_items(self):
        return self._pick("stg_line_items", lambda: staging.stg_line_items(self.sources.order_lines))

    @cached_property
    def stg_nations(self):
        return self._pick("stg_nations", lambda: staging.stg_nations(self.sources.geo_nations))

    @cached_property
    def stg_orders(self):
        return self._pick("stg_orders", lambda: staging.stg_orders(self.sources.order_headers))

    @cached_property
    def stg_part_suppliers(self):
        return self._pick("stg_part_suppliers",
                          lambda: staging.stg_part_suppliers(self.sources.supply_offers))

    @cached_property
    def stg_parts(self):
        return self._pick("stg_parts", lambda: staging.stg_parts(self.sources.catalog_parts))

    @cached_property
    def stg_regions(self):
        return self._pick("stg_regions", lambda: staging.stg_regions(self.sources.geo_regions))

    @cached_property
    def stg_suppliers(self):
        return self._pick("stg_suppliers", lambda: staging.stg_suppliers(self.sources.supplier_firms))

    @cached_property
    def order_items(self):
        return self._pick("order_items",
                          lambda: intermediate.order_items(self.stg_orders, self.stg_line_items))

    @cached_property
    def part_suppliers(self):
        return self._pick("part_suppliers", lambda: intermediate.part_suppliers(
            self.stg_parts, self.stg_part_suppliers, self.stg_suppliers))

    @cached_property
    def customer_flags(self):
        return self._pick("customer_flags",
                          lambda: intermediate.customer_flags(self.stg_customers, self.stg_orders))

    @cached_property
    def customer_tier(self):
        return self._pick("customer_tier",
                          lambda: intermediate.customer_tier(self.stg_customers, self.stg_orders))

    @cached_property
    def dim_customers(self):
        return self._pick("dim_customers", lambda: marts.dim_customers(
            self.stg_customers, self.stg_nations, self.stg_regions, self.customer_flags))

    @cached_property
    def dim_parts(self):
        return self._pick("dim_parts", lambda: marts.dim_parts(self.stg_parts))

    @cached_property
    def dim_suppliers(self):
        return self._pick("dim_suppliers", lambda: marts.dim_suppliers(
            self.stg_suppliers, self.stg_nations, self.stg_regions))

    @cached_property
    def fct_order_items(self):
        return self._pick("fct_order_items",
                          lambda: marts.fct_order_items(self.order_items, self.part_suppliers))

    @cached_property
    def lines_with_order(self) -> DataFrame | None:
        """The line fact with attributes of each line's order, or None where a stored table replaces it."""
        if {"order_items", "fct_order_items"} & set(self._overrides):
            return None
        items = intermediate.order_items(self.stg_orders, self.stg_line_items, intermediate.ORDER_ATTRIBUTES)
        return marts.fct_order_items(items, self.part_suppliers)

    @cached_property
    def fct_orders(self):
        return self._pick("fct_orders", lambda: marts.fct_orders(self.stg_orders, self.stg_line_items))

    @cached_property
    def monthly_gross_revenue(self):
        return self._pick("monthly_gross_revenue",
                          lambda: reports.monthly_gross_revenue(self.fct_order_items))

    @cached_property
    def agg_returned_orders_by_month(self):
        return self._pick("agg_returned_orders_by_month",
                          lambda: reports.agg_returned_orders_by_month(self.fct_order_items))

    @cached_property
    def agg_ship_modes_pivot(self):
        return self._pick("agg_ship_modes_pivot",
                          lambda: reports.agg_ship_modes_pivot(self.fct_order_items))

    @cached_property
    def time_spine_daily(self):
        return self._pick("time_spine_daily", lambda: spines.time_spine_daily(self.spark))

    @cached_property
    def time_spine_hourly(self):
        return self._pick("time_spine_hourly", lambda: spines.time_spine_hourly(self.spark))


def upstream_closure(name: str) -> set[str]:
    """Every source and model that ``name`` reads, directly or not."""
    seen: set[str] = set()
    todo = list(SPEC_BY_NAME[name].upstream) if name in SPEC_BY_NAME else []
    while todo:
        item = todo.pop()
        if item in seen:
            continue
        seen.add(item)
        if item in SPEC_BY_NAME:
            todo.extend(SPEC_BY_NAME[item].upstream)
    return seen
