"""Saved metric queries stored as tables in the metrics schema.

Each export computes its metric query and fully replaces a stored table.  The
daily sales export also serves as a cache: while the stored copy was computed
from the same input files, a repeated request reads it instead of recomputing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.operators import metrics, windows
from salesmart.plans.models import Models
from salesmart.sources import sinks

METRICS_SCHEMA = "aa_metrics"
FINGERPRINT_PROPERTY = "salesmart.input_fingerprint"


# Raise this when the exported metric's definition changes, so older stored copies are not served.
EXPORT_VERSION = 2


def input_fingerprint(models: Models) -> str | None:
    """Digest of the files behind every source, to tell whether a stored result is current."""
    version = models.sources.version()
    return version and f"{EXPORT_VERSION}:{version}"


def _store(frame: DataFrame, name: str, location: str, fingerprint: str | None = None) -> DataFrame:
    spark = frame.sparkSession
    table = sinks.materialize_table(frame, name, f"{location}/{name}", database=METRICS_SCHEMA)
    if fingerprint:
        spark.sql(f"ALTER TABLE `{METRICS_SCHEMA}`.`{name}` SET TBLPROPERTIES "
                  f"('{FINGERPRINT_PROPERTY}' = '{fingerprint}')")
    return table


def _cached(models: Models, name: str, fingerprint: str) -> DataFrame | None:
    spark = models.spark
    if not spark.catalog.tableExists(f"{METRICS_SCHEMA}.{name}"):
        return None
    props = {r.key: r.value for r in
             spark.sql(f"SHOW TBLPROPERTIES `{METRICS_SCHEMA}`.`{name}`").collect()}
    if props.get(FINGERPRINT_PROPERTY) != fingerprint:
        return None
    return spark.table(f"`{METRICS_SCHEMA}`.`{name}`")


def sales_metrics_by_region(models: Models) -> DataFrame:
    """Daily gross order revenue, supplier expense and profit (no region is applied)."""
    return metrics.metric_frame(models, ["total_revenue", "total_expense", "total_profit"], "day")


def export_sales_metrics_by_region(models: Models, location: str, refresh: bool = False) -> DataFrame:
    """Store daily revenue, expense and profit as aa_metrics.sales_metrics_by_region.

    A repeated request over the same input files is served from the stored table.
    """
    fingerprint = input_fingerprint(models)
    if fingerprint and not refresh:
        cached = _cached(models, "sales_metrics_by_region", fingerprint)
        if cached is not None:
            return cached
    return _store(sales_metrics_by_region(models), "sales_metrics_by_region", location, fingerprint)


def export_cumulative_revenue(models: Models, location: str) -> DataFrame:
    """Store trailing twelve-month revenue per day as aa_metrics.cumulative_revenue."""
    return _store(windows.cumulative_revenue_ttm(models, "day"), "cumulative_revenue", location)


PROFIT_DIMENSIONS = ("customer__customer_region", "customer__customer_nation",
                     "customer__customer_market_segment")


def export_profit_yoy_by_month(models: Models, location: str) -> DataFrame:
    """Store year-over-year profit by month and buyer region, nation and segment
    as aa_metrics.profit_yoy_by_month."""
    frame = windows.profit_yoy(models, "month", PROFIT_DIMENSIONS)
    return _store(frame, "profit_yoy_by_month", location)
