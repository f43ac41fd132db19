"""Dense calendars of days and hours, the points at which running metrics are evaluated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import ntz_literal

SPINE_START = "1990-01-01"
SPINE_END = "2027-01-01"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def spine_days(start: str | dt.date = SPINE_START, end: str | dt.date = SPINE_END) -> int:
    return (_as_date(end) - _as_date(start)).days


def time_spine_daily(spark: SparkSession, start: str | dt.date = SPINE_START,
                     end: str | dt.date = SPINE_END) -> DataFrame:
    """One row per day from ``start`` up to ``end`` (excluded), column date_day."""
    first = _as_date(start)
    return (spark.range(spine_days(start, end))
            .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day")))


def time_spine_hourly(spark: SparkSession, start: str | dt.date = SPINE_START,
                      end: str | dt.date = SPINE_END) -> DataFrame:
    """One row per hour from ``start`` 00:00 up to ``end`` 00:00 (excluded), column date_hour."""
    first = dt.datetime.combine(_as_date(start), dt.time())
    return (spark.range(spine_days(start, end) * 24)
            .select(F.timestamp_add("HOUR", F.col("id"), ntz_literal(first))
                    .alias("date_hour")))
