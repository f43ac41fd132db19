"""Bag comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_df, duck_rows, columns=None):
    got_rows = [tuple(r) for r in spark_df.collect()]
    got = normalise(got_rows)
    want = normalise(duck_rows)
    missing = want - got
    surplus = got - want
    assert not missing and not surplus, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(surplus.values())} surplus, e.g. {list(surplus)[:3]}")
