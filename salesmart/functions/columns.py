"""Column helpers shared by the models: keys, money, decoded codes, bands, time grains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text for a NULL key part, so that NULL and a missing part hash differently.
NULL_KEY_PART = "_null_"

MONEY_TYPE = "decimal(16,3)"


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic 32-character hex key: MD5 of the parts joined with '-'."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def money(col: Column) -> Column:
    """Round an exactly computed amount to three decimals, ties away from zero."""
    return col.cast(MONEY_TYPE)


def decode_return_flag(col: Column) -> Column:
    """Raw return flag to 'returned' (R), 'accepted' (A) or 'unknown' (anything else)."""
    return (F.when(col == "R", "returned")
            .when(col == "A", "accepted")
            .otherwise("unknown"))


def decode_line_status(col: Column) -> Column:
    """Raw line status to 'returned' (P), 'billed' (F), 'shipped' (O), else NULL."""
    return (F.when(col == "P", "returned")
            .when(col == "F", "billed")
            .when(col == "O", "shipped"))


def customer_balance_segment(balance: Column) -> Column:
    """Buyer balance band; a NULL balance falls to 'High'."""
    return (F.when(balance < 0, "Bad Debt")
            .when(balance < 2500, "Low")
            .when(balance < 7500, "Medium")
            .otherwise("High"))


def supplier_account_balance(balance: Column) -> Column:
    """Supplier balance band; a NULL balance falls to 'High'."""
    return (F.when(balance < 0, "Negative Balance")
            .when(balance < 5000, "Low")
            .when(balance < 15000, "Medium")
            .otherwise("High"))


def yes_no(condition: Column) -> Column:
    """'Y' where the condition holds, else 'N' (NULL counts as not holding)."""
    return F.when(condition, "Y").otherwise("N")


GRAINS = ("hour", "day", "week", "month", "quarter", "year")


def grain_rank(grain: str) -> int:
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; use one of {', '.join(GRAINS)}")
    return GRAINS.index(grain)


def time_bucket(col: Column, grain: str) -> Column:
    """Start of the ``grain`` period holding each value.

    Hours stay timestamps without zone; days and coarser grains are dates
    (weeks start on Monday).
    """
    grain_rank(grain)
    if grain == "hour":
        return hour_start(col)
    day = col.cast("date")
    if grain == "day":
        return day
    if grain == "week":
        return F.date_trunc("week", day).cast("date")
    return F.trunc(day, grain)


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp-without-zone literal; built from text so no session zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(col: Column) -> Column:
    """A timestamp without zone truncated to its hour, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def month_start_ntz(col: Column) -> Column:
    """A timestamp without zone truncated to the first instant of its calendar month."""
    return F.trunc(col.cast("date"), "month").cast("timestamp_ntz")


def ceil_day(hour: Column) -> Column:
    """First midnight at or after a timestamp, as a date."""
    day = hour.cast("date")
    return F.when(hour == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
