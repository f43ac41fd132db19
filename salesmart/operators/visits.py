"""Visits of users, told apart by gaps between their events, and how far each visit got."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import ntz_literal


def visit_funnel(events: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Per day, visits that began and those that went from viewing to clicking to buying.

    An event more than ``gap_hours`` after the user's previous one begins a new visit.  A click counts if it is later
    than a view of the visit, and a purchase if it is later than such a click.  Events without a user or time are left out.

    Events of a user within one time slot as long as the gap belong to one visit, whatever lies between them.  So events
    are first summed up per user and slot, and only slots are put in order: a user with very many events has no more slots
    than anyone else.
    """
    gap = int(gap_hours * 3_600_000_000)
    at = F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), F.col("ts").cast("timestamp_ntz"))
    steps = (events.where("user_id is not null and ts is not null")
             .select("user_id", at.alias("at"), F.floor(at / F.lit(gap)).alias("slot"), "event_type"))

    def times(kind: str):
        return F.when(F.col("event_type") == kind, F.col("at"))

    slots = steps.groupBy("user_id", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min(times("view")).alias("view"),
        F.min(times("click")).alias("click"), F.max(times("purchase")).alias("purchase"))
    # A slot's first click may precede its first view, so the first one after that view is needed too.
    later = (steps.where("event_type = 'click'").join(slots.select("user_id", "slot", "view"), ["user_id", "slot"]).where("at > view")
             .groupBy("user_id", "slot").agg(F.min("at").alias("later_click")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    visits = (slots.join(later, ["user_id", "slot"], "left").withColumn("begins", begins.cast("int"))
              .withColumn("visit", F.sum("begins").over(in_order)).groupBy("user_id", "visit")
              .agg(F.min("first").alias("first"), F.min("view").alias("view"), F.max("purchase").alias("purchase"),
                   F.flatten(F.collect_list(F.array("click", "later_click"))).alias("clicks"))
              .withColumn("click", F.array_min(F.filter("clicks", lambda c: c > F.col("view")))))
    return (visits.groupBy(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("first") / 86_400_000_000).cast("int")).alias("visit_day"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count("view").alias("viewed"), F.count("click").alias("clicked"),
                 F.count_if(F.col("purchase") > F.col("click")).alias("purchased")))
