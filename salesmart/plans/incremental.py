"""Keeping the stored line fact current by merging only what was loaded since the last run.

The line fact joins lines, orders and the enriched offer table
(offer x part x supplier).  When every input only gains rows, the new fact is
the old fact plus three disjoint parts:

* new lines (loaded after the last run) with all orders, joined to all offers;
* earlier lines with newly loaded orders, joined to all offers;
* earlier lines with earlier orders, joined to the offer rows that are new.

New lines and orders are told apart by their load time against the load time
the last run reached in each table.  Offers, parts and suppliers carry no load
time, so each run stores the offer columns it used, and the new offer rows are
the bag difference between today's and that snapshot.  Earlier lines are cut
down to the pairs newly on offer before they meet their orders.  Each merge writes its
rows as a new batch folder, merges small batches from time to time, and then
commits a one-file record listing the batches, the load times reached and the offer snapshot; readers and later runs
only follow committed records, so a run cut short is simply redone and no
batch is ever counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.columns import ntz_literal
from salesmart.operators import intermediate, marts, staging
from salesmart.sources import sinks
from salesmart.sources.scan import Sources

COMMIT_SCHEMA = ("run bigint, lines_reached timestamp_ntz, orders_reached timestamp_ntz, "
                 "batches array<string>, offers string")


def _latest_commit(spark: SparkSession, location: str):
    try:
        rows = (spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(f"{location}/_commits").orderBy(F.col("run").desc()).limit(1).collect())
    except AnalysisException:
        return None
    return rows[0] if rows else None


def enriched_offers(sources: Sources) -> DataFrame:
    """The columns of the enriched offers that the line fact reads."""
    offers = intermediate.part_suppliers(staging.stg_parts(sources.catalog_parts),
                                         staging.stg_part_suppliers(sources.supply_offers),
                                         staging.stg_suppliers(sources.supplier_firms))
    return offers.select("part_key", "supplier_key", "cost", "nation_key")


def loaded_after(mark: dt.datetime | None) -> Column:
    """Whether a row was loaded after ``mark``; rows without a load time were there before."""
    loaded = F.col("loaded_at")
    return loaded.isNotNull() if mark is None else F.coalesce(loaded > ntz_literal(mark), F.lit(False))


def facts_from_staged(staged_lines: DataFrame, orders: DataFrame, offers: DataFrame) -> DataFrame:
    """Line-fact rows of already staged lines, raw order headers and enriched offers."""
    items = intermediate.order_items(staging.stg_orders(orders), staged_lines)
    return marts.fct_order_items(items, offers)


def facts_of_new_offers(staged_lines: DataFrame, orders: DataFrame, added: DataFrame) -> DataFrame:
    """Line-fact rows that ``added`` offer rows bring: only lines of their pairs meet the orders."""
    wanted = staged_lines.join(added.select("part_key", "supplier_key"), ["part_key", "supplier_key"], "left_semi")
    return facts_from_staged(wanted, orders, added)


def _reached(table: DataFrame, before: dt.datetime | None = None) -> dt.datetime | None:
    """Greatest load time in ``table``, or ``before`` if that is later."""
    return max(filter(None, [table.agg(F.max("loaded_at")).first()[0], before]), default=None)


def stored_facts(spark: SparkSession, location: str) -> DataFrame | None:
    """The line fact as of the latest committed merge, or None before the first run."""
    commit = _latest_commit(spark, location)
    if commit is None:
        return None
    return spark.read.parquet(*commit.batches)


def merge_fct_order_items(spark: SparkSession, sources: Sources, location: str) -> DataFrame:
    """Bring the line fact stored under ``location`` up to date with ``sources``.

    The first run builds it in full.  Returns the stored fact after the merge.
    """
    commit = _latest_commit(spark, location)
    offers_now = enriched_offers(sources)
    lines, orders = sources.order_lines, sources.order_headers
    if commit is None:
        delta = facts_from_staged(staging.stg_line_items(lines), orders, offers_now)
        batches: list[str] = []
        run = 1
        reached = [_reached(lines), _reached(orders)]
    else:
        new_line, new_order = loaded_after(commit.lines_reached), loaded_after(commit.orders_reached)
        new_lines, old_lines = (staging.stg_line_items(lines.where(c)) for c in (new_line, ~new_line))
        added = offers_now.exceptAll(spark.read.parquet(commit.offers))
        delta = (facts_from_staged(new_lines, orders, offers_now)
                 .unionByName(facts_from_staged(old_lines, orders.where(new_order), offers_now))
                 .unionByName(facts_of_new_offers(old_lines, orders.where(~new_order), added)))
        batches = list(commit.batches)
        run = commit.run + 1
        reached = [_reached(lines, commit.lines_reached), _reached(orders, commit.orders_reached)]
    batches = sinks.add_batch(delta, f"{location}/batches", batches)
    offers_path = sinks.write_version(offers_now, f"{location}/offers")
    record = spark.createDataFrame([(run, *reached, batches, offers_path)],
                                   COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(sinks.new_version_path(f"{location}/_commits"))
    return stored_facts(spark, location)
