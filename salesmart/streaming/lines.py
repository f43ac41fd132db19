"""Order lines as a stream of arriving Parquet files.

The batch operators are reused on the streaming DataFrame: staging is a per-row
projection applied to the stream, and each micro-batch is priced and joined with
the batch operators.  Progress lives in each query's checkpoint folder and in
commit records, so a restarted query resumes with the next unprocessed file
and never applies a file twice.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from salesmart.operators import staging
from salesmart.plans import incremental
from salesmart.sources import sinks
from salesmart.sources.scan import conform, read_sources
from salesmart.sources.schemas import LOAD_TIME_COLUMN, SOURCE_SCHEMAS

LINE_FILE_SCHEMA = StructType(SOURCE_SCHEMAS["order_lines"].fields
                              + [StructField(LOAD_TIME_COLUMN, TimestampNTZType(), True)])


def line_stream(spark: SparkSession, landing_location: str, file_pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving in ``landing_location``, read with the declared schema.

    ``file_pattern`` names single files or folders of part files."""
    reader = spark.readStream.schema(LINE_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(f"{landing_location}/{file_pattern}"), "order_lines")


def ingest_staged_lines(spark: SparkSession, landing_location: str, table_path: str,
                        checkpoint_path: str, file_pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None, wait: bool = True):
    """Append every arriving line file, staged, to the Parquet table at ``table_path``.

    Runs until the files present at start are processed (available-now trigger).
    Spark's file sink records committed files in the table's metadata log, and
    the checkpoint records consumed source files: a file is applied exactly once
    even across restarts, and readers of ``table_path`` only see committed files.
    Late lines are ordinary rows; nothing is dropped.
    """
    staged = staging.stg_line_items(
        line_stream(spark, landing_location, file_pattern, max_files_per_trigger))
    query = (staged.writeStream.format("parquet").outputMode("append")
             .option("path", table_path).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


# The columns of staged lines that the line fact reads.  Hashed line keys and comments are most of the rest.
FACT_LINE_COLUMNS = (
    "order_key", "part_key", "supplier_key", "is_return", "line_number", "status_code", "ship_date", "commit_date",
    "receipt_date", "ship_mode", "extended_price", "quantity", "discount_percentage", "tax_rate",
)

COMMIT_SCHEMA = ("batch_id bigint, totals string, lines array<string>, "
                 "orders_reached timestamp_ntz, offers string, offers_files string")


def _latest_commit(spark: SparkSession, table_location: str, before: int | None = None):
    """The newest committed state, or the newest one of a micro-batch before ``before``."""
    try:
        commits = (spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                   .parquet(f"{table_location}/_commits"))
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    rows = commits.orderBy(F.col("batch_id").desc(), F.col("totals").desc()).limit(1).collect()
    return rows[0] if rows else None


def latest_result(spark: SparkSession, table_location: str) -> DataFrame | None:
    """Monthly gross revenue as of the latest committed micro-batch, or None before the first."""
    commit = _latest_commit(spark, table_location)
    return spark.read.parquet(commit.totals) if commit else None


def _monthly(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("gross_item_sales_amount").alias("gross_revenue"))


def _add_revenue(spark: SparkSession, static_location: str, orders_location: str | None,
                 table_location: str, batch: DataFrame | None = None, batch_id: int | None = None) -> None:
    """Add a micro-batch of staged lines, and what arrived late for earlier ones, to the monthly totals.

    With L the lines counted so far, O the order headers and P the enriched
    offers as of the previous commit, this adds
      new lines x current headers x current offers
      + L x headers loaded since (load time after the previous commit's) x current offers
      + L x earlier headers x offer rows added since (bag difference with a snapshot),
    so lines that arrived before their order or offer are counted once those
    arrive, and the totals always equal a batch computation over everything seen.
    The last two terms only run when headers or offer tables changed.  New lines
    and offers are stored first and read back with the few columns that revenue
    needs, so a batch is staged once.  Each
    call writes new versions and then one commit record; a replayed batch
    starts again from the commit before it, so nothing is counted twice.
    Without a batch only late arrivals are added, under the number of the last batch.
    """
    prev = _latest_commit(spark, table_location, before=batch_id)
    if batch is None and prev is None:
        return
    sources = read_sources(spark, static_location, orders_location)
    orders = sources.order_headers
    reached = orders.agg(F.max("loaded_at")).first()[0]
    offer_files = sources.version("supply_offers", "catalog_parts", "supplier_firms")
    lines_paths = list(prev.lines) if prev else []
    offers_path = prev.offers if prev else None
    if prev is None or offer_files != prev.offers_files:
        offers_path = sinks.write_version(incremental.enriched_offers(sources), f"{table_location}/offers")
    offers = spark.read.parquet(offers_path)
    parts = []
    if lines_paths:
        earlier, new_order = spark.read.parquet(*lines_paths), incremental.loaded_after(prev.orders_reached)
        if reached is not None and (prev.orders_reached is None or reached > prev.orders_reached):
            parts.append(incremental.facts_from_staged(earlier, orders.where(new_order), offers))
        if offer_files != prev.offers_files:
            added = offers.exceptAll(spark.read.parquet(prev.offers))
            parts.append(incremental.facts_of_new_offers(earlier, orders.where(~new_order), added))
    if batch is not None:
        lines_paths = sinks.add_batch(batch, f"{table_location}/lines", lines_paths)
        parts.append(incremental.facts_from_staged(spark.read.parquet(lines_paths[-1]), orders, offers))
    if not parts:
        return
    totals = _monthly(reduce(DataFrame.unionByName, parts))
    if prev is not None:
        totals = (spark.read.parquet(prev.totals).unionByName(totals)
                  .groupBy("order_month").agg(F.sum("gross_revenue").alias("gross_revenue")))
    totals = totals.select("order_month", F.col("gross_revenue").cast("decimal(25,2)"))
    totals_path = sinks.write_version(totals.coalesce(1), f"{table_location}/totals", sort_by=("order_month",))
    record = spark.createDataFrame([(prev.batch_id if batch is None else batch_id, totals_path, lines_paths,
                                     reached, offers_path, offer_files)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(sinks.new_version_path(f"{table_location}/_commits"))


def stream_monthly_gross_revenue(spark: SparkSession, static_location: str, landing_location: str,
                                 table_location: str, checkpoint_path: str,
                                 orders_location: str | None = None,
                                 file_pattern: str = "*.parquet",
                                 max_files_per_trigger: int | None = None, wait: bool = True):
    """Keep monthly gross line revenue current as line files arrive.

    Arriving lines are staged and, per micro-batch, priced and joined to the
    order headers (in ``orders_location``, default ``static_location``) and the
    offer tables (in ``static_location``) as they stand at that batch; see
    ``_add_revenue`` for how lines that arrive before their order or offer are
    caught up.  With ``wait``, orders and offers that came after the last line file
    are counted too, once the stream has ended.  Late lines for old months are
    ordinary rows and always count.  Read the result with ``latest_result(spark, table_location)``.
    """
    lines = staging.stg_line_items(
        line_stream(spark, landing_location, file_pattern, max_files_per_trigger)).select(*FACT_LINE_COLUMNS)
    add = partial(_add_revenue, spark, static_location, orders_location, table_location)
    query = (lines.writeStream.outputMode("append").foreachBatch(lambda batch, number: add(batch, number))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
        add()
    return query


__all__ = ["ingest_staged_lines", "latest_result", "line_stream", "stream_monthly_gross_revenue"]
