"""Monthly revenue from a stream of order lines whose later versions replace earlier ones.

The stream's state holds the versions of each line with the micro-batch in which they came.  A micro-batch
emits each line that it touched; what changes is the difference between the version that counts now and
the one that counted before this batch.  These changes are summed per order, meet the order headers and are
added to the monthly totals; changes of orders that are still unknown wait for them.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources import sinks
from salesmart.sources.scan import source_scan
from salesmart.streaming.lines import line_stream

COMMIT_SCHEMA = "batch_id bigint, totals string, waiting string"


def line_versions(lines: DataFrame) -> DataFrame:
    """The versions of each line, ``(loaded_at, price, came)``, as streaming state.

    Repeated rows of a batch add nothing.  ``came`` is the time of the micro-batch, which a replayed batch keeps.
    """
    version = F.struct("loaded_at", F.col("l_extendedprice").alias("price"), "came")
    return (lines.withColumn("came", F.current_timestamp()).groupBy("l_orderkey", "l_linenumber")
            .agg(F.collect_set(version).alias("versions")))


def _price(versions: Column) -> Column:
    """Price of the version that counts: the latest loaded, and of those the dearest; null without versions."""
    return F.array_max(F.transform(versions, lambda v: F.struct(v["loaded_at"], v["price"])))["price"]


def order_changes(touched: DataFrame) -> DataFrame:
    """``order_key``, ``line_count`` and ``revenue`` that the newest batch adds to each order."""
    now = F.array_max(F.transform("versions", lambda v: v["came"]))
    before = _price(F.filter("versions", lambda v: v["came"] < now))
    return (touched.select(F.col("l_orderkey").alias("order_key"), before.isNull().cast("bigint").alias("line_count"),
                           (_price(F.col("versions")) - F.coalesce(before, F.lit(0))).alias("revenue"))
            .groupBy("order_key").agg(F.sum("line_count").alias("line_count"), F.sum("revenue").cast("decimal(25,2)").alias("revenue")))


def _last_commit(spark: SparkSession, location: str, before: int | None = None):
    """The newest commit, or the newest one of a batch before ``before``."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{location}/_commits")
    except AnalysisException:
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return commits.orderBy(F.desc("batch_id"), F.desc("totals")).first()


def _add(spark: SparkSession, orders_location: str, location: str, touched: DataFrame | None = None, batch_id: int | None = None) -> None:
    """Add the changes of a micro-batch to the stored totals, or without one those that still wait for their order."""
    previous = _last_commit(spark, location, before=batch_id)
    if touched is None and previous is None:
        return
    changes = [] if touched is None else [order_changes(touched)]
    if previous:
        changes.append(spark.read.parquet(previous.waiting))
    # Stored, so that totals and waiting changes come from one computation of the state.
    changes = spark.read.parquet(sinks.write_version(changes[0] if len(changes) == 1 else changes[0].union(changes[1]), f"{location}/changes"))
    orders = source_scan(spark, orders_location, "order_headers").select(
        F.col("o_orderkey").alias("order_key"), F.trunc("o_orderdate", "month").alias("order_month"))
    totals = changes.join(orders, "order_key").select("order_month", "line_count", F.col("revenue").alias("corrected_revenue"))
    if previous:
        totals = totals.union(spark.read.parquet(previous.totals))
    totals = totals.groupBy("order_month").agg(F.sum("line_count").alias("line_count"),
                                               F.sum("corrected_revenue").cast("decimal(25,2)").alias("corrected_revenue"))
    number = batch_id if touched is not None else previous.batch_id
    record = (number, sinks.write_version(totals.coalesce(1), f"{location}/totals"),
              sinks.write_version(changes.join(orders, "order_key", "left_anti"), f"{location}/waiting"))
    (spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1)
     .write.mode("errorifexists").parquet(sinks.new_version_path(f"{location}/_commits")))


def corrected_revenue(spark: SparkSession, location: str) -> DataFrame | None:
    """``order_month``, ``line_count`` and ``corrected_revenue`` as of the last committed batch, or None before it."""
    commit = _last_commit(spark, location)
    return spark.read.parquet(commit.totals) if commit else None


def stream_corrected_revenue(spark: SparkSession, orders_location: str, landing_location: str, location: str,
                             file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Bring the monthly revenue stored under ``location`` up to date with all line files in ``landing_location``.

    Of the rows with equal order and line number the one with the latest load time counts, and of those the one with
    the greatest price, in whatever order they arrive.  A restart goes on after the last committed batch.  Lines of
    orders that are unknown at the end are left out until a later run finds their order.
    """
    versions = line_versions(line_stream(spark, landing_location, file_pattern, max_files_per_trigger))
    add = partial(_add, spark, orders_location, location)
    (versions.writeStream.outputMode("update").foreachBatch(lambda batch, number: add(batch, number))
     .option("checkpointLocation", f"{location}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    add()
