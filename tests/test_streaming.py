"""Streaming jobs: line files arriving in two waves while the other tables are still
loading, restarts, and the final tables."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators import reports
from salesmart.plans.models import Models
from salesmart.sources.scan import read_sources
from salesmart.streaming import lines as line_streams
from tests import builders as b
from tests.compare import assert_same_bag


def test_ingest_and_monthly_revenue_over_two_waves(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    static = tempfile.mkdtemp(prefix="static-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    full = read_sources(spark, sf001)
    raw = full.order_lines
    cutoff = raw.selectExpr("percentile_approx(loaded_at, 0.5) AS c").first().c

    # First wave: half the lines; headers loaded so far; some parts, offers and a supplier missing.
    early = {
        "order_headers": F.col("loaded_at") <= F.lit(cutoff),
        "supply_offers": F.col("ps_partkey") % 5 != 0,
        "catalog_parts": F.col("p_partkey") % 7 != 0,
        "supplier_firms": F.col("s_suppkey") != 3,
    }
    for name in ("geo_regions", "geo_nations", "buyer_accounts", "supplier_firms", "catalog_parts",
                 "supply_offers", "order_headers"):
        df = full.table(name)
        df.where(early.get(name, F.lit(True))).write.parquet(f"{static}/{name}.parquet")
    raw.where(raw.loaded_at <= cutoff).repartition(3).write.mode("append").parquet(landing)

    table, ckpt = f"{work}/staged", f"{work}/staged-ckpt"
    line_streams.ingest_staged_lines(spark, landing, table, ckpt, max_files_per_trigger=1)
    line_streams.stream_monthly_gross_revenue(spark, static, landing, f"{work}/monthly",
                                              f"{work}/monthly-ckpt", max_files_per_trigger=1)
    first_wave = spark.read.parquet(table).count()
    assert 0 < first_wave < raw.count()

    # Later headers and the missing parts, offers and supplier arrive, without any line file.
    for name, cond in early.items():
        full.table(name).where(~cond).write.mode("append").parquet(f"{static}/{name}.parquet")
    line_streams.stream_monthly_gross_revenue(spark, static, landing, f"{work}/monthly", f"{work}/monthly-ckpt")
    so_far = Models(spark, full, overrides={"stg_line_items": spark.read.parquet(table)})
    assert_same_bag(line_streams.latest_result(spark, f"{work}/monthly"),
                    [tuple(r) for r in reports.monthly_gross_revenue(so_far.fct_order_items).collect()])

    # Then the later line files, including lines loaded long after shipping.
    raw.where(raw.loaded_at > cutoff).repartition(2).write.mode("append").parquet(landing)
    for _ in range(2):  # a restart with nothing new changes nothing
        line_streams.ingest_staged_lines(spark, landing, table, ckpt)
        line_streams.stream_monthly_gross_revenue(spark, static, landing, f"{work}/monthly",
                                                  f"{work}/monthly-ckpt")

    models = Models.from_location(spark, sf001)
    assert_same_bag(spark.read.parquet(table), [tuple(r) for r in models.stg_line_items.collect()])
    expected = reports.monthly_gross_revenue(models.fct_order_items)
    assert_same_bag(line_streams.latest_result(spark, f"{work}/monthly"),
                    [tuple(r) for r in expected.collect()])


def test_monthly_revenue_stores_only_what_it_reads(spark, tmp_path):
    tables = {
        "catalog_parts": [b.part(1), b.part(2)], "supplier_firms": [b.supplier(1)],
        "supply_offers": [b.offer(1, 1), b.offer(2, 1), b.offer(2, 1, cost=2)],  # the second pair is on offer twice
        "order_headers": [b.order(1, 1, "2024-01-05"), b.order(2, None, "2024-02-05")],
        "order_lines": [b.line(1, price=10), b.line(1, price=10), b.line(2, part_key=2, price=5), b.line(None, price=100),
                        b.line(1, part_key=None, price=100), b.line(2, price=None), b.line(3, price=100)],
    }
    for name, rows in tables.items():
        b.frame(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    result = f"{tmp_path}/result"
    line_streams.stream_monthly_gross_revenue(spark, str(tmp_path), str(tmp_path), result, f"{tmp_path}/checkpoint", file_pattern="order_lines*.parquet")
    assert_same_bag(line_streams.latest_result(spark, result), [(dt.date(2024, 1, 1), Decimal(20)), (dt.date(2024, 2, 1), Decimal(10))])
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{result}/lines")
    assert stored.count() == len(tables["order_lines"])
    assert set(stored.columns) == set(line_streams.FACT_LINE_COLUMNS)
