"""The incremental line-fact merge equals a full rebuild, and a rerun changes nothing."""

import tempfile

from pyspark.sql import functions as F

from salesmart.plans import incremental
from salesmart.plans.models import Models
from salesmart.sources import sinks
from salesmart.sources.scan import read_sources
from tests.compare import assert_same_bag


def test_merge_equals_full_build(spark, sf001):
    earlier = tempfile.mkdtemp(prefix="earlier-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    full = read_sources(spark, sf001)
    cutoff = full.order_lines.selectExpr("percentile_approx(loaded_at, 0.6) AS c").first().c
    # The earlier snapshot lacks late loads and some offers, parts and suppliers.
    subsets = {
        "order_lines": full.order_lines.where(F.col("loaded_at") <= cutoff),
        "order_headers": full.order_headers.where(F.col("loaded_at") <= cutoff),
        "supply_offers": full.supply_offers.where(F.col("ps_partkey") % 5 != 0),
        "catalog_parts": full.catalog_parts.where(F.col("p_partkey") % 7 != 0),
        "supplier_firms": full.supplier_firms.where(F.col("s_suppkey") != 3),
    }
    for name in ("geo_regions", "geo_nations", "buyer_accounts"):
        subsets[name] = full.table(name)
    for name, df in subsets.items():
        df.write.parquet(f"{earlier}/{name}.parquet")

    first = incremental.merge_fct_order_items(spark, read_sources(spark, earlier), state)
    expected_first = Models.from_location(spark, earlier).fct_order_items
    assert_same_bag(first, [tuple(r) for r in expected_first.collect()])

    merged = incremental.merge_fct_order_items(spark, read_sources(spark, sf001), state)
    expected = [tuple(r) for r in Models.from_location(spark, sf001).fct_order_items.collect()]
    assert_same_bag(merged, expected)
    again = incremental.merge_fct_order_items(spark, read_sources(spark, sf001), state)
    assert_same_bag(again, expected)


def test_many_batches_stay_a_short_list(spark, tmp_path):
    batches = []
    for i in range(50):
        batches = sinks.add_batch(spark.range(i, i + 1).coalesce(1), str(tmp_path), batches)
        assert [r.id for r in spark.read.parquet(batches[-1]).collect()] == [i]
    assert len(batches) < 16
    assert sorted(r.id for r in spark.read.parquet(*batches).collect()) == list(range(50))
