"""Source schema checks, stored and external tables, export caching and contract publishing."""

import contextlib
import glob
import io
import tempfile

import pytest

from salesmart import jobs
from salesmart.operators import quality
from salesmart.plans import exports
from salesmart.plans.models import Models
from salesmart.sources import sinks
from salesmart.sources.scan import SourceSchemaError, files_version, source_scan
from tests.builders import buyer, frame, make_models, nation, order, region
from tests.compare import assert_same_bag


def test_scan_rejects_missing_and_incompatible_columns(spark):
    folder = tempfile.mkdtemp(prefix="sources-", dir="/tmp")
    spark.createDataFrame([(1, "x")], "r_regionkey int, r_name string") \
        .write.parquet(f"{folder}/geo_regions.parquet")
    with pytest.raises(SourceSchemaError, match="r_comment: missing"):
        source_scan(spark, folder, "geo_regions")
    spark.createDataFrame([("k", "x", "c")], "r_regionkey string, r_name string, r_comment string") \
        .write.parquet(f"{folder}/geo_nations.parquet")
    with pytest.raises(SourceSchemaError):
        source_scan(spark, folder, "geo_nations")


def test_scan_casts_compatible_types_and_keeps_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="sources-", dir="/tmp")
    spark.createDataFrame([(1, "x", None, 7)], "r_regionkey bigint, r_name string, r_comment string, extra int") \
        .write.parquet(f"{folder}/geo_regions.parquet")
    df = source_scan(spark, folder, "geo_regions")
    assert df.columns == ["r_regionkey", "r_name", "r_comment", "extra"]
    assert df.schema["r_regionkey"].dataType.simpleString() == "int"


def test_table_replaced_not_appended(spark):
    location = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    first = spark.createDataFrame([(1,), (2,)], "k int")
    sinks.materialize_table(first, "replace_me", location)
    second = spark.createDataFrame([(3,)], "k int")
    table = sinks.materialize_table(second, "replace_me", location)
    assert [r.k for r in table.collect()] == [3]


def test_external_parts_table_reruns_replace(spark, sf0001):
    path = tempfile.mkdtemp(prefix="external-", dir="/tmp")
    dim = Models.from_location(spark, sf0001).dim_parts
    sinks.materialize_external_table(dim, "parts_ext_test", path)
    table = sinks.materialize_external_table(dim, "parts_ext_test", path)
    assert table.schema == dim.schema
    assert_same_bag(table, [tuple(r) for r in dim.collect()])


def test_daily_sales_export_is_served_from_stored_table(spark, sf0001):
    location = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    m = Models.from_location(spark, sf0001)
    first = exports.export_sales_metrics_by_region(m, location, refresh=True)
    again = exports.export_sales_metrics_by_region(Models.from_location(spark, sf0001), location)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        again.explain()
    assert "Join" not in out.getvalue() and "Aggregate" not in out.getvalue()
    assert_same_bag(again, [tuple(r) for r in first.collect()])


def test_contract_publishes_only_clean_tables(spark):
    clean = make_models(spark, geo_regions=[region()], geo_nations=[nation()],
                        buyer_accounts=[buyer(1, balance="2499.50", c_address="A", c_phone="1")],
                        order_headers=[order(1, 1, "2020-01-01 10:00:00", price="10.50")])
    published = quality.enforce_contract(clean.dim_customers)
    (row,) = published.collect()
    assert row.account_balance == 2500 and row.lifetime_value == 11
    assert [f.dataType.simpleString() for f in published.schema.fields][:1] == ["bigint"]
    dirty = make_models(spark, geo_regions=[region()], geo_nations=[nation()],
                        buyer_accounts=[buyer(1, segment="PUBLIC SECTOR")])
    with pytest.raises(quality.ContractViolation, match="market_segment length"):
        quality.enforce_contract(dirty.dim_customers)


def test_contract_job_reports_segment_variants(spark, sf001):
    got = {(r.column_name, r.rule) for r in jobs.enforce_customer_contract(spark, sf001).collect()}
    assert got == {("market_segment", "length")}


def test_a_file_replaced_in_place_is_noticed(spark, tmp_path):
    folder = str(tmp_path)

    def write(rows):
        frame(spark, "geo_regions", rows).coalesce(1).toPandas().to_parquet(f"{folder}/geo_regions.parquet")
        return files_version(spark, {"geo_regions": folder})

    first = write([region(1)])
    assert files_version(spark, {"geo_regions": folder}) == first
    assert write([region(1), region(2, "ASIA")]) != first


def test_stored_tables_are_packed(spark, tmp_path):
    path = sinks.write_version(spark.range(3), str(tmp_path))
    assert glob.glob(f"{path}/*.zstd.parquet")
