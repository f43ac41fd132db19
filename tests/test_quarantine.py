"""Rows that break the rules are set aside and every model is built from the rest."""

import datetime as dt

import pytest

from salesmart.plans import quarantine
from salesmart.plans.models import MODEL_SPECS
from salesmart.sources import sinks
from salesmart.sources.scan import Sources, read_sources
from salesmart.sources.schemas import SOURCE_SCHEMAS
from tests import builders as b
from tests.test_plans import plan_text


def test_each_rule(spark, tmp_path):
    later = dt.datetime(2031, 1, 1)
    tables = {
        "geo_regions": [b.region(0)],
        "geo_nations": [b.nation(0), b.nation(1, region_key=9), b.nation(2, name="N" * 26)],
        "supplier_firms": [b.supplier(1), b.supplier(1, balance=5), b.supplier(2, nation_key=1), b.supplier(3, nation_key=None)],
        "buyer_accounts": [b.buyer(1), b.buyer(1, balance=3), b.buyer(2, nation_key=1), b.buyer(3, nation_key=None),
                           b.buyer(4, segment="ELEVEN CHAR"), b.buyer(5, nation_key=2), b.buyer(6, c_phone=None)],
        "catalog_parts": [b.part(1), b.part(1), b.part(2)],
        "supply_offers": [b.offer(1, 1), b.offer(1, 1, cost=2), b.offer(9, 1), b.offer(1, 2)],
        "order_headers": [b.order(1, 1, "2024-01-05"), b.order(2, 2, "2024-01-05"), b.order(3, None, "2024-01-05"),
                          b.order(4, 1, "2024-01-05", price=-1), b.order(5, 1, "2024-01-05", price=None)],
        "order_lines": [b.line(1, price=1), b.line(1, price=2, loaded_at=later), b.line(1, price=3, loaded_at=later, part_key=2),
                        b.line(2), b.line(3, part_key=9), b.line(3, supp_key=2), b.line(3, status="X"), b.line(3, number=2, status=None),
                        b.line(5, number=3)],
    }
    sources = Sources(frames={name: b.frame(spark, name, tables[name]) for name in SOURCE_SCHEMAS})
    status = {r["name"]: (r["layer"], r["row_count"], r["quarantined_rows"])
              for r in quarantine.refresh_with_quarantine(spark, sources, str(tmp_path)).collect()}
    rules = {name: {tuple(r) for r in spark.read.parquet(f"{tmp_path}/judged/{name}/v*").where("broken_rule is not null")
                    .select(key, "broken_rule").collect()}
             for name, key in [("geo_nations", "n_nationkey"), ("supplier_firms", "s_suppkey"), ("buyer_accounts", "c_custkey"),
                               ("catalog_parts", "p_partkey"), ("supply_offers", "ps_partkey"), ("order_headers", "o_orderkey"),
                               ("order_lines", "l_orderkey")]}
    assert rules == {
        "geo_nations": {(1, "unknown region")},
        "supplier_firms": {(1, "repeated"), (2, "unknown nation"), (3, "unknown nation")},
        "buyer_accounts": {(1, "repeated"), (2, "unknown nation"), (3, "unknown nation"), (4, "text too long"), (5, "text too long")},
        "catalog_parts": {(1, "repeated")},
        "supply_offers": {(1, "repeated"), (9, "unknown part"), (1, "unknown supplier")},
        "order_headers": {(2, "unknown buyer"), (4, "negative price")},
        "order_lines": {(1, "repeated"), (2, "unknown order"), (3, "unknown part"), (3, "unknown supplier"), (3, "unknown status")},
    }
    kept = quarantine.judge(sources, lambda name, build: build())["order_lines"].where("broken_rule is null")
    assert {(r.l_orderkey, r.l_linenumber, int(r.l_extendedprice)) for r in kept.collect()} == {(1, 1, 2), (3, 2, 10), (5, 3, 10)}
    assert status["order_lines"] == ("source", 3, 6)
    assert all(count is not None for _, count, _ in status.values())
    assert status["fct_order_items"] == ("core", 3, None) and len(status) == len(SOURCE_SCHEMAS) + len(MODEL_SPECS)


def test_whole_lines_move_once(spark, tmp_path):
    tables = {name: [] for name in SOURCE_SCHEMAS} | {
        "geo_regions": [b.region(0)], "geo_nations": [b.nation(0)], "supplier_firms": [b.supplier(n) for n in range(3000)],
        "catalog_parts": [b.part(n) for n in range(3000)], "buyer_accounts": [b.buyer(1)],
        "order_headers": [b.order(n, 1, "2024-01-05") for n in range(3000)], "order_lines": [b.line(n) for n in range(3000)]}
    sources = Sources(frames={name: b.frame(spark, name, tables[name]) for name in SOURCE_SCHEMAS})
    texts = []

    def store(name, build):
        df = build()
        if name == "order_lines":
            texts.append(plan_text(df))
        return sinks.stored_once(spark, f"{tmp_path}/{name}", lambda: df)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        quarantine.judge(sources, store)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    moves = [block for block in texts[0].split("\n\n") if ") Exchange" in block and "l_comment" in block]
    assert len(moves) == 1


@pytest.fixture(scope="module")
def build(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quarantine"))
    return folder, quarantine.refresh_with_quarantine(spark, read_sources(spark, sf0001), folder).collect()


def test_build_finishes_on_dirty_tables(spark, sf0001, build):
    _, status = build
    sources = read_sources(spark, sf0001)
    for row in status:
        assert row["row_count"] is not None
        if row["layer"] == "source":
            assert row["row_count"] + row["quarantined_rows"] == sources.table(row["name"]).count()
    assert spark.table("data_test_report").where("status = 'error'").isEmpty()


def test_build_resumes(spark, sf0001, build):
    folder, status = build
    assert quarantine.refresh_with_quarantine(spark, read_sources(spark, sf0001), folder).collect() == status
