"""Boundary behaviour of pricing, flags, tiers, bands, decoding, pivot and checks,
on rows built by each test (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart.operators import quality, reports
from tests.builders import buyer, line, make_models, nation, offer, order, part, region, supplier


def base_tables(**extra):
    tables = {"geo_regions": [region()], "geo_nations": [nation()],
              "supplier_firms": [supplier(1)], "catalog_parts": [part(1)],
              "supply_offers": [offer(1, 1)]}
    tables.update(extra)
    return tables


def test_line_pricing_rounds_each_step(spark):
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(1)],
        order_headers=[order(1, 1, "2020-01-01 10:00:00")],
        order_lines=[line(1, 1, quantity=3, price="100.00", discount="0.10", tax="0.08"),
                     line(1, 2, quantity=4, price="10.05", discount="0.05", tax="0.05"),
                     line(1, 3, quantity=0, price="50.00", discount="0.00", tax="0.00")]))
    rows = {r.line_number: r for r in m.order_items.collect()}
    cols = ("base_price", "discounted_price", "discounted_item_sales_amount",
            "item_discount_amount", "item_tax_amount", "net_item_sales_amount")
    got = {k: tuple(getattr(r, c) for c in cols) for k, r in rows.items()}
    assert got[1] == (D("33.333"), D("30.000"), D("90.000"), D("-10.000"), D("7.200"), D("97.200"))
    assert got[2] == (D("2.513"), D("2.387"), D("9.548"), D("-0.503"), D("0.477"), D("10.024"))
    assert got[3] == (None, None, D("50.000"), D("0.000"), D("0.000"), D("50.000"))


def test_null_discount_gives_null_amounts(spark):
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(1)], order_headers=[order(1, 1, "2020-01-01 10:00:00")],
        order_lines=[line(1, 1, discount=None)]))
    r = m.order_items.first()
    assert r.item_discount_amount is None and r.net_item_sales_amount is None


TIER_CASES = [
    ("-1.00", "tier1", "NNN"), ("0.00", "tier1", "NNY"), ("200000.00", "tier1", "NNY"),
    ("200000.01", "tier4", "NNY"), ("999999.00", "tier4", "NNY"), ("999999.50", None, "NNN"),
    ("1000000.00", "tier3", "NYN"), ("1999999.00", "tier3", "NYN"), ("1999999.50", None, "NYN"),
    ("2000000.00", None, "NYN"), ("2000000.01", "tier2", "NYN"), ("2999999.00", "tier2", "NYN"),
    ("3000000.00", "tier2", "NNN"), ("3000000.01", "tier2", "YNN"),
]


def test_tiers_and_flags_at_band_edges(spark):
    buyers = [buyer(i + 1) for i in range(len(TIER_CASES))] + [buyer(100), buyer(200)]
    orders = [order(i + 1, i + 1, "2020-01-01 10:00:00", price=v)
              for i, (v, _, _) in enumerate(TIER_CASES)]
    orders.append(order(500, 100, "2020-01-01 10:00:00", price=None))
    m = make_models(spark, **base_tables(buyer_accounts=buyers, order_headers=orders))
    tiers = {r.customer_key: r.tier_name for r in m.customer_tier.collect()}
    flags = {r.customer_key: r.is_high_value + r.is_mid_value + r.is_low_value
             for r in m.customer_flags.collect()}
    for i, (_, tier, flag) in enumerate(TIER_CASES):
        assert tiers[i + 1] == tier, TIER_CASES[i]
        assert flags[i + 1] == flag, TIER_CASES[i]
    assert tiers[100] is None and flags[100] == "NNY"
    assert 200 not in tiers and 200 not in flags
    dims = {r.customer_key: r for r in m.dim_customers.collect()}
    assert dims[200].lifetime_value is None and dims[200].is_high_value is None


def test_documented_tier_examples(spark):
    cases = {629: 163443, 4: 4134568, 1: 1428872, 26: 418512}
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(k) for k in cases],
        order_headers=[order(i, k, "2020-01-01 10:00:00", price=v)
                       for i, (k, v) in enumerate(cases.items())]))
    got = {r.customer_key: r.tier_name for r in m.customer_tier.collect()}
    assert got == {629: "tier1", 4: "tier2", 1: "tier3", 26: "tier4"}


def test_repeated_buyer_rows_multiply_lifetime_value(spark):
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(1), buyer(1, balance=5)],
        order_headers=[order(1, 1, "2020-01-01 10:00:00", price=10),
                       order(2, 1, "2020-01-02 10:00:00", price=15)]))
    assert m.customer_flags.first().lifetime_value == D("50.00")
    assert m.dim_customers.count() == 2


def test_balance_bands(spark):
    balances = ["-0.50", "-0.49", "2499.49", "2499.50", "7500", None]
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(i, balance=b) for i, b in enumerate(balances)],
        supplier_firms=[supplier(i, balance=b) for i, b in
                        enumerate(["-0.01", "0", "5000", "15000", None])]))
    seg = {r.customer_key: r.customer_balance_segment
           for r in reports.customer_balance_segments(m.dim_customers).collect()}
    assert [seg[i] for i in range(6)] == ["Bad Debt", "Low", "Low", "Medium", "High", "High"]
    band = {r.supplier_key: r.supplier_account_balance
            for r in reports.supplier_balance_segments(m.dim_suppliers).collect()}
    assert [band[i] for i in range(5)] == ["Negative Balance", "Low", "Medium", "High", "High"]


def test_flag_and_status_decoding_is_exact(spark):
    flags = ["R", "A", "N", None, "r", " A"]
    statuses = ["P", "F", "O", "X", None, "f"]
    m = make_models(spark, order_lines=[line(1, i + 1, flag=f, status=s)
                                        for i, (f, s) in enumerate(zip(flags, statuses))])
    rows = sorted(m.stg_line_items.collect(), key=lambda r: r.line_number)
    assert [(r.return_flag, r.is_return) for r in rows] == [
        ("returned", True), ("accepted", False), ("unknown", True), ("unknown", True),
        ("unknown", True), ("unknown", True)]
    assert [r.status_code for r in rows] == ["returned", "billed", "shipped", None, None, None]


def test_surrogate_key_is_md5_of_parts(spark):
    import hashlib
    m = make_models(spark, order_lines=[line(123, 4)])
    assert m.stg_line_items.first().order_item_key == hashlib.md5(b"123-4").hexdigest()


def test_line_without_offer_counts_in_order_fact_only(spark):
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(1)], order_headers=[order(1, 1, "2020-01-01 10:00:00")],
        order_lines=[line(1, 1, price=10), line(1, 2, part_key=9, price=5), line(7, 1, price=3)]))
    assert m.fct_order_items.count() == 1
    (o,) = m.fct_orders.collect()
    assert o.gross_item_sales_amount == D("15.00") and o.return_count == 0


def test_pivot_year_with_only_unknown_modes(spark):
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(1)],
        order_headers=[order(1, 1, "2020-01-01 10:00:00"), order(2, 1, "2021-01-01 10:00:00")],
        order_lines=[line(1, 1, mode="AIR", price=7), line(1, 2, mode="air", price=1),
                     line(2, 1, mode="DRONE")]))
    rows = {r.order_year: r for r in m.agg_ship_modes_pivot.collect()}
    assert rows[2020].air == D("7.00") and rows[2020].truck is None
    assert all(rows[2021][c] is None for c in ("air", "reg_air", "fob", "rail", "mail", "ship", "truck"))


def test_return_threshold_reads_latest_month_only(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 0.9), (dt.date(2020, 2, 1), 0.5)], "order_month date, return_rate double")
    assert quality.returned_orders_threshold(monthly).count() == 0
    monthly = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 0.1), (dt.date(2020, 2, 1), 0.51)], "order_month date, return_rate double")
    assert [tuple(r) for r in quality.returned_orders_threshold(monthly).collect()] == [
        (dt.date(2020, 2, 1), 0.51)]


def test_checks_on_planted_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "a"), (None, "x ")],
                               "k bigint, v string")
    assert sorted(tuple(r) for r in quality.check_unique(df, "k").collect()) == [(1, 2)]
    assert quality.check_not_null(df, "v").count() == 1
    assert sorted(tuple(r) for r in quality.check_accepted_values(df, "v", ["a", "b"]).collect()) == [("x ", 1)]
    parent = spark.createDataFrame([(1,), (1,)], "k bigint")
    orphans = quality.check_relationships(df, "k", parent, "k").collect()
    assert sorted(r.k for r in orphans) == [2]


def test_contract_rules(spark):
    df = spark.createDataFrame([(1, "EUROPE", "x" * 30, 1.5, "extra")],
                               "customer_key bigint, region string, name string, "
                               "account_balance double, junk string")
    got = {(r.column_name, r.rule): r.violations for r in quality.contract_violations(df).collect()}
    assert got[("name", "length")] == 1
    assert got[("junk", "extra")] == 1
    assert got[("address", "missing")] == 1
    assert ("account_balance", "type") not in got


def test_freshness_at_fixed_now(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0),), (None,)], "loaded_at timestamp_ntz")
    (r,) = quality.source_freshness(df, "t", "loaded_at", 12, dt.datetime(2020, 1, 1, 6, 18)).collect()
    assert (r.age_hours, r.status) == (6.3, "pass")
    (r,) = quality.source_freshness(df, "t", "loaded_at", 12, dt.datetime(2020, 1, 2)).collect()
    assert r.status == "warn"
    empty = spark.createDataFrame([(None,)], "loaded_at timestamp_ntz")
    (r,) = quality.source_freshness(empty, "t", "loaded_at", 12, dt.datetime(2020, 1, 2)).collect()
    assert r.status == "warn" and r.age_hours is None


def test_tier_unit_example_as_table_diff(spark):
    # The four buyers and single orders of the tier example, with the expected tiers.
    cases = [(629, 163443, "tier1"), (4, 4134568, "tier2"), (1, 1428872, "tier3"),
             (26, 418512, "tier4")]
    m = make_models(spark, **base_tables(
        buyer_accounts=[buyer(k) for k, _, _ in cases],
        order_headers=[order(i, k, "2020-01-01 10:00:00", price=v)
                       for i, (k, v, _) in enumerate(cases)]))
    expected = spark.createDataFrame([(k, t) for k, _, t in cases],
                                     "customer_key bigint, tier_name string")
    assert quality.check_rows_equal(m.customer_tier, expected).count() == 0
    wrong = spark.createDataFrame([(629, "tier2"), (629, "tier2")], "customer_key bigint, tier_name string")
    diff = sorted(tuple(r) for r in quality.check_rows_equal(m.customer_tier, wrong).collect())
    assert [d for d in diff if d[2] == "missing"] == [(629, "tier2", "missing")] * 2
    assert sorted(d[0] for d in diff if d[2] == "surplus") == [1, 4, 26, 629]


def test_freshness_with_expression_load_time(spark):
    df = spark.createDataFrame([(1,)], "k int")
    loaded = F.current_timestamp().cast("timestamp_ntz") - F.expr("INTERVAL 6 HOURS 18 MINUTES")
    (r,) = quality.source_freshness(df, "static", loaded, 12).collect()
    assert r.status == "pass" and abs(r.age_hours - 6.3) < 0.01
