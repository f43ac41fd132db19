"""Reports that have no short SQL form, against brute force on small made-up tables."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import bundles, markets, price_ranking, summaries, visits
from salesmart.sources import sinks

ORDERS = "order_key long, customer_key long, order_time timestamp_ntz, gross_item_sales_amount decimal(16,3)"


@pytest.fixture
def store(spark, tmp_path):
    return lambda df: spark.read.parquet(sinks.write_version(df, str(tmp_path)))


@pytest.fixture(scope="module")
def orders(spark):
    pick = random.Random(1)
    rows = [(i, pick.choice([None, *range(40)]), dt.datetime(2024, pick.choice([1, 2, 3, 6]), pick.randint(1, 28), 9), round(pick.expovariate(0.01), 2))
            for i in range(900)]
    rows += [(900 + i, 7, None, 5.0) for i in range(3)]
    return rows, spark.createDataFrame([(a, b, c, Decimal(str(d))) for a, b, c, d in rows], ORDERS)


def test_buyers_won_kept_lost(spark, orders):
    rows, df = orders
    months = defaultdict(set)
    for _, buyer, when, _ in rows:
        if when and buyer is not None:
            months[when.month].add(buyer)
    found = {r[0].month: r[1:] for r in map(tuple, summaries.buyers_won_kept_lost(summaries.buyers_by_month(df)).collect())}
    assert found == {m: (len(months[m] - months[m - 1]), len(months[m] & months[m - 1]), len(months[m - 1] - months[m])) for m in range(1, 7)}


def test_order_value_quantiles(spark, orders):
    rows, df = orders
    # Buyers 1 to 9 are unknown, and buyer 0 is listed twice.
    places = spark.createDataFrame([(k, "north" if k % 2 else "south") for k in [0, *range(10, 40)]] + [(0, "south")], "customer_key long, region string")
    region = {k: ["north" if k % 2 else "south"] for k in range(10, 40)} | {0: ["south", "south"]}
    values = defaultdict(list)
    for _, buyer, when, value in rows:
        for place in region.get(buyer, [None]):
            values[when and when.date().replace(day=1), place].append(value)
    found = summaries.order_value_quantiles(summaries.order_values_by_day(df, places)).collect()
    assert len(found) == len(values)
    for month, place, count, *quantiles in map(tuple, found):
        own = np.array(values[month, place])
        assert count == len(own) and quantiles == sorted(quantiles)
        for q, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in own
            assert (own <= value).sum() >= (q - 0.01) * count and (own < value).sum() <= (q + 0.01) * count


def test_visits_equal_a_pass_over_each_user(spark):
    pick = random.Random(2)
    start = dt.datetime(2024, 3, 30, 22)
    kinds = ["view", "click", "purchase", "error", None, "VIEW"]
    rows = [(pick.choice([1, 2, 3, 4, None]), start + dt.timedelta(minutes=pick.randint(0, 9000)), pick.choice(kinds)) for _ in range(700)]
    rows += [(5, start, "view"), (5, start, "click"), (5, start + dt.timedelta(hours=2), "click"), (5, start + dt.timedelta(hours=4), "purchase"),
             (6, None, "view"), (7, start, "purchase"), (7, start + dt.timedelta(hours=2, microseconds=1), "view")] * 2
    events = defaultdict(set)
    for user, when, kind in rows:
        if user and when:
            events[user].add((when, kind))
    expected = defaultdict(Counter)
    for own in events.values():
        parts = []
        for event in sorted(own, key=lambda e: e[0]):
            if not parts or event[0] - parts[-1][-1][0] > dt.timedelta(hours=2):
                parts.append([])
            parts[-1].append(event)
        for visit in parts:
            views, clicks, buys = ([w for w, k in visit if k == kind] for kind in ("view", "click", "purchase"))
            clicks = [c for c in clicks if views and c > min(views)]
            expected[visit[0][0].date()].update(visits=1, viewed=bool(views), clicked=bool(clicks),
                                                purchased=any(b > min(clicks) for b in buys) if clicks else False)
    df = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string").repartition(5)
    found = {r["visit_day"]: {k: r[k] for k in ("visits", "viewed", "clicked", "purchased")} for r in visits.visit_funnel(df, 2).collect()}
    assert found == {day: {k: c[k] for k in ("visits", "viewed", "clicked", "purchased")} for day, c in expected.items()}


@pytest.mark.parametrize("parts, most, count", [(9, 6, 60), (14, 9, 25)])
def test_part_groups_equal_all_subsets(spark, store, parts, most, count):
    pick = random.Random(parts)
    sets = [frozenset(pick.sample(range(parts), pick.randint(1, most))) for _ in range(count)] + [frozenset(range(20, 32))] * 2
    support = Counter(frozenset(c) for s in sets for k in range(3, min(len(s), 9) + 1) for c in itertools.combinations(sorted(s), k))
    closed = {frozenset.intersection(*[s for s in sets if group <= s]): n for group, n in support.items() if n > 1}
    rows = [(i, p) for i, s in enumerate(sets) for p in s] * 2 + [(0, None)]
    found = bundles.part_groups(spark.createDataFrame(rows, "order_key long, part_key long"), store).collect()
    assert len(found) == len(closed)
    assert {tuple(r["part_keys"]): r["orders_together"] for r in found} == {tuple(sorted(c)): n for c, n in closed.items()}


def test_rare_additions_to_groups_are_dropped_first(spark, store):
    kept = []

    def keep(df):
        kept.append(store(df))
        return kept[-1]

    rows = [(order, part) for order in (1, 2) for part in (7, 8, 9, 10 * order, 10 * order + 1)]
    found = bundles.part_groups(spark.createDataFrame(rows, "order_key long, part_key long"), keep).collect()
    assert [(r["part_keys"], r["orders_together"]) for r in found] == [([7, 8, 9], 2)]
    looked_at = [df for df in kept if {"part", "parts"} <= set(df.columns)]
    assert looked_at and all(r["part"] in (7, 8, 9) for df in looked_at for r in df.collect())


@pytest.mark.parametrize("min_parts", [1, 2, 4])
def test_part_groups_of_other_sizes(spark, store, monkeypatch, min_parts):
    monkeypatch.setattr(bundles, "ADDITIONS_PER_TASK", 7)  # Additions are then counted by many tasks.
    pick = random.Random(min_parts)
    sets = [frozenset(pick.sample(range(7), pick.randint(1, 6))) for _ in range(25)]
    subsets = [frozenset(c) for k in range(min_parts, 8) for c in itertools.combinations(range(7), k)]
    holding = {group: [s for s in sets if group <= s] for group in subsets}
    closed = {tuple(sorted(g)): len(h) for g, h in holding.items() if len(h) > 1 and frozenset.intersection(*h) == g}
    rows = [(i, p) for i, s in enumerate(sets) for p in s]
    found = bundles.part_groups(spark.createDataFrame(rows, "order_key long, part_key long"), store, min_parts=min_parts).collect()
    assert sorted((tuple(r["part_keys"]), r["orders_together"]) for r in found) == sorted(closed.items())


def test_orders_of_a_common_part_are_not_looked_at_without_a_common_pair(spark, store):
    kept = []

    def keep(df):
        kept.append(store(df))
        return kept[-1]

    rows = [(order, part) for order in range(20) for part in (1, 100 + order, 200 + order)]
    assert bundles.part_groups(spark.createDataFrame(rows, "order_key long, part_key long"), keep).collect() == []
    looked_at = [df for df in kept if {"part", "parts"} <= set(df.columns)]
    assert looked_at and all(df.isEmpty() for df in looked_at)


def test_no_part_groups(spark, store):
    assert bundles.part_groups(spark.createDataFrame([], "order_key long, part_key long"), store).collect() == []


def test_price_ranking_equals_the_dense_solution(spark, store):
    pick = random.Random(4)
    offers = [(pick.randint(1, 30), pick.randint(1, 12), pick.choice([None, 1.25, 2.5, 2.51, 9.99])) for _ in range(200)] + [(99, 50, 1.0), (1, 51, None)]
    cheapest = {}
    for part, supplier, cost in offers:
        if cost is not None:
            cheapest[part, supplier] = min(cost, cheapest.get((part, supplier), cost))
    names = sorted({s for _, s in cheapest})
    w = np.zeros((len(names), len(names)))
    for (p, a), (q, b) in itertools.permutations(cheapest, 2):
        w[names.index(a), names.index(b)] += p == q and cheapest[q, b] < cheapest[p, a]
    hands_on = np.where(w.sum(1, keepdims=True) > 0, w / np.maximum(w.sum(1, keepdims=True), 1), 1 / len(names))
    expected = np.linalg.solve(np.eye(len(names)) - 0.85 * hands_on.T, np.full(len(names), 0.15 / len(names)))
    df = spark.createDataFrame(offers, "ps_partkey long, ps_suppkey long, ps_supplycost double").withColumn(
        "ps_supplycost", F.col("ps_supplycost").cast("decimal(15,2)"))
    found = {r[0]: r[1] for r in price_ranking.supplier_price_ranking(df, store).collect()}
    assert found == pytest.approx(dict(zip(names, expected)), rel=1e-4)


def test_subtotals_equal_a_query_for_each_level(spark, orders):
    rows, df = orders
    places = [(k, "R1" if k % 3 else None, f"N{k % 5}", "S" if k % 2 else None) for k in range(10, 40)] + [(12, "R9", "N9", "S")]
    listed = defaultdict(list)
    for key, *place in places:
        listed[key].append(place)
    expected, buyers = Counter(), defaultdict(set)
    for _, buyer, when, value in rows:
        for place in listed.get(buyer, [[None] * 3]):
            for level, used in markets.LEVELS.items():
                group = (when and when.date().replace(month=1, day=1), level, *[p if n in used else None for n, p in zip(markets.PLACES, place)])
                expected[group] += round(value * 100)
                buyers[group] |= {buyer} - {None}
    dims = spark.createDataFrame(places, "customer_key long, region string, nation string, market_segment string")
    found = {tuple(r)[:5]: (int(r["total_revenue"] * 100), r["total_customers"], r["average_revenue_per_customer"])
             for r in markets.revenue_subtotals(df, dims).collect()}
    assert found == {g: (v, len(buyers[g]), pytest.approx(v / 100 / len(buyers[g])) if buyers[g] else None) for g, v in expected.items()}


def test_forecasts(spark):
    months = [dt.date(2018 + i // 12, i % 12 + 1, 1) for i in range(60)]
    pick = np.random.default_rng(5)
    level = 100 * 1.02 ** np.arange(60) * (1 + 0.1 * np.sin(np.arange(60) * np.pi / 6))
    values = {"steady": level * pick.uniform(0.9, 1.1, 60), None: level / 2, "new": np.where(np.arange(60) < 57, 0, 80.0)}
    values["steady"][40] = 10 * values["steady"].max()
    rows = [(m, region, float(v)) for region, series in values.items() for m, v in zip(months, series) if v]
    df = spark.createDataFrame(rows, "month date, region string, total_revenue double")
    found = defaultdict(list)
    for row in markets.revenue_forecast(df).orderBy("month").collect():
        assert row["lower"] <= row["forecast"] <= row["upper"]
        found[row["region"]].append(row)
    assert {region: len(own) for region, own in found.items()} == {region: 60 - 24 + 12 for region in values}
    assert [i + 24 for i, r in enumerate(found["steady"]) if r["is_outlier"]] == [40]
    assert all(r["total_revenue"] is None and r["is_outlier"] is None for r in found["steady"][-12:])
    # Forecasts of past months use earlier months only.
    early = markets.revenue_forecast(df.where("month < '2022-01-01'")).where("region = 'steady'").orderBy("month").collect()
    assert [r["forecast"] for r in early[:24]] == [r["forecast"] for r in found["steady"][:24]]
    errors = [abs(float(r["total_revenue"]) - r["forecast"]) for i, r in enumerate(found["steady"][:-12]) if i != 16]
    naive = [abs(values["steady"][t] - values["steady"][t - 12]) for t in range(24, 60) if t not in (40, 52)]
    assert np.mean(errors) < 0.9 * np.mean(naive)


def test_forecast_of_nothing(spark):
    assert markets.revenue_forecast(spark.createDataFrame([], "month date, region string, total_revenue double")).collect() == []
