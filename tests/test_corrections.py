"""Streamed revenue with corrected lines equals the batch result, in any order of arrival and after restarts."""

import datetime as dt
import os
import random
from collections import defaultdict

from salesmart.streaming import corrections
from tests import builders as b


def expected(lines, orders):
    best, totals = {}, defaultdict(lambda: [0, 0])
    months = {o["o_orderkey"]: o["o_orderdate"].replace(day=1) for o in orders}
    for row in lines:
        key = row["l_orderkey"], row["l_linenumber"]
        best[key] = max(best.get(key, (dt.datetime.min, 0)), (row["loaded_at"], row["l_extendedprice"]))
    for (order, _), (_, price) in best.items():
        if order in months:
            totals[months[order]][0] += 1
            totals[months[order]][1] += price
    return {month: tuple(t) for month, t in totals.items()}


def test_corrections_replace_earlier_amounts(spark, tmp_path):
    pick = random.Random(3)
    # Made-up orders and lines; some lines come in several versions, and some orders arrive late or never.
    orders = [b.order(k, 1, f"2024-0{k % 4 + 1}-10") for k in range(30)]
    lines = [b.line(pick.randint(0, 33), pick.randint(1, 3), price=pick.randint(1, 99), loaded_at=dt.datetime(2030, 1, pick.randint(1, 5)))
             for _ in range(400)]
    lines += lines[:50]
    pick.shuffle(lines)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    headers = str(tmp_path / "headers")
    os.makedirs(landing)

    def run():
        corrections.stream_corrected_revenue(spark, headers, landing, state, "*.parquet/*.parquet", max_files_per_trigger=1)
        return {r["order_month"]: (r["line_count"], int(r["corrected_revenue"])) for r in corrections.corrected_revenue(spark, state).collect()}

    def land(part):
        b.frame(spark, "order_lines", lines[part * 90:part * 90 + 90]).coalesce(1).write.parquet(f"{landing}/part{part}.parquet")

    b.frame(spark, "order_headers", orders[:20]).write.parquet(f"{headers}/order_headers.parquet")
    for part in (0, 1, 2):
        land(part)
    assert run() == expected(lines[:270], orders[:20])
    b.frame(spark, "order_headers", orders[20:]).write.mode("append").parquet(f"{headers}/order_headers.parquet")
    assert run() == expected(lines[:270], orders)
    for part in (3, 4):
        land(part)
    assert run() == expected(lines, orders)
