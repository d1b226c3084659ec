"""Transfers move all that can be moved."""

import datetime as dt
from collections import defaultdict

from tillroll import entrypoints as ep
from tillroll.plans.transfers import restock_plan

DAY = dt.date(2021, 6, 30)


def _check(rows, plan):
    left, lacking = defaultdict(int), defaultdict(int)
    for _, product, pos, units in rows:
        (left if units > 3 else lacking)[product, pos] += abs(units - 3)
    sent, given, moved = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in plan:
        assert r.units > 0 and r.shortage == lacking[r.product_id, r.to_pos]
        sent[r.product_id, r.to_pos] += r.units
        if r.from_pos is None:
            assert r.spare is None
        else:
            assert r.spare == left[r.product_id, r.from_pos]
            given[r.product_id, r.from_pos] += r.units
            moved[r.product_id] += r.units
    assert dict(sent) == {k: n for k, n in lacking.items() if n}
    assert all(n <= left[k] for k, n in given.items())
    for product in {r[1] for r in rows}:
        totals = (sum(n for (p, _), n in x.items() if p == product) for x in (left, lacking))
        assert moved[product] == min(totals)


def test_by_hand(spark):
    rows = [(DAY, 1, "A", 0), (DAY, 1, "B", 2), (DAY, 1, "C", 5), (DAY, 1, "D", 3), (DAY, 2, "A", 1), (DAY, 3, "A", 9), (DAY, 3, "B", 0), (DAY, 3, "C", 1)]
    other = [(dt.date(2021, 6, 29), 2, "B", 50)]
    stock = spark.createDataFrame(rows + other, "available_on date, product_id int, pos string, available_quantity int")
    plan = restock_plan(stock).collect()
    _check(rows, plan)
    assert {(r.product_id, r.from_pos, r.to_pos, r.units) for r in plan if r.product_id < 3} == {(1, "C", "A", 2), (1, None, "A", 1), (1, None, "B", 1), (2, None, "A", 2)}


def test_whole_stock(spark, data_dir):
    rows = ep.clean_tables(spark, f"{data_dir}/sf0.001")["stock"].filter(f"available_on = date'{DAY}'")
    _check([tuple(r) for r in rows.select("available_on", "product_id", "pos", "available_quantity").collect()], ep.restock_plan(spark, f"{data_dir}/sf0.001").collect())
