"""Answers from stored summaries stay close to the exact ones, for any period."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tillroll import entrypoints as ep
from tillroll.plans import summaries
from tillroll.sources.warehouse import stored


@pytest.mark.parametrize("days", [(dt.date(2020, 11, 16), dt.date(2021, 2, 14)), (dt.date(2021, 3, 1), dt.date(2021, 3, 2)), (dt.date(2000, 1, 1), dt.date(2100, 1, 1))])
def test_period_answers(spark, data_dir, days):
    sold = ep.lines(spark, f"{data_dir}/sf0.001")
    daily = stored(summaries.daily_summaries(sold), "test-summaries")
    stores = defaultdict(list)
    for r in sold.filter("recorded_on IS NOT NULL AND pos_name IS NOT NULL").collect():
        if days[0] <= r.recorded_on <= days[1]:
            stores[r.pos_name].append(r)
    for a, b in (ep.CATEGORIES, (ep.CATEGORIES[0], "no such category")):
        got = {r.pos_name: r for r in summaries.period_receipts(daily, *days, a, b).collect()}
        assert got.keys() == stores.keys()
        for name, rows in stores.items():
            receipts = {r.transaction_id for r in rows}
            with_a, with_b = ({r.transaction_id for r in rows if r.category_name == c} for c in (a, b))
            assert abs(got[name].receipts - len(receipts)) <= 0.05 * len(receipts)
            assert abs(got[name].with_both - len(with_a & with_b)) <= 0.05 * len(with_a | with_b)
            middle = got[name].median_line
            assert sum(float(r.line_total) <= middle for r in rows) >= 0.48 * len(rows)
            assert sum(float(r.line_total) >= middle for r in rows) >= 0.48 * len(rows)
