"""Hidden demand against a direct search for the likeliest mean."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from tillroll.plans.hidden import hidden_demand


def _likeliest(days):
    """Root of the likelihood's slope by halving; ``days`` has (empty, sold)."""

    def slope(mean):
        total = 0.0
        for empty, sold in days:
            if not empty:
                total += sold / mean - 1
            elif sold:
                p = math.exp(sold * math.log(mean) - mean - math.lgamma(sold + 1))
                tail = term = p
                for k in range(1, 400):
                    term *= mean / (sold + k)
                    tail += term
                total += p * sold / mean / tail
        return total

    low, high = 1e-9, 1e3
    for _ in range(200):
        middle = math.sqrt(low * high)
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low


def test_finds_the_likeliest_mean_and_what_empty_shelves_hid(spark):
    pick, stock, lines, seen, truth = np.random.default_rng(4), [], [], defaultdict(list), {}
    for product in range(40):
        truth[product] = float(pick.choice([0.3, 2, 9, 40]))
        for day in range(60):
            wanted, there = int(pick.poisson(truth[product])), int(pick.poisson(truth[product] * 1.2))
            sold, on = min(wanted, there), dt.date(2021, 1, 1) + dt.timedelta(day)
            stock.append((on, product, "S", there - sold))
            seen[product].append((there == sold, sold))
            lines += [(on, product, "S", sold)] if sold else []
    stock.append((dt.date(2021, 1, 1), 99, "S", 0))
    found = hidden_demand(
        spark.createDataFrame(stock, "available_on date, product_id int, pos string, available_quantity int"),
        spark.createDataFrame(lines, "recorded_on date, product_id int, pos string, quantity int"),
    ).collect()
    assert len(found) == 40
    for r in found:
        days = seen[r.product_id]
        assert (r.days, r.empty_days) == (60, sum(e for e, _ in days))
        assert r.sold_per_day == pytest.approx(sum(s for _, s in days) / 60)
        if sum(s for _, s in days):
            assert r.daily_demand == pytest.approx(_likeliest(days), rel=1e-7)
        assert r.daily_demand >= r.sold_per_day - 1e-9
    error = {name: sum(abs(r[name] - truth[r.product_id]) / truth[r.product_id] for r in found) for name in ("daily_demand", "sold_per_day")}
    assert error["daily_demand"] < 0.7 * error["sold_per_day"]
