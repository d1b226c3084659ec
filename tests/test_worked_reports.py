"""Reports on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import sales, stock

DAY = dt.date(2021, 6, 30)


def test_cover_and_slow_movers(spark):
    latest = spark.createDataFrame(
        [("S1", 1, 10, Decimal("2.50")), ("S1", 2, 4, Decimal("3.00")), ("S1", 3, 0, Decimal("1.00"))],
        "pos string, product_id int, available_quantity int, cost_per_item decimal(18,4)",
    )
    lines = spark.createDataFrame(
        [
            ("S1", 1, DAY, 10),
            ("S1", 1, DAY - dt.timedelta(days=27), 4),  # first of the 28 days
            ("S1", 1, DAY - dt.timedelta(days=28), 99),  # the day before them
            ("S1", 2, DAY - dt.timedelta(days=90), 5),  # the day before the last 90
        ],
        "pos string, product_id int, recorded_on date, quantity int",
    )
    cover = {r.product_id: (r.units_28, r.avg_daily_units, r.days_of_cover) for r in stock.days_of_cover(latest, lines, DAY).collect()}
    assert cover == {1: (14, 0.5, 20.0), 2: (0, 0.0, None), 3: (0, 0.0, None)}

    products = spark.createDataFrame([(1, "Hammer"), (2, "Saw")], "product_id int, name_short string")
    slow = [tuple(r) for r in stock.slow_movers(latest, products, lines, DAY).collect()]
    assert slow == [("S1", 2, "Saw", 4, DAY - dt.timedelta(days=90), Decimal("12.0000"))]


def test_price_outliers_use_the_lower_median(spark):
    # Prices 4, 10, 20, 21: the second smallest is the median; exactly twice as much is no outlier.
    lines = spark.createDataFrame(
        [(f"T{p}", 1, Decimal(p), "North", DAY) for p in (4, 10, 20, 21)],
        "transaction_id string, product_id int, price decimal(18,4), pos_name string, recorded_on date",
    )
    found = {r.transaction_id: (r.median_price, r.ratio) for r in sales.price_outliers(lines).collect()}
    assert found == {"T4": (Decimal(10), 0.4), "T21": (Decimal(10), 2.1)}


def test_revenue_anomaly_against_the_28_days_before(spark):
    # 9 and 11 in turn: mean 10, deviation 1.  Then 12.9 at one store (z = 2.9) and 14 at the other (z = 4).
    rows = [(s, dt.date(2021, 1, 1) + dt.timedelta(days=d), Decimal(9 + d % 2 * 2)) for s in ("A", "B") for d in range(28)]
    rows += [("A", dt.date(2021, 1, 29), Decimal("12.9")), ("B", dt.date(2021, 1, 29), Decimal(14))]
    lines = spark.createDataFrame(rows, "pos_name string, recorded_on date, line_total decimal(29,4)")
    (found,) = sales.revenue_anomalies(lines).collect()
    assert found[:3] == ("B", dt.date(2021, 1, 29), Decimal("14.0000"))
    assert found[3:] == pytest.approx((10.0, 1.0, 4.0))
