"""The demand forecast beats the naive forecast (repeat the last four weeks) on held-out weeks."""

from __future__ import annotations

import datetime as dt

from tillroll import entrypoints as ep
from tillroll.plans import forecast


def test_holdout_accuracy(spark, data_dir):
    lines = ep.lines(spark, f"{data_dir}/sf0.01")
    origin = dt.date(2021, 5, 1)
    model = forecast.holdout_error(lines, origin).first()
    naive = forecast.holdout_error(lines, origin, history_weeks=4, decay=1.0).first()
    assert model.units > 0
    assert model.forecast_squared_error < naive.forecast_squared_error


def test_reorder_quantities_are_never_negative(spark, data_dir):
    out = ep.demand_forecast(spark, f"{data_dir}/sf0.001")
    assert out.filter("reorder_qty < 0 OR forecast_units < 0").count() == 0
    assert out.select("pos", "product_id").distinct().count() == out.count()
