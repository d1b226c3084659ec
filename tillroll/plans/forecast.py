"""Demand forecast per store and product, to size reorders from expected sales
instead of a fixed stock limit.

The weekly forecast is an exponentially weighted mean (decay 0.95 per week by
default) of the last
``history_weeks`` weekly unit totals before the forecast day, weeks without
sales counting as zero.  Because the weights of all weeks in the history sum to
a constant, the forecast is one grouped aggregation of the sale lines (no
calendar to fill in, no window over long histories).  Reorder quantities cover
the forecast horizon minus the stock on hand in the latest snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_forecast(lines: DataFrame, origin: dt.date, history_weeks: int = 26, decay: float = 0.95) -> DataFrame:
    """Expected units per week per (store, product) after ``origin`` (exclusive of it)."""
    start = origin - dt.timedelta(days=7 * history_weeks)
    age = F.floor(F.datediff(F.lit(origin), F.col("recorded_on")) / 7).cast("int")
    norm = sum(decay**k for k in range(history_weeks))
    recent = lines.filter(
        (F.col("recorded_on") >= F.lit(start)) & (F.col("recorded_on") < F.lit(origin)) & F.col("pos").isNotNull()
    )
    return recent.groupBy("pos", "product_id").agg(
        (F.sum(F.col("quantity") * F.pow(F.lit(decay), age)) / F.lit(norm)).alias("weekly_forecast")
    )


def demand_forecast(
    lines: DataFrame,
    latest_stock: DataFrame,
    origin: dt.date,
    horizon_weeks: int = 4,
    history_weeks: int = 26,
    decay: float = 0.95,
) -> DataFrame:
    """Forecast units per (store, product) over the next ``horizon_weeks`` and the reorder quantity."""
    weekly = weekly_forecast(lines, origin, history_weeks, decay)
    stock = latest_stock.select("pos", "product_id", F.col("available_quantity").alias("on_hand"))
    joined = weekly.join(stock, ["pos", "product_id"], "full").na.fill({"weekly_forecast": 0.0, "on_hand": 0})
    units = F.col("weekly_forecast") * horizon_weeks
    return joined.select(
        "pos",
        "product_id",
        F.col("weekly_forecast").cast("double").alias("weekly_forecast"),
        F.lit(horizon_weeks).alias("horizon_weeks"),
        units.alias("forecast_units"),
        F.col("on_hand").cast("int").alias("on_hand"),
        F.greatest(F.lit(0), F.ceil(units - F.col("on_hand"))).cast("bigint").alias("reorder_qty"),
    )


def holdout_error(lines: DataFrame, origin: dt.date, horizon_weeks: int = 4, **kwargs) -> DataFrame:
    """Absolute error of the forecast against the units actually sold in the weeks after ``origin``.

    One row over every (store, product) seen in either period: squared and
    absolute errors of the forecast and of a no-sales forecast, forecast units
    and the units actually sold.  Demand per store and product is
    intermittent, so a no-sales forecast often wins on absolute error (it is
    the median); the forecast aims at the mean, which squared error and the
    total judge.
    """
    end = origin + dt.timedelta(days=7 * horizon_weeks)
    actual = (
        lines.filter((F.col("recorded_on") >= F.lit(origin)) & (F.col("recorded_on") < F.lit(end)) & F.col("pos").isNotNull())
        .groupBy("pos", "product_id")
        .agg(F.sum("quantity").cast("double").alias("actual"))
    )
    predicted = weekly_forecast(lines, origin, **kwargs).select(
        "pos", "product_id", (F.col("weekly_forecast") * horizon_weeks).alias("predicted")
    )
    both = predicted.join(actual, ["pos", "product_id"], "full").na.fill({"predicted": 0.0, "actual": 0.0})
    err = F.col("predicted") - F.col("actual")
    return both.agg(
        F.sum(err * err).alias("forecast_squared_error"),
        F.sum(F.col("actual") * F.col("actual")).alias("zero_forecast_squared_error"),
        F.sum(F.abs(err)).alias("forecast_error"),
        F.sum(F.abs(F.col("actual"))).alias("zero_forecast_error"),
        F.sum("predicted").alias("forecast_units"),
        F.sum("actual").alias("units"),
    )


