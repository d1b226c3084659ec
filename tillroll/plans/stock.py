"""Stock analytics on clean snapshots and enriched stock lines.

"Latest snapshot" is a grouped ``max_by`` per (store, product), a partial
aggregation, rather than a window over every snapshot of a product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans.marts import not_null


def latest_snapshot(stock: DataFrame, as_of: dt.date) -> DataFrame:
    """Per (store, product): the latest snapshot on or before ``as_of``, with its age in days."""
    cols = ["available_on", "available_quantity", "cost_per_item"]
    g = (
        stock.filter(F.col("available_on") <= F.lit(as_of))
        .groupBy("pos", "product_id")
        .agg(F.max_by(F.struct(*cols), F.col("available_on")).alias("s"))
    )
    return g.select(
        "pos",
        "product_id",
        "s.available_on",
        "s.available_quantity",
        "s.cost_per_item",
        F.datediff(F.lit(as_of), F.col("s.available_on")).cast("int").alias("days_old"),
    )


def stockout_days(stock: DataFrame, limit: int = 2) -> DataFrame:
    """Per store, product and month: snapshots, snapshots with nothing on hand, and at or below ``limit``."""
    return (
        stock.select(
            "pos", "product_id", F.year("available_on").alias("year"), F.month("available_on").alias("month_no"),
            "available_quantity",
        )
        .groupBy("pos", "product_id", "year", "month_no")
        .agg(
            F.count(F.lit(1)).alias("snapshot_days"),
            F.count_if(F.col("available_quantity") == 0).alias("zero_days"),
            F.count_if(F.col("available_quantity") <= limit).alias("low_days"),
        )
    )


def sales_vs_stock_gaps(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Sale lines recorded on a day when the store's snapshot of that product showed zero."""
    empty = stock.filter(F.col("available_quantity") == 0).select(
        "pos", "product_id", F.col("available_on").alias("day")
    )
    sold = not_null(lines, "recorded_on").select(
        "transaction_id", "product_id", "pos", F.col("recorded_on").alias("day"), "quantity"
    )
    return sold.join(empty, ["pos", "product_id", "day"], "inner").select(
        "transaction_id", "product_id", "pos", "day", "quantity"
    )


def stock_value_by_store(stock_lines: DataFrame, limit: int = 2) -> DataFrame:
    """Per store and day: snapshots, units, exact stock value and low-stock products."""
    return (
        stock_lines.groupBy("pos", "pos_name", F.col("available_on").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("available_quantity").cast("bigint").alias("units"),
            F.sum("stock_value").cast(schemas.TOTAL).alias("stock_value"),
            F.count_if(F.col("available_quantity") <= limit).alias("low_products"),
        )
        .select("pos", "pos_name", "day", "products", "units", "stock_value", "low_products")
    )


def days_of_cover(latest: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Days the latest stock lasts at the average daily units of the last ``days`` days."""
    start = as_of - dt.timedelta(days=days - 1)
    recent = (
        lines.filter((F.col("recorded_on") >= F.lit(start)) & (F.col("recorded_on") <= F.lit(as_of)))
        .groupBy("pos", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_28"))
    )
    joined = latest.join(recent, ["pos", "product_id"], "left").withColumn(
        "units_28", F.coalesce(F.col("units_28"), F.lit(0).cast("bigint"))
    )
    avg = F.col("units_28").cast("double") / days
    return joined.select(
        "pos",
        "product_id",
        "available_quantity",
        "units_28",
        avg.alias("avg_daily_units"),
        F.when(avg != 0, F.col("available_quantity").cast("double") / avg).alias("days_of_cover"),
    )


def slow_movers(latest: DataFrame, products: DataFrame, lines: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Products in stock at a store that sold nothing there in the last ``days`` days."""
    last_sale = (
        lines.filter(F.col("recorded_on") <= F.lit(as_of))
        .groupBy("pos", "product_id")
        .agg(F.max("recorded_on").alias("last_sale_day"))
    )
    start = as_of - dt.timedelta(days=days - 1)
    joined = latest.filter(F.col("available_quantity") > 0).join(last_sale, ["pos", "product_id"], "left")
    slow = joined.filter(F.col("last_sale_day").isNull() | (F.col("last_sale_day") < F.lit(start)))
    named = slow.join(products.select("product_id", "name_short"), "product_id", "left")
    return named.select(
        "pos",
        "product_id",
        "name_short",
        "available_quantity",
        "last_sale_day",
        (F.col("available_quantity") * F.col("cost_per_item")).cast(schemas.LINE_TOTAL).alias("stock_value"),
    )


def stock_age(latest: DataFrame, goods: DataFrame, as_of: dt.date) -> DataFrame:
    """When the goods now on the shelves came, per store, product and delivery day, with their value.

    Older goods are sold first, so deliveries up to the snapshot's day are
    counted from the latest day back until they cover what is on hand.  Units
    that no delivery covers have no day.
    """
    pair = ["pos", "product_id"]
    on_hand = latest.filter("available_quantity > 0").select(*pair, "available_on", "available_quantity", "cost_per_item")
    days = goods.groupBy(*pair, "received_on").agg(F.sum("received_quantity").alias("came"))
    known = on_hand.join(days, pair).filter("received_on <= available_on")
    # The last to count are goods of unknown age, as many as needed.
    unknown = on_hand.select("*", F.lit(None).cast("date").alias("received_on"), F.col("available_quantity").cast("long").alias("came"))
    newer = F.sum("came").over(Window.partitionBy(*pair).orderBy(F.desc_nulls_last("received_on")).rowsBetween(Window.unboundedPreceding, -1))
    units = F.least("came", F.col("available_quantity") - F.coalesce(newer, F.lit(0)))
    return known.unionByName(unknown).withColumn("units", units).filter("units > 0").select(
        *pair,
        "received_on",
        "units",
        F.datediff(F.lit(as_of), "received_on").alias("age_days"),
        (F.col("units") * F.col("cost_per_item")).cast(schemas.TOTAL).alias("stock_value"),
    )
