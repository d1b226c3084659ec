"""Refilling short shelves from stores that can spare the goods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def restock_plan(stock: DataFrame, as_of: dt.date = dt.date(2021, 6, 30), limit: int = 2) -> DataFrame:
    """Units to send per product from store to store, and what is left to order from the supplier.

    ``stock`` holds clean snapshots.  Stores at or below ``limit`` are short of
    what lifts them one above it; others can spare what they have above that.
    Both are laid end to end as running totals per product, stores by code; a
    short store is served by those whose stretch overlaps its own.  So as many
    units move as can, and no store gives more than it can spare.  An order has
    no ``from_pos`` and ``spare``.
    """
    day = stock.filter(F.col("available_on") == F.lit(as_of))
    units = F.col("available_quantity").cast("bigint") - (limit + 1)
    ends = F.sum("units").over(Window.partitionBy("product_id", "short").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    stretches = day.select("product_id", "pos", (units < 0).alias("short"), F.abs(units).alias("units")).filter("units > 0").withColumn("end", ends)
    short = stretches.filter("short").select("product_id", F.col("pos").alias("to_pos"), F.col("units").alias("shortage"), F.col("end").alias("to_end"))
    spare = stretches.filter("NOT short").select("product_id", F.col("pos").alias("from_pos"), F.col("units").alias("spare"), F.col("end").alias("from_end"))
    overlap = F.least("to_end", "from_end") - F.greatest(F.col("to_end") - F.col("shortage"), F.col("from_end") - F.col("spare"))
    moved = short.join(spare, "product_id").withColumn("units", overlap).filter("units > 0").select("product_id", "from_pos", "to_pos", "units", "shortage", "spare")
    total = spare.groupBy("product_id").agg(F.max("from_end").alias("total"))
    missing = F.least("shortage", F.col("to_end") - F.coalesce("total", F.lit(0)))
    nothing = F.lit(None)
    ordered = short.join(total, "product_id", "left").withColumn("units", missing).filter("units > 0").select(
        "product_id", nothing.cast("string").alias("from_pos"), "to_pos", "units", "shortage", nothing.cast("bigint").alias("spare")
    )
    return moved.unionByName(ordered).withColumns({c: F.col(c).cast("int") for c in ("shortage", "spare")})
