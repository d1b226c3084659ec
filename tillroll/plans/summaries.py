"""Small stored summaries of sales that answer questions about any period.

One row per store, day and category holds a theta sketch of the receipts and a
KLL sketch of the line values.  Sketches of any days and categories merge, so a
receipt that spans several of them counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.marts import not_null

#: Distinct counts are exact up to 2^14 receipts, then off by about 0.8%.
RECEIPT_DETAIL = 14
#: Ranks of line values are off by about 0.4%.
VALUE_DETAIL = 800


def daily_summaries(lines: DataFrame) -> DataFrame:
    """Receipts and line values per store name, day and category, as sketches; lines without a day or store name are left out."""
    return not_null(lines, "recorded_on", "pos_name").groupBy("pos_name", F.col("recorded_on").alias("day"), "category_name").agg(
        F.theta_sketch_agg("transaction_id", RECEIPT_DETAIL).alias("receipts"),
        F.kll_sketch_agg_double(F.col("line_total").cast("double"), VALUE_DETAIL).alias("line_values"),
    )


def period_receipts(summaries: DataFrame, first_day: dt.date, last_day: dt.date, category_a: str, category_b: str) -> DataFrame:
    """Per store with sales from ``first_day`` to ``last_day``: receipts, median line value, and receipts with both categories."""

    def receipts_with(category: str):
        return F.theta_union_agg(F.when(F.col("category_name") == category, F.col("receipts")), RECEIPT_DETAIL)

    merged = summaries.filter(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("pos_name").agg(
        F.theta_union_agg("receipts", RECEIPT_DETAIL).alias("all"),
        receipts_with(category_a).alias("a"),
        receipts_with(category_b).alias("b"),
        F.kll_merge_agg_double("line_values", VALUE_DETAIL).alias("line_values"),
    )
    return merged.select(
        "pos_name",
        F.theta_sketch_estimate("all").cast("double").alias("receipts"),
        F.kll_sketch_get_quantile_double("line_values", F.lit(0.5)).alias("median_line"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("with_both"),
    )
