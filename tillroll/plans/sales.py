"""Sales analytics on the enriched sale lines (:func:`tillroll.plans.marts.sales_lines`).

Every report is a grouped aggregation with map-side partial aggregation, so a
store or product holding a large share of lines costs no more than any other.
Window functions run only over already aggregated rows (months of a store,
days of a product, products of a store and month), whose size is bounded by the
calendar or the catalogue, never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import sale_hour
from tillroll.plans.marts import not_null

TOTAL = schemas.TOTAL


def month_no(day: str = "recorded_on") -> Column:
    return F.month(day).alias("month_no")


def year_of(day: str = "recorded_on") -> Column:
    return F.year(day).alias("year")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def receipt_header(lines: DataFrame) -> DataFrame:
    """One row per receipt: store, earliest sale day, line count, units, paid and list totals."""
    g = lines.groupBy("transaction_id", "pos", "pos_name").agg(
        F.min("recorded_on").alias("recorded_on"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast(TOTAL).alias("receipt_total"),
        F.sum(F.col("quantity") * F.col("price_full")).cast(TOTAL).alias("full_total"),
    )
    return g.select("transaction_id", "pos", "pos_name", "recorded_on", "line_count", "units", "receipt_total", "full_total")


def avg_receipt_value_daily(header: DataFrame) -> DataFrame:
    """Receipts, revenue, mean receipt value and mean lines per store and day."""
    g = not_null(header, "recorded_on", "pos_name").groupBy("pos_name", "recorded_on").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("receipt_total").cast(TOTAL).alias("revenue"),
        F.avg(F.col("line_count").cast("double")).alias("avg_lines"),
    )
    return g.select(
        "pos_name",
        F.col("recorded_on").alias("day"),
        "receipts",
        "revenue",
        (F.col("revenue").cast("double") / F.col("receipts")).alias("avg_receipt"),
        "avg_lines",
    )


def avg_receipt_value_month(header: DataFrame) -> DataFrame:
    """Receipts, revenue and mean receipt value per store and calendar month."""
    g = (
        not_null(header, "recorded_on", "pos_name")
        .select("pos_name", year_of(), month_no(), "receipt_total")
        .groupBy("pos_name", "year", "month_no")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("receipt_total").cast(TOTAL).alias("revenue"))
    )
    return g.select(
        "pos_name", "year", "month_no", "receipts", "revenue",
        (F.col("revenue").cast("double") / F.col("receipts")).alias("avg_receipt"),
    )


def revenue_by_brand_month(lines: DataFrame) -> DataFrame:
    """Revenue, units, distinct products and distinct receipts per brand and month (NULL brand kept)."""
    g = (
        not_null(lines, "recorded_on")
        .select("brand", year_of(), month_no(), "line_total", "quantity", "product_id", "transaction_id")
        .groupBy("brand", "year", "month_no")
        .agg(
            F.sum("line_total").cast(TOTAL).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.countDistinct("product_id").alias("products"),
            F.countDistinct("transaction_id").alias("receipts"),
        )
    )
    return g


def discount_by_category_month(lines: DataFrame) -> DataFrame:
    """List-price revenue, paid revenue and discount per category and month."""
    g = (
        not_null(lines, "recorded_on", "category_name")
        .select(
            "category_name", year_of(), month_no(), "line_total",
            (F.col("quantity") * F.col("price_full")).alias("full_line"),
            (F.col("price") < F.col("price_full")).alias("discounted"),
        )
        .groupBy("category_name", "year", "month_no")
        .agg(
            F.sum("full_line").cast(TOTAL).alias("full_revenue"),
            F.sum("line_total").cast(TOTAL).alias("paid_revenue"),
            F.count_if("discounted").alias("discounted_lines"),
        )
    )
    discount = (F.col("full_revenue") - F.col("paid_revenue")).cast(TOTAL)
    return g.select(
        "category_name", "year", "month_no", "full_revenue", "paid_revenue",
        discount.alias("discount"),
        ratio(discount, F.col("full_revenue")).alias("discount_share"),
        "discounted_lines",
    )


def category_share_month(lines: DataFrame) -> DataFrame:
    """Each category's share of its store's monthly revenue."""
    g = (
        not_null(lines, "recorded_on", "pos_name", "category_name")
        .select("pos_name", year_of(), month_no(), "category_name", "line_total")
        .groupBy("pos_name", "year", "month_no", "category_name")
        .agg(F.sum("line_total").cast(TOTAL).alias("revenue"))
    )
    store = Window.partitionBy("pos_name", "year", "month_no")
    with_total = g.withColumn("store_revenue", F.sum("revenue").over(store).cast(TOTAL))
    return with_total.select(
        "pos_name", "year", "month_no", "category_name", "revenue", "store_revenue",
        ratio(F.col("revenue"), F.col("store_revenue")).alias("share"),
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and units at five levels: year > month > store > category, plus a grand total."""
    keys = ["year", "month_no", "pos_name", "category_name"]
    g = (
        not_null(lines, "recorded_on", "pos_name", "category_name")
        .select(year_of(), month_no(), "pos_name", "category_name", "line_total", "quantity")
        .rollup(*keys)
        .agg(
            F.bit_count(F.grouping_id()).cast("int").alias("level"),
            F.sum("line_total").cast(TOTAL).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )
    return g.select("level", *keys, "revenue", "units")


def revenue_month_pivot(lines: DataFrame) -> DataFrame:
    """Revenue per store, category and year with one column per month (NULL for months without lines)."""
    base = not_null(lines, "recorded_on", "pos_name", "category_name").select(
        "pos_name", "category_name", year_of(), month_no(), "line_total"
    )
    months = [
        F.sum(F.when(F.col("month_no") == m, F.col("line_total"))).cast(TOTAL).alias(f"m{m:02d}") for m in range(1, 13)
    ]
    return base.groupBy("pos_name", "category_name", "year").agg(
        *months, F.sum("line_total").cast(TOTAL).alias("total")
    )


def _store_months(lines: DataFrame) -> DataFrame:
    return (
        not_null(lines, "recorded_on", "pos_name")
        .select("pos_name", year_of(), month_no(), "line_total")
        .groupBy("pos_name", "year", "month_no")
        .agg(F.sum("line_total").cast(TOTAL).alias("revenue"))
    )


def revenue_running_total(lines: DataFrame) -> DataFrame:
    """Monthly store revenue and its cumulative total in calendar order."""
    w = Window.partitionBy("pos_name").orderBy("year", "month_no").rowsBetween(Window.unboundedPreceding, 0)
    return _store_months(lines).withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(TOTAL))


def revenue_month_over_month(lines: DataFrame) -> DataFrame:
    """Monthly revenue per store and category with the previous calendar month's revenue and growth."""
    g = (
        not_null(lines, "recorded_on", "pos_name", "category_name")
        .select("pos_name", "category_name", year_of(), month_no(), "line_total")
        .groupBy("pos_name", "category_name", "year", "month_no")
        .agg(F.sum("line_total").cast(TOTAL).alias("revenue"))
        .withColumn("_idx", F.col("year") * 12 + F.col("month_no") - 1)
    )
    w = Window.partitionBy("pos_name", "category_name").orderBy("_idx")
    prev_idx = F.lag("_idx").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = g.withColumn("prev_revenue", F.when(prev_idx == F.col("_idx") - 1, prev_rev).cast(TOTAL))
    return out.select(
        "pos_name", "category_name", "year", "month_no", "revenue", "prev_revenue",
        (ratio(F.col("revenue"), F.col("prev_revenue")) - 1).alias("growth"),
    )


def basket_size_distribution(header: DataFrame) -> DataFrame:
    """Receipts per store and line count, their share of the store's receipts and mean total."""
    g = header.groupBy("pos_name", "line_count").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("receipt_total").alias("_total"),
    )
    store = Window.partitionBy("pos_name")
    return g.select(
        "pos_name",
        "line_count",
        "receipts",
        (F.col("receipts") / F.sum("receipts").over(store)).alias("share"),
        (F.col("_total").cast("double") / F.col("receipts")).alias("avg_total"),
    )


def sales_by_hour(lines_with_source: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Lines, receipts and revenue per store, ISO weekday and hour of the recorded sale time.

    ``lines_with_source`` are sale lines carrying ``src_row``; the time of day
    comes from the raw text of the row the cleaner kept.
    """
    raw = raw_transactions.select("src_row", F.col("recorded_on").alias("_text"))
    joined = lines_with_source.filter(F.col("pos_name").isNotNull()).join(raw, "src_row", "inner")
    hour = sale_hour("_text")
    iso_weekday = ((F.dayofweek("recorded_on") + 5) % 7 + 1).cast("int")
    g = (
        joined.filter(hour.isNotNull())
        .select("pos_name", iso_weekday.alias("weekday"), hour.alias("hour"), "transaction_id", "line_total")
        .groupBy("pos_name", "weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("transaction_id").alias("receipts"),
            F.sum("line_total").cast(TOTAL).alias("revenue"),
        )
    )
    return g


def missing_store_days(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """(store, day) pairs within the overall sales span on which a selling store has no line.

    The span's two end days are computed first (one row); each selling store's
    calendar is then generated from them and anti-joined with the days it sold.
    """
    dated = not_null(lines, "recorded_on", "pos")
    span = dated.agg(F.min("recorded_on").alias("first"), F.max("recorded_on").alias("last")).first()
    if span is None or span["first"] is None:
        return lines.sparkSession.createDataFrame([], "pos string, pos_name string, day date")
    sold = dated.select("pos", F.col("recorded_on").alias("day")).distinct()
    calendar = sold.select("pos").distinct().select(
        "pos", F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))).alias("day")
    )
    missing = calendar.join(sold, ["pos", "day"], "left_anti")
    return missing.join(stores.select("pos", "pos_name"), "pos", "left").select("pos", "pos_name", "day")


def price_outliers(lines: DataFrame) -> DataFrame:
    """Lines whose paid price is above twice or below half of the product's median price.

    The median is the k-th smallest price, k = ceil(n / 2).  It is found from
    (product, price) counts, a partial aggregation, so a product on a tenth
    of all lines costs one small group, not a tenth of the rows in one task.
    """
    prices = lines.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("product_id").orderBy("price")
    ranked = prices.select(
        "product_id",
        "price",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("n").over(Window.partitionBy("product_id")).alias("_total"),
    )
    medians = (
        ranked.filter(F.col("_upto") >= F.ceil(F.col("_total") / 2))
        .groupBy("product_id")
        .agg(F.min("price").alias("median_price"))
    )
    joined = lines.join(medians, "product_id", "inner")
    out = joined.filter(
        (F.col("price") > F.col("median_price") * 2) | (F.col("price") < F.col("median_price") / 2)
    )
    return out.select(
        "transaction_id",
        "product_id",
        "price",
        F.col("median_price").cast(schemas.MONEY).alias("median_price"),
        (F.col("price").cast("double") / F.col("median_price").cast("double")).alias("ratio"),
        "pos_name",
        "recorded_on",
    )


def revenue_anomalies(lines: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue is more than ``threshold`` population standard deviations
    from the mean of the previous ``window_days`` days (days without lines count as 0)."""
    dated = not_null(lines, "recorded_on", "pos_name")
    span = dated.agg(F.min("recorded_on").alias("first"), F.max("recorded_on").alias("last")).first()
    schema = "pos_name string, day date, revenue decimal(38,4), mean_28 double, std_28 double, z double"
    if span is None or span["first"] is None:
        return lines.sparkSession.createDataFrame([], schema)
    daily = dated.groupBy("pos_name", F.col("recorded_on").alias("day")).agg(
        F.sum("line_total").cast(TOTAL).alias("revenue")
    )
    calendar = daily.select("pos_name").distinct().select(
        "pos_name", F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))).alias("day")
    )
    series = calendar.join(daily, ["pos_name", "day"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(TOTAL))
    )
    w = Window.partitionBy("pos_name").orderBy("day").rowsBetween(-window_days, -1)
    value = F.col("revenue").cast("double")
    stats = series.select(
        "pos_name", "day", "revenue",
        F.avg(value).over(w).alias("mean_28"),
        F.stddev_pop(value).over(w).alias("std_28"),
    )
    first_day = F.date_add(F.lit(span["first"]), window_days)
    z = F.try_divide(F.col("revenue").cast("double") - F.col("mean_28"), F.col("std_28"))
    return (
        stats.filter((F.col("day") >= first_day) & (F.col("std_28") > 0))
        .withColumn("z", z)
        .filter(F.abs("z") > threshold)
        .select("pos_name", "day", "revenue", "mean_28", "std_28", "z")
    )


def top_products_per_store_month(lines: DataFrame, top: int = 5) -> DataFrame:
    """Top products by units per store and month; ties at the cut are kept (rank = 1 + products with more units)."""
    g = (
        not_null(lines, "pos_name", "recorded_on")
        .select("pos_name", year_of(), month_no(), "product_id", "name_short", "quantity", "line_total")
        .groupBy("pos_name", "year", "month_no", "product_id")
        .agg(
            F.max("name_short").alias("name_short"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_total").cast(TOTAL).alias("revenue"),
        )
    )
    w = Window.partitionBy("pos_name", "year", "month_no").orderBy(F.desc("units"))
    ranked = g.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select(
        "pos_name", "year", "month_no", "rank", "product_id", "name_short", "units", "revenue"
    )


def product_price_changes(lines: DataFrame) -> DataFrame:
    """Days on which a product's list price (highest price_full that day) differs from its previous selling day."""
    daily = not_null(lines, "recorded_on").groupBy("product_id", F.col("recorded_on").alias("day")).agg(
        F.max("price_full").alias("new_price")
    )
    w = Window.partitionBy("product_id").orderBy("day")
    with_prev = daily.withColumn("old_price", F.lag("new_price").over(w))
    changed = with_prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
    return changed.select(
        "product_id",
        "day",
        F.col("old_price").cast(schemas.MONEY).alias("old_price"),
        F.col("new_price").cast(schemas.MONEY).alias("new_price"),
        ((F.col("new_price").cast("double") / F.col("old_price").cast("double") - 1) * 100).alias("change_pct"),
    )


def late_arrival_report(raw_transactions: DataFrame) -> DataFrame:
    """Raw sale lines by days between the sale day and the landing day."""
    from tillroll.functions.text import sale_date

    day = sale_date("recorded_on")
    g = (
        raw_transactions.select(
            day.alias("day"), F.to_date("loaded_at").alias("landed"), "transaction_id"
        )
        .filter(F.col("day").isNotNull())
        .select(F.datediff("landed", "day").cast("int").alias("lag_days"), "day", "transaction_id")
        .groupBy("lag_days")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("transaction_id").alias("receipts"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return g
