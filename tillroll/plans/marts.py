"""Reporting marts built from the clean layer.

``sales_lines`` and ``stock_lines`` are the enriched bases; the marts are
grouped aggregations over them.  Grouping drops lines whose group key has a
NULL part, as the marts' dimension keys cannot be NULL.  Sums of money stay
exact decimals; means are ``double(sum) / count``.

Facts keep their own partitioning: dimensions are joined on the fact's side
(small ones broadcast behind a count check), and the receipt table, which grows
with the fact, is joined with a shuffle join that adaptive execution can split
when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.config import Settings
from tillroll.functions.text import month_name
from tillroll.operators.joins import enrich
from tillroll.operators.rules import conform


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def product_dimension(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Products with their category and brand names (one row per product)."""
    category = clean["category"].select("category_id", "category_name")
    brand = clean["brand"].select("brand_id", "brand")
    product = clean["product"].select("product_id", "name_short", "category_id", "brand_id")
    return enrich(enrich(product, category, "category_id"), brand, "brand_id")


def store_dimension(clean: Mapping[str, DataFrame]) -> DataFrame:
    return clean["pos"].select("pos", "pos_name")


def sales_lines(clean: Mapping[str, DataFrame], settings: Settings = Settings(), *, lineage: bool = False) -> DataFrame:
    """Every clean sale line with store, product, category and brand names.

    Adds ``line_total`` (quantity times paid price, exact) and the Russian month
    name and year of the sale day.  One row per clean line; missing matches
    leave NULLs.  With ``lineage`` the fact's ``src_row`` and ``loaded_at``
    are carried along when the clean table has them.
    """
    fact = clean["transaction"]
    links = enrich(clean["transaction_pos"].select("transaction_id", "pos"), store_dimension(clean), "pos")
    products = product_dimension(clean).select("product_id", "name_short", "category_name", "brand")
    lines = enrich(enrich(fact, links, "transaction_id"), products, "product_id")
    extra = [c for c in schemas.LINEAGE if lineage and c in fact.columns]
    return lines.select(
        "transaction_id",
        "product_id",
        "recorded_on",
        "quantity",
        "price",
        "price_full",
        "pos",
        "pos_name",
        "name_short",
        "category_name",
        "brand",
        (F.col("quantity") * F.col("price")).cast(schemas.LINE_TOTAL).alias("line_total"),
        month_name("recorded_on", settings.month_names).alias("month"),
        F.year("recorded_on").alias("year"),
        *extra,
    )


def stock_lines(clean: Mapping[str, DataFrame], settings: Settings = Settings()) -> DataFrame:
    """Every clean stock snapshot with store, product, category and brand names and its value."""
    products = product_dimension(clean).select("product_id", "name_short", "category_name", "brand")
    lines = enrich(enrich(clean["stock"], store_dimension(clean), "pos"), products, "product_id")
    return lines.select(
        "available_on",
        "product_id",
        "pos",
        "available_quantity",
        "cost_per_item",
        "pos_name",
        "name_short",
        "category_name",
        "brand",
        (F.col("available_quantity") * F.col("cost_per_item")).cast(schemas.LINE_TOTAL).alias("stock_value"),
    )


def mart_avg_purchase(lines: DataFrame) -> DataFrame:
    """One row per receipt: its day, store name, total and mean line total (receipt id dropped)."""
    keys = ["transaction_id", "recorded_on", "pos_name"]
    g = not_null(lines, *keys).groupBy(*keys).agg(
        F.sum("line_total").alias("revenue_daily"), F.count("line_total").alias("_lines")
    )
    out = g.select(
        "recorded_on",
        "pos_name",
        "revenue_daily",
        (F.col("revenue_daily").cast("double") / F.col("_lines")).alias("avg_amount"),
    )
    return conform(out, schemas.MARTS["avg_purchase"])


def mart_avg_purchase_month(lines: DataFrame) -> DataFrame:
    """One row per receipt and month: the receipt's mean line total (receipt id dropped)."""
    keys = ["transaction_id", "month", "year", "pos_name"]
    g = not_null(lines, *keys).groupBy(*keys).agg(
        F.sum("line_total").alias("_total"), F.count("line_total").alias("_lines")
    )
    out = g.select(
        "month",
        (F.col("_total").cast("double") / F.col("_lines")).alias("avg_amount_month"),
        "pos_name",
        "year",
    )
    return conform(out, schemas.MARTS["avg_purchase_month"])


def mart_revenue_month(lines: DataFrame) -> DataFrame:
    """Revenue per month, year, category name and store name."""
    keys = ["month", "year", "category_name", "pos_name"]
    g = not_null(lines, *keys).groupBy(*keys).agg(F.sum("line_total").alias("revenue"))
    return conform(g, schemas.MARTS["revenue_month"])


def mart_sold_item(lines: DataFrame) -> DataFrame:
    """Units sold per day, category name and store name."""
    keys = ["recorded_on", "category_name", "pos_name"]
    g = not_null(lines, *keys).groupBy(*keys).agg(F.sum("quantity").alias("qnt"))
    return conform(g, schemas.MARTS["sold_item"])


def mart_sold_item_month(lines: DataFrame) -> DataFrame:
    """Units sold per month, year, category name and store name."""
    keys = ["month", "year", "category_name", "pos_name"]
    g = not_null(lines, *keys).groupBy(*keys).agg(F.sum("quantity").alias("qnt_month"))
    return conform(g, schemas.MARTS["sold_item_month"])


def mart_top_5(lines: DataFrame) -> DataFrame:
    """Units sold per product name, category, month, store and brand: every group, largest first.

    Products are grouped by name, so two ids with one name, category and brand merge.
    """
    keys = ["name_short", "category_name", "month", "year", "pos_name", "brand"]
    g = not_null(lines, *keys).groupBy(*keys).agg(F.sum("quantity").alias("qnt_sum"))
    return conform(g, schemas.MARTS["top_5"]).orderBy(F.desc("qnt_sum"), *keys)


def to_order_rows(clean: Mapping[str, DataFrame], settings: Settings = Settings()) -> DataFrame:
    """Stock rows of the snapshot day at or below the reorder limit, with names attached, one per store and product."""
    low = clean["stock"].filter(
        (F.col("available_on") == F.lit(settings.as_of)) & (F.col("available_quantity") <= settings.reorder_limit)
    )
    products = product_dimension(clean).select("product_id", "name_short", "category_name", "brand")
    rows = enrich(enrich(low, store_dimension(clean), "pos"), products, "product_id")
    return rows.select(
        "pos",
        "product_id",
        "name_short",
        "category_name",
        "available_quantity",
        "pos_name",
        F.lit(settings.reorder_flag).alias("order"),
        F.lit(settings.reorder_limit).alias("limit"),
        "brand",
    )


def mart_to_order(clean: Mapping[str, DataFrame], settings: Settings = Settings()) -> DataFrame:
    """The reorder list: low stock of the snapshot day by name."""
    return conform(to_order_rows(clean, settings), schemas.MARTS["to_order"])


def mart_pos(pos: DataFrame) -> DataFrame:
    """Store dimension keyed by name: per non-NULL name, the smallest store code."""
    g = pos.filter(F.col("pos_name").isNotNull()).groupBy("pos_name").agg(F.min("pos").alias("pos"))
    return conform(g, schemas.MARTS["pos"])


def mart_category(category: DataFrame) -> DataFrame:
    """Category dimension keyed by name: per non-NULL name, the smallest category code."""
    g = (
        category.filter(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(F.min("category_id").alias("category_id"))
    )
    return conform(g, schemas.MARTS["category"])


def mart_months(spark: SparkSession, settings: Settings = Settings()) -> DataFrame:
    return spark.createDataFrame([(m,) for m in settings.month_names], schemas.MARTS["months"])


def mart_years(spark: SparkSession, settings: Settings = Settings()) -> DataFrame:
    return spark.range(settings.first_year, settings.dated().run_date.year + 1).select(F.col("id").cast("int").alias("year"))


def mart_updated_on(spark: SparkSession, settings: Settings = Settings()) -> DataFrame:
    """Refresh stamp: the run day and the snapshot day."""
    return spark.createDataFrame([(settings.dated().run_date,), (settings.as_of,)], schemas.MARTS["updated_on"])


def build_marts(
    clean: Mapping[str, DataFrame], settings: Settings = Settings(), *, lines: DataFrame | None = None
) -> dict[str, DataFrame]:
    """All twelve mart tables from the clean layer (declared columns only).

    ``lines`` may pass already stored enriched sale lines.
    """
    spark = clean["transaction"].sparkSession
    lines = sales_lines(clean, settings) if lines is None else lines
    return {
        "pos": mart_pos(clean["pos"]),
        "category": mart_category(clean["category"]),
        "months": mart_months(spark, settings),
        "years": mart_years(spark, settings),
        "avg_purchase": mart_avg_purchase(lines),
        "avg_purchase_month": mart_avg_purchase_month(lines),
        "revenue_month": mart_revenue_month(lines),
        "sold_item": mart_sold_item(lines),
        "sold_item_month": mart_sold_item_month(lines),
        "top_5": mart_top_5(lines),
        "to_order": mart_to_order(clean, settings),
        "updated_on": mart_updated_on(spark, settings),
    }


def mart_reconciliation(marts: Mapping[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Four cross-checks of mart totals that must agree, with both sides and whether they match.

    Every side is summed by itself, so that Spark leaves out the order of a
    sorted mart, and the totals are stacked and grouped (no join between them).
    """
    checks = [
        ("revenue_daily_vs_revenue", marts["avg_purchase"], "revenue_daily", marts["revenue_month"], "revenue"),
        ("qnt_vs_qnt_month", marts["sold_item"], "qnt", marts["sold_item_month"], "qnt_month"),
        ("qnt_month_vs_top_5", marts["sold_item_month"], "qnt_month", marts["top_5"], "qnt_sum"),
        ("lines_vs_revenue", lines, "line_total", marts["avg_purchase"], "revenue_daily"),
    ]
    none = F.lit(None).cast(schemas.TOTAL)
    names = lines.sparkSession.createDataFrame([(c[0],) for c in checks], "check_name string")
    parts = [names.select("check_name", none.alias("l"), none.alias("r"))]  # a check without rows is still reported
    for name, left, lc, right, rc in checks:
        sums = [df.agg(F.sum(F.col(c).cast(schemas.TOTAL)).cast(schemas.TOTAL).alias("total")) for df, c in ((left, lc), (right, rc))]
        parts.append(sums[0].select(F.lit(name).alias("check_name"), F.col("total").alias("l"), none.alias("r")))
        parts.append(sums[1].select(F.lit(name).alias("check_name"), none.alias("l"), F.col("total").alias("r")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    zero = F.lit(0).cast(schemas.TOTAL)
    totals = stacked.groupBy("check_name").agg(
        F.coalesce(F.sum("l"), zero).cast(schemas.TOTAL).alias("left_total"),
        F.coalesce(F.sum("r"), zero).cast(schemas.TOTAL).alias("right_total"),
    )
    return totals.withColumn("equal", F.col("left_total") == F.col("right_total"))
