"""Entry points: each takes a Spark session and the folder of raw extracts and
returns one report as a DataFrame.

The clean layer of a folder is built once per Spark application and stored
under the shared folder (``spark.checkpoint.dir``), table by table, parents
first; every report then reads the stored tables instead of re-running the
cleaners.  A table is built when the first report needs it.  Reports use the default :class:`~tillroll.config.Settings`.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.config import Settings
from tillroll.operators.rules import conform
from tillroll.plans import approx, baskets, changes, cleaning, forecast, hidden, incremental, jobs, maintenance, marts, names, quality, sales, stock, summaries, supply, transfers
from tillroll.plans.layer import StoredLayer, build_and_store, build_tables, clean_table
from tillroll.sources.raw import input_fingerprint, read_all_raw, read_raw
from tillroll.sources.warehouse import Run, scratch_dir, stored

DEFAULT = Settings()

# The clean tables that reports on sales and on stock read.
DIMENSIONS = ("pos", "brand", "category", "product")
SALES = (*DIMENSIONS, "transaction_pos", "transaction")
STOCK = (*DIMENSIONS, "stock")

_lock = threading.RLock()
_runs: dict[tuple, Run] = {}
_tables: dict[tuple, dict[str, DataFrame]] = {}
_layers: dict[tuple, StoredLayer] = {}


def _key(spark: SparkSession, raw_dir: str, settings: Settings) -> tuple:
    return spark.sparkContext.applicationId, raw_dir.rstrip("/"), input_fingerprint(spark, raw_dir), settings


def _run(spark: SparkSession, key: tuple) -> Run:
    """The run that holds the clean layer of a folder; tables it has stored are not built again."""
    if key not in _runs:
        _runs[key] = Run(spark, scratch_dir(spark, "clean-layer"), "current")
    return _runs[key]


def stored_layer(spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT) -> StoredLayer:
    """The clean layer of ``raw_dir``, built and stored once per application and state of its files."""
    key = _key(spark, raw_dir, settings)
    with _lock:
        if key not in _layers:
            _layers[key] = build_and_store(read_all_raw(spark, raw_dir), _run(spark, key), settings)
            _tables[key] = _layers[key].tables
        return _layers[key]


def clean_tables(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT, only: Collection[str] = schemas.CLEAN_ORDER
) -> dict[str, DataFrame]:
    """Clean tables with declared columns only; those of ``only`` and their parents are built if they aren't stored yet."""
    key = _key(spark, raw_dir, settings)
    with _lock:
        tables = _tables.setdefault(key, {})
        missing = [t for t in only if t not in tables]
        if missing:
            tables |= build_tables(read_all_raw(spark, raw_dir), _run(spark, key), settings, missing)
        return {t: conform(tables[t], schemas.CLEAN[t]) for t in only}


def _declared(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return clean_tables(spark, raw_dir, only=[table])[table]


def _small_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """A clean table without parents, made from its own extract alone."""
    cleaned = clean_table(table, {table: read_raw(spark, raw_dir, table)}, {}, DEFAULT)
    path = scratch_dir(spark, table)
    cleaned.declared().write.parquet(path)
    cleaned.release()
    return conform(spark.read.parquet(path), schemas.CLEAN[table])


_lines: dict[tuple, DataFrame] = {}


def lines(spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched sale lines of ``raw_dir``, written once per application beside the clean layer.

    Every sales report starts from them, so the join of the fact with the
    receipt links and dimensions runs once instead of once per report.
    """
    key = _key(spark, raw_dir, settings)
    with _lock:
        if key not in _lines:
            path = scratch_dir(spark, "sales-lines")
            marts.sales_lines(clean_tables(spark, raw_dir, settings, SALES), settings).write.parquet(path)
            _lines[key] = spark.read.parquet(path)
        return _lines[key]


def mart_tables(spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    return marts.build_marts(clean_tables(spark, raw_dir, settings), settings, lines=lines(spark, raw_dir, settings))


# -- clean layer ---------------------------------------------------------------------------
def load_pos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _small_table(spark, raw_dir, "pos")


def clean_brand(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _small_table(spark, raw_dir, "brand")


def clean_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _small_table(spark, raw_dir, "category")


def clean_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _declared(spark, raw_dir, "product")


def clean_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _declared(spark, raw_dir, "stock")


def clean_transaction_pos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _declared(spark, raw_dir, "transaction_pos")


def clean_transaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _declared(spark, raw_dir, "transaction")


def dds_error_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stored_layer(spark, raw_dir).error


def dds_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.rejects_report(stored_layer(spark, raw_dir).rejects)


def reject_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.reject_summary(stored_layer(spark, raw_dir).rejects)


def row_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    layer = stored_layer(spark, raw_dir)
    return quality.row_accounting(read_all_raw(spark, raw_dir), layer.tables, layer.rejects)


# -- jobs ----------------------------------------------------------------------------------
def build_dds(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.build_dds_here(spark, raw_dir)


def build_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.build_marts_here(spark, raw_dir)


def nightly_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.nightly_refresh_here(spark, raw_dir)


# -- marts ---------------------------------------------------------------------------------
def sales_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return lines(spark, raw_dir)


def stock_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.stock_lines(clean_tables(spark, raw_dir, only=STOCK))


def mart_avg_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_avg_purchase(lines(spark, raw_dir))


def mart_avg_purchase_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_avg_purchase_month(lines(spark, raw_dir))


def mart_revenue_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_revenue_month(lines(spark, raw_dir))


def mart_sold_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_sold_item(lines(spark, raw_dir))


def mart_sold_item_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_sold_item_month(lines(spark, raw_dir))


def mart_top_5(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_top_5(lines(spark, raw_dir))


def mart_to_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_to_order(clean_tables(spark, raw_dir, only=STOCK))


def mart_pos(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_pos(_small_table(spark, raw_dir, "pos"))


def mart_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_category(_small_table(spark, raw_dir, "category"))


# -- audits and profiles -------------------------------------------------------------------
def audit_dds_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.audit_clean_keys(clean_tables(spark, raw_dir))


def audit_dds_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.audit_clean_references(clean_tables(spark, raw_dir))


def audit_mart_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.audit_mart_keys(mart_tables(spark, raw_dir))


def audit_mart_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.audit_mart_references(mart_tables(spark, raw_dir))


def oversized_text_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = dict(clean_tables(spark, raw_dir))
    tables["error"] = stored_layer(spark, raw_dir).error
    return quality.oversized_text(tables)


def orphan_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.orphan_report(read_all_raw(spark, raw_dir), clean_tables(spark, raw_dir))


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_keys(read_all_raw(spark, raw_dir))


def receipt_store_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.receipt_store_conflicts(read_raw(spark, raw_dir, "transaction_pos"))


# -- sales analytics -----------------------------------------------------------------------
def _header(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.receipt_header(lines(spark, raw_dir))


def receipt_header(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _header(spark, raw_dir)


def avg_receipt_value_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.avg_receipt_value_daily(_header(spark, raw_dir))


def avg_receipt_value_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.avg_receipt_value_month(_header(spark, raw_dir))


def revenue_by_brand_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_by_brand_month(lines(spark, raw_dir))


def discount_by_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.discount_by_category_month(lines(spark, raw_dir))


def category_share_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.category_share_month(lines(spark, raw_dir))


def mart_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.mart_reconciliation(mart_tables(spark, raw_dir), lines(spark, raw_dir))


def revenue_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_rollup(lines(spark, raw_dir))


def revenue_month_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_month_pivot(lines(spark, raw_dir))


def revenue_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_running_total(lines(spark, raw_dir))


def revenue_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_month_over_month(lines(spark, raw_dir))


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.basket_size_distribution(_header(spark, raw_dir))


def sales_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    layer = stored_layer(spark, raw_dir)
    with_source = clean_tables(spark, raw_dir)
    with_source["transaction"] = layer.tables["transaction"]
    return sales.sales_by_hour(
        marts.sales_lines(with_source, DEFAULT, lineage=True), read_raw(spark, raw_dir, "transaction")
    )


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.late_arrival_report(read_raw(spark, raw_dir, "transaction"))


def missing_store_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.missing_store_days(lines(spark, raw_dir), _small_table(spark, raw_dir, "pos"))


def price_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.price_outliers(lines(spark, raw_dir))


def revenue_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.revenue_anomalies(lines(spark, raw_dir))


def top5_products_per_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.top_products_per_store_month(lines(spark, raw_dir), 5)


def product_price_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.product_price_changes(lines(spark, raw_dir))


# -- stock analytics -----------------------------------------------------------------------
def _latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.latest_snapshot(_declared(spark, raw_dir, "stock"), DEFAULT.as_of)


def stock_latest_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _latest(spark, raw_dir)


def stockout_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.stockout_days(_declared(spark, raw_dir, "stock"), DEFAULT.reorder_limit)


def sales_vs_stock_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.sales_vs_stock_gaps(lines(spark, raw_dir), _declared(spark, raw_dir, "stock"))


def stock_value_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.stock_value_by_store(marts.stock_lines(clean_tables(spark, raw_dir, only=STOCK)), DEFAULT.reorder_limit)


def days_of_cover(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.days_of_cover(_latest(spark, raw_dir), lines(spark, raw_dir), DEFAULT.as_of)


def slow_movers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.slow_movers(_latest(spark, raw_dir), _declared(spark, raw_dir, "product"), lines(spark, raw_dir), DEFAULT.as_of)


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    origin = DEFAULT.as_of + dt.timedelta(days=1)
    return forecast.demand_forecast(lines(spark, raw_dir), _latest(spark, raw_dir), origin)


# -- supply, margins and changes -------------------------------------------------------------
def clean_goods_received(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the clean delivery lines beside the removed ones and returns the clean ones."""
    tables = clean_tables(spark, raw_dir, only=["product", "pos"])
    cleaned = cleaning.clean_goods_received(read_raw(spark, raw_dir, "goods_received"), tables["product"], tables["pos"])
    run = Run(spark, scratch_dir(spark, "goods-received"), "current")
    clean = run.write("dds", "goods_received", cleaned.with_lineage())
    run.write("removed", "goods_received", cleaned.removed(clean))
    return conform(clean, schemas.CLEAN["goods_received"])


def stock_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return supply.stock_reconciliation(
        _declared(spark, raw_dir, "stock"), clean_goods_received(spark, raw_dir), lines(spark, raw_dir)
    )


def gross_margin_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return supply.gross_margin_month(lines(spark, raw_dir), _declared(spark, raw_dir, "stock"))


def net_revenue_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = clean_tables(spark, raw_dir, only=SALES)
    raw = read_raw(spark, raw_dir, "transaction")
    returns = cleaning.clean_transaction(raw, tables["product"], tables["transaction_pos"], returns=True)
    return supply.net_revenue_month(lines(spark, raw_dir), marts.sales_lines(tables | {"transaction": returns.declared()}))


def product_abc_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    path = scratch_dir(spark, "ranged-revenue")
    supply.ranged_revenue(lines(spark, raw_dir)).write.parquet(path)
    return supply.product_abc_classes(spark.read.parquet(path))


# The two refreshes that refresh_changes compares, by landing time.
REFRESHES = dt.datetime(2021, 6, 1, 12), dt.datetime(2021, 7, 1, 12)


def _refreshed(spark: SparkSession, raw_dir: str, until: dt.datetime) -> dict[str, DataFrame]:
    """Clean sales and stock from the rows landed up to a refresh."""
    tables = clean_tables(spark, raw_dir, only=["pos", "product", "transaction_pos"])
    sold, counted = (read_raw(spark, raw_dir, t).filter(F.col("loaded_at") <= F.lit(until)) for t in ("transaction", "stock"))
    return {
        "transaction": cleaning.clean_transaction(sold, tables["product"], tables["transaction_pos"]).declared(),
        "stock": cleaning.clean_stock(counted, tables["product"], tables["pos"]).declared(),
    }


def refresh_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    old, new = (_refreshed(spark, raw_dir, until) for until in REFRESHES)
    return changes.refresh_changes({t: (old[t], new[t]) for t in old})


def maintain_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the fact marts as of one refresh, brings them to the next and returns what changed."""
    tables, folder = clean_tables(spark, raw_dir, only=[*DIMENSIONS, "transaction_pos"]), scratch_dir(spark, "maintained-marts")
    old, new = (tables | {t: stored(df, f"refreshed-{t}") for t, df in _refreshed(spark, raw_dir, until).items()} for until in REFRESHES)
    first, second = (f"t{until:%Y%m%d%H%M}" for until in REFRESHES)
    maintenance.refresh_marts(None, old, folder, first)
    return maintenance.refresh_marts(old, new, folder, second)


def stock_iso_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = clean_tables(spark, raw_dir, only=["pos", "product", "stock"])
    raw = read_raw(spark, raw_dir, "stock")
    wider = cleaning.clean_stock(raw, tables["product"], tables["pos"], accept_iso_dates=True)
    return changes.stock_changes(tables["stock"], wider.declared())


def stock_age(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stock.stock_age(_latest(spark, raw_dir), clean_goods_received(spark, raw_dir), DEFAULT.as_of)


# -- approximate ---------------------------------------------------------------------------
def approx_distinct_receipts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_distinct_receipts(lines(spark, raw_dir))


def approx_receipt_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_receipt_value_quantiles(_header(spark, raw_dir))


def approx_heavy_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.heavy_products(lines(spark, raw_dir))


# The period and the two categories that period_receipts asks about.
PERIOD = dt.date(2020, 11, 16), dt.date(2021, 2, 14)
CATEGORIES = "Хозтовары", "Крепеж профессиональные"


def period_receipts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the daily summaries of all sales and answers one period from them."""
    daily = stored(summaries.daily_summaries(lines(spark, raw_dir)), "daily-summaries")
    return summaries.period_receipts(daily, *PERIOD, *CATEGORIES)


# -- baskets -------------------------------------------------------------------------------
def product_pair_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.product_pairs(lines(spark, raw_dir), min_receipts=20)


def frequent_itemsets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(lines(spark, raw_dir), min_support=0.005)


def basket_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.basket_rules(lines(spark, raw_dir), min_support=0.005, min_confidence=0.3)


# -- incremental loads ---------------------------------------------------------------------
# Landing-time cut points used by the incremental reports' default runs.
UPSERT_T0 = dt.datetime(2021, 3, 1)
UPSERT_T1 = dt.datetime(2021, 5, 1)
BACKFILL_YEAR, BACKFILL_MONTH = 2021, 6


def _fact_inputs(spark: SparkSession, raw_dir: str):
    tables = clean_tables(spark, raw_dir, only=["product", "transaction_pos"])
    return read_raw(spark, raw_dir, "transaction"), tables["product"], tables["transaction_pos"]


def upsert_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw, product, links = _fact_inputs(spark, raw_dir)
    folder = scratch_dir(spark, "upsert")
    incremental.upsert_transactions(raw, product, links, folder, None, UPSERT_T0)
    merged = incremental.upsert_transactions(raw, product, links, folder, UPSERT_T0, UPSERT_T1)
    return conform(merged, schemas.CLEAN["transaction"])


def incremental_transaction_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw, product, links = _fact_inputs(spark, raw_dir)
    state = scratch_dir(spark, "incremental-load")
    loaded = incremental.incremental_load(spark, raw, product, links, state, dt.timedelta(days=45))
    return conform(loaded, schemas.CLEAN["transaction"])


def backfill_revenue_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the monthly revenue mart, backfills one month in place and returns that month's stored rows."""
    sale_lines = lines(spark, raw_dir)
    path = scratch_dir(spark, "revenue-month")
    marts.mart_revenue_month(sale_lines).write.partitionBy("year", "month").parquet(path)
    rows = incremental.revenue_for_month(sale_lines, BACKFILL_YEAR, BACKFILL_MONTH)
    month = DEFAULT.month_names[BACKFILL_MONTH - 1]
    incremental.backfill_revenue_month(path, rows, BACKFILL_YEAR, month)
    stored = incremental.read_revenue_month(spark, path)
    return stored.filter((F.col("year") == BACKFILL_YEAR) & (F.col("month") == month))


def reject_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.reject_trend(read_all_raw(spark, raw_dir), stored_layer(spark, raw_dir).rejects)


def similar_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    return names.similar_names(read_all_raw(spark, raw_dir))


def restock_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    return transfers.restock_plan(_declared(spark, raw_dir, "stock"))


def hidden_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hidden.hidden_demand(_declared(spark, raw_dir, "stock"), lines(spark, raw_dir))


def reject_patterns(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_all_raw(spark, raw_dir) | {"goods_received": read_raw(spark, raw_dir, "goods_received")}
    return quality.reject_patterns(raw)
