"""Every report with a reference statement matches it on the smallest sample and on the odd-rows copy."""

from __future__ import annotations

import pytest

from tests import compare
from tillroll import entrypoints as ep
from tillroll.plans import reference_sql as R

CASES = {
    "load_pos": R.LOAD_POS_SQL,
    "clean_brand": R.CLEAN_BRAND_SQL,
    "clean_category": R.CLEAN_CATEGORY_SQL,
    "clean_product": R.CLEAN_PRODUCT_SQL,
    "clean_stock": R.CLEAN_STOCK_SQL,
    "clean_transaction_pos": R.CLEAN_TRANSACTION_POS_SQL,
    "clean_transaction": R.CLEAN_TRANSACTION_SQL,
    "dds_error_log": R.DDS_ERROR_LOG_SQL,
    "dds_rejects": R.DDS_REJECTS_SQL,
    "sales_lines": R.SALES_LINES_SQL,
    "mart_avg_purchase": R.MART_AVG_PURCHASE_SQL,
    "mart_avg_purchase_month": R.MART_AVG_PURCHASE_MONTH_SQL,
    "mart_revenue_month": R.MART_REVENUE_MONTH_SQL,
    "mart_sold_item": R.MART_SOLD_ITEM_SQL,
    "mart_sold_item_month": R.MART_SOLD_ITEM_MONTH_SQL,
    "mart_top_5": R.MART_TOP_5_SQL,
    "mart_to_order": R.MART_TO_ORDER_SQL,
    "mart_pos": R.MART_POS_SQL,
    "mart_category": R.MART_CATEGORY_SQL,
    "reject_summary": R.REJECT_SUMMARY_SQL,
    "row_accounting": R.ROW_ACCOUNTING_SQL,
    "audit_dds_keys": R.AUDIT_DDS_KEYS_SQL,
    "audit_dds_references": R.AUDIT_DDS_REFERENCES_SQL,
    "oversized_text_report": R.OVERSIZED_TEXT_REPORT_SQL,
    "orphan_report": R.ORPHAN_REPORT_SQL,
    "duplicate_key_report": R.DUPLICATE_KEY_REPORT_SQL,
    "receipt_store_conflicts": R.RECEIPT_STORE_CONFLICTS_SQL,
    "stock_lines": R.STOCK_LINES_SQL,
    "receipt_header": R.RECEIPT_HEADER_SQL,
    "upsert_transactions": R.CLEAN_TRANSACTIONS_UP_TO_MAY_SQL,
    "incremental_transaction_load": R.CLEAN_TRANSACTION_SQL,
    "backfill_revenue_month": R.BACKFILL_REVENUE_MONTH_SQL,
    "top5_products_per_store_month": R.TOP5_PRODUCTS_PER_STORE_MONTH_SQL,
    "avg_receipt_value_daily": R.AVG_RECEIPT_VALUE_DAILY_SQL,
    "avg_receipt_value_month": R.AVG_RECEIPT_VALUE_MONTH_SQL,
    "revenue_by_brand_month": R.REVENUE_BY_BRAND_MONTH_SQL,
    "discount_by_category_month": R.DISCOUNT_BY_CATEGORY_MONTH_SQL,
    "category_share_month": R.CATEGORY_SHARE_MONTH_SQL,
    "mart_reconciliation": R.MART_RECONCILIATION_SQL,
    "revenue_rollup": R.REVENUE_ROLLUP_SQL,
    "revenue_month_pivot": R.REVENUE_MONTH_PIVOT_SQL,
    "revenue_running_total": R.REVENUE_RUNNING_TOTAL_SQL,
    "revenue_month_over_month": R.REVENUE_MONTH_OVER_MONTH_SQL,
    "basket_size_distribution": R.BASKET_SIZE_DISTRIBUTION_SQL,
    "sales_by_hour": R.SALES_BY_HOUR_SQL,
    "late_arrival_report": R.LATE_ARRIVAL_REPORT_SQL,
    "missing_store_days": R.MISSING_STORE_DAYS_SQL,
    "price_outliers": R.PRICE_OUTLIERS_SQL,
    "revenue_anomalies": R.REVENUE_ANOMALIES_SQL,
    "stock_latest_snapshot": R.STOCK_LATEST_SNAPSHOT_SQL,
    "stockout_days": R.STOCKOUT_DAYS_SQL,
    "sales_vs_stock_gaps": R.SALES_VS_STOCK_GAPS_SQL,
    "stock_value_by_store": R.STOCK_VALUE_BY_STORE_SQL,
    "days_of_cover": R.DAYS_OF_COVER_SQL,
    "slow_movers": R.SLOW_MOVERS_SQL,
    "product_price_changes": R.PRODUCT_PRICE_CHANGES_SQL,
    "product_pair_cooccurrence": R.PRODUCT_PAIR_COOCCURRENCE_SQL,
    "clean_goods_received": R.CLEAN_GOODS_RECEIVED_SQL,
    "stock_reconciliation": R.STOCK_RECONCILIATION_SQL,
    "gross_margin_month": R.GROSS_MARGIN_MONTH_SQL,
    "net_revenue_month": R.NET_REVENUE_MONTH_SQL,
    "product_abc_classes": R.PRODUCT_ABC_CLASSES_SQL,
    "refresh_changes": R.REFRESH_CHANGES_SQL,
    "stock_iso_dates": R.STOCK_ISO_DATES_SQL,
    "stock_age": R.STOCK_AGE_SQL,
}

# Tables with the odd-rows copy (nulls, repeated rows and keys) and the smallest sample.
SAMPLES = ("odd", "sf0.001")


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("report", sorted(CASES))
def test_report_matches_reference(spark, data_dir, sample, report):
    raw_dir = f"{data_dir}/{sample}"
    con = compare.duck_connection(raw_dir)
    got = compare.rows_of_spark(getattr(ep, report)(spark, raw_dir))
    want = compare.rows_of_duck(con, CASES[report])
    assert got == want, compare.diff(got, want)
