"""Physical plans: no Cartesian products or nested-loop joins, no Python UDFs, filters reach the scan."""

from __future__ import annotations

import pytest

from tillroll import entrypoints as ep

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

REPORTS = (
    "clean_transaction",
    "sales_lines",
    "mart_avg_purchase",
    "mart_revenue_month",
    "mart_top_5",
    "mart_to_order",
    "mart_reconciliation",
    "receipt_header",
    "revenue_rollup",
    "revenue_month_over_month",
    "top5_products_per_store_month",
    "price_outliers",
    "stock_latest_snapshot",
    "days_of_cover",
    "slow_movers",
    "orphan_report",
    "duplicate_key_report",
    "audit_dds_references",
    "product_pair_cooccurrence",
    "approx_distinct_receipts",
    "demand_forecast",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", REPORTS)
def test_no_cartesian_or_python(spark, data_dir, report):
    plan = _plan(getattr(ep, report)(spark, f"{data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_reorder_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(ep.mart_to_order(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "available_quantity" in line]
    assert scans and "PushedFilters: [IsNotNull(available_on), IsNotNull(available_quantity), EqualTo(available_on" in scans[0]


def test_projection_reads_only_needed_columns(spark, data_dir):
    plan = _plan(ep.stockout_days(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("cost_per_item" not in line for line in scans)


def test_totals_of_a_sorted_mart_need_no_order(spark, data_dir):
    plan = _plan(ep.mart_reconciliation(spark, f"{data_dir}/sf0.001"))
    assert "rangepartitioning" not in plan
