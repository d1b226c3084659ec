"""Marts kept current by changes equal a full rebuild, and only changed groups are written."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests import compare
from tillroll import entrypoints as ep
from tillroll.plans import maintenance, marts
from tillroll.sources.warehouse import scratch_dir


def _rebuilt(clean):
    lines = marts.sales_lines(clean)
    return {m: marts.mart_to_order(clean) if m == "to_order" else getattr(marts, f"mart_{m}")(lines) for m in maintenance.KEYS}


def test_marts_follow_added_changed_and_removed_rows(spark, data_dir):
    old = ep.clean_tables(spark, f"{data_dir}/odd")
    sales, counts = old["transaction"], old["stock"]
    pick = F.abs(F.xxhash64("transaction_id", "product_id")) % 50
    # Made up for the test: some lines vanish, some change their quantity, some their day.
    changed = sales.filter(pick != 0).withColumn("quantity", F.when(pick == 1, F.col("quantity") + 3).otherwise(F.col("quantity")))
    new = old | {
        "transaction": changed.withColumn("recorded_on", F.when(pick == 2, F.date_add("recorded_on", 40)).otherwise(F.col("recorded_on"))),
        "stock": counts.filter("product_id % 7 != 0").withColumn("available_quantity", F.when(F.col("product_id") % 5 == 0, 1).otherwise(F.col("available_quantity"))),
    }
    old = old | {"transaction": sales.filter(pick != 3)}
    folder = scratch_dir(spark, "maintained")
    before, after = _rebuilt(old), _rebuilt(new)
    maintenance.refresh_marts(None, old, folder, "r1")
    assert all(compare.rows_of_spark(maintenance.read_mart(spark, folder, m)) == compare.rows_of_spark(before[m]) for m in before)

    # A refresh that stopped before its commit leaves parts behind, which nobody reads.
    spark.read.parquet(f"{folder}/groups/top_5/version=r1").limit(5).write.parquet(f"{folder}/groups/top_5/version=r2")
    assert compare.rows_of_spark(maintenance.read_mart(spark, folder, "top_5")) == compare.rows_of_spark(before["top_5"])
    report = {r.table_name: r for r in maintenance.refresh_marts(old, new, folder, "r2").collect()}
    for mart, want in after.items():
        rows = compare.rows_of_spark(want)
        assert compare.rows_of_spark(maintenance.read_mart(spark, folder, mart)) == rows
        r = report[mart]
        assert (r.rows_before, r.rows_after) == (before[mart].count(), sum(rows.values()))
        assert r.added + r.removed + r.changed > 0

    keys = maintenance.KEYS["revenue_month"]
    sides = [{tuple(r[k] for k in keys): r.revenue for r in t["revenue_month"].collect()} for t in (before, after)]
    kinds = Counter("added" if k not in sides[0] else "removed" if k not in sides[1] else "changed" for k in sides[0] | sides[1] if sides[0].get(k) != sides[1].get(k))
    r = report["revenue_month"]
    assert (r.added, r.removed, r.changed) == (kinds["added"], kinds["removed"], kinds["changed"])
    written = spark.read.parquet(f"{folder}/groups/avg_purchase/version=r2").count()
    assert written < report["avg_purchase"].rows_after / 2

    again = {r.table_name: r for r in maintenance.refresh_marts(old, new, folder, "r2").collect()}
    assert again == report
