"""The fact marts kept current by what changed, without rebuilding them.

Every refresh stores only the groups that it changed::

    <folder>/groups/<mart>/version=<version>/   changed groups with their new figures; ``lines`` is 0 for removed ones
    <folder>/commits/                           per version and mart, what was added, removed and changed

A group's sums and counts are stored with it, so removed and changed sale lines
are subtracted.  A version counts once its commit is written, in one file for
all seven marts: until then readers see the version before, and a restart writes
the unfinished one anew.  Reading takes the newest version of each group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.config import Settings
from tillroll.operators.rules import conform
from tillroll.plans.changes import changed_rows
from tillroll.plans.marts import not_null, sales_lines, to_order_rows
from tillroll.sources.warehouse import exists, stored


def _total(amount: Column, counted: Column) -> Column:
    return F.when(counted > 0, amount)


def _mean(amount: Column, counted: Column) -> Column:
    return F.when(counted > 0, amount.cast("double") / counted)


#: Group keys, summed column and figures of each mart over sale lines.
SUMMED = {
    "avg_purchase": (["transaction_id", "recorded_on", "pos_name"], "line_total", {"revenue_daily": _total, "avg_amount": _mean}),
    "avg_purchase_month": (["transaction_id", "month", "year", "pos_name"], "line_total", {"avg_amount_month": _mean}),
    "revenue_month": (["month", "year", "category_name", "pos_name"], "line_total", {"revenue": _total}),
    "sold_item": (["recorded_on", "category_name", "pos_name"], "quantity", {"qnt": _total}),
    "sold_item_month": (["month", "year", "category_name", "pos_name"], "quantity", {"qnt_month": _total}),
    "top_5": (["name_short", "category_name", "month", "year", "pos_name", "brand"], "quantity", {"qnt_sum": _total}),
}
KEYS = {mart: keys for mart, (keys, *_) in SUMMED.items()} | {"to_order": ["pos", "product_id"]}
_COMMIT = "version string, table_name string, rows_before bigint, added bigint, removed bigint, changed bigint, rows_after bigint"


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Committed versions, one per refresh."""
    path = f"{folder}/commits"
    return [r.version for r in spark.read.parquet(path).select("version").distinct().collect()] if exists(spark, path) else []


def _groups(spark: SparkSession, folder: str, mart: str, versions: list[str], among: DataFrame | None = None) -> DataFrame:
    """Newest state of every group, or of those that ``among`` holds."""
    parts = spark.read.parquet(f"{folder}/groups/{mart}").withColumn("version", F.col("version").cast("string")).filter(F.col("version").isin(versions))
    if among is not None:
        parts = parts.join(among.select(*KEYS[mart]), KEYS[mart], "left_semi")
    state = F.struct(*[c for c in parts.columns if c not in (*KEYS[mart], "version", "change")])
    return parts.groupBy(*KEYS[mart]).agg(F.max_by(state, "version").alias("state")).select(*KEYS[mart], "state.*")


def read_mart(spark: SparkSession, folder: str, mart: str) -> DataFrame:
    """A mart as of the last committed refresh."""
    return conform(_groups(spark, folder, mart, _versions(spark, folder)).filter("lines > 0"), schemas.MARTS[mart])


def _signed_lines(old: Mapping[str, DataFrame] | None, new: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Enriched lines to add (``sign`` 1) and to take away (-1)."""
    if old is None:
        return sales_lines(new, settings).withColumn("sign", F.lit(1))
    changes = stored(changed_rows(old["transaction"], new["transaction"], schemas.CLEAN_KEYS["transaction"]).select("old", "new"), "changed-lines")
    gone, come = (
        sales_lines(new | {"transaction": changes.filter(F.col(side).isNotNull()).select(f"{side}.*")}, settings).withColumn("sign", F.lit(sign))
        for side, sign in (("old", -1), ("new", 1))
    )
    return gone.unionByName(come)


def _changed_groups(spark: SparkSession, folder: str, mart: str, versions: list[str], lines: DataFrame) -> DataFrame:
    """New state of the groups that signed lines touch, with the kind of change; none if only the sums behind equal figures moved."""
    keys, column, figures = SUMMED[mart]
    value, more = F.col(column).cast(schemas.TOTAL), F.col("sign") > 0
    delta = (
        not_null(lines, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("sign").alias("lines"),
            F.coalesce(F.sum(F.when(more, value).otherwise(-value)), F.lit(0)).cast(schemas.TOTAL).alias("amount"),
            F.coalesce(F.sum(F.when(value.isNotNull(), F.col("sign"))), F.lit(0)).alias("counted"),
        )
        .filter("lines != 0 OR amount != 0 OR counted != 0")
    )
    state = ["lines", "amount", "counted"]
    if versions:
        before = _groups(spark, folder, mart, versions, delta).select(*keys, *[F.col(c).alias(f"old_{c}") for c in state])
        delta = delta.join(before, keys, "left")
    else:
        delta = delta.select("*", *[F.lit(None).cast(delta.schema[c].dataType).alias(f"old_{c}") for c in state])
    was = {c: F.coalesce(f"old_{c}", F.lit(0)).cast(delta.schema[c].dataType) for c in state}
    now = delta.select(*keys, *[was[c].alias(f"old_{c}") for c in state], *[(F.col(c) + was[c]).cast(delta.schema[c].dataType).alias(c) for c in state])
    moved = F.lit(False)
    for figure in figures.values():
        moved |= ~figure(F.col("amount"), F.col("counted")).eqNullSafe(figure(F.col("old_amount"), F.col("old_counted")))
    change = F.when(F.col("old_lines") == 0, F.when(F.col("lines") > 0, "added")).when(F.col("lines") == 0, "removed").when(moved, "changed")
    return now.select(*keys, *state, *[figure(F.col("amount"), F.col("counted")).alias(name) for name, figure in figures.items()], change.alias("change"))


def _changed_orders(spark: SparkSession, folder: str, versions: list[str], new: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Rows of the reorder list that differ from the stored ones."""
    rows = to_order_rows(new, settings)
    before = _groups(spark, folder, "to_order", versions).filter("lines > 0").select(*rows.columns) if versions else rows.limit(0)
    others = [c for c in rows.columns if c not in KEYS["to_order"]]
    changes = changed_rows(before, rows, KEYS["to_order"])
    return changes.select(*KEYS["to_order"], F.when(F.col("new").isNull(), 0).otherwise(1).alias("lines"), *[F.col(f"new.{c}").alias(c) for c in others], "change")


def refresh_marts(
    old: Mapping[str, DataFrame] | None, new: Mapping[str, DataFrame], folder: str, version: str, settings: Settings = Settings()
) -> DataFrame:
    """Bring the marts stored in ``folder`` from the ``old`` clean tables to the ``new`` ones; returns what changed per mart.

    ``old`` holds the tables of the refresh before, None for the first.  Only
    sales and stock may differ: a renamed store or product needs a new folder.
    Versions are named so that later ones sort after earlier ones.  Refreshing
    to a committed version again changes nothing and returns its changes.
    """
    spark, versions = new["transaction"].sparkSession, _versions(new["transaction"].sparkSession, folder)
    if version not in versions:
        before = {r.table_name: r.rows_after for r in spark.read.parquet(f"{folder}/commits").filter(F.col("version") == max(versions)).collect()} if versions else {}
        lines, commit = stored(_signed_lines(old, new, settings), "signed-lines"), []
        for mart in KEYS:
            changed = _changed_orders(spark, folder, versions, new, settings) if mart == "to_order" else _changed_groups(spark, folder, mart, versions, lines)
            path = f"{folder}/groups/{mart}/version={version}"
            changed.write.mode("overwrite").parquet(path)
            n = dict(spark.read.parquet(path).groupBy("change").count().collect())
            added, removed, rows = n.get("added", 0), n.get("removed", 0), before.get(mart, 0)
            commit.append((version, mart, rows, added, removed, n.get("changed", 0), rows + added - removed))
        spark.createDataFrame(commit, _COMMIT).coalesce(1).write.mode("append").parquet(f"{folder}/commits")
    return spark.read.schema(_COMMIT).parquet(f"{folder}/commits").filter(F.col("version") == version).drop("version")
