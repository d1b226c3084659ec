"""Building and storing the clean layer table by table, parents first.

A table's clean rows are written first; its removed rows are then found with
the help of the stored ones.  Children are cleaned against the stored parents.  That bounds every plan to one table's own steps,
lets a stopped load resume at the first table not yet written, and means a lost
executor costs at most the current table's work.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import Settings
from tillroll.operators.rules import REJECT_COLUMNS, Cleaned, conform
from tillroll.plans import cleaning
from tillroll.schemas import CLEAN, CLEAN_ORDER
from tillroll.sources.warehouse import Run

LAYER = "dds"
REMOVED = "removed"


@dataclass
class StoredLayer:
    """The stored clean layer: declared columns plus lineage for each table."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    error: DataFrame
    rows: dict[str, int] = field(default_factory=dict)

    def declared(self, table: str) -> DataFrame:
        return conform(self.tables[table], CLEAN[table])


def clean_table(table: str, raw: dict[str, DataFrame], parents: dict[str, DataFrame], settings: Settings) -> Cleaned:
    """Clean one table against already stored parents."""
    if table == "pos":
        return cleaning.clean_pos(raw["pos"])
    if table == "brand":
        return cleaning.clean_brand(raw["brand"], settings)
    if table == "category":
        return cleaning.clean_category(raw["category"], settings)
    if table == "product":
        return cleaning.clean_product(raw["product"], parents["category"], parents["brand"], settings)
    if table == "stock":
        return cleaning.clean_stock(raw["stock"], parents["product"], parents["pos"])
    if table == "transaction_pos":
        return cleaning.clean_transaction_pos(raw["transaction_pos"], parents["pos"])
    if table == "transaction":
        return cleaning.clean_transaction(raw["transaction"], parents["product"], parents["transaction_pos"])
    raise ValueError(table)


def _rejects(spark: SparkSession, run: Run) -> DataFrame:
    parts = [spark.read.parquet(run.table_path(REMOVED, table)).select(*REJECT_COLUMNS) for table in CLEAN_ORDER]
    return reduce(DataFrame.unionByName, parts)


# Tables whose parents are all in earlier waves; the tables of one wave are
# cleaned concurrently (one Spark job each, submitted from its own thread).
WAVES = (("pos", "brand", "category"), ("product", "transaction_pos"), ("stock", "transaction"))


# What each table is cleaned against.
PARENTS = {
    "product": ("category", "brand"),
    "transaction_pos": ("pos",),
    "stock": ("product", "pos"),
    "transaction": ("product", "transaction_pos"),
}


def with_parents(tables: Collection[str]) -> set[str]:
    """The given tables and all that they are cleaned against."""
    return set(tables).union(*(with_parents(PARENTS[t]) for t in tables if t in PARENTS))


def build_tables(
    raw: dict[str, DataFrame], run: Run, settings: Settings = Settings(), tables: Collection[str] = CLEAN_ORDER
) -> dict[str, DataFrame]:
    """Clean some raw tables and their parents into ``run``, with the rows removed from each; returns the stored ones."""
    needed, stored = with_parents(tables), {}

    def build(table: str) -> DataFrame:
        result = clean_table(table, raw, stored, settings)
        try:
            clean = run.write(LAYER, table, result.with_lineage())
            run.write(REMOVED, table, result.removed(clean))
            return clean
        finally:
            result.release()

    with ThreadPoolExecutor(max_workers=max(len(w) for w in WAVES)) as pool:
        for wave in WAVES:
            due = [table for table in wave if table in needed]
            for table, df in zip(due, pool.map(build, due)):
                stored[table] = df
    return stored


def build_and_store(raw: dict[str, DataFrame], run: Run, settings: Settings = Settings()) -> StoredLayer:
    """Clean every raw table into ``run``; returns the stored tables, rejects and error log."""
    stored = build_tables(raw, run, settings)
    rejects = _rejects(run.spark, run)
    error = run.write(LAYER, "error", rejects.filter("logged").select("data", "error", "table_name"))
    return StoredLayer({t: stored[t] for t in CLEAN_ORDER}, rejects, error, row_counts(run))


def row_counts(run: Run) -> dict[str, int]:
    """Clean row counts recorded when each table was written."""
    return {r.table_name: r.rows for r in run.counts(LAYER).collect()}


def read_stored(spark: SparkSession, run: Run) -> StoredLayer:
    tables = {t: spark.read.parquet(run.table_path(LAYER, t)) for t in CLEAN_ORDER}
    return StoredLayer(tables, _rejects(spark, run), spark.read.parquet(run.table_path(LAYER, "error")), row_counts(run))
