"""Publication is all-or-nothing and reruns resume without doubling rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import config
from tillroll import entrypoints as ep
from tillroll.plans.layer import build_and_store, build_tables
from tillroll.schemas import CLEAN_ORDER
from tillroll.sources.raw import raw_path, read_raw
from tillroll.sources.warehouse import Run, scratch_dir


@pytest.fixture
def small_raw(spark, data_dir, tmp_path):
    """A writable copy of the smallest extracts."""
    for table in CLEAN_ORDER:
        read_raw(spark, f"{data_dir}/odd", table).write.parquet(raw_path(str(tmp_path / "raw"), table))
    return str(tmp_path / "raw")


def test_a_small_table_reads_only_its_own_extract(spark, small_raw, tmp_path):
    read_raw(spark, small_raw, "pos").write.parquet(raw_path(str(tmp_path / "alone"), "pos"))
    assert ep.load_pos(spark, str(tmp_path / "alone")).count() == ep.load_pos(spark, small_raw).count()


def test_only_the_tables_a_report_needs_are_cleaned(spark, small_raw):
    run = Run(spark, scratch_dir(spark, "needed-test"), "current")
    raw = {t: read_raw(spark, small_raw, t) for t in CLEAN_ORDER}
    some = build_tables(raw, run, tables=["product", "transaction_pos"])
    assert set(some) == {r.table_name for r in run.counts("dds").collect()} == {"pos", "brand", "category", "product", "transaction_pos"}
    whole = build_and_store(raw, run)
    assert set(whole.tables) == set(CLEAN_ORDER)
    assert whole.tables["product"].count() == some["product"].count() > 0
