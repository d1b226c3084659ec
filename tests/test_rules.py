"""The ordered rule chain: first-failure attribution, keep-first and hot keys."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillroll.operators.rules import RuleChain, first_rows
from tillroll.plans.cleaning import check_transactions
from tillroll.schemas import CLEAN, raw_schema


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, src_row bigint")


def test_each_row_leaves_at_its_first_failing_step(spark):
    df = _rows(spark, [("a", "1", 1), ("b", "-1", 2), ("c", "x", 3), ("d", "-2", 4)])
    chain = RuleChain("t", df, ["k", "v"])
    chain.drop("not_c", F.col("k") == "c")
    chain.drop("negative", F.col("v").try_cast("int") < 0, error="neg", logged=F.col("k") == "b")
    res = chain.result()
    assert sorted(r.k for r in res.clean.collect()) == ["a"]
    rej = {r.src_row: (r.rule, r.error, r.logged, r.data) for r in res.rejects.collect()}
    assert rej == {2: ("negative", "neg", True, "b -1"), 3: ("not_c", None, False, None), 4: ("negative", None, False, None)}


def test_keep_first_treats_null_keys_as_equal_and_logs_later_rows(spark):
    df = _rows(spark, [(None, "1", 5), (None, "2", 3), ("a", "3", 9), ("a", "4", 1)])
    chain = RuleChain("t", df, ["k", "v"])
    chain.keep_first("repeat", ["k"], error="dup")
    res = chain.result()
    assert sorted(r.src_row for r in res.clean.collect()) == [1, 3]
    assert sorted((r.src_row, r.error, r.data) for r in res.rejects.collect()) == [(5, "dup", "None 1"), (9, "dup", "a 3")]
    res.release()


def test_steps_see_only_survivors(spark):
    # The first copy of key 'a' fails a check, so the later copy is the first survivor.
    df = _rows(spark, [("a", "bad", 1), ("a", "ok", 2)])
    chain = RuleChain("t", df, ["k", "v"])
    chain.drop("bad", F.col("v") == "bad")
    chain.keep_first("repeat", ["k"])
    assert [r.src_row for r in chain.result().clean.collect()] == [2]


def test_hot_key_of_identical_copies(spark):
    # A third of the rows are copies of one row: one survivor, every other copy accounted for.
    rows = [("hot", "x", i) for i in range(3000)] + [(f"k{i}", "y", 10_000 + i) for i in range(6000)]
    chain = RuleChain("t", _rows(spark, rows), ["k", "v"])
    chain.keep_first("exact", ["k", "v"])
    res = chain.result()
    assert res.clean.count() == 6001
    assert res.rejects.count() == 2999
    assert res.clean.filter(F.col("k") == "hot").first().src_row == 0
    res.release()


def test_warning_keeps_row_and_skips_rows_failed_before(spark):
    df = _rows(spark, [("a", "-1", 1), ("gone", "-1", 2)])
    chain = RuleChain("t", df, ["k", "v"])
    chain.drop("gone", F.col("k") == "gone")
    chain.warn("negative", F.col("v").try_cast("int") < 0, error="warned")
    res = chain.result()
    assert [r.k for r in res.clean.collect()] == ["a"]
    warns = [(r.src_row, r.dropped, r.error) for r in res.rejects.filter(~F.col("dropped")).collect()]
    assert warns == [(1, False, "warned")]


def test_first_rows_of_typed_facts_need_no_sort(spark):
    rows = [("a", 1, None, 7), ("a", 1, 5, 9), (None, 1, 4, 3), (None, 1, 6, 2), ("b", None, 8, 1)]
    first = first_rows(spark.createDataFrame(rows, "receipt string, product int, units int, src_row long"), ["receipt", "product"])
    assert sorted(map(tuple, first.collect()), key=lambda r: r[3]) == [("b", None, 8, 1), (None, 1, 6, 2), ("a", 1, None, 7)]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_removed_rows_show_each_value_as_it_was_at_their_step(spark):
    chain = RuleChain("t", _rows(spark, [("a", "07", 1), ("b", "-8", 2), ("c", "09", 3), (None, "+1", 4)]), ["k", "v"])
    chain.drop("negative", F.col("v").startswith("-"), error="neg")
    chain.with_columns(v=F.col("v").cast("int"))
    chain.drop("seven", F.col("v") == 7, error="7")
    chain.show(v=F.concat(F.lit("no. "), F.col("v").cast("string")))
    chain.warn("unnamed", F.col("k").isNull(), error="name")
    chain.drop("nine", F.col("v") == 9, error="9")
    assert {r.src_row: r.data for r in chain.result().rejects.collect()} == {1: "a 7", 2: "b -8", 3: "c no. 9", 4: "None no. 1"}


def test_code_for_removed_lines_is_small_enough_to_be_compiled(spark, tmp_path, capsys):
    """The JVM only ever interprets methods of more than 8,000 bytes."""
    for name, schema in (("lines", raw_schema("transaction")), ("product", CLEAN["product"])):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
    removed = check_transactions(spark.read.parquet(f"{tmp_path}/lines"), spark.read.parquet(f"{tmp_path}/product")).rejects
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        removed.filter("logged").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
