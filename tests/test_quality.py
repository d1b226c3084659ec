"""Quality reports built on the rejects."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillroll import entrypoints as ep
from tillroll.plans import quality
from tillroll.sources.raw import read_raw


def test_reject_trend_accounts_for_every_dropped_fact_row(spark, data_dir):
    raw_dir = f"{data_dir}/odd"
    trend = ep.reject_trend(spark, raw_dir)
    per_table = {r.table_name: r.n for r in trend.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    accounting = {r.table_name: r.dropped_rows for r in ep.row_accounting(spark, raw_dir).collect()}
    assert per_table == {"stock": accounting["stock"], "transaction": accounting["transaction"]}


def _forms(value):
    general = "".join("9" if c in "0123456789" else "a" if c.isalpha() else c for c in value)
    return [value, general, re.sub(r"(?s)(.)\1+", r"\1", general), "*"]


def test_reject_patterns_equal_plain_grouping(spark, data_dir):
    raw_dir = f"{data_dir}/odd"
    found = {(r.table_name, r.column_name, r.level, r.template): (r.rows, r.example) for r in ep.reject_patterns(spark, raw_dir).collect()}
    want = {}
    for table in ("transaction", "stock", "goods_received", "product", "brand"):
        raw = read_raw(spark, raw_dir, table).orderBy("src_row").toPandas()
        for column in set(raw) & set(quality.NUMBER_COLUMNS):
            bad = [v for v in raw[column] if v is not None and not re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*", v)]
            left = bad
            for level in range(4):
                groups = {}
                for v in left:
                    groups.setdefault(_forms(v)[level], []).append(v)
                good = {t: vs for t, vs in groups.items() if level == 3 or len(vs) >= 0.05 * len(bad)}
                want |= {(f"{table}_raw", column, level, t): (len(vs), vs[0]) for t, vs in good.items()}
                left = [v for v in left if _forms(v)[level] not in good]
    assert found == want
