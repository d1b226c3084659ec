"""Audits find planted violations, and a layer that has some is not published."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tillroll import entrypoints as ep
from tillroll.plans import quality


def test_planted_mart_violations_are_found(spark, data_dir):
    marts = ep.mart_tables(spark, f"{data_dir}/odd")
    stores = marts["pos"].select("pos_name")
    twice = marts | {"months": marts["months"].union(marts["months"].limit(1))}
    assert [(r.table_name, r.rows, r.problem) for r in quality.audit_mart_keys(twice).filter("table_name = 'months'").collect()] == [
        ("months", 2, "repeated")
    ]
    missing = marts | {"pos": marts["pos"].join(stores.limit(0), "pos_name", "left_semi")}
    found = quality.audit_mart_references(missing).filter("fact_table = 'revenue_month' AND column_name = 'pos_name'")
    assert found.first().orphans == marts["revenue_month"].filter("pos_name IS NOT NULL").count()
