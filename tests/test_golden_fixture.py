"""Hand-built raw tables whose outcomes were derived by hand from the cleaning rules.

All rows are made up for the test.  ``src_row`` follows list order, and rows
with awkward defects (swapped fields, zero prices, relinked receipts,
unknown brands) are appended after the ordinary ones.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from pyspark.sql import functions as F

from tillroll.config import Settings
from tillroll.operators.rules import conform
from tillroll.plans import marts
from tillroll.plans.layer import build_and_store
from tillroll.schemas import CLEAN, CLEAN_ORDER, raw_schema
from tillroll.sources.warehouse import Run, scratch_dir

LANDED = dt.datetime(2021, 7, 1, 3, 0, 0)

RAW = {
    "pos": [("S1", "North"), ("S2", "South")],
    "brand": [("1", "Acme"), ("1", "Acme"), ("Bolt", "2"), ("1", "Other"), ("-3", "Neg"), ("x", "Junk"), ("4", ""),
              ("01", "Padded")],
    "category": [("A", "Tools"), ("B", "Paint"), ("A", "Again"), ("C", "Tools"), ("D", "Трубы"), ("NULL", "Lost"),
                 ("-1", ""), ("E", "NULL")],
    "product": [
        ("10", "Hammer", "A", "1", "1"), ("11", "Enamel", "B", "1", "2"), ("12", "Pipe", "D", "1", "1"),
        ("12", "Pipe", "D", "1", "1"), ("10", "Mallet", "A", "1", "1"), ("13", "Hammer", "A", "1", "1"),
        ("10", "Saw", "A", "1", "2"), ("14", "", "-1", "1", "4"), ("15", "Drill", "A", "-1", "1"),
        ("16", "File", "A", "x", "1"), ("17", "Vice", "A", "1", "-2"), ("18", "123", "A", "1", "1"),
        ("19", "Mallet", "A", "1", "1"),
        ("Chisel", "20", "A", "1", "1"), ("-7", "Awl", "A", "1", "1"), ("21", "Clamp", "A", "1", "77"),
    ],
    "stock": [
        ("44377", "10", "S1", "2.5", "5"), ("44377", "11", "S1", "3.5", "7"), ("44376", "10", "S1", "0", "5"),
        ("44377", "10", "S1", "9", "5"), ("-1", "10", "S1", "1", "5"), ("2021-06-30", "10", "S2", "1", "5"),
        ("44377", "11", "S2", "-1", "7"), ("44377", "11", "S2", "1", "7"), ("44377", "x", "S1", "1", "5"),
        ("44377", "99", "S1", "1", "5"), ("44377", "10", "S7", "1", "5"), ("44377", "14", "S1", "1", ""),
        ("44375", "10", "S1", "1", "0"),
    ],
    "transaction_pos": [("T1", "S1"), ("T2", "S1"), ("T3", "S2"), ("T4", "S7"), ("T5", None), ("T1", "S2")],
    "transaction": [
        ("T1", "10", "2021-06-01 10:15:00", "2", "10", "12", "BUY"),
        ("T1", "11", "2021-06-01 10:15:00", "1", "30", "30", "BUY"),
        ("T2", "10", "2021-06-01 18:00:00", "3", "10", "12", "BUY"),
        ("T3", "11", "2021-07-02 09:00:00", "4", "25.5", "30", "BUY"),
        ("T1", "10", "2021-06-01 10:15:00", "2", "10", "12", "BUY"),
        ("NULL", "10", "2021-06-01 10:15:00", "1", "10", "12", "BUY"),
        ("T2", "-5", "2021-06-01 18:00:00", "1", "10", "12", "BUY"),
        ("T2", "99", "2021-06-01 18:00:00", "1", "10", "12", "BUY"),
        ("T3", "10", "2021-07-02 09:00:00", "", "10", "12", "BUY"),
        ("T4", "10", "2021-07-02 09:00:00", "1", "10", "12", "BUY"),
        ("T2", "11", "2021-06-01 18:00:00", "-1", "30", "30", "BUY"),
        ("T2", "11", "2021-06-01 18:00:00", "1", "0", "30", "BUY"),
        ("T2", "11", "2021-06-01 18:00:00", "1", "30", "0", "BUY"),
        ("T1", "10", "2021-06-01 10:15:00", "9", "10", "12", "BUY"),
        ("T2", "11", "soon", "1", "30", "30", "BUY"),
        ("T2", "11", None, "1", "30", "30", "BUY"),
    ],
}


class _Stored:
    """A cleaned table as stored: its clean rows and the rejects recorded for it."""

    def __init__(self, table, clean, rejects):
        self.table = table
        self.clean = clean
        self.rejects = rejects

    def declared(self):
        return conform(self.clean, CLEAN[self.table])

    def error_log(self):
        return self.rejects.filter("logged").select("data", "error", "table_name")


class _Layer:
    def __init__(self, stored):
        self.stored = stored
        for name, table in stored.items():
            setattr(self, name, table)

    def tables(self):
        return self.stored


@pytest.fixture(scope="module")
def layer(spark):
    raw = {}
    for table, rows in RAW.items():
        landed = table in ("stock", "transaction")
        data = [(*r, LANDED, i) if landed else (*r, i) for i, r in enumerate(rows)]
        raw[table] = spark.createDataFrame(data, raw_schema(table))
    run = Run(spark, scratch_dir(spark, "golden"), "fixture")
    built = build_and_store(raw, run, Settings(run_date=dt.date(2023, 7, 1)))
    return _Layer({t: _Stored(t, built.tables[t], built.rejects.filter(F.col("table_name") == t)) for t in CLEAN_ORDER})


def _rows(cleaned):
    return sorted(tuple(r) for r in cleaned.declared().collect())


def test_brand(layer):
    assert _rows(layer.brand) == [("Acme", 1), ("Bolt", 2), ("Не определено", 4)]


def test_category(layer):
    assert _rows(layer.category) == [("-1", "Не определено"), ("A", "Tools"), ("B", "Paint"), ("E", "Не определено")]


def test_product(layer):
    got = {r[0]: r[1] for r in _rows(layer.product)}
    assert got == {10: "Hammer", 11: "Enamel", 14: "Не определено", 19: "Mallet", 20: "Chisel"}


def test_stock(layer):
    got = [(str(r[0]), r[1], r[2], r[3], float(r[4])) for r in _rows(layer.stock)]
    assert got == [
        ("2021-06-29", 10, "S1", 0, 5.0),
        ("2021-06-30", 10, "S1", 2, 5.0),
        ("2021-06-30", 11, "S1", 4, 7.0),
    ]


def test_links_keep_first_store(layer):
    assert _rows(layer.transaction_pos) == [("T1", "S1"), ("T2", "S1"), ("T3", "S2")]


def test_transaction(layer):
    got = [(r[0], r[1], r[2], r[3]) for r in _rows(layer.transaction)]
    assert got == [
        ("T1", 10, dt.date(2021, 6, 1), 2),
        ("T1", 11, dt.date(2021, 6, 1), 1),
        ("T2", 10, dt.date(2021, 6, 1), 3),
        ("T2", 11, None, 1),
        ("T3", 11, dt.date(2021, 7, 2), 4),
    ]


def test_error_log(layer):
    logged = Counter()
    for cleaned in layer.tables().values():
        for r in cleaned.error_log().collect():
            logged[(r.table_name, r.error)] += 1
    assert logged == Counter(
        {
            ("brand", "дубликат id"): 1,
            ("brand", "неверный формат id"): 1,
            ("category", "дубликат id"): 1,
            ("category", "неверный формат id"): 1,
            ("product", "категории не существует"): 2,
            ("product", "дубликат product_id, brand_id"): 1,
            ("product", "дубликат name_short, brand_id"): 1,
            ("product", "дубликат id"): 1,
            ("product", "неверный формат category_id"): 1,
            ("product", "неверный формат pricing_line_id"): 1,
            ("product", "неверный формат brand_id"): 1,
            ("product", "неверный формат name_short"): 1,
            ("product", "неверный формат product_id"): 1,
            ("stock", "неверный формат available_on"): 1,
            ("stock", "продукта не существует"): 1,
            ("stock", "магазина не существует"): 1,
            ("stock", "неверный формат cost_per_item"): 1,
            ("transaction", "пустое значение transaction_id"): 1,
            ("transaction", "неверный формат product_id"): 1,
            ("transaction", "продукта не существует"): 1,
            ("transaction", "неверный формат quantity"): 1,
            ("transaction", "неверный формат price"): 1,
            ("transaction", "неверный формат price_full"): 1,
        }
    )


def test_rendered_rows(layer):
    data = {(r.table_name, r.error): r.data for c in layer.tables().values() for r in c.error_log().collect()}
    assert data[("brand", "дубликат id")] == "1 Other"
    assert data[("stock", "неверный формат available_on")] == "-1 10 S1 1 5"
    assert data[("transaction", "продукта не существует")] == "T2 99 2021-06-01 18:00:00 1 10.0 12.0 BUY"


def test_every_row_is_accounted_for(layer):
    for name, cleaned in layer.tables().items():
        dropped = cleaned.rejects.filter("dropped").count()
        assert cleaned.clean.count() + dropped == len(RAW[name]), name


def test_marts(layer):
    clean = {t: c.declared() for t, c in layer.tables().items()}
    settings = Settings(run_date=dt.date(2023, 7, 1))
    built = marts.build_marts(clean, settings)

    def rows(name):
        return sorted(tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in built[name].collect())

    assert rows("revenue_month") == sorted(
        [("Июнь", 2021, "Tools", 50.0, "North"), ("Июнь", 2021, "Paint", 30.0, "North"), ("Июль", 2021, "Paint", 102.0, "South")]
    )
    assert rows("avg_purchase") == sorted(
        [(dt.date(2021, 6, 1), "North", 50.0, 25.0), (dt.date(2021, 6, 1), "North", 30.0, 30.0), (dt.date(2021, 7, 2), "South", 102.0, 102.0)]
    )
    assert rows("sold_item") == sorted(
        [(dt.date(2021, 6, 1), 5, "North", "Tools"), (dt.date(2021, 6, 1), 1, "North", "Paint"), (dt.date(2021, 7, 2), 4, "South", "Paint")]
    )
    assert [tuple(r) for r in built["top_5"].collect()] == [
        ("Hammer", "Tools", "Июнь", 2021, 5, "North", "Acme"),
        ("Enamel", "Paint", "Июль", 2021, 4, "South", "Bolt"),
        ("Enamel", "Paint", "Июнь", 2021, 1, "North", "Bolt"),
    ]
    assert rows("to_order") == [("Hammer", "Tools", 2, "North", "Да", 2, "Acme")]
    assert rows("updated_on") == [(dt.date(2021, 6, 30),), (dt.date(2023, 7, 1),)]
    assert rows("years") == [(2020,), (2021,), (2022,), (2023,)]
    assert rows("category") == [("Paint", "B"), ("Tools", "A"), ("Не определено", "-1")]
    assert conform(built["pos"], CLEAN["pos"]).count() == 2
