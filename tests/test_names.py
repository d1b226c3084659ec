"""Similar names against a comparison of all pairs."""

import re

from tillroll import entrypoints as ep
from tillroll.plans import names
from tillroll.sources.raw import read_all_raw


def _grams(name):
    text = " " + re.sub(" +", " ", name.lower()).strip(" ") + " "
    return {text[i : i + 3] for i in range(len(text) - 2)}


def _pairs(values, least):
    found = sorted({v for v in values if v is not None and v.strip(" ")})
    sets = {v: (_grams(v), re.sub("[^0-9]", "", v)) for v in found}
    out = {}
    for i, a in enumerate(found):
        for b in found[i + 1 :]:
            (x, digits), (y, others) = sets[a], sets[b]
            if digits == others and min(len(x), len(y)) >= least * max(len(x), len(y)) - 1e-9 and len(x & y) / len(x | y) >= least:
                out[a, b] = len(x & y) / len(x | y)
    return out


def test_no_pair_is_missed(spark, data_dir):
    raw = read_all_raw(spark, f"{data_dir}/sf0.001")
    found = ep.similar_names(spark, f"{data_dir}/sf0.001").collect()
    for table, column in names.NAMES:
        want = _pairs([r[0] for r in raw[table].select(column).collect()], 0.8)
        got = {(r.name_a, r.name_b): r.similarity for r in found if r.column_name == column}
        assert got == want, column


def test_spelling_and_digits(spark):
    rows = ["Paint  White 5", "paint white 5 ", "Paint White 6", "A", "a", " ", "", None, "Ёлка", "ёлка"]
    one = spark.createDataFrame([(r,) for r in rows], "name string")
    raw = {t: one.selectExpr(*(f"name AS {c}" for u, c in names.NAMES if u == t)) for t, _ in names.NAMES}
    pairs = {(r.name_a, r.name_b) for r in names.similar_names(raw).filter("column_name = 'brand'").collect()}
    assert pairs == {("Paint  White 5", "paint white 5 "), ("A", "a"), ("Ёлка", "ёлка")}
