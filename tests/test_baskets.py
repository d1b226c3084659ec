"""Basket reports against brute-force counts over small made-up baskets."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from tillroll.plans import baskets

# Made-up receipts: one very large basket, a few small ones, and repeated lines of one product.
BASKETS = {
    "r1": [1, 2, 3],
    "r2": [1, 2],
    "r3": [1, 2, 4],
    "r4": [2, 3],
    "r5": [1, 3, 3],
    "big": list(range(1, 40)),
    "r6": [5],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(t, p) for t, items in BASKETS.items() for p in items]
    return spark.createDataFrame(rows, "transaction_id string, product_id int")


def _brute_pairs(min_receipts):
    counts = Counter()
    for items in BASKETS.values():
        for a, b in itertools.combinations(sorted(set(items)), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_receipts}


@pytest.mark.parametrize("block_size", [2, 7, 256])
def test_pairs_match_brute_force_whatever_the_block_size(lines, block_size):
    got = {(r.product_a, r.product_b): r.receipts for r in baskets.product_pairs(lines, 2, block_size).collect()}
    assert got == _brute_pairs(2)


def _brute_itemsets(min_count):
    sets = [frozenset(v) for v in BASKETS.values()]
    items = sorted(set().union(*sets))
    out = {}
    for size in range(1, 4):
        for combo in itertools.combinations(items, size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= min_count:
                out[combo] = n
    return out


def test_frequent_itemsets_match_brute_force(lines):
    # min_support 3/7: itemsets in at least 3 of the 7 receipts.
    got = {tuple(r["items"]): r["receipts"] for r in baskets.frequent_itemsets(lines, 3 / 7).collect()}
    assert got == _brute_itemsets(3)


def test_rules_confidence_and_lift(lines):
    n = len(BASKETS)
    freq = _brute_itemsets(3)
    rules = baskets.basket_rules(lines, 3 / 7, 0.0).collect()
    assert rules
    for r in rules:
        s = tuple(sorted([*r.antecedent, r.consequent]))
        assert r.receipts == freq[s]
        assert r.confidence == pytest.approx(freq[s] / freq[tuple(r.antecedent)])
        assert r.lift == pytest.approx(r.confidence / (freq[(r.consequent,)] / n))
