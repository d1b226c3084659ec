import random
from collections import Counter

from tillroll.llm.decontamination import Passages, leaks

ITEMS = ["one two three four five six seven eight nine ten eleven twelve", "Alpha beta, gamma delta epsilon zeta eta theta iota kappa!", "few words", "", None]


def plain_leaks(texts, items, size=5, least=0.8):
    """Every window of every item's length, compared one by one."""

    def shingles(text):
        words = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "")).lower().split()
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])

    found = {}
    for d, text in texts.items():
        own = shingles(text)
        for i, item in enumerate(items):
            want = shingles(item)
            n = min(len(want), len(own))
            for at in range(len(own) - n + 1) if want and own else ():
                common = (Counter(own[at : at + n]) & Counter(want)).total()
                s = common / (n + len(want) - common)
                if s >= least:
                    found[d, i] = max(found.get((d, i), 0), s)
    return found


def test_exact_and_near_passages(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    texts |= {
        1000: f"{texts[1]} {ITEMS[0]}. {texts[2]}",
        1001: f"{texts[1]} ALPHA BETA gamma (delta) epsilon zeta eta theta iota kappa {texts[2]}",
        1002: f"zero {texts[8][:200].split(' ', 1)[1]} {texts[4]}",
        1003: "few words",
        1004: "a few words",
        1005: ITEMS[0].replace("six", "6"),
    }
    items = [*ITEMS, texts[8][:200], texts[0]]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS item_id")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = plain_leaks(texts, items)
    for at_once in (5000, 2):
        got = {(r.doc_id, r.benchmark_item): r.similarity for r in leaks(docs, benchmark, items_at_once=at_once).collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert {(1000, 0), (1001, 1), (1002, 5), (1003, 2)} <= expected.keys()


def test_no_passage_at_the_least_similarity_is_missed():
    """One changed word in the middle of 49 leaves 40 of 50 shingles in common."""
    pick = random.Random(9)
    items = [[f"w{pick.randrange(10**9)}" for _ in range(49)] for _ in range(2000)]
    passages = Passages([(i, " ".join(item)) for i, item in enumerate(items)], 5, 0.8)
    for i, item in enumerate(items):
        found = passages.find(" ".join(["before", *item[:24], "changed", *item[25:], "after"]))
        assert [(key, round(s, 9)) for key, s, *_ in found] == [(i, 0.8)]


def test_empty_tables(documents, no_documents):
    items = documents.selectExpr("doc_id AS item_id", "text")
    assert leaks(no_documents, items).count() == 0
    assert leaks(documents, items.limit(0)).count() == 0
