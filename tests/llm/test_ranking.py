import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def ranked(docs, queries, keep=20):
    """Every text scored for every query, in plain loops."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    total, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * total // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:keep], 1)]
    return sorted(out)


def corpus(n, seed=1):
    pick = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "the of über élan No7 x_y".split() for b in range(60)]
    words = lambda k: " ".join(pick.choice(vocabulary[: pick.choice([3, 20, 360])]) for _ in range(k))
    docs = [(i, words(pick.randrange(1, 60))) for i in range(n)]
    docs += [(n + i, docs[5][1]) for i in range(30)] + [(n + 30, None), (n + 31, ""), (n + 32, " .,;\x00\n"), (n + 33, "ÉLAN1 élan1 THE1")]
    queries = [(i, words(pick.randrange(1, 40))) for i in range(25)] + [(30, None), (31, ""), (32, "unknownword"), (33, "the1 " * 50)]
    return docs, queries


@pytest.mark.parametrize("block", [4_000_000, 700])
def test_equals_scoring_every_text(spark, monkeypatch, block):
    docs, queries = corpus(600)
    monkeypatch.setattr(ranking, "_BLOCK", block)
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(3)
    found = ranking.top_texts(table, spark.createDataFrame(queries, "item_id int, text string"), queries_at_once=10)
    assert sorted(tuple(r) for r in found.collect()) == ranked(docs, queries)


def test_skipping_loses_no_text():
    pick = np.random.default_rng(3)
    for _ in range(30):
        lists, total = [], np.zeros(9000, np.int64)
        for size in pick.integers(1, 9000, 12) // pick.integers(1, 300, 12) + 1:
            at, score = np.sort(pick.choice(9000, size, replace=False)), pick.integers(1, 50, size)
            total[at] += score
            lists.append((int(score.max()), at, score))
        texts, sums = ranking.best(lists, 9000, 20)
        want = np.argsort(-total, kind="stable")[:20]
        want = want[total[want] > 0]
        assert texts.tolist() == want.tolist() and sums.tolist() == total[want].tolist()


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(7, "a"), (7, "a")], "item_id long, text string")
    assert [r[:3] for r in sorted(ranking.top_texts(docs, queries).collect())] == [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]
    assert ranking.top_texts(docs.limit(0), queries).count() == ranking.top_texts(docs, queries.limit(0)).count() == 0
