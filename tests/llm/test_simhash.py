import re
from collections import Counter

import pytest
import xxhash

from tillroll.llm.components import components
from tillroll.llm.simhash import near_duplicates, near_links


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    bits = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, n in bits.items() if 2 * n > len(shingles))


def plain_groups(prints, distance):
    """Smallest reachable key, by comparing all pairs."""
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in prints}


def test_fingerprints_and_groups(documents):
    expected = {r.doc_id: plain_fingerprint(r.text) for r in documents.collect()}
    groups = plain_groups(expected, 2)
    got = near_duplicates(documents, shingle=3, distance=2).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{v:016x}" for k, v in expected.items()}
    assert {r.doc_id: r.component_id for r in got} == groups


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_fingerprints_within_the_distance(spark, distance):
    import random

    pick = random.Random(distance)
    prints = {0}
    for _ in range(150):
        flips = sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 5)))
        prints.add(pick.choice(sorted(prints)) ^ flips)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
    roots = {r.node: r.root for r in components(links).collect()}
    got = {k: roots.get(k, k) for k in signed}
    assert got == plain_groups({k: signed[k] for k in sorted(signed)}, distance)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(1, 301)}


def test_repeated_rows_and_no_rows(documents, no_documents):
    assert near_duplicates(documents.unionAll(documents)).count() == 2 * documents.count()
    assert near_duplicates(no_documents).count() == 0
