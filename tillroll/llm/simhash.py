"""Near-duplicate texts by SimHash, found by hashing the balls around fingerprints.

Two fingerprints within a distance meet half-way: some 64-bit value lies within
half the distance of both.  Every distinct fingerprint is therefore sent to all
values in its half-ball, and those that arrive at one value are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import per_row, stored, words
from tillroll.llm.components import components

_CHUNK = 1 << 16


def fingerprint(tokens: list[bytes], shingle: int = 3) -> int:
    """SimHash of a word sequence as a signed 64-bit number.

    A bit is set if more than half of the shingles' XXH64 values (seed 42) have
    it.  A text with fewer words than a shingle is one shingle; without words
    the fingerprint is zero.
    """
    if not tokens:
        return 0
    size = min(shingle, len(tokens))
    total, ones = len(tokens) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = tokens[at : at + _CHUNK + size - 1]
        runs = map(b" ".join, zip(*(part[i:] for i in range(size))))
        h = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _ball(radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of 64 bits, as signed numbers."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct values of ``fp`` that connect all values within ``distance``.

    The smaller half-ball (``distance // 2``) is a value's home, the larger one
    its reach.  All values that reach a point are within the distance of any
    value at home there, so linking them to one such value loses no connection,
    and no point gives more links than it has visitors.
    """
    home, reach = distance // 2, distance - distance // 2
    at_home = len(_ball(home))
    sent = prints.select("fp", F.posexplode(F.array(*map(F.lit, _ball(reach)))).alias("i", "mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"), (F.col("i") < at_home).alias("home")
    )
    host = F.min(F.when(F.col("home"), F.col("fp"))).over(Window.partitionBy("point"))
    return (
        sent.select("fp", host.alias("host"))
        .filter("fp != host")
        .distinct()
        .filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("host"))) <= distance)
    )


def near_duplicates(docs: DataFrame, *, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every text and the smallest key of its group of near copies.

    Texts are linked when their fingerprints differ in at most ``distance``
    bits, and groups are what links connect.  Missing, empty and blank texts
    have fingerprint zero and are linked like any other.  Repeated rows are
    reported as often as they occur; a missing key never names a group unless
    the group has no other.
    """

    def make():
        return lambda value: (fingerprint(words(value), shingle),)

    prints = stored(per_row(docs, [key, text], "fp long", make).toDF("id", "fp"), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(distinct, distance))
    grouped = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        prints.join(grouped.join(named, "root").select("fp", "component_id"), "fp")
        .select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
    )
