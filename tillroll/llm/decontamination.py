"""Finding passages of benchmarks in a corpus.

Every benchmark item is compared with the windows of a text that are as long as
the item.  SimHash fingerprints of windows are looked up by blocks of their
bits: two fingerprints within the radius agree nearly on at least one block, so
no such pair is missed.  What the lookup finds counts only if its weighted
shingle similarity is high enough.

A window just at a similarity of 0.8 differs from its item in 10 of 64 bits on
average, and in more than the default radius of 24 about three times in a million.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.common import column_type, plain_words, shingle_hashes


_BLOCKS, _WIDTH = 8, 8
_VALUES = np.arange(1 << _WIDTH, dtype=np.uint8)


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles: the bits that more than half of its hashes have."""
    ones = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, out=ones[1:])
    return np.packbits(2 * (ones[size:] - ones[:-size]) > size, axis=1, bitorder="little").view(np.uint64).ravel()


def _neighbours(starts: np.ndarray) -> Iterator[np.ndarray]:
    """Starts in groups that lie close together, so that their windows are summed up at once in little memory."""
    for at in range(0, len(starts), 4096):
        part = starts[at : at + 4096]
        yield from np.split(part, np.flatnonzero(np.diff(part) > 8) + 1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle sequences: repeats count as often as they occur."""
    common = (Counter(a.tolist()) & Counter(b.tolist())).total()
    return common / (len(a) + len(b) - common)


class _Block:
    """Items of one length, found by fingerprints within a radius."""

    def __init__(self, items: list[tuple[object, np.ndarray]], radius: int):
        self.items, self.radius = items, radius
        self.prints = np.concatenate([fingerprints(h, len(h)) for _, h in items])
        blocks = self.prints.view(np.uint8).reshape(-1, _BLOCKS)
        # For every block and value of it, which items are close enough there.
        self.near = np.bitwise_count(_VALUES[None, :, None] ^ blocks.T[:, None, :]) <= radius // _BLOCKS

    def lookup(self, own: np.uint64) -> np.ndarray:
        """Items whose fingerprints are within the radius of a window's."""
        found = np.flatnonzero(self.near[np.arange(_BLOCKS), np.array([own]).view(np.uint8)].any(axis=0))
        return found[np.bitwise_count(self.prints[found] ^ own) <= self.radius]


class Passages:
    """Benchmark items ready to be looked for in texts."""

    def __init__(self, items: list[tuple[object, str | None]], shingle: int, least: float, radius: int = 24):
        self.shingle, self.least = shingle, least
        by_length: dict[int, list] = {}
        for key, text in items:
            h = shingle_hashes(plain_words(text), shingle)
            if len(h):
                by_length.setdefault(len(h), []).append((key, h))
        self.blocks = {n: _Block(same, radius) for n, same in sorted(by_length.items())}
        self.known = np.unique(np.concatenate([h for same in by_length.values() for _, h in same] or [np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known & np.uint64(0x3FFFFF)] = True

    def find(self, text: str | None) -> list[tuple[object, float, int, int]]:
        """Best match (item, similarity, first word, words) of every item that the text holds."""
        h = shingle_hashes(plain_words(text), self.shingle)
        at = np.flatnonzero(self.maybe[h & np.uint64(0x3FFFFF)])
        if len(at):
            place = np.searchsorted(self.known, h[at])
            at = at[self.known[np.minimum(place, len(self.known) - 1)] == h[at]]
        if not len(at):
            return []
        hits, best = np.zeros(len(h) + 1, np.int64), {}
        hits[at + 1] = 1
        hits = hits.cumsum()
        for n, block in self.blocks.items():
            size = min(n, len(h))
            # To be similar enough, a window must share so many shingles with an item of this length.
            shared = self.least / (1 + self.least) * (n + size)
            starts = np.flatnonzero(hits[size:] - hits[:-size] >= shared - 1e-9)
            for group in _neighbours(starts):
                prints = fingerprints(h[group[0] : group[-1] + size], size)[group - group[0]]
                for start, own in zip(group.tolist(), prints):
                    for i in block.lookup(own).tolist():
                        key, item = block.items[i]
                        if (s := similarity(h[start : start + size], item)) >= self.least and s > best.get((n, i), (0,))[0]:
                            best[n, i] = s, key, start, size + self.shingle - 1
        return [(key, s, start, size) for s, key, start, size in best.values()]


def leaks(
    docs: DataFrame, benchmark: DataFrame, *, shingle: int = 5, least: float = 0.8, radius: int = 24,
    items_at_once: int = 5000, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Benchmark items that occur in texts, one row per text and item.

    Words are compared without case (A-Z) and ASCII punctuation.  An item
    shorter than a shingle is found only in a text of the same words.  Missing
    and empty texts and items match nothing; repeated rows and items are each
    reported.  Tasks get ``items_at_once`` items at a time; for more, the corpus
    is read again for each further lot.
    """
    types = column_type(docs, key), column_type(benchmark, item_key)
    target = docs.sparkSession.createDataFrame(
        [], f"`{key}` {types[0]}, benchmark_item {types[1]}, similarity double, first_word long, n_words long"
    ).schema

    def search(items: list[tuple]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_schema

            passages, schema = Passages(items, shingle, least, radius), to_arrow_schema(target)
            for batch in batches:
                rows = [(k, *m) for k, t in zip(batch.column(0).to_pylist(), batch.column(1)) for m in passages.find(t.as_py())]
                columns = zip(*rows) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        return docs.select(key, text).mapInArrow(run, target)

    found, lot = None, []
    for item in benchmark.select(item_key, item_text).toLocalIterator():
        lot.append(tuple(item))
        if len(lot) == items_at_once:
            found, lot = search(lot) if found is None else found.unionByName(search(lot)), []
    if lot or found is None:
        found = search(lot) if found is None else found.unionByName(search(lot))
    return found
