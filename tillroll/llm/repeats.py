"""Removing long passages that occurred before, by a family of suffix arrays.

A string of ``length`` bytes counts as repeated if it also starts earlier in the
corpus.  To find that without one index of the whole corpus, strings are dealt
by an anchor, the least hash of the 32-byte grams in them: equal strings have
equal anchors.  The strings around one anchor follow each other in the text and
travel as one run.

* Runs that are equal as a whole need no index; only the first of them does.
* Runs that differ are cut into bands of strings at similar distances from the
  anchor.  All strings of a band share most of their bytes; a band whose shared
  bytes occur nowhere else has no repeated string.
* The strings of the other bands are dealt to buckets by their own hash, so that
  a common passage fills none, and indexed there by a family of suffix arrays.
  A new batch gets its own array, which is compared with the arrays there by a
  sorted scan, and arrays of similar size are merged, so that their number stays
  logarithmic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import column_type, per_row, stored

_GRAM = 32
_CHUNK = 1 << 22
#: Neighbouring strings in a band.
_BAND = 8
_PLACE = np.uint64((1 << 24) - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Neighbouring strings share most of their bytes, so a stronger compression saves much of the disk.
_PACKED = {"compression": "zstd"}


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position on, by doubling."""
    h, size = (data.astype(np.uint64) + np.uint64(1)) * _FACTOR, 1
    while size < _GRAM:
        h ^= h >> np.uint64(31)
        h *= _FACTOR
        h = h[:-size] * np.uint64(2 * size + 1) + h[size:]
        size *= 2
    return h ^ (h >> np.uint64(29))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(data: bytes, length: int) -> np.ndarray:
    """Runs of neighbouring strings with one anchor, a row each: anchor, hash of all bytes, first start, number of strings, anchor's place from there."""
    found = [np.zeros((0, 5), np.int64)]
    for at in range(0, max(len(data) - length + 1, 0), _CHUNK):
        part = data[at : at + _CHUNK + length - 1]
        h = _gram_hashes(np.frombuffer(part, np.uint8))
        # The place breaks ties: of equal grams the first is the anchor.
        least = _window_minima((h & ~_PLACE) | np.arange(len(h), dtype=np.uint64), length - _GRAM + 1)
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        ends = np.append(starts[1:], len(least))
        bounds = zip(starts.tolist(), (ends + length - 1).tolist())
        content = np.fromiter((xxhash.xxh3_64_intdigest(part[a:b]) for a, b in bounds), np.uint64, len(starts))
        places = (least[starts] & _PLACE).astype(np.int64)
        found.append(np.column_stack([h[places].view(np.int64), content.view(np.int64), at + starts, ends - starts, places - starts]))
    return np.concatenate(found)


class SuffixArrays:
    """Sorted suffixes, cut to ``length`` bytes, in arrays of geometrically growing size."""

    def __init__(self, length: int):
        self.kind, self.levels = np.dtype(f"S{length}"), []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Index a batch in text order; tells which of its strings occurred before."""
        order = np.argsort(strings, kind="stable")
        own = strings[order]
        repeated = np.zeros(len(own), bool)
        repeated[1:] = own[1:] == own[:-1]
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, own), len(level) - 1)
            repeated |= level[place] == own
        new = own[~repeated]
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        out = np.empty(len(own), bool)
        out[order] = repeated
        return out


def _search_bucket(length: int, batch: int = 1 << 16):
    """Finds the strings of one bucket that occurred before."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("start", "ascending")])
        strings, index = np.frombuffer(b"".join(table["segment"].to_pylist()), f"S{length}"), SuffixArrays(length)
        repeated = np.concatenate([index.add(strings[at : at + batch]) for at in range(0, len(strings), batch)])
        return table.filter(pa.array(repeated)).select(["id", "start"])

    return run


def _bands(data: bytes, runs: list[dict], length: int) -> Iterator[tuple[int, int, int]]:
    """First start, number of strings and a hash of the shared bytes for each band of a text's runs."""
    for r in runs:
        at, start, end = r["start"] + r["place"], r["start"], r["start"] + r["n"]
        while start < end:
            band = (at - start) // _BAND
            after = min(at - band * _BAND + 1, end)
            shared = data[at - band * _BAND : at - (band + 1) * _BAND + 1 + length]
            yield start, after - start, xxhash.xxh3_64_intdigest(shared, band) - (1 << 63)
            start = after


def _band_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[*_bands(text.as_py(), runs.as_py(), length)] for text, runs in zip(batch.column("text"), batch.column("runs"))]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            start, n, shared = zip(*(b for f in found for b in f)) if len(row) else ((), (), ())
            columns = [pa.array(c, pa.int64()) for c in (start, n, shared)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), *columns], names=["id", "start", "n", "shared"])

    return run


def _string_rows(length: int, buckets: int):
    """Every string of the bands with its bucket; without either if it is in the same batch before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, seen, rows = batch.sort_by("id"), set(), []
            for row, (text, bands) in enumerate(zip(batch.column("text"), batch.column("bands"))):
                data = text.as_py()
                for start in sorted(b["start"] + i for b in bands.as_py() for i in range(b["n"])):
                    string = data[start : start + length]
                    new = string not in seen
                    seen.add(string)
                    rows.append((row, start, string if new else None, xxhash.xxh3_64_intdigest(string) % buckets if new else None))
            row, start, string, bucket = zip(*rows) if rows else ((), (), (), ())
            columns = [pa.array(start, pa.int64()), pa.array(string, pa.binary()), pa.array(bucket, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row, pa.int64())), *columns], names=["id", "start", "segment", "bucket"])

    return run


def remove_repeats(docs: DataFrame, *, length: int = 100, buckets: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text without the bytes of strings that started earlier.

    Texts are UTF-8 bytes (a missing text has none) in the order of their keys.
    Rows that repeat a key follow each other in an order of their own, and so do
    rows without a key, which come first.  Every byte covered by a string of ``length`` bytes
    that also starts earlier, in this text or one before, is removed; strings
    are judged on the input and never cross texts.  Returns the number of
    bytes, of removed bytes and of removed stretches, and the SHA-256 of the
    rest.  ``buckets`` (four times the shuffle partitions) sets how finely the
    index is split.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).alias("key"), F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    if not texts.groupBy("key").count().filter("count > 1 OR key IS NULL").isEmpty():
        order = ["key", F.xxhash64("text")]
        ranged = texts.repartitionByRange(*order).sortWithinPartitions(*order)
        texts = stored(ranged.withColumn("id", F.monotonically_increasing_id()), "ordered-texts")
    kind, numbered = column_type(texts, "id"), texts.select("id", "text")

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            found = [runs(value.as_py(), length) for value in batch.column(1)]
            anchor, content, start, n, place = np.concatenate(found).T
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            # Only the first of a batch's equal runs has to be compared with other batches.
            copy = np.ones(len(row), bool)
            order = np.lexsort((content, anchor))
            copy[order] = np.append(False, (np.diff(anchor[order]) == 0) & (np.diff(content[order]) == 0))[: len(row)]
            anchor = np.where(copy, anchor + np.arange(len(row)), anchor)
            columns = [pa.array(c) for c in (anchor, content, start, n, place, copy)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns], names=["id", "anchor", "content", "start", "n", "place", "copy"])

    # A common passage sends one run from each batch, however many texts hold it.
    at_anchor = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "content").orderBy("id", "start")
    repeated = stored(
        numbered.mapInArrow(all_runs, f"id {kind}, anchor long, content long, start long, n long, place long, copy boolean")
        .withColumn("versions", F.when(F.min("content").over(at_anchor) != F.max("content").over(at_anchor), 2).otherwise(1))
        .withColumn("of", F.count("*").over(at_anchor))
        .filter("copy OR of > 1")
        .withColumn("copy", F.col("copy") | (F.row_number().over(equal) > 1))
        .filter("copy OR versions > 1")
        .select("id", "start", "n", "place", "copy"),
        "repeated-runs",
        **_PACKED,
    )
    again = repeated.filter("copy").select("id", "start", "n")

    def of_texts(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return numbered.join(rows.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias(name)), "id")

    differing = of_texts(repeated.filter("NOT copy"), "runs", "start", "n", "place")
    bands = stored(differing.mapInArrow(_band_rows(length), f"id {kind}, start long, n long, shared long"), "bands", **_PACKED)
    common = bands.groupBy("shared").count().filter("count > 1").select(F.col("shared").alias("shared"))
    strings = of_texts(bands.join(common, "shared", "left_semi"), "bands", "start", "n")
    strings = stored(strings.mapInArrow(_string_rows(length, buckets), f"id {kind}, start long, segment binary, bucket long"), "strings", **_PACKED)
    partly = strings.filter("bucket IS NOT NULL").groupBy("bucket").applyInArrow(_search_bucket(length), f"id {kind}, start long")
    singly = strings.filter("bucket IS NULL").select("id", "start").unionByName(partly).withColumn("n", F.lit(1).cast("long"))

    removed = again.unionByName(singly).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("repeated"))

    def make():
        def row(data: bytes, repeated: list[dict] | None) -> tuple:
            kept, at, gone, spans, end = hashlib.sha256(), 0, 0, 0, -1
            for start, n in sorted((r["start"], r["n"]) for r in repeated or ()):
                if start > end:
                    kept.update(data[at:start])
                    spans, at = spans + 1, start
                end = max(end, start + n + length - 1)
                gone, at = gone + max(0, end - at), max(at, end)
            kept.update(data[at:])
            return len(data), gone, spans, kept.hexdigest()

        return row

    joined = texts.join(removed, "id", "left")
    return per_row(joined, ["key", "text", "repeated"], "n_bytes long, n_removed long, n_spans long, kept_sha256 string", make).withColumnRenamed("key", key)
