import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tillroll.llm import repeats
from tillroll.llm.common import stored
from tillroll.llm.repeats import SuffixArrays, remove_repeats, runs


def plain_removal(texts, length):
    """Every string looked up in a set of all that started before."""
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            if s in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(s)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[key] = len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return out


@pytest.mark.parametrize("length", [40, 100])
def test_equals_a_plain_search(spark, documents, length):
    texts = {r.doc_id: r.text for r in documents.collect()}
    pick = random.Random(length)
    for i in range(60):  # pieces of other texts, of all lengths and overlaps, in new surroundings
        parts = []
        for _ in range(5):
            other = texts[pick.randrange(40)]
            at = pick.randrange(len(other))
            parts += [other[at : at + pick.randrange(250)], str(pick.random())]
        texts[100 + i] = "".join(parts)
    texts[200] = "q" * 500
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "0 AS start", "0 AS n").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs, length=length, buckets=6).collect()}
    assert got == plain_removal(texts, length)


def test_a_common_passage_does_not_fill_one_bucket(spark, monkeypatch):
    """Its edges differ from text to text, but their 20,000 strings are spread over all buckets."""
    pick, search = random.Random(5), repeats._search_bucket

    def watched(length):
        run = search(length)

        def small(table):
            assert table.num_rows < 500
            return run(table)

        return small

    monkeypatch.setattr(repeats, "_search_bucket", watched)
    passage = "".join(pick.choice("abcdefgh ") for _ in range(300))
    texts = {i: f"{pick.random()} {pick.choice('xyz')}{passage}{pick.choice('xyz')} {pick.random()}" for i in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs, buckets=60).collect()}
    assert got == plain_removal(texts, 100)


def test_runs_cover_every_string_once():
    data = random.Random(1).randbytes(5000)
    _, _, start, n, place = runs(data, 100).T
    assert start.tolist() == [0, *np.cumsum(n)[:-1]] and n.sum() == 4901
    assert (place >= n - 1).all() and (place <= 68).all()
    assert len(runs(data[:99], 100)) == 0 and len(runs(data[:100], 100)) == 1


def test_levels_grow_geometrically_and_know_all_before():
    index, seen, pick = SuffixArrays(4), set(), np.random.default_rng(2)
    for _ in range(40):
        batch = np.array([b"%04d" % x for x in pick.integers(0, 3000, 100)], "S4")
        expected = []
        for s in batch.tolist():
            expected.append(s in seen)
            seen.add(s)
        assert index.add(batch).tolist() == expected
    sizes = [len(level) for level in index.levels]
    assert sum(sizes) == len(seen) and all(a > 2 * b for a, b in zip(sizes, sizes[1:]))


def test_no_rows(no_documents):
    assert remove_repeats(no_documents).count() == 0


def test_only_later_rows_of_a_repeated_key_lose_their_text(spark):
    text = "".join(random.Random(3).choices("abcdefgh ", k=400))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "short"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 0, 0), (0, 5, 0), (1, 400, 0), (1, 400, 400), (2, 400, 400)]


def test_stored_strings_take_little_disk(spark, monkeypatch):
    rng, tables = random.Random(7), {}
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    shared = letters(400)
    docs = spark.createDataFrame([(i, letters(300) + shared + letters(300)) for i in range(40)], "doc_id long, text string").repartition(8)

    def kept(df, label, *args, **options):
        tables[label] = stored(df, label, *args, **options)
        return tables[label]

    monkeypatch.setattr(repeats, "stored", kept)
    assert remove_repeats(docs).filter("n_removed >= 400").count() == 39
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in tables["strings"].inputFiles()]
    groups = [m.row_group(i) for m in files for i in range(m.num_row_groups)]
    columns = [g.column(i) for g in groups for i in range(g.num_columns) if g.column(i).path_in_schema == "segment"]
    # Neighbouring strings share 99 of 100 bytes, which the default compression stores at twice the size.
    assert {c.compression for c in columns} == {"ZSTD"}
