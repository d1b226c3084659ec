"""The best texts for each of many word queries, by a hybrid of term and document order.

The corpus is read once, into a table of the query terms in each text.  Tasks
turn blocks of that table into posting lists and search them for all queries:

* Lists of rare terms are short.  They are added up term by term, once for each
  query, and from then on count as a single list with a single bound.
* That list and the long ones are read in document order.  A stretch of texts is
  opened only for lists whose bounds together can still beat the query's worst
  kept score, and the remaining lists are looked up only for texts that can.

Scores are whole numbers, so the order of adding never changes a result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import column_type, stored

#: ASCII characters that aren't letters or digits separate terms; only A-Z are lower-cased.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
#: Bits of the filter for query terms; a term that passes by chance only costs space.
_FILTER = 24
#: A list is short if it holds at most one in so many texts of its block.
_SHORT = 64
#: Texts opened together.
_STRETCH = 2048
#: A block ends with so many postings.
_BLOCK = 4_000_000

Lists = list[tuple[int, np.ndarray, np.ndarray]]


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_FOLD).split()


def _hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)).view(np.int64)


def _merged_short(lists: Lists, limit: int) -> Lists:
    """Long lists as they are, and one list with the sums of all short ones."""
    short = [x for x in lists if len(x[1]) <= limit]
    if len(short) < 2:
        return lists
    at, back = np.unique(np.concatenate([x[1] for x in short]), return_inverse=True)
    sums = np.zeros(len(at), np.int64)
    np.add.at(sums, back, np.concatenate([x[2] for x in short]))
    return [x for x in lists if len(x[1]) > limit] + [(int(sums.max()), at, sums)]


def best(lists: Lists, n_texts: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` texts with the highest sums over 0, ties to the first.

    Each list has its largest score, its texts in order and their scores.
    """
    lists = sorted(_merged_short(lists, max(n_texts // _SHORT, 1)), key=lambda x: x[0])
    # What a text can reach at most by the first lists alone.
    reach = np.cumsum([0, *(x[0] for x in lists)])
    cuts = [np.searchsorted(x[1], np.arange(0, n_texts + _STRETCH, _STRETCH)) for x in lists]
    found, scores, worst = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for stretch in range(-(-n_texts // _STRETCH)):
        # Later texts lose ties, so only those above the worst kept score matter.
        needed = int(np.searchsorted(reach[1:], worst, "right"))
        if needed == len(lists):
            break
        base, sums = stretch * _STRETCH, np.zeros(_STRETCH, np.int64)
        for (_, at, score), cut in zip(lists[needed:], cuts[needed:]):
            part = slice(cut[stretch], cut[stretch + 1])
            sums[at[part] - base] += score[part]
        open_ = np.flatnonzero(sums)
        for i in range(needed - 1, -1, -1):
            open_ = open_[sums[open_] + reach[i + 1] > worst]
            if not len(open_):
                break
            part = slice(cuts[i][stretch], cuts[i][stretch + 1])
            at, score = lists[i][1][part] - base, lists[i][2][part]
            if len(at):
                place = np.minimum(np.searchsorted(at, open_), len(at) - 1)
                sums[open_] += np.where(at[place] == open_, score[place], 0)
        open_ = open_[sums[open_] > worst]
        if len(open_):
            found, scores = np.append(found, open_ + base), np.append(scores, sums[open_])
            order = np.argsort(-scores, kind="stable")[:keep]
            found, scores = found[order], scores[order]
            worst = int(scores[-1]) if len(scores) == keep else 0
    return found, scores


def _search(queries: list[tuple[object, dict[int, int]]], weights: dict[int, int], n_texts: int, n_terms: int, keep: int, schema: pa.Schema):
    """Searches blocks of the term table for all queries."""
    known = np.array(sorted(weights), np.int64)
    weight = np.array([weights[t] for t in known.tolist()], np.int64)

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(rows).combine_chunks()
        # Ties go to the smallest key; texts without one come last.
        block = block.take(pa.compute.sort_indices(block, [("id", "ascending")], null_placement="at_end")).combine_chunks()
        term, tf = (block[c].chunk(0).flatten().to_numpy() for c in ("terms", "times"))
        at = np.repeat(np.arange(block.num_rows), block["terms"].chunk(0).value_lengths().to_numpy())
        place = np.minimum(np.searchsorted(known, term), len(known) - 1)
        real = known[place] == term
        order = np.argsort(place[real], kind="stable")
        place, at, tf = place[real][order], at[real][order], tf[real][order].astype(np.int64)
        length = 75 + 25 * block["n"].to_numpy() * n_texts // max(n_terms, 1)
        score = weight[place] * (1_000_000_000 * tf // (1000 * tf + 12 * length[at]))
        starts = np.searchsorted(place, np.arange(len(known) + 1))
        top = np.maximum.reduceat(np.append(score, 0), starts[:-1]) if len(known) else np.zeros(0, np.int64)
        out = []
        for item, wanted in queries:
            lists = []
            for term, times in wanted.items():
                i = int(np.searchsorted(known, term))
                if i < len(known) and known[i] == term and starts[i] < starts[i + 1] and top[i] > 0:
                    part = slice(starts[i], starts[i + 1])
                    lists.append((times * int(top[i]), at[part], times * score[part]))
            if lists:
                texts, sums = best(lists, block.num_rows, keep)
                out.append((item, texts, sums))
        n = [len(t) for _, t, _ in out]
        texts = np.concatenate([t for _, t, _ in out] or [np.zeros(0, np.int64)])
        items = pa.array([i for i, _, _ in out], schema.types[0]).take(pa.array(np.repeat(np.arange(len(n)), n)))
        sums = np.concatenate([s for _, _, s in out] or [np.zeros(0, np.int64)])
        return pa.RecordBatch.from_arrays([items, block["id"].chunk(0).take(pa.array(texts)), pa.array(sums)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            if batch.num_rows:
                rows.append(batch)
                size += len(batch.column("terms").flatten())
            if size >= _BLOCK:
                yield search(rows)
                rows, size = [], 0
        if rows:
            yield search(rows)

    return run


def _query_terms(items: list[tuple]) -> list[tuple[object, dict[int, int]]]:
    return [(item, dict(zip(_hashes(list(n)).tolist(), n.values()))) for item, n in ((item, Counter(terms(text))) for item, text in items)]


def top_texts(
    docs: DataFrame, queries: DataFrame, *, keep: int = 20, queries_at_once: int = 5000,
    key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``keep`` highest-scoring texts of every query, by ``rank`` from 1.

    Terms are runs of ASCII letters and digits and of all other characters
    outside ASCII.  A term scores its weight (rarer terms weigh more) times a
    share that rises with its occurrences in the text and falls with the text's
    length; a query's repeated terms count as often as they occur.  Equal scores
    go by key, and texts without a score are left out.  Missing and empty texts
    and queries match nothing; repeated rows are ranked, and repeated queries
    answered, one by one.

    Tasks get ``queries_at_once`` queries at a time; further lots search the
    stored term table again, not the texts.
    """
    spark = docs.sparkSession
    target = spark.createDataFrame([], f"item long, id {column_type(docs, key)}, score long").schema
    wanted = stored(queries.select(F.monotonically_increasing_id().alias("item"), F.col(query_key).alias("name"), F.col(query_text).alias("text")), "ranked-queries")

    lots, lot, passes = [], [], np.zeros(1 << _FILTER, bool)
    for row in wanted.select("item", "text").toLocalIterator():
        lot.append(tuple(row))
        passes[_hashes(terms(row.text)) & ((1 << _FILTER) - 1)] = True
        if len(lot) == queries_at_once:
            lots.append(lot)
            lot = []
    lots.append(lot)
    sent = spark.sparkContext.broadcast(np.packbits(passes))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(sent.value).view(bool)
        for batch in batches:
            n, found, times, sizes = [], [], [], [0]
            for value in batch.column(1):
                own = terms(value.as_py())
                counts = Counter(own)
                h = _hashes(list(counts))
                maybe = passes[h & ((1 << _FILTER) - 1)]
                n.append(len(own))
                found.append(h[maybe])
                times.append(np.fromiter(counts.values(), np.int32, len(h))[maybe])
                sizes.append(len(found[-1]))
            ends = pa.array(np.cumsum(sizes), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) if x else pa.array([], pa.list_(t)) for x, t in ((found, pa.int64()), (times, pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], names=["id", "n", "terms", "times"])

    table = stored(docs.select(key, text).mapInArrow(index, f"id {column_type(docs, key)}, n long, terms array<long>, times array<int>"), "text-terms")
    n_texts, n_terms = table.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = stored(table.select(F.explode("terms").alias("term")).groupBy("term").count(), "term-holders")

    found = None
    for lot in lots:
        asked = _query_terms(lot)
        own = spark.createDataFrame(pa.table({"term": pa.array(sorted({t for _, q in asked for t in q}), pa.int64())}))
        weights = {t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for t, n in holders.join(own, "term").toLocalIterator()}
        from pyspark.sql.pandas.types import to_arrow_schema

        part = table.filter("size(terms) > 0").mapInArrow(_search(asked, weights, n_texts, n_terms, keep, to_arrow_schema(target)), target)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
    return ranked.join(wanted.select("item", "name"), "item").select(F.col("name").alias(query_key), "rank", F.col("id").alias(key), "score")
