"""Scoring texts with a probabilistic suffix tree over words.

The tree predicts a text's next word from up to three words before it.  A run of
words is a state that knows the words which follow it repeatedly and clearly
more often than they follow the run's next shorter suffix; the rest of its
probability goes to what the shorter suffix predicts, down to each word's own
frequency.  Words that the training texts never had count as one unknown word.

All states that can predict a word end in the word before it.  So the corpus is
dealt once by that word, in windows of four words, and each task counts, tests
and applies a whole branch of the tree.  What it answers for a window is sent
back to the lot of texts that asked.  Two things keep a common word or passage
from filling a task: a lot asks for each window once, however often its texts
hold it, and a word that is too frequent for one task has its longer contexts
spread over several, by a hash of the word before.  What follows such a word
alone is added up beforehand, so the scores are those of a tree in one piece.

Beside it stands the plain baseline: each word's own frequency, plus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import column_type, stored, words, written

#: Follows the last word of every text.  No word holds a line end.
END = b"\n"
#: Tokens of one lot of texts, and about as many windows as one task counts.
LOT, BRANCH = 1_000_000, 1_000_000
#: At most a million words have a higher share of all tokens, so all tasks know those. Tests for one-word contexts
#: take rarer words to be so frequent.
RARE = 2.0**-20
_LOT = "lot long, ids array<{kind}>, held_out array<boolean>, lengths array<int>, codes binary"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    h = (first ^ (second * _A)) * _B
    h ^= h >> np.uint64(31)
    return h * _A ^ h >> np.uint64(29)


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all lowest bytes first, then the next ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number and the different values, in the order in which they appear."""
    found = pa.array(values.view(np.int64)).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary.to_numpy().view(values.dtype)


def _first_places(numbers: np.ndarray) -> np.ndarray:
    """Where each number given by ``_numbered`` appears first."""
    highest = np.maximum.accumulate(numbers)
    return np.flatnonzero(np.append(True, highest[1:] > highest[:-1])[: len(numbers)])


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, a row for each lot, with the words' hashes and training counts."""
    number = TaskContext.get().partitionId() << 32
    ids, held, lengths, tokens, size = [], [], [], [], 0

    def lot() -> pa.RecordBatch:
        codes, found = _numbered(np.concatenate(tokens))
        training = codes[np.repeat(~np.array(held), lengths)]
        row = {
            "lot": pa.array([number]),
            "ids": pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), pa.concat_arrays(ids)),
            "held_out": pa.array([held]),
            "lengths": pa.array([np.array(lengths, np.int32)]),
            "codes": pa.array([_packed(codes.astype(np.int32))]),
            "words": pa.array([found.view(np.int64)]),
            "counts": pa.array([np.bincount(training, minlength=len(found))]),
        }
        return pa.RecordBatch.from_arrays(list(row.values()), names=list(row))

    for batch in batches:
        first = 0
        for i, (out, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2)), 1):
            own = [*words(text.as_py()), END]
            tokens.append(np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own)))
            held.append(out)
            lengths.append(len(own))
            size += len(own)
            if size >= LOT or i == batch.num_rows:
                ids.append(batch.column(0).slice(first, i - first))
                first = i
            if size >= LOT:
                yield lot()
                number += 1
                ids, held, lengths, tokens, size = [], [], [], [], 0
    if held:
        yield lot()


def _with_numbers(vocabulary: DataFrame, least_count: int) -> DataFrame:
    """Numbers words from 1 on, the most frequent first; rarer ones than ``least_count`` get a negative hash instead."""
    ranges = stored(vocabulary.filter(F.col("n") >= least_count).repartitionByRange(F.desc("n"), "word").withColumn("part", F.spark_partition_id()), "frequent-words")
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = ranges.groupBy("part").count().select("part", F.coalesce(before, F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n"), "word"))
    numbered = ranges.withColumn("nth", nth).join(sizes, "part").select("word", "n", (F.col("before") + F.col("nth")).alias("number"))
    rare = vocabulary.filter(F.col("n") < least_count)
    return stored(numbered.unionByName(rare.withColumn("number", _tag(F.col("word")))), "numbered-words")


def _tag(word):
    """A negative number for a word that has no other, from its hash."""
    return -1 - (word.bitwiseAND(0x3FFFFFFF) if isinstance(word, Column) else word & 0x3FFFFFFF)


def _of_words(data: bytes, codes: np.ndarray) -> np.ndarray:
    """Each token's value, from the packed values of a lot's words."""
    return _unpacked(data, int(codes.max()) + 1, np.int64)[codes]


def _tokens(lot: dict, parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each token's number, its place in its text, whether it is learnt, and the word before with its part.

    The part is 0 for words that one task can hold.
    """
    lengths = np.array(lot["lengths"], np.int64)
    codes = _unpacked(lot["codes"], int(lengths.sum()), np.int32)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    number = _of_words(lot["numbers"], codes)
    near = np.where(place > 0, np.roll(number, 1), 0)
    part = np.zeros(len(codes), np.int64)
    at = np.flatnonzero((near > 0) & (near < len(parts)))
    before = np.where(place[at] > 1, number[at - 2], 0).view(np.uint64)
    part[at] = (_mixed(before, _A) % parts[near[at]].astype(np.uint64)).view(np.int64) + 1
    return number, place, ~np.repeat(np.array(lot["held_out"], bool), lengths), near, part


def _branch(near: np.ndarray, part: np.ndarray, branches: int) -> np.ndarray:
    return (_mixed(near.view(np.uint64), part.view(np.uint64)) % np.uint64(branches)).astype(np.int64)


class Windows:
    """The different windows of a lot, in the order in which they are dealt.

    ``columns`` has, for each window, the word before, which part of its
    contexts is meant, the second and third word before, and the word to be predicted.  Words that training texts
    hold too rarely for any sequence are 0, as is everything before them: no
    state knows or needs them.  ``of`` tells each token's window, or -1 for
    tokens that only their frequency predicts: after such a word, and the first
    of a text.  ``parts`` has the number of parts of the most frequent words.
    """

    def __init__(self, lot: dict, parts: np.ndarray, branches: int):
        lengths = np.array(lot["lengths"], np.int64)
        self.codes = _unpacked(lot["codes"], int(lengths.sum()), np.int32)
        self.starts = np.cumsum(lengths) - lengths
        number, place, training, near, part = _tokens(lot, parts)
        at = np.flatnonzero(near > 0)
        near, part, place, last = near[at], part[at], place[at], np.maximum(number[at], 0)
        two = np.where(place > 1, np.maximum(number[at - 2], 0), 0)
        three = np.where((place > 2) & (two > 0), np.maximum(number[at - 3], 0), 0)
        columns = np.array([near, part, two, three, last])
        key = _mixed(near.view(np.uint64), part.view(np.uint64))
        window, _ = _numbered(_mixed(_mixed(key, two.view(np.uint64)), _mixed(three.view(np.uint64), last.view(np.uint64))))
        new = _first_places(window)
        columns, branch = columns[:, new], _branch(near[new], part[new], branches)
        # Neighbours that are alike make the windows of a branch short.
        dealt = np.argsort(branch << 42 | (columns[0] & 0x3FFFFF) << 20 | (columns[2] & 0xFFFFF)) if branches < 1 << 21 else np.lexsort((columns[2] & 0xFFFFF, columns[0] & 0x3FFFFF, branch))
        self.columns, branch = columns[:, dealt], branch[dealt]
        self.counts = np.bincount(window[training[at]], minlength=len(dealt))[dealt]
        self.branches, self.cuts = np.unique(branch, return_index=True)
        self.cuts = np.append(self.cuts, len(dealt))
        rank = np.empty(len(dealt), np.int64)
        rank[dealt] = np.arange(len(dealt))
        self.of = np.full(len(self.codes), -1)
        self.of[at] = rank[window]


def learnt(n: np.ndarray, times: np.ndarray, last: np.ndarray, expected: np.ndarray, *, least_count: int, discount: float, least_bits: float) -> tuple[np.ndarray, np.ndarray]:
    """How often words follow a context, as a share, and the probability that the context's state gives them.

    A word is known to a context if it follows ``least_count`` times and the
    evidence that it does so more often than ``expected`` is at least
    ``least_bits``; others get 0.
    """
    chance = n / np.maximum(times, 1)
    known = (n >= least_count) & (last > 0)
    known[known] = n[known] * np.log2(chance[known] / expected[known]) >= least_bits
    return chance, np.where(known, (n - discount) / np.maximum(times, 1), 0)


def predictions(contexts: list[np.ndarray], last: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray, expected: np.ndarray, again: np.ndarray, **rule) -> None:
    """For each window, finds a and b such that its last word's probability is a + b times that of its own frequency.

    ``contexts`` has keys of one, two and three words before, 0 where there are
    fewer or the context is already in ``a`` and ``b``; ``last`` has keys of the last words, 0 for rare ones.
    ``expected`` is the share of the last word after the next shorter context,
    and ``again`` says whether it may follow that repeatedly.  ``rule`` is that of ``learnt``.
    """
    for keys in contexts:
        # Longer contexts matter only if some word follows the shorter one repeatedly; a filter leaves out most others.
        useful = np.zeros(1 << 24, bool)
        useful[keys[again] & np.uint64(0xFFFFFF)] = True
        at = np.flatnonzero((keys > 0) & useful[keys & np.uint64(0xFFFFFF)])
        context, _ = _numbered(keys[at])
        pair, _ = _numbered(_mixed(keys[at], last[at]))
        first = _first_places(pair)
        times, n = np.bincount(context, counts[at])[context], np.bincount(pair, counts[at])[pair]
        chance, share = learnt(n, times, last[at], expected[at], **rule)
        rest = 1 - np.bincount(context[first], share[first], minlength=len(at))[context]
        a[at] = a[at] * rest + share
        b[at] *= rest
        expected[at], again[at] = chance, n >= rule["least_count"]


def scores(
    docs: DataFrame, held_out: Column, *, least_count: int = 2, discount: float = 0.75, least_gain: float = 1.0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every whole text by a suffix tree and a word baseline, both learnt from the texts not held out.

    Tokens are a text's words and one end.  ``base_score`` adds up
    log10((c + 1) / (N + V + 1)) over the tokens, with the token's count, all
    tokens and distinct tokens of the training texts.  ``score`` is the tree's
    log10 probability of the tokens, to about seven digits; by its own
    frequency, a known word has (c - ``discount``) / N and the unknown word has
    what the known ones gave up.

    The tree knows every sequence that occurs ``least_count`` times and gains
    ``least_gain`` times log2(N) bits over the shorter one, at any size of the
    input; single words count as at least ``RARE`` in that.  Words and sequences are told apart by 64-bit hashes.  A missing
    text is an empty one, and repeated rows are learnt and scored as often as
    they occur.
    """
    spark, kind = docs.sparkSession, column_type(docs, key)
    rows = docs.select(key, F.coalesce(held_out, F.lit(False)).alias("held_out"), text)
    named = rows.mapInArrow(_lots, _LOT.format(kind=kind) + ", words array<long>, counts array<long>")
    named_at = written(named, "lots")
    lots = spark.read.schema(named.schema).parquet(named_at)
    every = lots.select("lot", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    every = every.select(F.col("lot").alias("lot"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    vocabulary = stored(every.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    n_train, n_kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all = lots.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    branches = max(1, -(-n_all // BRANCH))
    vocabulary = _with_numbers(vocabulary, least_count)

    frequent = vocabulary.filter((F.col("n") > RARE * n_train) & (F.col("number") > 0))
    common = spark.sparkContext.broadcast([c.to_numpy() for c in frequent.toArrow().sort_by("word").select(["word", "number", "n"]).columns])

    def look_up(lot: pa.Table, found: pa.Table) -> pa.Table:
        own = lot["words"].combine_chunks().flatten().to_numpy()
        numbers, totals = _tag(own), np.zeros(len(own), np.int64)
        order = np.argsort(own)
        for word, number, total in (common.value, [found[c].to_numpy() for c in ("word", "number", "total")]):
            place = np.searchsorted(own, word, sorter=order)
            place = order[np.minimum(place, len(own) - 1)]
            here = own[place] == word
            numbers[place[here]], totals[place[here]] = number[here], total[here]
        return lot.drop(["words", "counts"]).append_column("numbers", pa.array([_packed(numbers)])).append_column("totals", pa.array([_packed(totals)]))

    rarer = every.select("lot", "word").join(F.broadcast(frequent.select("word")), "word", "left_anti")
    known = rarer.join(vocabulary.withColumnRenamed("n", "total"), "word")
    numbered = lots.groupBy("lot").cogroup(known.groupBy("lot")).applyInArrow(look_up, _LOT.format(kind=kind) + ", numbers binary, totals binary")
    lots = stored(numbered, "numbered-lots")
    # Nothing reads the lots with names any more; an empty table in their place frees half of the space.
    spark.createDataFrame([], named.schema).write.mode("overwrite").parquet(named_at)

    # Words are numbered by frequency, so the most frequent ones have the first numbers.
    counts = np.append(0, common.value[2][np.argsort(common.value[1])])
    shares = spark.sparkContext.broadcast(np.maximum(counts / max(n_train, 1), RARE))
    several = vocabulary.filter(F.col("n") > BRANCH).select("number", "n").toArrow().sort_by("number")
    uses = np.append(0, several["n"].to_numpy())
    parts = spark.sparkContext.broadcast(-(-uses // BRANCH))
    rule = {"least_count": least_count, "discount": discount, "least_bits": least_gain * float(np.log2(max(n_train, 2)))}

    def expected_of(last: np.ndarray) -> np.ndarray:
        share = shares.value
        return np.where(last < len(share), share[np.minimum(last, np.uint64(len(share) - 1)).astype(np.int64)], RARE)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What follows the words with several parts, dealt by the following word."""
        for batch in batches:
            for lot in batch.to_pylist():
                number, _, training, near, part = _tokens(lot, parts.value)
                at = np.flatnonzero((part > 0) & training & (number > 0))
                near, part, last = near[at], part[at], number[at]
                found, _ = _numbered(_mixed(_mixed(near.view(np.uint64), part.view(np.uint64)), last.view(np.uint64)))
                first, counts = _first_places(found), np.bincount(found)
                near, part, last = near[first], part[first], last[first]
                slot = (_mixed(last.view(np.uint64), _B) % parts.value[near].astype(np.uint64)).view(np.int64) + 1
                branch = _branch(near, slot, branches)
                order = np.lexsort((last, near, branch))
                yield from _dealt(branch[order], np.array([near, part, last, counts])[:, order])

    def _dealt(branch: np.ndarray, columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        numbers, cuts = np.unique(branch, return_index=True)
        for number, start, end in zip(numbers.tolist(), cuts, np.append(cuts[1:], len(branch))):
            yield pa.RecordBatch.from_pydict({"branch": [number], "size": [int(end - start)], "pairs": [_packed(columns[:, start:end].ravel())]})

    def unpacked_pairs(table: pa.Table) -> np.ndarray:
        found = [_unpacked(data.as_py(), 4 * n, np.int64).reshape(4, -1) for data, n in zip(table["pairs"], table["size"].to_pylist())]
        return np.concatenate([np.zeros((4, 0), np.int64), *found], axis=1)

    def add_pairs(asked: pa.Table) -> pa.Table:
        """Totals of pairs, for the branches that need them, and per first word the share that its own state predicts."""
        near, part, last, counts = unpacked_pairs(asked)
        pair, _ = _numbered(_mixed(near.view(np.uint64), last.view(np.uint64)))
        n, first = np.bincount(pair, counts)[pair], _first_places(pair)
        _, share = learnt(n[first], uses[near[first]], last[first], expected_of(last[first].view(np.uint64)), **rule)
        words, of = np.unique(near[first], return_inverse=True)
        sums = pa.table({"branch": [-1], "size": [0], "pairs": [b""], "near": [words.tolist()], "share": [np.bincount(of, share).tolist()]}, schema=_totals)
        needed, _ = _numbered(_mixed(_mixed(near.view(np.uint64), part.view(np.uint64)), last.view(np.uint64)))
        at = _first_places(needed)
        at = at[n[at] >= least_count]
        branch = _branch(near[at], part[at], branches)
        order = np.lexsort((last[at], near[at], branch))
        at = at[order]
        rows = [pa.table({**row.to_pydict(), "near": [None], "share": [None]}, schema=_totals) for row in _dealt(branch[order], np.array([near[at], part[at], last[at], n[at].astype(np.int64)]))]
        return pa.concat_tables([sums, *rows])

    _totals = pa.schema({"branch": pa.int64(), "size": pa.int64(), "pairs": pa.binary(), "near": pa.list_(pa.int64()), "share": pa.list_(pa.float64())})
    pairs = lots.limit(0) if len(uses) == 1 else lots
    pairs = pairs.mapInArrow(ask_pairs, "branch long, size long, pairs binary").groupBy("branch")
    pairs = pairs.applyInArrow(add_pairs, "branch long, size long, pairs binary, near array<long>, share array<double>")
    pairs_at = written(pairs, "frequent-pairs")
    totals = spark.read.schema(pairs.schema).parquet(pairs_at)
    known_shares = totals.filter("branch < 0").select(F.explode(F.arrays_zip("near", "share")).alias("w")).groupBy("w.near").agg(F.sum("w.share").alias("share")).toArrow()
    rests = np.ones(len(uses))
    rests[known_shares["near"].to_numpy()] -= known_shares["share"].to_numpy()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot in batch.to_pylist():
                w = Windows(lot, parts.value, branches)
                for branch, start, end in zip(w.branches.tolist(), w.cuts[:-1], w.cuts[1:]):
                    data = [branch, lot["lot"], int(end - start), _packed(np.append(w.columns[:, start:end].ravel(), w.counts[start:end]))]
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in data], names=["branch", "lot", "size", "windows"])

    def answer(asked: pa.Table, totals: pa.Table) -> pa.Table:
        sizes = asked["size"].to_pylist()
        windows = [_unpacked(data.as_py(), 6 * n, np.int64).reshape(6, -1) for data, n in zip(asked["windows"], sizes)]
        near, part, two, three, last, counts = np.concatenate(windows, axis=1).view(np.uint64)
        one = _mixed(near, part)
        second = np.where(two > 0, _mixed(one, two), np.uint64(0))
        third = np.where(three > 0, _mixed(second, three), np.uint64(0))
        a, b, expected, again = np.zeros(len(last)), np.ones(len(last)), expected_of(last), np.ones(len(last), bool)
        split = np.flatnonzero(part > 0)
        if len(split):
            word, _, follower, total = unpacked_pairs(totals)
            key, own = _mixed(word.view(np.uint64), follower.view(np.uint64)), _mixed(near[split], last[split])
            order = np.argsort(key)
            place = np.append(order, -1)[np.searchsorted(key, own, sorter=order)]
            n = np.where(np.append(key, np.uint64(0))[place] == own, np.append(total, 0)[place], 0)
            word = near[split].astype(np.int64)
            expected[split], a[split] = learnt(n, uses[word], last[split], expected[split], **rule)
            b[split], again[split], one[split] = rests[word], n >= least_count, 0
        predictions([one, second, third], last, counts.view(np.int64), a, b, expected, again, **rule)
        data = [[_packed(x.astype(np.float32)) for x in np.split(values, np.cumsum(sizes)[:-1])] for values in (a, b)]
        return pa.table({"lot": asked["lot"], "branch": asked["branch"], "a": data[0], "b": data[1]})

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        lot = own.to_pylist()[0]
        w = Windows(lot, parts.value, branches)
        c = _of_words(lot["totals"], w.codes)
        # The last place is that of tokens without a window.
        a, b = np.zeros(len(w.counts) + 1), np.ones(len(w.counts) + 1)
        for r in answers.to_pylist():
            i = int(np.searchsorted(w.branches, r["branch"]))
            start, end = w.cuts[i], w.cuts[i + 1]
            a[start:end], b[start:end] = (_unpacked(r[x], int(end - start), np.float32) for x in "ab")
        frequency = np.where(c > 0, c - discount, max(discount * n_kinds, 1.0)) / max(n_train, 1)
        columns = (
            np.array(lot["lengths"], np.int64),
            np.add.reduceat((c > 0).astype(np.int64), w.starts),
            np.full(len(w.starts), n_train, np.int64),
            np.add.reduceat(np.log10((c + 1) / (n_train + n_kinds + 1)), w.starts),
            np.add.reduceat(np.log10(a[w.of] + b[w.of] * frequency), w.starts),
        )
        return pa.table([own["ids"].combine_chunks().flatten(), pa.array(lot["held_out"]), *map(pa.array, columns)], names=names)

    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    asked = lots.mapInArrow(ask, "branch long, lot long, size long, windows binary")
    needed = totals.filter("branch >= 0").select("branch", "size", "pairs")
    answers = asked.groupBy("branch").cogroup(needed.groupBy("branch")).applyInArrow(answer, "lot long, branch long, a binary, b binary")
    answered = stored(answers, "predictions")
    spark.createDataFrame([], pairs.schema).write.mode("overwrite").parquet(pairs_at)
    scored = lots.groupBy("lot").cogroup(answered.groupBy("lot")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", key)
