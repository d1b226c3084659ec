"""Packing token sequences: fill each training window as nearly as the lengths at hand allow.

Documents are tokenised and cut into full windows; the pieces that remain are
packed by minimum bin slack.  For each window a subset-sum table over the
multiset of remaining lengths, kept as a bitset, tells which fills are
reachable; the one closest to the capacity is taken and its counts are read
back from the table.  Every task packs the documents it reads, so nothing is
shuffled, and a task that is lost is simply run again with the same result.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.common import column_type
from tillroll.llm.tokens import byte_level

_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window most, without going over its capacity.

    ``counts`` says how many pieces there are of each length.  Lengths are
    offered from the longest, in lots of 1, 2, 4, ... pieces, until the window
    can be filled exactly or none are left.
    """
    mask, full = (1 << (capacity + 1)) - 1, 1 << capacity
    reach, lots = 1, []
    for length in sorted(counts, reverse=True):
        left, lot = min(counts[length], capacity // length), 1
        while left:
            lot = min(lot, left)
            lots.append((length, lot, reach))
            reach |= (reach << (length * lot)) & mask
            left, lot = left - lot, lot * 2
            if reach & full:
                break
        if reach & full:
            break
    at, taken = reach.bit_length() - 1, defaultdict(int)
    for length, lot, before in reversed(lots):
        if not before >> at & 1:
            at -= length * lot
            taken[length] += lot
    return taken


class Packer:
    """Collects the pieces of one task and gives them their places in windows."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0

    def _open(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document's full windows; its last piece waits for company."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield self._placed(doc, ids[start : start + self.capacity], start, len(ids), self._open(), 0)
        if whole < len(ids):
            self.pool[len(ids) - whole].append((doc, ids[whole:], whole, len(ids)))
            self.waiting += 1

    @staticmethod
    def _placed(doc: object, ids: np.ndarray, start: int, total: int, sequence: int, offset: int) -> tuple:
        return doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Fill windows until at most ``keep`` pieces wait.

        A window that no choice of pieces fills gets the head of one more
        piece, whose rest waits on.  What is left in the end is dealt to
        windows of a power of two tokens, which need no padding.
        """
        while self.waiting > keep:
            taken = best_fill({n: len(p) for n, p in self.pool.items()}, self.capacity)
            pieces = [self._take(n) for n, k in taken.items() for _ in range(k)]
            filled = sum(len(p[1]) for p in pieces)
            if filled < self.capacity and self.waiting:
                doc, ids, start, total = self._take(max(self.pool))
                cut = self.capacity - filled
                pieces.append((doc, ids[:cut], start, total))
                self.pool[len(ids) - cut].append((doc, ids[cut:], start + cut, total))
                self.waiting += 1
                filled = self.capacity
            yield from self._deal(pieces, filled)

    def _take(self, length: int) -> tuple:
        self.waiting -= 1
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        return piece

    def _deal(self, pieces: list[tuple], filled: int) -> Iterator[tuple]:
        sequence, room, offset = self._open(), 1 << (filled.bit_length() - 1) if filled < self.capacity else filled, 0
        for doc, ids, start, total in pieces:
            while len(ids):
                part = ids[: room - offset]
                yield self._placed(doc, part, start, total, sequence, offset)
                ids, start, offset, filled = ids[len(part) :], start + len(part), offset + len(part), filled - len(part)
                if offset == room and filled:
                    sequence, room, offset = self._open(), 1 << (filled.bit_length() - 1), 0


def pack(docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end_id: int = 1, waiting: int = 20_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every token of every text in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, or of the folder that
    holds ``byte_bpe_50k.json``.  Each text ends with ``end_id``; a missing
    text is an empty one and still has that token.  One row per piece: its
    document, where it starts there, its length and checksum, the document's
    token count, and its sequence and offset.  A task holds at most ``waiting``
    pieces, each shorter than a window, besides the texts of one batch.
    Repeated rows are packed as often as they occur.
    """
    path = os.path.join(tokenizer, "byte_bpe_50k.json") if os.path.isdir(tokenizer) else tokenizer
    target = docs.sparkSession.createDataFrame([], f"{key} {column_type(docs, key)}, {_PIECE}").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, encode = to_arrow_schema(target), byte_level(path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

        for batch in batches:
            rows: list[tuple] = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += packer.add(doc, np.array([*encode(value.as_py() or ""), end_id], np.uint32))
                if packer.waiting > waiting:
                    rows += packer.pack(keep=waiting // 2)
            if rows:
                yield batch_of(rows)
        if rows := list(packer.pack()):
            yield batch_of(rows)

    return docs.select(key, text).mapInArrow(run, target)
