import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import best_fill, pack


def test_best_fill_is_the_best_of_all_choices():
    pick = random.Random(6)
    for _ in range(200):
        counts = {pick.randrange(1, 40): pick.randrange(1, 5) for _ in range(pick.randrange(1, 5))}
        got = best_fill(counts, 60)
        assert all(0 < n <= counts[length] for length, n in got.items())
        reachable = (sum(n * k for n, k in zip(counts, ks)) for ks in product(*(range(c + 1) for c in counts.values())))
        assert sum(length * n for length, n in got.items()) == max(s for s in reachable if s <= 60)


@pytest.mark.parametrize("waiting", [20_000, 4])
def test_every_token_has_one_place(spark, documents, tokenizers, waiting):
    extra = spark.createDataFrame([(900, "word " * 700), (901, "<|endoftext|> it's  12  \n\n ünder"), (902, "one  <|endoftext|><|endoftext|>two <|endoftext")], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionAll(extra).selectExpr("*", "0 AS start", "0 AS length")
    tokenizer = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    at, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(pack(docs, tokenizers, capacity=256, waiting=waiting).collect(), key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.doc_tokens) == (at[r.doc_id], len(ids[r.doc_id]))
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes()) and len(piece) == r.length > 0
        at[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert at == {k: len(v) for k, v in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end.bit_count() == 1  # full, or of a length that needs no padding


def test_no_rows(no_documents, tokenizers):
    assert pack(no_documents, tokenizers).count() == 0
