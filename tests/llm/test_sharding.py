import zlib
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm.sharding import balanced_shards, difference


def test_differencing_beats_dealing_in_turn():
    sizes = np.array([8, 7, 6, 5, 4])
    parts = np.zeros((5, 2), np.int64)
    parts[:, 1] = sizes
    shard = difference(parts)[:, 1]
    # The textbook example: differencing leaves a difference of 2.
    assert abs(sizes[shard == 0].sum() - sizes[shard == 1].sum()) == 2


def test_every_partial_partition_uses_each_shard_once():
    out = difference(np.random.default_rng(1).integers(0, 1000, (50, 6)))
    assert (np.sort(out, axis=1) == np.arange(6)).all()


@pytest.mark.parametrize(("bucket_groups", "unevenness"), [(100_000, 0.02), (10, 0.5)])
def test_rows_slots_and_groups(documents, bucket_groups, unevenness):
    rows = balanced_shards(documents, 3, bucket_groups=bucket_groups).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    shards, homes, slots = defaultdict(int), defaultdict(set), defaultdict(list)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        shards[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, homes.values())) == 1
    assert max(shards.values()) - min(shards.values()) < unevenness * sum(shards.values()) / 3


def test_a_group_larger_than_a_shard_is_spread(spark):
    docs = spark.createDataFrame([(i, "same text") for i in range(900)] + [(1000 + i, f"own text {i}") for i in range(900)], "doc_id long, text string")
    sizes = defaultdict(int)
    for r in balanced_shards(docs, 6).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 6 and max(sizes.values()) - min(sizes.values()) <= 40


def test_repeated_rows_and_no_rows(documents, no_documents):
    twice = balanced_shards(documents.unionAll(documents), 3).collect()
    assert len(twice) == 2 * documents.count()
    assert len({(r.shard, r.slot) for r in twice}) == len(twice)
    assert balanced_shards(no_documents, 3).count() == 0
