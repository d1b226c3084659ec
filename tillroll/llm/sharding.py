"""Shards of nearly equal size, by Karmarkar-Karp differencing.

Texts that are equal form a group that stays in one shard.  Differencing starts
with one partial partition per group and repeatedly joins the two with the
largest spread between their fullest and emptiest shard, the fullest of one
with the emptiest of the other.  Tasks do that for buckets of groups; each
bucket leaves one partial partition, a row of shard sizes, and these are
differenced once more.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

#: Copies of a text too large for one shard are spread by a hash of their key over so many parts.
PARTS = 256


def difference(sizes: np.ndarray) -> np.ndarray:
    """Deal partial partitions to common shards.

    ``sizes`` has a row for each partial partition and a column for each of its
    shards.  The result has the same shape and says which common shard each of
    them joins.
    """
    n, k = sizes.shape
    order = np.argsort(sizes, axis=1, kind="stable")
    if n == 0:
        return order
    sums = dict(enumerate(np.take_along_axis(sizes, order, axis=1)))
    heap = [(int(s[0] - s[-1]), i) for i, s in sums.items()]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        both = sums.pop(a) + sums.pop(b)[::-1]
        by_size = np.argsort(both, kind="stable")
        new = n + len(joined)
        joined.append((a, b, by_size))
        sums[new] = both = both[by_size]
        heapq.heappush(heap, (int(both[0] - both[-1]), new))
    shards = {heap[0][1]: np.arange(k)}
    for i in range(len(joined) - 1, -1, -1):
        a, b, by_size = joined[i]
        own = np.empty(k, np.int64)
        own[by_size] = shards.pop(n + i)
        shards[a], shards[b] = own, own[::-1]
    out = np.empty_like(order)
    for i in range(n):
        out[i, order[i]] = shards[i]
    return out


def _deal_bucket(shards: int):
    """Deals one bucket's groups to shards of the bucket's own."""

    def run(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("bytes", "descending"), ("digest", "ascending"), ("part", "ascending")])
        sizes = np.zeros((groups.num_rows, shards), np.int64)
        sizes[:, -1] = groups["bytes"].to_numpy()
        own = pa.array(difference(sizes)[:, -1].astype(np.int32))
        return groups.select(["digest", "part", "bytes", "bucket"]).append_column("own_shard", own)

    return run


def balanced_shards(docs: DataFrame, shards: int, *, overhead: int = 8, bucket_groups: int = 100_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every row and its slot there, for shards of nearly equal bytes.

    A row's size is that of its text in UTF-8 plus ``overhead``; a missing text
    is empty.  Rows with equal texts share a shard, unless their sizes add up to
    more than a shard's fair part: such a group would unbalance any sharding,
    so its rows are spread.  Slots count from 0 without gaps, repeated rows
    included.  A bucket takes about ``bucket_groups`` groups; the driver deals
    the buckets, from one row of ``shards`` sums for each.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(key).alias("id"),
            (F.octet_length(value).cast("long") + overhead).alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(value.cast("binary"))).alias("digest"),
            F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int").alias("part"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size"), F.count("*")).first()
    fair, buckets = (total[0] or 0) / shards, max(1, -(-total[1] // bucket_groups))

    # The parts of a text that fits a shard go by the first of them.
    parts = rows.groupBy("digest", "part").agg(F.sum("size").alias("bytes"))
    of_text = Window.partitionBy("digest")  # at most PARTS rows
    parts = parts.withColumn("whole", F.sum("bytes").over(of_text) <= fair).withColumn("first_part", F.min("part").over(of_text))
    leader = F.when(F.col("whole"), F.col("first_part")).otherwise(F.col("part"))
    parts = stored(parts.select("digest", "part", "bytes", leader.alias("leader")), "shard-parts")
    groups = parts.groupBy("digest", F.col("leader").alias("part")).agg(F.sum("bytes").alias("bytes"))
    groups = groups.withColumn("bucket", F.pmod(F.xxhash64("digest", "part"), F.lit(buckets)))
    dealt = stored(
        groups.groupBy("bucket").applyInArrow(_deal_bucket(shards), "digest binary, part int, bytes long, bucket long, own_shard int"), "shard-groups"
    )

    sums = np.zeros((buckets, shards), np.int64)
    for r in dealt.groupBy("bucket", "own_shard").agg(F.sum("bytes").alias("bytes")).toLocalIterator():
        sums[r.bucket, r.own_shard] = r.bytes
    common = difference(sums).tolist()
    joined = docs.sparkSession.createDataFrame(
        [(b, s, common[b][s]) for b in range(buckets) for s in range(shards)], "bucket long, own_shard int, shard int"
    )
    shard_of = dealt.join(joined, ["bucket", "own_shard"]).select("digest", F.col("part").alias("leader"), "shard")
    shard_of = parts.join(shard_of, ["digest", "leader"]).select("digest", "part", "shard")
    placed = stored(rows.join(shard_of, ["digest", "part"]).select("id", "size", "text_crc32", "part", "shard"), "shard-placed")
    return _with_slots(placed).select(F.col("id").alias(key), "size", "text_crc32", "shard", "slot")


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard: within its parts, after the rows of the parts before."""
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")
    return placed.withColumn("n", F.row_number().over(within)).join(F.broadcast(offsets), ["shard", "part"]).withColumn("slot", F.col("before") + F.col("n") - 1)
