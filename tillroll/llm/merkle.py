"""A manifest of a table as a tree of hashes, with a proof for every row.

Each row is hashed to a leaf.  The leaves of one group (say a language) lie in
key order; runs of eight neighbours are hashed to a node of the next level until
one is left, the group's root, and the groups' roots are combined in the same
way.  Whoever holds the last hash can check any row with the hashes of its
siblings on the way up.

These ways are found by pointer jumping.  Every node first points to its parent
and holds its siblings; each join of the nodes with themselves doubles the
pointers' length and appends the siblings on the second half.  The leaves of a
run share the way above it, so the jumps start at the runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

#: Neighbours hashed together.
RUN = 8
#: Up to so many ancestors (4 KB each at most) are sent to all tasks: when few are left, each is a hot key.
_SENT = 5000
_STEP = "struct<before:string,after:string>"


def row_hash(*columns: Column) -> Column:
    """Lowercase hex SHA-256 of values in order: UTF-8 byte count, colon and value of each, or a hyphen if missing."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's place in its group (``at``, by key and hash, missing keys first) and the group's ``size``.

    Leaves are dealt by ranges, counted in each and numbered within it, so that
    no task holds a group.
    """
    # Stored first: finding the ranges reads all leaves once more.
    dealt = stored(stored(leaves, "hashes").repartitionByRange("group", "key", "hash").withColumn("part", F.spark_partition_id()), "leaves")
    group = Window.partitionBy("group")
    before = F.sum("count").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = dealt.groupBy("group", "part").count().select(
        F.col("group").alias("g"), F.col("part").alias("p"), F.coalesce(before, F.lit(0)).alias("before"), F.sum("count").over(group).alias("size")
    )
    nth = F.row_number().over(Window.partitionBy("group", "part").orderBy("key", "hash"))
    joined = dealt.withColumn("nth", nth).join(ranges, (F.col("part") == F.col("p")) & F.col("group").eqNullSafe(F.col("g")))
    return joined.select("group", (F.col("before") + F.col("nth") - 1).alias("at"), "size", "hash", "row")


def _levels(leaves: DataFrame, tree: str) -> list[DataFrame]:
    """The runs of every level with their members in order; a group's last one has size 1.

    A leaf alone in its group is its own run, and its hash stays as it is.
    """
    levels, nodes = [], leaves
    most = leaves.agg(F.max("size")).first()[0] or 0
    while not levels or most > 1:
        members = F.array_sort(F.collect_list(F.struct("at", "hash", "row")))
        text = F.array_join("members.hash", "")
        name = F.concat_ws("/", F.lit(f"{tree}{len(levels)}"), F.coalesce(F.hex(F.col("group").cast("string")), F.lit("-")), F.col("at").cast("string"))
        runs = nodes.groupBy("group", F.expr(f"at div {RUN}").alias("at"), "size").agg(members.alias("members"))
        runs = runs.withColumn("hash", F.when(F.col("size") == 1, text).otherwise(F.sha2(text, 256))).withColumn("node", name)
        levels.append(stored(runs.withColumn("alone", F.col("size") == 1).withColumn("size", F.ceil(F.col("size") / RUN)), "tree-level"))
        nodes, most = levels[-1].filter("size > 1").withColumn("row", F.struct("node")), -(-most // RUN)
    return levels


def _members(runs: DataFrame, *kept: str) -> DataFrame:
    """One row per member, with the step to its run: the hashes before and after it there."""
    hashes = F.col("members.hash")
    before = F.array_join(F.slice(hashes, F.lit(1), F.col("i")), "")
    after = F.array_join(F.slice(hashes, F.col("i") + 2, F.lit(RUN)), "")
    step = F.when(F.col("alone"), F.array().cast(f"array<{_STEP}>")).otherwise(F.array(F.struct(before.alias("before"), after.alias("after"))))
    return runs.select("*", F.posexplode("members").alias("i", "member")).select("member", step.alias("path"), *kept)


def _jump(nodes: DataFrame, height: int) -> DataFrame:
    """Follow all pointers to the end: ``node``, its whole ``path`` and the root of its group on the way."""
    reach, done = 1, [nodes.filter("up IS NULL")]
    while reach < height:
        # An ancestor so far up is at least so high.
        above = nodes.filter(F.col("height") > reach).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"), F.col("subroot").alias("above"))
        if above.count() <= _SENT:
            above = F.broadcast(above)
        moved = nodes.filter("up IS NOT NULL").join(above, "up")
        moved = stored(moved.select("node", F.col("next").alias("up"), "height", F.concat("path", "more").alias("path"), F.coalesce("subroot", "above").alias("subroot")), "ways-up")
        done.append(moved.filter("up IS NULL"))
        nodes, reach = reduce(DataFrame.unionByName, done[:-1], moved), 2 * reach
    return reduce(DataFrame.unionByName, done).select("node", "path", "subroot")


def proofs(leaves: DataFrame) -> DataFrame:
    """The proof of every leaf of a manifest.

    ``leaves`` has ``group`` and ``key`` (either may be missing and then comes
    first), ``hash``, and ``row``, a struct of whatever belongs to the leaf.
    Leaves of equal keys lie in the order of their hashes, repeated ones side by
    side.  Returns ``row``, ``hash``, ``subroot`` (its group's), ``root``, and
    ``path``: from the leaf up, the hashes before and after it in its run, as
    text.  An empty table gives no rows.
    """
    lower = _levels(_numbered(leaves), "rows")
    roots = reduce(DataFrame.unionByName, [level.filter("size = 1").select("group", "hash", "node") for level in lower])
    upper = _levels(_numbered(roots.select(F.lit(0).alias("group"), F.struct("group").alias("key"), "hash", F.struct("node").alias("row"))), "groups")
    top = upper[-1].first()
    steps = []
    for height, level in enumerate([*lower[1:], *upper], 1):
        subroot = F.col("member.hash") if height == len(lower) else F.lit(None).cast("string")
        steps.append(_members(level, "node").select(F.col("member.row.node").alias("node"), F.col("node").alias("up"), F.lit(height).alias("height"), "path", subroot.alias("subroot")))
    last = upper[-1].select("node", F.lit(None).cast("string").alias("up"), F.lit(len(lower) + len(upper)).alias("height"), F.array().cast(f"array<{_STEP}>").alias("path"), F.lit(None).cast("string").alias("subroot"))
    ways = _jump(stored(reduce(DataFrame.unionByName, steps, last), "steps"), len(lower) + len(upper))
    ways = ways.select("node", F.col("path").alias("way"), "subroot")
    found = _members(lower[0].join(ways, "node"), "way", "subroot")
    root = F.lit(top.hash if top else None).cast("string")
    return found.select("member.row", "member.hash", "subroot", root.alias("root"), F.concat("path", "way").alias("path"))


def siblings_hash(path: Column) -> Column:
    """One hash over all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof give; it is the manifest's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda hash, step: F.sha2(F.concat(step["before"], hash, step["after"]), 256))
