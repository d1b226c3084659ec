"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def _least(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself."""
    return links.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the smallest node of its component.

    ``edges`` has two columns of one orderable type.  Large-star and small-star
    steps alternate: every node hands its larger, then its smaller neighbours
    to the smallest one it knows, until each component is a star.  That takes a
    number of steps that grows with the logarithm of the component's size, and
    no step gathers a node's neighbours in one place.  Returns ``node`` and
    ``root`` for the nodes that have an edge to another node.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = _least(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        links = stored(small.filter("u > v").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
