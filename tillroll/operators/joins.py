"""Join helpers for enriching facts with dimensions.

Facts are always the left (streamed) side.  No join carries a hint: adaptive
execution broadcasts a dimension once the measured size of the materialised
stage is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``
and splits skewed partitions of a sort-merge join (one product, such as a
carrier bag on every tenth receipt, can dominate a join key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def enrich(fact: DataFrame, dim: DataFrame, on: str | list[str]) -> DataFrame:
    """Many-to-one left join: every fact row is kept once, missing matches give NULLs.

    ``dim`` must be unique on ``on``.
    """
    return fact.join(dim, on, "left")
