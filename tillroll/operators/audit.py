"""Key and reference audits of stored tables.

Parquet tables enforce no keys, so the load checks them before publishing.
Both audits are grouped aggregations or anti-joins followed by a count: they
never bring rows to the driver, only their (small) results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_REPORT = "table_name string, key_value string, rows bigint, problem string"
REFERENCE_REPORT = "child string, parent string, orphans bigint"


def key_text(keys: Sequence[str]):
    """Key parts cast to text and joined by '|', NULL written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row per key value held by several rows ('repeated') or with a NULL part ('null key')."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    problems = F.array_compact(
        F.array(F.when(F.col("rows") > 1, F.lit("repeated")), F.when(any_null, F.lit("null key")))
    )
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.lit(table).alias("table_name"), key_text(keys).alias("key_value"), "rows", F.explode(problems).alias("problem")
    )


def orphan_count(
    child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_name: str, parent_column: str
) -> DataFrame:
    """One row: how many child rows hold a non-NULL ``column`` value no parent row has."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    orphans = child.select(column).filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"), "orphans"
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
