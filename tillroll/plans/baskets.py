"""Market-basket analysis: product pairs, frequent itemsets and association rules.

A receipt's basket is the set of distinct products on its clean lines.  Pair
counting prunes to products that are frequent on their own (a pair can only
reach ``min_receipts`` if both of its products do) and splits large baskets
into blocks, so one huge receipt spreads its pairs over many tasks instead of
emitting all of them in one.  Itemsets of any size use Spark MLlib's parallel
FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame) -> DataFrame:
    """Distinct (receipt, product) pairs of the sale lines."""
    return lines.select("transaction_id", "product_id").dropDuplicates()


def product_pairs(lines: DataFrame, min_receipts: int = 20, block_size: int = 256) -> DataFrame:
    """Unordered product pairs (a < b) found together in at least ``min_receipts`` receipts."""
    items = baskets(lines)
    receipts = items.select("transaction_id").distinct().count()
    schema = "product_a int, product_b int, receipts bigint, support double"
    if receipts == 0:
        return lines.sparkSession.createDataFrame([], schema)
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_receipts)
    kept = items.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = kept.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("k"))
    blocked = kept.join(sizes, "transaction_id").select(
        "transaction_id",
        "product_id",
        F.ceil(F.col("k") / F.lit(block_size)).cast("int").alias("blocks"),
    ).withColumn("blk", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    # Each row joins every block pair (lo, hi) it belongs to; small baskets have one block.
    spread = blocked.select(
        "transaction_id",
        "product_id",
        "blk",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).select(
        "transaction_id",
        "product_id",
        "blk",
        F.least("blk", "other").alias("lo"),
        F.greatest("blk", "other").alias("hi"),
    )
    a = spread.select("transaction_id", "lo", "hi", F.col("product_id").alias("product_a"), F.col("blk").alias("blk_a"))
    b = spread.select("transaction_id", "lo", "hi", F.col("product_id").alias("product_b"), F.col("blk").alias("blk_b"))
    pairs = a.join(b, ["transaction_id", "lo", "hi"]).filter(
        (F.col("product_a") < F.col("product_b"))
        & (
            ((F.col("blk_a") == F.col("lo")) & (F.col("blk_b") == F.col("hi")))
            | ((F.col("blk_a") == F.col("hi")) & (F.col("blk_b") == F.col("lo")))
        )
    )
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts"))
    return counted.filter(F.col("receipts") >= min_receipts).select(
        "product_a", "product_b", "receipts", (F.col("receipts") / F.lit(float(receipts))).alias("support")
    )


def _model(lines: DataFrame, min_support: float, min_confidence: float):
    sets = baskets(lines).groupBy("transaction_id").agg(F.collect_set("product_id").alias("items"))
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return sets, fp.fit(sets)


def frequent_itemsets(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Every product set held by at least ``min_support`` of all receipts, with its count and support."""
    sets, model = _model(lines, min_support, 0.0)
    n = sets.count()
    return model.freqItemsets.select(
        F.sort_array("items").cast("array<int>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("receipts"),
        (F.col("freq") / F.lit(float(max(n, 1)))).alias("support"),
    )


def basket_rules(lines: DataFrame, min_support: float = 0.005, min_confidence: float = 0.3) -> DataFrame:
    """Rules X -> y from frequent itemsets: confidence = receipts(X + y) / receipts(X), lift = confidence / support(y)."""
    sets, model = _model(lines, min_support, min_confidence)
    n = float(max(sets.count(), 1))
    itemsets = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq"))
    singles = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), (F.col("freq") / F.lit(n)).alias("y_support")
    )
    rules = model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
    )
    with_s = rules.withColumn("items", F.sort_array(F.concat("antecedent", F.array("consequent")))).join(
        itemsets, "items"
    )
    out = with_s.join(singles, "consequent")
    return out.select(
        F.col("antecedent").cast("array<int>").alias("antecedent"),
        F.col("consequent").cast("int").alias("consequent"),
        F.col("freq").cast("bigint").alias("receipts"),
        F.col("confidence").cast("double").alias("confidence"),
        (F.col("confidence") / F.col("y_support")).alias("lift"),
    )
