"""Names entered twice under slightly different spellings: a set-similarity join over character grams.

Two sets of grams that are similar enough share at least one of their rarest
grams (prefix filtering).  So a name is sent only to those, names that meet at
one are compared, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.warehouse import stored

#: Columns that hold names, by raw table.
NAMES = (("category", "category_name"), ("brand", "brand"), ("product", "name_short"), ("pos", "pos_name"), ("pos", "pos"))


def grams(name: Column, size: int = 3) -> Column:
    """The distinct runs of ``size`` characters of a name without case, with single spaces and one at each end."""
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(name), " +", " ")), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, F.lit(size))))


def similar_names(raw: Mapping[str, DataFrame], least: float = 0.8) -> DataFrame:
    """Pairs of names of one column that share at least ``least`` of their grams and have the same digits.

    NULL and blank names are left out.  ``name_a`` comes first by code points.
    """
    parts = [raw[t].select(F.lit(c).alias("column_name"), F.col(c).alias("name")).distinct() for t, c in NAMES]
    names = reduce(DataFrame.unionByName, parts).filter(F.trim("name") != "")
    digits = F.regexp_replace("name", "[^0-9]", "")
    names = stored(names.select("column_name", "name", digits.alias("digits"), grams(F.col("name")).alias("grams")), "names")

    # Names of other digits never match, so each group of digits has an order of grams of its own.
    group = ["column_name", "digits"]
    single = names.select(*group, "name", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    holders = single.groupBy(*group, "gram").count()
    ranked = single.join(holders, [*group, "gram"]).groupBy(*group, "name", "n").agg(F.array_sort(F.collect_list(F.struct("count", "gram"))).alias("grams"))
    prefix = F.col("n") - F.ceil(F.col("n") * F.lit(least) - 1e-9).cast("int") + 1
    sent = ranked.select(*group, "name", "n", F.explode(F.slice("grams", F.lit(1), prefix)).alias("g")).filter("g.count > 1")
    sent = sent.select(*group, "name", "n", F.col("g.gram").alias("gram"))
    left, right = (sent.select(*group, "gram", F.col("name").alias(f"name_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    longest = F.greatest("n_a", "n_b") * least <= F.least("n_a", "n_b") + 1e-9
    pairs = left.join(right, [*group, "gram"]).filter((F.col("name_a") < F.col("name_b")) & longest).select("column_name", "name_a", "name_b").distinct()
    for x in "ab":
        pairs = pairs.join(names.select("column_name", F.col("name").alias(f"name_{x}"), F.col("grams").alias(f"grams_{x}")), ["column_name", f"name_{x}"])
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = shared / (F.size("grams_a") + F.size("grams_b") - shared)
    return pairs.select("column_name", "name_a", "name_b", similarity.alias("similarity")).filter(F.col("similarity") >= least)
