"""Demand that empty shelves hid from the sales figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.warehouse import stored


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), 0)


def _expected_above(mean: Column, sold: Column) -> Column:
    """Mean of a Poisson variable with that mean, given that it is ``sold`` or more.

    Equal to mean * P(X >= sold - 1) / P(X >= sold), with both tails as sums
    over the probability at ``sold``, so that nothing underflows.
    """
    more = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(tail: Column, k: Column) -> Column:
        term = tail["term"] * mean / (sold + k)
        return F.struct(term.alias("term"), (tail["sum"] + term).alias("sum"))

    tail = F.aggregate(more, start, add, lambda t: t["sum"])
    return F.when(sold > 0, mean + sold / tail).otherwise(mean)


def hidden_demand(stock: DataFrame, lines: DataFrame, rounds: int = 100) -> DataFrame:
    """Mean daily demand per store and product, where days with an empty shelf only say that it was no less than sold.

    ``stock`` holds clean snapshots, ``lines`` enriched sale lines.  Demand is
    taken as Poisson distributed with one mean per pair.  Expectation
    maximisation starts from the plain mean, fills in what an empty shelf's day
    should have sold given the mean so far, and takes the mean again.  Every
    second time it also jumps to where the last steps lead.  It works on counts
    of equal days, ``rounds`` times or until the mean stands still.
    """
    pair = ["pos", "product_id"]
    sold = lines.filter("recorded_on IS NOT NULL").groupBy("pos", "product_id", F.col("recorded_on").alias("available_on")).agg(F.sum("quantity").alias("sold"))
    days = stock.join(sold, ["available_on", *pair], "left").select(*pair, (F.col("available_quantity") == 0).alias("empty"), F.coalesce("sold", F.lit(0)).alias("sold"))
    kinds = days.groupBy(*pair, "empty", "sold").agg(F.count("*").alias("n"))
    # An empty day without sales says nothing: its demand was 0 or more.
    seen = F.struct("sold", "n")
    pairs = kinds.groupBy(*pair).agg(
        F.sum("n").alias("days"),
        F.coalesce(F.sum(F.when(F.col("empty"), F.col("n"))), F.lit(0)).alias("empty_days"),
        F.sum(F.col("sold") * F.col("n")).alias("total"),
        F.sum(F.when(~F.col("empty"), F.col("sold") * F.col("n"))).alias("open_total"),
        F.collect_list(F.when(F.col("empty") & (F.col("sold") > 0), seen)).alias("hidden"),
    )
    pairs = stored(pairs.filter("days > empty_days").withColumn("open_days", F.col("days") - F.col("empty_days")), "observed-days")
    weight = F.col("open_days") + F.aggregate("hidden", F.lit(0).cast("long"), lambda a, h: a + h["n"])
    first = F.col("total") / weight

    def refined(mean: Column) -> Column:
        filled = F.aggregate("hidden", F.col("open_total").cast("double"), lambda a, h: a + h["n"] * _expected_above(mean, h["sold"]))
        return filled / weight

    def step(state: Column, _: Column) -> Column:
        before, mean = state["before"], state["mean"]

        def move(new: Column) -> Column:
            bend = new - 2 * mean + before
            jump = F.when(bend != 0, before - (mean - before) * (mean - before) / bend)
            good = state["jump"] & (jump > 0)
            still = F.abs(new - mean) <= 1e-14 * new
            return F.struct(
                mean.alias("before"), F.when(good & ~still, jump).otherwise(new).alias("mean"), (~state["jump"]).alias("jump"), still.alias("done")
            )

        return F.when(state["done"], state).otherwise(_let(refined(mean), move))

    start = F.struct(first.alias("before"), first.alias("mean"), F.lit(False).alias("jump"), F.lit(False).alias("done"))
    best = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step, lambda s: s["mean"])
    demand = F.when(F.size("hidden") == 0, first).otherwise(best)
    return pairs.select(*pair, "days", "empty_days", (F.col("total") / F.col("days")).alias("sold_per_day"), demand.alias("daily_demand"))
