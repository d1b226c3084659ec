"""Ordered cleaning rules with a full account of every removed row.

A ``RuleChain`` applies a table's cleaning steps in order; every step sees only
the rows that survived the earlier ones, which is what makes rule order part of
the specification.  Every removed row is recorded with the step's rule name,
the error label when the step logs, and the row rendered as text as it was at
that step.

How the plan is shaped:

* Consecutive row-local steps (checks, repairs, typing) form one *segment*.
  Each step adds a failure flag column; the segment's end picks each row's
  first failing step with one flat ``CASE``, so the plan does not branch per
  step.  A value is rendered once for each way it is spelled in the segment,
  not once per step: that keeps the generated code small enough for the JVM to
  compile, without which a removed row costs many times as much.
* A segment ends before every shuffle: keep-first steps and parent joins.
  There the failed rows are split off as one *rejected piece* and only the
  surviving rows travel on, so dead rows (which may share a NULL key) are
  never shuffled.
* Keep-first steps ("keep the first row per key in source order") are grouped
  aggregations, ``min_by(column, src_row)`` per key.  Partial aggregation
  collapses a hot key, or a large block of identical copies, on the map side
  before the shuffle, so no task receives a third of the table because one key
  holds it.  The later rows of such a step are found with an anti-join on
  ``src_row``, which is unique and therefore evenly spread.
* In chains with several keep-first steps (the dimension tables) the survivors
  of each segment are persisted until clean rows and rejects are written,
  because both the next step and a rejected piece read them.
* Fact tables persist nothing.  Their checks form one segment, followed by
  :func:`first_rows`.  The removed rows are found afterwards from the stored
  clean rows, by ``src_row`` alone (:func:`not_kept`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import is_true, render_row

REJECT_COLUMNS = [f.name for f in schemas.REJECTS.fields]


@dataclass
class Cleaned:
    """Result of cleaning one table.

    ``clean`` holds the surviving rows with their working columns (declared
    columns plus ``src_row`` and, for facts, ``loaded_at``).  ``rejects`` has the
    :data:`tillroll.schemas.REJECTS` layout: one row per removed source row at
    the step where it left, plus one row per warning (``dropped`` false).
    ``removed`` makes them from the clean rows; pass it the stored ones where
    they are already written, so that they are not computed again.
    """

    table: str
    clean: DataFrame
    removed: Callable[[DataFrame], DataFrame]
    kept: list[DataFrame] = field(default_factory=list)

    @property
    def rejects(self) -> DataFrame:
        return self.removed(self.clean)

    def release(self) -> None:
        """Free intermediate rows persisted while cleaning (call after writing)."""
        for df in self.kept:
            df.unpersist()
        self.kept = []

    def declared(self) -> DataFrame:
        """Clean rows with exactly the declared columns, in stored order."""
        return conform(self.clean, schemas.CLEAN[self.table])

    def with_lineage(self) -> DataFrame:
        """Declared columns followed by the lineage columns the rows carry."""
        extra = [c for c in schemas.LINEAGE if c in self.clean.columns]
        schema = schemas.CLEAN[self.table]
        return self.clean.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)

    def error_log(self) -> DataFrame:
        """Logged rejections and warnings in the error table's layout."""
        return self.rejects.filter("logged").select("data", "error", "table_name")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select a table's declared columns, in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.REJECTS)


# Rule name of rows that leave because an earlier row has the same key or the same values.
REPEATED = "repeated"


def first_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row with the lowest ``src_row`` of each key; NULL key parts compare equal.

    Every other column is an aggregate of its own: where all of them are
    numbers and dates, as in clean facts, Spark aggregates by hash instead of
    sorting all rows before and after the shuffle.
    """
    others = [F.min_by(c, "src_row").alias(c) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*others).select(*rows.columns)


def label_once(failed: DataFrame) -> DataFrame:
    """Failed rows, of which only the first of identical source rows (``_row``) keeps its label.

    The later copies leave silently as repeats.
    """
    firsts = failed.groupBy("_row").agg(F.min("src_row").alias("src_row")).withColumn("_first", F.lit(True))
    first = F.col("_first").isNotNull()
    return failed.drop("_row").join(firsts.drop("_row"), "src_row", "left").select(
        "table_name",
        "src_row",
        F.when(first, F.col("rule")).otherwise(F.lit(REPEATED)).alias("rule"),
        F.when(first, F.col("error")).alias("error"),
        (first & F.col("logged")).alias("logged"),
        "dropped",
        F.when(first, F.col("data")).alias("data"),
    )


def not_kept(passed: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of ``passed`` that are not among the clean rows."""
    return passed.join(clean.select("src_row"), "src_row", "left_anti")


def silent_rejects(table: str, rows: DataFrame, rule: Column) -> DataFrame:
    """Rejects without a label, one per row."""
    nothing = F.lit(None).cast("string")
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col("src_row").cast("bigint").alias("src_row"),
        rule.alias("rule"),
        nothing.alias("error"),
        F.lit(False).alias("logged"),
        F.lit(True).alias("dropped"),
        nothing.alias("data"),
    )


class RuleChain:
    """Applies a table's cleaning steps in order.

    ``render`` names the columns, in source order, that make up the error log's
    ``data`` text; their *current* values are rendered, so a repaired or typed
    value shows as it was at the failing step, in the spelling that ``show`` sets.

    Within a segment every drop step adds its own failure flag (and whether it
    logs the row); the segment's end resolves the first failing step with one
    flat ``CASE``.  A column's spelling may depend on that column and on columns
    that no step changes.  Column expressions given to ``with_columns``
    must be safe on any input (guarded parses), as they are evaluated for every
    row of the segment.  Rejects also hold the columns named in ``carry``.
    """

    def __init__(
        self, table: str, rows: DataFrame, render: Sequence[str], *, reuse: bool = True, carry: Sequence[str] = ()
    ):
        self.table = table
        self.render = {c: F.col(c) for c in render}
        self.pieces: list[DataFrame] = []
        self.cur = rows
        self._steps: list[tuple[str, str, str | None, int]] = []  # (kind, rule, label, number)
        self._texts: dict[str, list[tuple[int, str]]] = {}  # each column's spellings: the first step with it, its column
        self._changed = set(render)  # columns whose current value has no spelling yet
        self._n = 0
        self.reuse = reuse
        self.carry = list(carry)
        self.kept: list[DataFrame] = []

    # -- recording -----------------------------------------------------------------
    def _piece(
        self, rows: DataFrame, rule: Column, error: Column, data: Column, dropped: bool, logged: Column | None = None
    ) -> DataFrame:
        return rows.select(
            F.lit(self.table).alias("table_name"),
            F.col("src_row").cast("bigint").alias("src_row"),
            rule.cast("string").alias("rule"),
            error.cast("string").alias("error"),
            (error.isNotNull() if logged is None else logged).alias("logged"),
            F.lit(dropped).alias("dropped"),
            data.cast("string").alias("data"),
            *self.carry,
        )

    def _spell(self) -> None:
        """Add the texts of all columns that have changed since the last step that logs.

        Lambda functions are evaluated apart from the code that is generated for
        a whole stage, which thereby stays below the size that the JVM compiles.
        """
        for c in [c for c in self.render if c in self._changed]:
            spelled = self._texts.setdefault(c, [])
            spelled.append((self._n, f"_t{self._n}_{c}"))
            text = F.transform(F.array(self.render[c].cast("string")), lambda t: F.coalesce(t, F.lit("None")))
            self.cur = self.cur.withColumn(spelled[-1][1], F.get(text, 0))
        self._changed.clear()

    def _data(self, step: Column) -> Column:
        """The row rendered as it was at a step."""

        def text(spelled: list[tuple[int, str]]) -> Column:
            first, *later = [(n, F.col(name)) for n, name in spelled]
            return reduce(lambda before, t: F.when(step >= t[0], t[1]).otherwise(before), later, first[1])

        return F.concat_ws(" ", *[text(self._texts[c]) for c in self.render]) if self._texts else F.lit(None)

    def _close(self) -> DataFrame:
        """End the current segment: split off failed rows and warnings; return the alive rows."""
        if not self._steps:
            return self.cur
        drops = [(rule, label, n) for kind, rule, label, n in self._steps if kind == "drop"]
        failed = F.lit(False)
        for _, _, n in drops:
            failed = failed | F.col(f"_s{n}_f")
        if drops:
            step, logged = F.lit(None).cast("int"), F.lit(False)
            for _, label, n in reversed(drops):
                step = F.when(F.col(f"_s{n}_f"), n).otherwise(step)
                logged = F.when(F.col(f"_s{n}_f"), F.col(f"_s{n}_l") if label is not None else F.lit(False)).otherwise(logged)
            dead = self.cur.filter(failed).withColumns({"_step": step, "_logged": logged})
            step, logged = F.col("_step"), F.col("_logged")
            rule = reduce(lambda other, d: F.when(step == d[2], d[0]).otherwise(other), drops, F.lit(None))
            error = reduce(lambda other, d: F.when(step == d[2], d[1]).otherwise(other), drops, F.lit(None))
            self.pieces.append(self._piece(dead, rule, F.when(logged, error), F.when(logged, self._data(step)), True, logged))
        # Warnings hold for rows that had not failed a step before the warning.
        before = F.lit(False)
        for kind, r, label, n in self._steps:
            if kind == "drop":
                before = before | F.col(f"_s{n}_f")
            else:
                flagged = self.cur.filter(F.col(f"_s{n}_f") & ~before)
                self.pieces.append(self._piece(flagged, F.lit(r), F.lit(label), self._data(F.lit(n)), False))
        helpers = [f"_s{n}_{x}" for _, _, _, n in self._steps for x in ("f", "l")]
        texts = [name for spelled in self._texts.values() for _, name in spelled]
        self.cur = self._keep(self.cur.filter(~failed).drop(*helpers, *texts))
        self._steps, self._texts, self._changed = [], {}, set(self.render)
        return self.cur

    def _keep(self, df: DataFrame) -> DataFrame:
        """Persist rows that both the next step and a rejected piece read.

        Each piece prunes columns differently, so their plans share no
        exchange; persisting the segment's survivors (memory, spilling to disk;
        recomputed from lineage if an executor is lost) makes the chain run
        once per write.  ``release`` frees them once the result is written.
        """
        if not self.reuse:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.kept.append(kept)
        return kept

    # -- row-local steps ---------------------------------------------------------------
    def drop(self, rule: str, fails: Column, *, error: str | None = None, logged: Column | None = None) -> RuleChain:
        """Remove rows for which ``fails`` holds (NULL counts as passing).

        With ``error`` set, removed rows are logged under that label, or only
        those for which ``logged`` also holds; the others leave silently.
        """
        self._n += 1
        flags = {f"_s{self._n}_f": is_true(fails)}
        if error is not None:
            flags[f"_s{self._n}_l"] = F.lit(True) if logged is None else is_true(logged)
            self._spell()
        self.cur = self.cur.withColumns(flags)
        self._steps.append(("drop", rule, error, self._n))
        return self

    def warn(self, rule: str, condition: Column, *, error: str) -> RuleChain:
        """Log rows for which ``condition`` holds without removing them."""
        self._n += 1
        self._spell()
        self.cur = self.cur.withColumn(f"_s{self._n}_f", is_true(condition))
        self._steps.append(("warn", rule, error, self._n))
        return self

    def with_columns(self, **columns: Column) -> RuleChain:
        """Replace or add columns (expressions must be safe on any input)."""
        self.cur = self.cur.withColumns(columns)
        self._changed |= columns.keys()
        return self

    def show(self, **texts: Column) -> RuleChain:
        """Spell columns in this way in the error log from now on."""
        self.render |= texts
        self._changed |= texts.keys()
        return self

    def apply(self, fn: Callable[[DataFrame], DataFrame]) -> RuleChain:
        """Row-local transform of all rows."""
        self.cur = fn(self.cur)
        self._changed |= self.render.keys()
        return self

    # -- steps that shuffle --------------------------------------------------------------
    def keep_first(self, rule: str, keys: Sequence[str], *, error: str | None = None) -> RuleChain:
        """Keep the first row (lowest ``src_row``) per key; NULL key parts compare equal.

        The later rows leave, logged under ``error`` when it is given.
        """
        alive = self._close()
        survivors = first_rows(alive, keys)
        later = alive.join(survivors.select("src_row"), "src_row", "left_anti")
        label = F.lit(error) if error is not None else F.lit(None)
        data = render_row(self.render.values()) if error is not None else F.lit(None)
        self.pieces.append(self._piece(later, F.lit(rule), label, data, True))
        self.cur = self._keep(survivors)
        return self

    def lookup(self, parents: DataFrame, on: Sequence[str]) -> RuleChain:
        """Left-join columns of a parent table that is unique on ``on``; every row is kept."""
        alive = self._close()
        self.cur = alive.join(parents, list(on), "left")
        return self

    def require(self, rule: str, parents: DataFrame, on: Sequence[str], *, error: str | None = None) -> RuleChain:
        """Keep rows whose ``on`` columns match a row of ``parents`` (exact equality).

        ``parents`` must be unique on ``on``.  A NULL key never matches.  Rows
        without a parent leave, logged under ``error`` when it is given.
        """
        self.lookup(parents.select(*on).withColumn("_parent", F.lit(True)), on)
        self.drop(rule, F.col("_parent").isNull(), error=error)
        self.cur = self.cur.drop("_parent")
        return self

    # -- result ----------------------------------------------------------------------
    def result(self) -> Cleaned:
        alive = self._close()
        pieces = [p for p in self.pieces]
        rejects = reduce(DataFrame.unionByName, pieces) if pieces else empty_rejects(alive.sparkSession)
        return Cleaned(self.table, alive, lambda clean: rejects, list(self.kept))
