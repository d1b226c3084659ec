"""Data-quality reports: rejects, reconciliation, audits and raw-data profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import DIGITS, INT32_MAX, is_number
from tillroll.operators.audit import key_text, key_violations, orphan_count, union_all
from tillroll.sources.warehouse import stored

TEXT_LIMIT = 255


def rejects_report(rejects: DataFrame) -> DataFrame:
    """Every removed source row at the step where it left, plus warnings."""
    return rejects.select("table_name", "src_row", "rule", "error", "logged", "dropped")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Removed and warned rows counted per table, label, logged and dropped."""
    return rejects.groupBy("table_name", "error", "logged", "dropped").agg(F.count(F.lit(1)).alias("rows"))


def row_accounting(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame], rejects: DataFrame) -> DataFrame:
    """Per table: raw rows, kept rows, dropped, logged and warned rows, and whether they balance."""
    counts = []
    for table in schemas.CLEAN_ORDER:
        counts.append(
            raw[table].agg(F.count(F.lit(1)).alias("input_rows")).select(F.lit(table).alias("table_name"), "input_rows")
        )
    inputs = union_all(counts)
    kept = union_all(
        [clean[t].agg(F.count(F.lit(1)).alias("kept_rows")).select(F.lit(t).alias("table_name"), "kept_rows") for t in schemas.CLEAN_ORDER]
    )
    removed = rejects.groupBy("table_name").agg(
        F.count_if(F.col("dropped")).alias("dropped_rows"),
        F.count_if(F.col("dropped") & F.col("logged")).alias("logged_rows"),
        F.count_if(~F.col("dropped")).alias("warnings"),
    )
    out = inputs.join(kept, "table_name", "left").join(removed, "table_name", "left").na.fill(
        0, ["kept_rows", "dropped_rows", "logged_rows", "warnings"]
    )
    return out.select(
        "table_name",
        "input_rows",
        "kept_rows",
        "dropped_rows",
        "logged_rows",
        "warnings",
        (F.col("input_rows") == F.col("kept_rows") + F.col("dropped_rows")).alias("balanced"),
    )


def audit_clean_keys(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key and NULL-key violations of the clean layer (empty when the load is right)."""
    return union_all([key_violations(clean[t], t, list(k)) for t, k in schemas.CLEAN_KEYS.items()])


def audit_clean_references(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign-key violations between clean tables, one row per reference (NULL passes)."""
    return union_all(
        [
            orphan_count(clean[c], f"{c}.{col}", col, clean[p], p, pc)
            for c, col, p, pc in schemas.CLEAN_REFERENCES
        ]
    )


MART_KEYS = {"pos": "pos_name", "category": "category_name", "months": "month", "years": "year"}

MART_REFERENCES = (
    [(f, "pos_name", "pos") for f in ("avg_purchase", "avg_purchase_month", "revenue_month", "sold_item", "sold_item_month", "top_5")]
    + [(f, "category_name", "category") for f in ("revenue_month", "sold_item", "sold_item_month", "top_5")]
    + [(f, "month", "months") for f in ("avg_purchase_month", "revenue_month", "sold_item_month", "top_5")]
    + [(f, "year", "years") for f in ("avg_purchase_month", "revenue_month", "sold_item_month", "top_5")]
)


def audit_mart_keys(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated or NULL keys of the mart dimensions."""
    return union_all([key_violations(marts[t], t, [k]) for t, k in MART_KEYS.items()])


def audit_mart_references(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Mart fact rows whose store, category, month or year has no dimension row."""
    frames = []
    for fact, column, dim in MART_REFERENCES:
        counted = orphan_count(marts[fact], fact, column, marts[dim], dim, MART_KEYS[dim])
        frames.append(counted.select(F.col("child").alias("fact_table"), F.lit(column).alias("column_name"), "orphans"))
    return union_all(frames)


def oversized_text(tables: Mapping[str, DataFrame], limit: int = TEXT_LIMIT) -> DataFrame:
    """Per (table, text column): how many values exceed ``limit`` code points, and the longest.

    One pass per table computes all of its text columns at once.
    """
    frames = []
    for table, df in tables.items():
        text = [f.name for f in df.schema.fields if f.dataType == schemas.S]
        if not text:
            continue
        aggs = []
        for c in text:
            n = F.length(F.col(c))
            aggs += [F.count_if(n > limit).alias(f"{c}__rows"), F.max(n).alias(f"{c}__max")]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(f"{c}__rows").alias("rows"),
                            F.col(f"{c}__max").cast("int").alias("max_length"),
                        )
                        for c in text
                    ]
                )
            ).alias("s")
        ).select(F.lit(table).alias("table_name"), "s.*")
        frames.append(stacked.filter("rows > 0"))
    return union_all(frames)


# Raw references checked by the orphan report: (raw table, column, parent table, parent column, integer parent).
RAW_REFERENCES = (
    ("product", "category_id", "category", "category_id", False),
    ("product", "brand_id", "brand", "brand_id", True),
    ("stock", "product_id", "product", "product_id", True),
    ("transaction", "product_id", "product", "product_id", True),
    ("stock", "pos", "pos", "pos", False),
    ("transaction_pos", "pos", "pos", "pos", False),
    ("transaction", "transaction_id", "transaction_pos", "transaction_id", False),
)


def orphan_report(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Raw reference values with no clean parent, and how many raw rows hold each.

    Values are counted first (partial aggregation), so a value on a third of
    the rows costs no more than any other; only distinct values are joined.
    """
    frames = []
    for table, column, parent, parent_column, integer in RAW_REFERENCES:
        values = raw[table].filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        if integer:
            digits = F.col(column).rlike(DIGITS)
            as_int = F.when(digits, F.col(column).try_cast("bigint"))
            values = values.filter(as_int <= INT32_MAX).withColumn("_key", as_int.cast("int"))
        else:
            values = values.withColumn("_key", F.col(column))
        parents = clean[parent].select(F.col(parent_column).alias("_key")).distinct()
        orphans = values.join(parents, "_key", "left_anti")
        frames.append(
            orphans.select(
                F.lit(f"{table}_raw.{column}").alias("child"), F.col(column).alias("value"), F.col("rows").cast("bigint")
            )
        )
    return union_all(frames)


def duplicate_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw natural-key values held by several rows, with how many distinct versions they carry.

    Two grouped aggregations: first per (key, whole source row), then per key,
    so identical copies collapse before the second shuffle.
    """
    natural = {
        "brand": ("brand_id",),
        "category": ("category_id",),
        "pos": ("pos",),
        "product": ("product_id",),
        "stock": ("available_on", "product_id", "pos"),
        "transaction_pos": ("transaction_id",),
        "transaction": ("transaction_id", "product_id"),
    }
    frames = []
    for table, keys in natural.items():
        source = list(schemas.RAW_COLUMNS[table])
        versions = raw[table].groupBy(*source).agg(F.count(F.lit(1)).alias("n"), F.min("src_row").alias("first"))
        per_key = versions.groupBy(*keys).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"), F.min("first").alias("first_src_row")
        )
        frames.append(
            per_key.filter("rows >= 2").select(
                F.lit(table).alias("table_name"),
                key_text(keys).alias("key_value"),
                F.col("rows").cast("bigint"),
                F.col("versions").cast("bigint"),
                F.col("first_src_row").cast("bigint"),
            )
        )
    return union_all(frames)


def receipt_store_conflicts(links_raw: DataFrame) -> DataFrame:
    """Receipts linked to two or more distinct store codes, with the code the clean layer keeps (the first link)."""
    pairs = (
        links_raw.filter(F.col("transaction_id").isNotNull() & F.col("pos").isNotNull())
        .groupBy("transaction_id", "pos")
        .agg(F.min("src_row").alias("first"))
    )
    per_receipt = pairs.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("store_count"),
        F.min_by("pos", "first").alias("first_pos"),
        F.sort_array(F.collect_list("pos")).alias("stores"),
    )
    return per_receipt.filter("store_count >= 2").select(
        "transaction_id", F.col("store_count").cast("bigint"), "first_pos", "stores"
    )


def reject_trend(raw: Mapping[str, DataFrame], rejects: DataFrame) -> DataFrame:
    """Removed fact rows per landing day, table, label and logged flag.

    A sudden rise for one table and reason points at a source that started
    sending bad rows.  Each rejected row takes its landing day from the raw row
    with the same ``src_row`` (a join on a unique key).
    """
    frames = []
    for table in sorted(set(schemas.LANDED) & set(raw)):
        landed = raw[table].select("src_row", F.to_date("loaded_at").alias("landed_on"))
        dropped = rejects.filter((F.col("table_name") == table) & F.col("dropped"))
        frames.append(
            dropped.join(landed, "src_row", "inner")
            .groupBy("landed_on", "table_name", "error", "logged")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return union_all(frames)


NUMBER_COLUMNS = (
    "product_id", "brand_id", "pricing_line_id", "quantity", "price", "price_full",
    "available_on", "received_on", "available_quantity", "received_quantity", "cost_per_item",
)


def reject_patterns(raw: Mapping[str, DataFrame], least: float = 0.05) -> DataFrame:
    """The few forms in which number columns hold text that isn't a number.

    Values are generalised step by step: the text itself, its digits as 9 and
    letters as a, runs of one character cut to one, and anything.  A form is
    reported at the first level where it covers ``least`` of the column's bad
    values, not counting those of forms reported before; what is left is '*'.
    """
    parts = []
    for table in ("transaction", "stock", "goods_received", "product", "brand"):
        columns = [c for c in schemas.RAW_COLUMNS[table] if c in NUMBER_COLUMNS]
        cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
        parts.append(raw[table].select(F.lit(f"{table}_raw").alias("table_name"), "src_row", cells.alias("cell")).select("table_name", "src_row", "cell.*"))
    column = ["table_name", "column_name"]
    bad = union_all(parts).filter(F.col("value").isNotNull() & ~is_number("value"))
    values = bad.groupBy(*column, "value").agg(F.count("*").alias("n"), F.min("src_row").alias("first"))
    form = F.regexp_replace(F.regexp_replace("value", r"\p{L}", "a"), "[0-9]", "9")
    levels = [F.col("value"), form, F.regexp_replace(form, r"(?s)(.)\1+", "$1"), F.lit("*")]
    left = stored(values.withColumns({f"level_{i}": t for i, t in enumerate(levels)}), "bad-numbers")
    totals = left.groupBy(*column).agg(F.sum("n").alias("total"))
    found = []
    for i in range(len(levels)):
        forms = left.groupBy(*column, f"level_{i}").agg(F.sum("n").alias("rows"), F.min_by("value", "first").alias("example"))
        if i < len(levels) - 1:
            forms = forms.join(totals, column).filter(F.col("rows") >= least * F.col("total"))
            left = left.join(forms.select(*column, f"level_{i}"), [*column, f"level_{i}"], "left_anti")
        found.append(forms.select(*column, F.lit(i).alias("level"), F.col(f"level_{i}").alias("template"), "rows", "example"))
    return union_all(found)
