"""Declared schemas of the raw extracts, the clean layer and the marts.

Raw business columns are text whatever they are meant to hold; the extract adds
``src_row`` (the row's position in the source, the only defined order) and, for
facts, ``loaded_at`` (when the row landed).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()  # landing times are wall-clock times, no zone
MONEY = T.DecimalType(18, 4)
TOTAL = T.DecimalType(38, 4)
LINE_TOTAL = T.DecimalType(29, 4)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source column order of each raw table (the order rows are rendered in the error log).
RAW_COLUMNS = {
    "pos": ("pos", "pos_name"),
    "brand": ("brand_id", "brand"),
    "category": ("category_id", "category_name"),
    "product": ("product_id", "name_short", "category_id", "pricing_line_id", "brand_id"),
    "stock": ("available_on", "product_id", "pos", "available_quantity", "cost_per_item"),
    "transaction_pos": ("transaction_id", "pos"),
    "transaction": (
        "transaction_id",
        "product_id",
        "recorded_on",
        "quantity",
        "price",
        "price_full",
        "order_type_id",
    ),
    "goods_received": ("delivery_id", "received_on", "product_id", "pos", "received_quantity", "cost_per_item"),
}

# Tables that carry a landing time.
LANDED = {"stock", "transaction", "goods_received"}


def raw_schema(table: str) -> T.StructType:
    fields = [(c, S) for c in RAW_COLUMNS[table]]
    if table in LANDED:
        fields.append(("loaded_at", TS))
    fields.append(("src_row", L))
    return struct(*fields)


# Clean (detail) layer: declared columns in stored order.
CLEAN = {
    "pos": struct(("pos", S), ("pos_name", S)),
    "brand": struct(("brand", S), ("brand_id", I)),
    "category": struct(("category_id", S), ("category_name", S)),
    "transaction_pos": struct(("transaction_id", S), ("pos", S)),
    "product": struct(
        ("product_id", I),
        ("name_short", S),
        ("category_id", S),
        ("pricing_line_id", I),
        ("brand_id", I),
    ),
    "stock": struct(
        ("available_on", D),
        ("product_id", I),
        ("pos", S),
        ("available_quantity", I),
        ("cost_per_item", MONEY),
    ),
    "transaction": struct(
        ("transaction_id", S),
        ("product_id", I),
        ("recorded_on", D),
        ("quantity", I),
        ("price", MONEY),
        ("price_full", MONEY),
        ("order_type_id", S),
    ),
    "goods_received": struct(
        ("delivery_id", S),
        ("received_on", D),
        ("product_id", I),
        ("pos", S),
        ("received_quantity", I),
        ("cost_per_item", MONEY),
    ),
    "error": struct(("data", S), ("error", S), ("table_name", S)),
}

# Primary keys of the clean layer.
CLEAN_KEYS = {
    "brand": ("brand_id",),
    "category": ("category_id",),
    "pos": ("pos",),
    "transaction_pos": ("transaction_id",),
    "product": ("product_id",),
    "stock": ("available_on", "product_id", "pos"),
    "transaction": ("transaction_id", "product_id"),
}

# Foreign keys of the clean layer: (child table, column, parent table, parent column).
CLEAN_REFERENCES = (
    ("product", "brand_id", "brand", "brand_id"),
    ("product", "category_id", "category", "category_id"),
    ("stock", "pos", "pos", "pos"),
    ("stock", "product_id", "product", "product_id"),
    ("transaction", "product_id", "product", "product_id"),
    ("transaction", "transaction_id", "transaction_pos", "transaction_id"),
    ("transaction_pos", "pos", "pos", "pos"),
)

# Order in which the clean layer is built: parents before children.
CLEAN_ORDER = ("pos", "brand", "category", "product", "stock", "transaction_pos", "transaction")

# Lineage columns kept beside the declared ones in stored fact tables, so that
# incremental loads can compare source order and landing time.
LINEAGE = ("src_row", "loaded_at")


def clean_schema(table: str) -> T.StructType:
    """A clean table as stored: its declared columns, then those that trace a row to its source."""
    lineage = [f for f in raw_schema(table).fields if f.name in LINEAGE]
    return T.StructType([*CLEAN[table].fields, *sorted(lineage, key=lambda f: LINEAGE.index(f.name))])


REJECTS = struct(
    ("table_name", S),
    ("src_row", L),
    ("rule", S),
    ("error", S),
    ("logged", T.BooleanType()),
    ("dropped", T.BooleanType()),
    ("data", S),
)

MARTS = {
    "pos": struct(("pos", S), ("pos_name", S)),
    "category": struct(("category_name", S), ("category_id", S)),
    "months": struct(("month", S)),
    "years": struct(("year", I)),
    "avg_purchase": struct(
        ("recorded_on", D), ("pos_name", S), ("revenue_daily", TOTAL), ("avg_amount", T.DoubleType())
    ),
    "avg_purchase_month": struct(
        ("month", S), ("avg_amount_month", T.DoubleType()), ("pos_name", S), ("year", I)
    ),
    "revenue_month": struct(
        ("month", S), ("year", I), ("category_name", S), ("revenue", TOTAL), ("pos_name", S)
    ),
    "sold_item": struct(("recorded_on", D), ("qnt", I), ("pos_name", S), ("category_name", S)),
    "sold_item_month": struct(
        ("month", S), ("qnt_month", I), ("pos_name", S), ("category_name", S), ("year", I)
    ),
    "top_5": struct(
        ("name_short", S),
        ("category_name", S),
        ("month", S),
        ("year", I),
        ("qnt_sum", I),
        ("pos_name", S),
        ("brand", S),
    ),
    "to_order": struct(
        ("name_short", S),
        ("category_name", S),
        ("available_quantity", I),
        ("pos_name", S),
        ("order", S),
        ("limit", I),
        ("brand", S),
    ),
    "updated_on": struct(("date", D)),
}

MART_ORDER = (
    "pos",
    "category",
    "months",
    "years",
    "avg_purchase",
    "avg_purchase_month",
    "revenue_month",
    "sold_item",
    "sold_item_month",
    "top_5",
    "to_order",
    "updated_on",
)
