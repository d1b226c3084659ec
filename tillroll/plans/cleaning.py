"""Cleaners: raw text extracts to the typed clean (detail) layer.

Each cleaner is a pure function from raw rows (and clean parents) to a
:class:`~tillroll.operators.rules.Cleaned`.  The step order is part of the
specification: every step sees only the rows that survived the earlier ones,
so for example a bad first copy of a product can knock out a good later one.

"First" always means the lowest ``src_row``.  NULL key parts compare equal in
every keep-first step.  Numbers follow :mod:`tillroll.functions.text`: a
signed decimal with an optional exponent; integers must also fit 32 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import Settings
from tillroll.functions.text import (
    day_text,
    default_label,
    int32_value,
    is_true,
    is_digits,
    money_text,
    money_value,
    number_value,
    rounded_int,
    sale_date,
    sale_time_text,
    serial_day,
)
from tillroll.operators.rules import (
    REPEATED,
    Cleaned,
    RuleChain,
    first_rows,
    label_once,
    not_kept,
    silent_rejects,
)
from tillroll.schemas import RAW_COLUMNS

# Error labels written to the error table, by meaning.
DUPLICATE_ID = "дубликат id"  # duplicate id
BAD_ID = "неверный формат id"  # bad id format
DUPLICATE_PRODUCT_BRAND = "дубликат product_id, brand_id"
DUPLICATE_NAME_BRAND = "дубликат name_short, brand_id"
MISSING_CATEGORY = "категории не существует"  # category does not exist
MISSING_PRODUCT = "продукта не существует"  # product does not exist
MISSING_STORE = "магазина не существует"  # store does not exist
EMPTY_RECEIPT = "пустое значение transaction_id"  # empty transaction_id


def bad_format(column: str) -> str:
    """Label of a value in a bad format: 'неверный формат <column>'."""
    return f"неверный формат {column}"


def _swap(id_col: str, name_col: str):
    """Swap id and name where the id is not a digit run and the name is."""

    def fn(df: DataFrame) -> DataFrame:
        misplaced = ~is_digits(id_col) & is_digits(name_col)
        return df.withColumns(
            {
                id_col: F.when(misplaced, F.col(name_col)).otherwise(F.col(id_col)),
                name_col: F.when(misplaced, F.col(id_col)).otherwise(F.col(name_col)),
            }
        )

    return fn


def _non_negative_int(chain: RuleChain, rule: str, column: str, error: str | None) -> None:
    """Require a number >= 0 that is a 32-bit integer, then type the column as int.

    Negative numbers are logged under ``error`` (when given); any other failure
    leaves silently.
    """
    chain.drop(rule, ~is_true(int32_value(column) >= 0), error=error, logged=number_value(column) < 0)
    chain.with_columns(**{column: int32_value(column)})


def clean_pos(raw: DataFrame) -> Cleaned:
    """Store list: one row per store code, values exactly as read.

    NULL codes leave, then exact repeats, then later rows of a code.  No
    trimming or case folding, so 'ТТ-041 ' and 'тт-042' are stores of their own.
    Nothing is logged.
    """
    chain = RuleChain("pos", raw, RAW_COLUMNS["pos"])
    chain.drop("null_code", F.col("pos").isNull())
    chain.keep_first("exact_repeat", ["pos", "pos_name"])
    chain.keep_first("repeated_code", ["pos"])
    return chain.result()


def clean_brand(raw: DataFrame, settings: Settings = Settings()) -> Cleaned:
    """Brands: repair swapped fields, one row per id, non-negative 32-bit ids."""
    chain = RuleChain("brand", raw, RAW_COLUMNS["brand"])
    chain.keep_first("exact_repeat", ["brand_id", "brand"])
    chain.apply(_swap("brand_id", "brand"))
    chain.keep_first("repeated_id", ["brand_id"], error=DUPLICATE_ID)
    value = number_value("brand_id")
    chain.drop("id_not_number", ~(value >= 0) | value.isNull(), error=BAD_ID, logged=value < 0)
    chain.drop("id_not_int32", int32_value("brand_id").isNull())
    chain.with_columns(brand_id=int32_value("brand_id"))
    chain.keep_first("repeated_int_id", ["brand_id"])
    chain.with_columns(brand=default_label("brand", settings.default_label))
    return chain.result()


def clean_category(raw: DataFrame, settings: Settings = Settings()) -> Cleaned:
    """Categories: one row per code and per name, blocklisted names and empty codes removed."""
    chain = RuleChain("category", raw, RAW_COLUMNS["category"])
    chain.keep_first("exact_repeat", ["category_id", "category_name"])
    chain.keep_first("repeated_id", ["category_id"], error=DUPLICATE_ID)
    chain.keep_first("repeated_name", ["category_name"])
    chain.drop("blocklisted_name", F.col("category_name").isin(*settings.blocklist))
    empty = F.col("category_id").isin("", "NULL", "nan")
    chain.drop("empty_id", empty | F.col("category_id").isNull(), error=BAD_ID, logged=empty)
    chain.with_columns(category_name=default_label("category_name", settings.default_label))
    return chain.result()


def clean_product(
    raw: DataFrame, category: DataFrame, brand: DataFrame, settings: Settings = Settings()
) -> Cleaned:
    """Products: known category, no repeats, repaired ids, non-negative numeric fields.

    ``category`` and ``brand`` are the clean tables (only their ids are used).
    A negative numeric category code is logged as a warning; the row stays.
    """
    chain = RuleChain("product", raw, RAW_COLUMNS["product"])
    chain.require("unknown_category", category.select("category_id"), ["category_id"], error=MISSING_CATEGORY)
    chain.keep_first("exact_repeat", list(RAW_COLUMNS["product"]))
    chain.keep_first("repeated_id_brand", ["product_id", "brand_id"], error=DUPLICATE_PRODUCT_BRAND)
    chain.keep_first("repeated_name_brand", ["name_short", "brand_id"], error=DUPLICATE_NAME_BRAND)
    chain.apply(_swap("product_id", "name_short"))
    chain.keep_first("repeated_id", ["product_id"], error=DUPLICATE_ID)
    codes = ("product_id", "pricing_line_id", "brand_id")
    for code in codes:
        value = number_value(code)
        chain.drop(f"bad_{code}", ~(value >= 0) | value.isNull(), error=bad_format(code), logged=value < 0)
        if code == "product_id":
            chain.warn("negative_category_id", number_value("category_id") < 0, error=bad_format("category_id"))
    chain.show(**{code: F.coalesce(int32_value(code).cast("string"), F.col(code)) for code in codes})
    chain.drop("numeric_name", number_value("name_short") >= 0, error=bad_format("name_short"))
    chain.drop("not_int32", reduce(or_, [int32_value(code).isNull() for code in codes]))
    chain.with_columns(**{code: int32_value(code) for code in codes}).show(**{code: F.col(code) for code in codes})
    chain.require("unknown_brand", brand.select("brand_id"), ["brand_id"])
    chain.keep_first("repeated_int_id", ["product_id"])
    chain.with_columns(name_short=default_label("name_short", settings.default_label))
    return chain.result()


def _known(parents: DataFrame, key: str, **columns) -> DataFrame:
    """Keys of a clean parent table as ``_<key>``, with a flag ``_known_<key>`` and further columns."""
    more = [c.alias(name) for name, c in columns.items()]
    return parents.select(F.col(key).alias(f"_{key}"), F.lit(True).alias(f"_known_{key}"), *more)


def clean_stock(
    raw: DataFrame, product: DataFrame, pos: DataFrame, *, accept_iso_dates: bool = False, only_firsts: bool = False
) -> Cleaned:
    """Daily stock snapshots keyed by (day, product, store).

    Days are spreadsheet day numbers; quantities are rounded half to even after
    the non-negative check; costs must be positive and keep four decimals.
    ``product`` and ``pos`` are the clean tables.  With ``accept_iso_dates``,
    days written as a date also count.

    The first row of a day, product text and store is chosen before the later
    checks, so a bad first row removes the good ones behind it.  ``only_firsts``
    says that ``raw`` holds no other rows, which saves a shuffle of all of them.
    """
    columns = list(RAW_COLUMNS["stock"])
    days = RuleChain("stock", raw.withColumn("_row", F.struct(*columns)), columns, reuse=False, carry=["_row"])
    day = serial_day("available_on")
    if accept_iso_dates:
        day = F.coalesce(day, sale_date("available_on"))
    days.drop("bad_day", day.isNull(), error=bad_format("available_on"), logged=number_value("available_on") < 0)
    days.with_columns(available_on=day)
    dated = days.result()
    passed = dated.clean.drop("_row")

    firsts = passed if only_firsts else first_rows(passed, ["available_on", "product_id", "pos"])
    firsts = firsts.withColumn("_product_id", int32_value("product_id"))
    firsts = firsts.join(_known(product, "product_id"), "_product_id", "left")
    firsts = firsts.withColumn("_pos", F.col("pos")).join(_known(pos, "pos"), "_pos", "left")
    chain = RuleChain("stock", firsts, columns, reuse=False).show(available_on=day_text("available_on"))
    pid = int32_value("product_id")
    chain.drop("bad_product_id", ~is_true(pid >= 0))
    chain.with_columns(product_id=pid)
    qty = number_value("available_quantity")
    chain.drop("bad_quantity", ~is_true((qty >= 0) & rounded_int(qty).isNotNull()))
    chain.with_columns(available_quantity=rounded_int(qty))
    cost = number_value("cost_per_item")
    chain.drop(
        "bad_cost",
        ~is_true((cost > 0) & money_value("cost_per_item").isNotNull()),
        error=bad_format("cost_per_item"),
        logged=cost <= 0,
    )
    chain.with_columns(cost_per_item=money_value("cost_per_item")).show(cost_per_item=money_text("cost_per_item"))
    chain.drop("unknown_product", F.col("_known_product_id").isNull(), error=MISSING_PRODUCT)
    chain.drop("unknown_store", F.col("_known_pos").isNull(), error=MISSING_STORE)
    checked = chain.result()

    def removed(clean: DataFrame) -> DataFrame:
        failed = checked.rejects
        late = not_kept(not_kept(passed.select("src_row"), clean), failed)
        return label_once(dated.rejects).unionByName(failed).unionByName(silent_rejects("stock", late, F.lit(REPEATED)))

    typed = checked.clean.drop("_product_id", "_known_product_id", "_pos", "_known_pos")
    return Cleaned("stock", first_rows(typed, ["available_on", "product_id", "pos"]), removed)


def _first_good_row(chain: RuleChain, keys: list[str]) -> Cleaned:
    """The first row per key of those that passed a chain of silent checks."""
    checked = chain.result()

    def removed(clean: DataFrame) -> DataFrame:
        late = not_kept(checked.clean.select("src_row"), clean)
        return checked.rejects.unionByName(silent_rejects(chain.table, late, F.lit(REPEATED)))

    return Cleaned(chain.table, first_rows(checked.clean, keys), removed)


def clean_transaction_pos(raw: DataFrame, pos: DataFrame) -> Cleaned:
    """Receipt-to-store links: one store per receipt, the first link wins.

    ``pos`` is the clean store table.  '' and 'NULL' are ordinary receipt ids
    here.  Nothing is logged.
    """
    rows = raw.withColumn("_pos", F.col("pos")).join(_known(pos, "pos"), "_pos", "left")
    chain = RuleChain("transaction_pos", rows, RAW_COLUMNS["transaction_pos"], reuse=False)
    chain.drop("missing_store", F.col("pos").isNull() | (F.col("pos") == "None"))
    chain.drop("unknown_store", F.col("_known_pos").isNull())
    chain.drop("null_receipt", F.col("transaction_id").isNull())
    return _first_good_row(chain, ["transaction_id"])


def clean_goods_received(raw: DataFrame, product: DataFrame, pos: DataFrame) -> Cleaned:
    """Delivery lines: goods received per delivery and product, the first good line of each.

    All checks come before the repeats, so a bad line never displaces a good
    one.  Nothing is logged; every removed line is among the rejects with the
    rule it failed.  ``product`` and ``pos`` are the clean tables.
    """
    rows = raw.withColumns({"_product_id": int32_value("product_id"), "_pos": F.col("pos")})
    rows = rows.join(_known(product, "product_id"), "_product_id", "left").join(_known(pos, "pos"), "_pos", "left")
    chain = RuleChain("goods_received", rows, RAW_COLUMNS["goods_received"], reuse=False)
    delivery = F.col("delivery_id")
    chain.drop("empty_delivery", delivery.isNull() | delivery.isin("", "NULL"))
    chain.drop("bad_day", serial_day("received_on").isNull())
    pid = int32_value("product_id")
    chain.drop("bad_product_id", ~is_true(pid >= 0))
    units = number_value("received_quantity")
    chain.drop("bad_quantity", ~is_true((units > 0) & rounded_int(units).isNotNull()))
    cost = number_value("cost_per_item")
    chain.drop("bad_cost", ~is_true((cost > 0) & money_value("cost_per_item").isNotNull()))
    chain.drop("unknown_product", F.col("_known_product_id").isNull())
    chain.drop("unknown_store", F.col("_known_pos").isNull())
    chain.with_columns(
        received_on=serial_day("received_on"),
        product_id=pid,
        received_quantity=rounded_int(units),
        cost_per_item=money_value("cost_per_item"),
    )
    return _first_good_row(chain, ["delivery_id", "product_id"])


def check_transactions(raw: DataFrame, product: DataFrame, *, returns: bool = False) -> Cleaned:
    """The checks of a receipt line that need no other line: good lines, typed, and the failed ones.

    Failed lines carry their source values as ``_row``.
    """
    columns = list(RAW_COLUMNS["transaction"])
    rows = raw.withColumns({"_row": F.struct(*columns), "_product_id": int32_value("product_id")})
    rows = rows.join(_known(product, "product_id", _product_name=F.col("name_short")), "_product_id", "left")
    chain = RuleChain("transaction", rows, columns, reuse=False, carry=["_row"])
    tid = F.col("transaction_id")
    chain.drop("empty_receipt", tid.isNull() | tid.isin("", "NULL"), error=EMPTY_RECEIPT, logged=tid.isin("", "NULL"))
    _non_negative_int(chain, "bad_product_id", "product_id", bad_format("product_id"))
    recorded = F.col("recorded_on")
    no_date = recorded.isNull() | (recorded == "")
    chain.drop("bad_recorded_on", ~no_date & sale_date("recorded_on").isNull())
    chain.with_columns(recorded_on=sale_date("recorded_on")).show(recorded_on=sale_time_text("_row.recorded_on"))
    if returns:
        units = int32_value("quantity")
        chain.drop("not_returned", units.isNull() | (units >= 0))
        chain.with_columns(quantity=units)
    else:
        _non_negative_int(chain, "bad_quantity", "quantity", bad_format("quantity"))
    for money in ("price", "price_full"):
        value = number_value(money)
        chain.drop(
            f"bad_{money}",
            ~is_true((value > 0) & money_value(money).isNotNull()),
            error=bad_format(money),
            logged=value <= 0,
        )
        chain.with_columns(**{money: money_value(money)}).show(**{money: money_text(money)})
    chain.drop("unknown_product", F.col("_known_product_id").isNull(), error=MISSING_PRODUCT)
    name = F.col("_product_name")
    chain.drop("unnamed_product", name.isNull() | (name == "None"))
    checked = chain.result()
    good = checked.clean.drop("_row", "_product_id", "_known_product_id", "_product_name")
    return Cleaned("transaction", good, checked.removed)


def clean_transaction(raw: DataFrame, product: DataFrame, links: DataFrame, *, returns: bool = False) -> Cleaned:
    """Receipt lines: the typed sales fact, one row per (receipt, product).

    ``product`` is the clean product table (its id and name are used) and
    ``links`` the clean receipt-to-store table.  With ``returns``, lines of
    negative quantity are kept instead of the sales.
    """
    checked = check_transactions(raw, product, returns=returns)
    receipts = links.select("transaction_id")
    clean = first_rows(checked.clean, ["transaction_id", "product_id"]).join(receipts, "transaction_id", "left_semi")

    def removed(clean: DataFrame) -> DataFrame:
        late = not_kept(checked.clean.select("src_row", "transaction_id"), clean)
        late = late.join(receipts.withColumn("_linked", F.lit(True)), "transaction_id", "left")
        rule = F.when(F.col("_linked"), F.lit(REPEATED)).otherwise(F.lit("unlinked_receipt"))
        return label_once(checked.rejects).unionByName(silent_rejects("transaction", late, rule))

    return Cleaned("transaction", clean, removed)


@dataclass
class CleanLayer:
    """All cleaned tables of one load, parents first."""

    pos: Cleaned
    brand: Cleaned
    category: Cleaned
    product: Cleaned
    stock: Cleaned
    transaction_pos: Cleaned
    transaction: Cleaned

    def tables(self) -> dict[str, Cleaned]:
        return {
            "pos": self.pos,
            "brand": self.brand,
            "category": self.category,
            "product": self.product,
            "stock": self.stock,
            "transaction_pos": self.transaction_pos,
            "transaction": self.transaction,
        }


def clean_all(raw: dict[str, DataFrame], settings: Settings = Settings()) -> CleanLayer:
    """Clean every raw table; ``raw`` maps table names to raw DataFrames."""
    pos = clean_pos(raw["pos"])
    brand = clean_brand(raw["brand"], settings)
    category = clean_category(raw["category"], settings)
    product = clean_product(raw["product"], category.clean, brand.clean, settings)
    stock = clean_stock(raw["stock"], product.clean, pos.clean)
    links = clean_transaction_pos(raw["transaction_pos"], pos.clean)
    transaction = clean_transaction(raw["transaction"], product.clean, links.clean)
    return CleanLayer(pos, brand, category, product, stock, links, transaction)
