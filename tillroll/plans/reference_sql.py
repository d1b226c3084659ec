"""Reference SQL (DuckDB dialect) stating what the reports return.

Tests run these statements in DuckDB over the raw tables, registered as views
named ``brand_raw``, ``category_raw``, ``pos_raw``, ``product_raw``,
``stock_raw``, ``transaction_pos_raw``, ``transaction_raw`` and
``goods_received_raw``, and compare the results with the Spark reports.  The clean layer is written here a second
time, independently of the Spark cleaners: each step is its own CTE over the
previous step's survivors, keep-first steps use ``row_number()`` windows, and
every removed row is collected with its step.

Each constant below is one complete statement: the clean layer's CTEs
followed by the report's query.
"""

from __future__ import annotations

from tillroll.config import CATEGORY_BLOCKLIST, DEFAULT_LABEL, MONTH_NAMES

_NUMBER = r"\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*"
_INTEGER = r"\s*[+-]?[0-9]+\s*"
_SALE_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _num(c: str) -> str:
    return f"(CASE WHEN coalesce(regexp_full_match({c}, '{_NUMBER}'), false) THEN TRY_CAST({_strip(c)} AS DOUBLE) END)"


def _int32(c: str) -> str:
    wide = f"(CASE WHEN coalesce(regexp_full_match({c}, '{_INTEGER}'), false) THEN TRY_CAST({_strip(c)} AS BIGINT) END)"
    return f"(CASE WHEN {wide} BETWEEN -2147483648 AND 2147483647 THEN CAST({wide} AS INTEGER) END)"


def _money(c: str) -> str:
    return (
        f"(CASE WHEN coalesce(regexp_full_match({c}, '{_NUMBER}'), false) THEN "
        f"CASE WHEN {c} ILIKE '%e%' THEN TRY_CAST(TRY_CAST({_strip(c)} AS DOUBLE) AS DECIMAL(18,4)) "
        f"ELSE TRY_CAST({_strip(c)} AS DECIMAL(18,4)) END END)"
    )


def _digits(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '[0-9]+'), false)"


def _serial_day(c: str) -> str:
    n = f"(CASE WHEN {_digits(c)} THEN TRY_CAST({c} AS BIGINT) END)"
    return f"(CASE WHEN {n} <= 2958465 THEN CAST(DATE '1899-12-30' + CAST({n} AS INTEGER) AS DATE) END)"


def _sale_date(c: str) -> str:
    m = f"coalesce(regexp_full_match({c}, '{_SALE_TIME}'), false)"
    day = f"TRY_CAST(regexp_extract({c}, '^{_SALE_TIME}$', 1) AS DATE)"
    has_time = f"(regexp_extract({c}, '^{_SALE_TIME}$', 2) <> '')"
    hh = f"TRY_CAST(regexp_extract({c}, '^{_SALE_TIME}$', 3) AS INTEGER)"
    mm = f"TRY_CAST(regexp_extract({c}, '^{_SALE_TIME}$', 4) AS INTEGER)"
    ss = f"TRY_CAST(regexp_extract({c}, '^{_SALE_TIME}$', 5) AS INTEGER)"
    ok = f"(NOT {has_time} OR ({hh} <= 23 AND {mm} <= 59 AND {ss} <= 59))"
    return f"(CASE WHEN {m} AND {ok} THEN {day} END)"


def _sale_time_text(c: str) -> str:
    part = lambda i: f"regexp_extract({c}, '^{_SALE_TIME}$', {i})"
    clock = f"CASE WHEN {part(2)} = '' THEN '00:00:00' ELSE {part(3)} || ':' || {part(4)} || ':' || {part(5)} END"
    fraction = f"rpad(left(replace({part(6)}, '.', ''), 6), 6, '0')"
    text = f"{part(1)} || ' ' || {clock} || CASE WHEN {fraction} = '000000' THEN '' ELSE '.' || {fraction} END"
    return f"(CASE WHEN {_sale_date(c)} IS NULL THEN 'NaT' ELSE {text} END)"


def _money_text(c: str) -> str:
    return f"regexp_replace(CAST({c} AS VARCHAR), '(\\.[0-9]+?)0+$', '\\1')"


def _label(c: str) -> str:
    return f"(CASE WHEN {c} IN ('', 'NULL') THEN {_q(DEFAULT_LABEL)} ELSE {c} END)"


class _Chain:
    """Writes one table's cleaning steps as CTEs; collects removed rows per step."""

    def __init__(self, table: str, source: str, render: list[str]):
        self.table = table
        self.cur = source
        self.render = {c: c for c in render}
        self.ctes: list[str] = []
        self.rejects: list[str] = []
        self.n = 0
        self.first_copy = "true"

    def _next(self) -> str:
        self.n += 1
        return f"{self.table}_s{self.n}"

    def _data(self) -> str:
        parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'None')" for c in self.render.values())
        return f"concat_ws(' ', {parts})"

    def _reject(self, rule: str, error: str | None, logged: str, where: str, dropped: bool = True, source: str | None = None) -> None:
        log = f"({logged} AND {self.first_copy})" if error else "false"
        err = f"CASE WHEN {log} THEN {_q(error)} END" if error else "CAST(NULL AS VARCHAR)"
        self.rejects.append(
            f"SELECT {_q(self.table)} AS table_name, CAST(src_row AS BIGINT) AS src_row, "
            f"CASE WHEN {self.first_copy} THEN {_q(rule)} ELSE 'repeated' END AS rule, "
            f"{err} AS error, {log} AS logged, {str(dropped).lower()} AS dropped, "
            f"CASE WHEN {log} THEN {self._data()} END AS data FROM {source or self.cur} {where}"
        )

    def label_once(self, cols: list[str]) -> None:
        """Of identical source rows that fail a later step, only the first is labelled."""
        nxt = self._next()
        copy = f"row_number() OVER (PARTITION BY {', '.join(cols)} ORDER BY src_row)"
        self.ctes.append(f"{nxt} AS (SELECT *, {copy} AS copy_no FROM {self.cur})")
        self.cur = nxt
        self.first_copy = "copy_no = 1"

    def drop(self, rule: str, fail: str, error: str | None = None, logged: str | None = None) -> None:
        f = f"coalesce(({fail}), false)"
        log = "true" if logged is None else f"coalesce(({logged}), false)"
        self._reject(rule, error, log, f"WHERE {f}")
        nxt = self._next()
        self.ctes.append(f"{nxt} AS (SELECT * FROM {self.cur} WHERE NOT {f})")
        self.cur = nxt

    def warn(self, rule: str, cond: str, error: str) -> None:
        self._reject(rule, error, "true", f"WHERE coalesce(({cond}), false)", dropped=False)

    def keep_first(self, rule: str, keys: list[str], error: str | None = None) -> None:
        rn = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY src_row)"
        self._reject(rule, error, "true", f"QUALIFY {rn} > 1")
        nxt = self._next()
        self.ctes.append(f"{nxt} AS (SELECT * FROM {self.cur} QUALIFY {rn} = 1)")
        self.cur = nxt

    def replace(self, **exprs: str) -> None:
        nxt = self._next()
        body = ", ".join(f"{e} AS {c}" for c, e in exprs.items())
        self.ctes.append(f"{nxt} AS (SELECT * REPLACE ({body}) FROM {self.cur})")
        self.cur = nxt

    def show(self, **texts: str) -> None:
        self.render |= texts

    def require(self, rule: str, column: str, parent: str, parent_column: str, error: str | None = None) -> None:
        self.drop(rule, f"NOT coalesce({column} IN (SELECT {parent_column} FROM {parent}), false)", error)

    def non_negative_int(self, rule: str, column: str, error: str | None) -> None:
        self.drop(rule, f"NOT ({_num(column)} >= 0) OR {_num(column)} IS NULL OR {_int32(column)} IS NULL", error, f"{_num(column)} < 0")
        self.replace(**{column: _int32(column)})

    def non_negative(self, column: str, error: str) -> None:
        self.drop(f"bad_{column}", f"NOT ({_num(column)} >= 0) OR {_num(column)} IS NULL", error, f"{_num(column)} < 0")

    def swap(self, a: str, b: str) -> None:
        cond = f"(NOT {_digits(a)} AND {_digits(b)})"
        self.replace(**{a: f"CASE WHEN {cond} THEN {b} ELSE {a} END", b: f"CASE WHEN {cond} THEN {a} ELSE {b} END"})

    def done(self, name: str) -> None:
        self.ctes.append(f"{name} AS (SELECT * FROM {self.cur})")


def _stock_days(stock: _Chain) -> None:
    stock.drop(
        "bad_day",
        f"NOT ({_num('available_on')} >= 0) OR {_num('available_on')} IS NULL OR {_serial_day('available_on')} IS NULL",
        "неверный формат available_on",
        f"{_num('available_on')} < 0",
    )
    stock.replace(available_on=_serial_day("available_on"))


def _clean_layer(
    transactions: str = "transaction_raw", stocks: str = "stock_raw", *, returns: bool = False, iso_dates: bool = False
) -> tuple[str, str]:
    ctes: list[str] = []
    rejects: list[str] = []

    pos = _Chain("pos", "pos_raw", ["pos", "pos_name"])
    pos.drop("null_code", "pos IS NULL")
    pos.keep_first("exact_repeat", ["pos", "pos_name"])
    pos.keep_first("repeated_code", ["pos"])
    pos.done("pos_c")

    brand = _Chain("brand", "brand_raw", ["brand_id", "brand"])
    brand.keep_first("exact_repeat", ["brand_id", "brand"])
    brand.swap("brand_id", "brand")
    brand.keep_first("repeated_id", ["brand_id"], "дубликат id")
    brand.drop("id_not_number", f"NOT ({_num('brand_id')} >= 0) OR {_num('brand_id')} IS NULL", "неверный формат id", f"{_num('brand_id')} < 0")
    brand.drop("id_not_int32", f"{_int32('brand_id')} IS NULL")
    brand.replace(brand_id=_int32("brand_id"))
    brand.keep_first("repeated_int_id", ["brand_id"])
    brand.replace(brand=_label("brand"))
    brand.done("brand_c")

    category = _Chain("category", "category_raw", ["category_id", "category_name"])
    category.keep_first("exact_repeat", ["category_id", "category_name"])
    category.keep_first("repeated_id", ["category_id"], "дубликат id")
    category.keep_first("repeated_name", ["category_name"])
    blocklist = ", ".join(_q(n) for n in CATEGORY_BLOCKLIST)
    category.drop("blocklisted_name", f"category_name IN ({blocklist})")
    category.drop(
        "empty_id", "category_id IS NULL OR category_id IN ('', 'NULL', 'nan')", "неверный формат id",
        "category_id IN ('', 'NULL', 'nan')",
    )
    category.replace(category_name=_label("category_name"))
    category.done("category_c")

    cols = ["product_id", "name_short", "category_id", "pricing_line_id", "brand_id"]
    product = _Chain("product", "product_raw", cols)
    product.require("unknown_category", "category_id", "category_c", "category_id", "категории не существует")
    product.keep_first("exact_repeat", cols)
    product.keep_first("repeated_id_brand", ["product_id", "brand_id"], "дубликат product_id, brand_id")
    product.keep_first("repeated_name_brand", ["name_short", "brand_id"], "дубликат name_short, brand_id")
    product.swap("product_id", "name_short")
    product.keep_first("repeated_id", ["product_id"], "дубликат id")
    product.non_negative("product_id", "неверный формат product_id")
    product.warn("negative_category_id", f"{_num('category_id')} < 0", "неверный формат category_id")
    product.non_negative("pricing_line_id", "неверный формат pricing_line_id")
    product.non_negative("brand_id", "неверный формат brand_id")
    product.show(**{c: f"coalesce(CAST({_int32(c)} AS VARCHAR), {c})" for c in ("product_id", "pricing_line_id", "brand_id")})
    product.drop("numeric_name", f"{_num('name_short')} >= 0", "неверный формат name_short")
    codes = ("product_id", "pricing_line_id", "brand_id")
    product.drop("not_int32", " OR ".join(f"{_int32(c)} IS NULL" for c in codes))
    product.replace(**{c: _int32(c) for c in codes})
    product.show(**{c: c for c in codes})
    product.require("unknown_brand", "brand_id", "brand_c", "brand_id")
    product.keep_first("repeated_int_id", ["product_id"])
    product.replace(name_short=_label("name_short"))
    product.done("product_c")

    cols = ["available_on", "product_id", "pos", "available_quantity", "cost_per_item"]
    stock = _Chain("stock", stocks, cols)
    stock.label_once(cols)
    if iso_dates:
        day = f"coalesce({_serial_day('available_on')}, {_sale_date('available_on')})"
        stock.drop("bad_day", f"{day} IS NULL")
        stock.replace(available_on=day)
    else:
        _stock_days(stock)
    stock.show(available_on="strftime(available_on, '%Y-%m-%d 00:00:00')")
    stock.keep_first("repeated", ["available_on", "product_id", "pos"])
    stock.drop("bad_product_id", f"{_int32('product_id')} IS NULL OR {_int32('product_id')} < 0")
    stock.replace(product_id=_int32("product_id"))
    q = _num("available_quantity")
    rounded = f"round_even({q}, 0)"
    stock.drop("bad_quantity", f"NOT ({q} >= 0) OR {q} IS NULL OR NOT ({rounded} BETWEEN -2147483648 AND 2147483647)")
    stock.replace(available_quantity=f"CAST({rounded} AS INTEGER)")
    c = _num("cost_per_item")
    stock.drop("bad_cost", f"NOT ({c} > 0) OR {c} IS NULL OR {_money('cost_per_item')} IS NULL", "неверный формат cost_per_item", f"{c} <= 0")
    stock.replace(cost_per_item=_money("cost_per_item"))
    stock.show(cost_per_item=_money_text("cost_per_item"))
    stock.require("unknown_product", "product_id", "product_c", "product_id", "продукта не существует")
    stock.require("unknown_store", "pos", "pos_c", "pos", "магазина не существует")
    stock.keep_first("repeated", ["available_on", "product_id", "pos"])
    stock.done("stock_c")

    links = _Chain("transaction_pos", "transaction_pos_raw", ["transaction_id", "pos"])
    links.drop("missing_store", "pos IS NULL OR pos = 'None'")
    links.require("unknown_store", "pos", "pos_c", "pos")
    links.drop("null_receipt", "transaction_id IS NULL")
    links.keep_first("repeated", ["transaction_id"])
    links.done("transaction_pos_c")

    cols = ["transaction_id", "product_id", "recorded_on", "quantity", "price", "price_full", "order_type_id"]
    tx = _Chain("transaction", transactions, cols)
    tx.label_once(cols)
    tx.drop("empty_receipt", "transaction_id IS NULL OR transaction_id IN ('', 'NULL')", "пустое значение transaction_id", "transaction_id IN ('', 'NULL')")
    tx.non_negative_int("bad_product_id", "product_id", "неверный формат product_id")
    tx.drop("bad_recorded_on", f"NOT (recorded_on IS NULL OR recorded_on = '') AND {_sale_date('recorded_on')} IS NULL")
    tx.ctes.append(f"transaction_shown AS (SELECT *, {_sale_time_text('recorded_on')} AS sold_at FROM {tx.cur})")
    tx.cur = "transaction_shown"
    tx.replace(recorded_on=_sale_date("recorded_on"))
    tx.show(recorded_on="sold_at")
    if returns:
        tx.drop("not_returned", f"NOT coalesce({_int32('quantity')} < 0, false)")
        tx.replace(quantity=_int32("quantity"))
    else:
        tx.non_negative_int("bad_quantity", "quantity", "неверный формат quantity")
    for money in ("price", "price_full"):
        v = _num(money)
        tx.drop(f"bad_{money}", f"NOT ({v} > 0) OR {v} IS NULL OR {_money(money)} IS NULL", f"неверный формат {money}", f"{v} <= 0")
        tx.replace(**{money: _money(money)})
        tx.show(**{money: _money_text(money)})
    tx.require("unknown_product", "product_id", "product_c", "product_id", "продукта не существует")
    name = "(SELECT p.name_short FROM product_c p WHERE p.product_id = {cur}.product_id)"
    tx.drop("unnamed_product", f"{name.format(cur=tx.cur)} IS NULL OR {name.format(cur=tx.cur)} = 'None'")
    tx.first_copy = "true"
    tx.require("unlinked_receipt", "transaction_id", "transaction_pos_c", "transaction_id")
    tx.keep_first("repeated", ["transaction_id", "product_id"])
    tx.done("transaction_c")

    for chain in (pos, brand, category, product, stock, links, tx):
        ctes += chain.ctes
        rejects += chain.rejects
    ctes.append("rejects_c AS (" + "\nUNION ALL\n".join(rejects) + ")")
    months = ", ".join(f"({i}, {_q(m)})" for i, m in enumerate(MONTH_NAMES, 1))
    ctes.append(f"month_names(month_no, month) AS (VALUES {months})")
    ctes.append(
        """sales_lines_c AS (
  SELECT t.transaction_id, t.product_id, t.recorded_on, t.quantity, t.price, t.price_full,
         l.pos, s.pos_name, p.name_short, c.category_name, b.brand,
         CAST(t.quantity * t.price AS DECIMAL(29,4)) AS line_total,
         m.month, CAST(year(t.recorded_on) AS INTEGER) AS year, t.src_row, t.loaded_at
  FROM transaction_c t
  LEFT JOIN transaction_pos_c l ON l.transaction_id = t.transaction_id
  LEFT JOIN pos_c s ON s.pos = l.pos
  LEFT JOIN product_c p ON p.product_id = t.product_id
  LEFT JOIN category_c c ON c.category_id = p.category_id
  LEFT JOIN brand_c b ON b.brand_id = p.brand_id
  LEFT JOIN month_names m ON m.month_no = month(t.recorded_on))"""
    )
    ctes.append(
        """receipt_header_c AS (
  SELECT transaction_id, pos, pos_name, min(recorded_on) AS recorded_on, count(*) AS line_count,
         CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(38,4)) AS receipt_total,
         CAST(sum(quantity * price_full) AS DECIMAL(38,4)) AS full_total
  FROM sales_lines_c GROUP BY transaction_id, pos, pos_name)"""
    )
    ctes.append(
        """dated_c AS (
  SELECT *, CAST(month(recorded_on) AS INTEGER) AS month_no FROM sales_lines_c WHERE recorded_on IS NOT NULL)"""
    )
    return "WITH " + ",\n".join(ctes) + "\n", ""


CLEAN_LAYER, _ = _clean_layer()

LOAD_POS_SQL = CLEAN_LAYER + "SELECT pos, pos_name FROM pos_c"
CLEAN_BRAND_SQL = CLEAN_LAYER + "SELECT brand, brand_id FROM brand_c"
CLEAN_CATEGORY_SQL = CLEAN_LAYER + "SELECT category_id, category_name FROM category_c"
CLEAN_PRODUCT_SQL = CLEAN_LAYER + "SELECT product_id, name_short, category_id, pricing_line_id, brand_id FROM product_c"
CLEAN_STOCK_SQL = CLEAN_LAYER + "SELECT available_on, product_id, pos, available_quantity, cost_per_item FROM stock_c"
CLEAN_TRANSACTION_POS_SQL = CLEAN_LAYER + "SELECT transaction_id, pos FROM transaction_pos_c"
CLEAN_TRANSACTION_SQL = (
    CLEAN_LAYER
    + "SELECT transaction_id, product_id, recorded_on, quantity, price, price_full, order_type_id FROM transaction_c"
)
DDS_REJECTS_SQL = CLEAN_LAYER + "SELECT table_name, src_row, rule, error, logged, dropped FROM rejects_c"
DDS_ERROR_LOG_SQL = CLEAN_LAYER + "SELECT data, error, table_name FROM rejects_c WHERE logged"
REJECT_SUMMARY_SQL = (
    CLEAN_LAYER
    + "SELECT table_name, error, logged, dropped, count(*) AS rows FROM rejects_c GROUP BY ALL"
)
SALES_LINES_SQL = (
    CLEAN_LAYER
    + """SELECT transaction_id, product_id, recorded_on, quantity, price, price_full, pos, pos_name,
       name_short, category_name, brand, line_total, month, year FROM sales_lines_c"""
)
MART_AVG_PURCHASE_SQL = (
    CLEAN_LAYER
    + """SELECT recorded_on, pos_name, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_daily,
       CAST(sum(line_total) AS DOUBLE) / count(*) AS avg_amount
FROM sales_lines_c WHERE recorded_on IS NOT NULL AND pos_name IS NOT NULL
GROUP BY transaction_id, recorded_on, pos_name"""
)
MART_AVG_PURCHASE_MONTH_SQL = (
    CLEAN_LAYER
    + """SELECT month, CAST(sum(line_total) AS DOUBLE) / count(*) AS avg_amount_month, pos_name, year
FROM sales_lines_c WHERE month IS NOT NULL AND year IS NOT NULL AND pos_name IS NOT NULL
GROUP BY transaction_id, month, year, pos_name"""
)
MART_REVENUE_MONTH_SQL = (
    CLEAN_LAYER
    + """SELECT month, year, category_name, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue, pos_name
FROM sales_lines_c WHERE month IS NOT NULL AND year IS NOT NULL AND category_name IS NOT NULL AND pos_name IS NOT NULL
GROUP BY month, year, category_name, pos_name"""
)
MART_SOLD_ITEM_SQL = (
    CLEAN_LAYER
    + """SELECT recorded_on, CAST(sum(quantity) AS INTEGER) AS qnt, pos_name, category_name
FROM sales_lines_c WHERE recorded_on IS NOT NULL AND category_name IS NOT NULL AND pos_name IS NOT NULL
GROUP BY recorded_on, category_name, pos_name"""
)
MART_SOLD_ITEM_MONTH_SQL = (
    CLEAN_LAYER
    + """SELECT month, CAST(sum(quantity) AS INTEGER) AS qnt_month, pos_name, category_name, year
FROM sales_lines_c WHERE month IS NOT NULL AND year IS NOT NULL AND category_name IS NOT NULL AND pos_name IS NOT NULL
GROUP BY month, year, category_name, pos_name"""
)
MART_TOP_5_SQL = (
    CLEAN_LAYER
    + """SELECT name_short, category_name, month, year, CAST(sum(quantity) AS INTEGER) AS qnt_sum, pos_name, brand
FROM sales_lines_c
WHERE name_short IS NOT NULL AND category_name IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
  AND pos_name IS NOT NULL AND brand IS NOT NULL
GROUP BY name_short, category_name, month, year, pos_name, brand
ORDER BY qnt_sum DESC"""
)
MART_TO_ORDER_SQL = (
    CLEAN_LAYER
    + """SELECT p.name_short, c.category_name, s.available_quantity, ps.pos_name, 'Да' AS "order",
       2 AS "limit", b.brand
FROM stock_c s
LEFT JOIN pos_c ps ON ps.pos = s.pos
LEFT JOIN product_c p ON p.product_id = s.product_id
LEFT JOIN category_c c ON c.category_id = p.category_id
LEFT JOIN brand_c b ON b.brand_id = p.brand_id
WHERE s.available_on = DATE '2021-06-30' AND s.available_quantity <= 2"""
)
MART_POS_SQL = CLEAN_LAYER + "SELECT min(pos) AS pos, pos_name FROM pos_c WHERE pos_name IS NOT NULL GROUP BY pos_name"
MART_CATEGORY_SQL = (
    CLEAN_LAYER
    + "SELECT category_name, min(category_id) AS category_id FROM category_c WHERE category_name IS NOT NULL GROUP BY category_name"
)
RECEIPT_HEADER_SQL = CLEAN_LAYER + "SELECT * FROM receipt_header_c"
STOCK_LINES_SQL = (
    CLEAN_LAYER
    + """SELECT s.available_on, s.product_id, s.pos, s.available_quantity, s.cost_per_item, ps.pos_name,
       p.name_short, c.category_name, b.brand,
       CAST(s.available_quantity * s.cost_per_item AS DECIMAL(29,4)) AS stock_value
FROM stock_c s
LEFT JOIN pos_c ps ON ps.pos = s.pos
LEFT JOIN product_c p ON p.product_id = s.product_id
LEFT JOIN category_c c ON c.category_id = p.category_id
LEFT JOIN brand_c b ON b.brand_id = p.brand_id"""
)
LATE_ARRIVAL_REPORT_SQL = f"""SELECT CAST(CAST(loaded_at AS DATE) - d AS INTEGER) AS lag_days, count(*) AS lines,
       count(DISTINCT transaction_id) AS receipts, min(d) AS first_day, max(d) AS last_day
FROM (SELECT *, {_sale_date('recorded_on')} AS d FROM transaction_raw)
WHERE d IS NOT NULL GROUP BY 1"""
RECEIPT_STORE_CONFLICTS_SQL = """SELECT transaction_id, count(*) AS store_count, arg_min(pos, first) AS first_pos,
       list_sort(list(pos)) AS stores
FROM (SELECT transaction_id, pos, min(src_row) AS first FROM transaction_pos_raw
      WHERE transaction_id IS NOT NULL AND pos IS NOT NULL GROUP BY transaction_id, pos)
GROUP BY transaction_id HAVING count(*) >= 2"""
TOP5_PRODUCTS_PER_STORE_MONTH_SQL = (
    CLEAN_LAYER
    + """SELECT * FROM (
  SELECT pos_name, year, month_no, CAST(rank() OVER (PARTITION BY pos_name, year, month_no ORDER BY units DESC) AS INTEGER) AS rank,
         product_id, name_short, units, revenue
  FROM (SELECT pos_name, CAST(year(recorded_on) AS INTEGER) AS year, CAST(month(recorded_on) AS INTEGER) AS month_no,
               product_id, max(name_short) AS name_short, CAST(sum(quantity) AS BIGINT) AS units,
               CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue
        FROM sales_lines_c WHERE pos_name IS NOT NULL AND recorded_on IS NOT NULL
        GROUP BY ALL)) WHERE rank <= 5"""
)
REVENUE_BY_BRAND_MONTH_SQL = (
    CLEAN_LAYER
    + """SELECT brand, CAST(year(recorded_on) AS INTEGER) AS year, CAST(month(recorded_on) AS INTEGER) AS month_no,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT product_id) AS products, count(DISTINCT transaction_id) AS receipts
FROM sales_lines_c WHERE recorded_on IS NOT NULL GROUP BY ALL"""
)
STOCKOUT_DAYS_SQL = (
    CLEAN_LAYER
    + """SELECT pos, product_id, CAST(year(available_on) AS INTEGER) AS year, CAST(month(available_on) AS INTEGER) AS month_no,
       count(*) AS snapshot_days, count_if(available_quantity = 0) AS zero_days,
       count_if(available_quantity <= 2) AS low_days
FROM stock_c GROUP BY ALL"""
)
STOCK_LATEST_SNAPSHOT_SQL = (
    CLEAN_LAYER
    + """SELECT pos, product_id, available_on, available_quantity, cost_per_item,
       CAST(DATE '2021-06-30' - available_on AS INTEGER) AS days_old
FROM stock_c WHERE available_on <= DATE '2021-06-30'
QUALIFY row_number() OVER (PARTITION BY pos, product_id ORDER BY available_on DESC) = 1"""
)

_AS_OF = "DATE '2021-06-30'"
_TOTAL = "DECIMAL(38,4)"

AVG_RECEIPT_VALUE_DAILY_SQL = CLEAN_LAYER + f"""SELECT pos_name, recorded_on AS day, count(*) AS receipts,
       CAST(sum(receipt_total) AS {_TOTAL}) AS revenue, CAST(sum(receipt_total) AS DOUBLE) / count(*) AS avg_receipt,
       avg(line_count) AS avg_lines
FROM receipt_header_c WHERE recorded_on IS NOT NULL AND pos_name IS NOT NULL GROUP BY pos_name, recorded_on"""

AVG_RECEIPT_VALUE_MONTH_SQL = CLEAN_LAYER + f"""SELECT pos_name, CAST(year(recorded_on) AS INTEGER) AS year,
       CAST(month(recorded_on) AS INTEGER) AS month_no, count(*) AS receipts,
       CAST(sum(receipt_total) AS {_TOTAL}) AS revenue, CAST(sum(receipt_total) AS DOUBLE) / count(*) AS avg_receipt
FROM receipt_header_c WHERE recorded_on IS NOT NULL AND pos_name IS NOT NULL GROUP BY ALL"""

DISCOUNT_BY_CATEGORY_MONTH_SQL = CLEAN_LAYER + f"""SELECT category_name, year, month_no, full_revenue, paid_revenue,
       CAST(full_revenue - paid_revenue AS {_TOTAL}) AS discount,
       CASE WHEN full_revenue <> 0 THEN CAST(full_revenue - paid_revenue AS DOUBLE) / CAST(full_revenue AS DOUBLE) END AS discount_share,
       discounted_lines
FROM (SELECT category_name, year, month_no, CAST(sum(quantity * price_full) AS {_TOTAL}) AS full_revenue,
             CAST(sum(line_total) AS {_TOTAL}) AS paid_revenue, count_if(price < price_full) AS discounted_lines
      FROM dated_c WHERE category_name IS NOT NULL GROUP BY ALL)"""

CATEGORY_SHARE_MONTH_SQL = CLEAN_LAYER + f"""SELECT pos_name, year, month_no, category_name, revenue, store_revenue,
       CASE WHEN store_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(store_revenue AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(revenue) OVER (PARTITION BY pos_name, year, month_no) AS {_TOTAL}) AS store_revenue
      FROM (SELECT pos_name, year, month_no, category_name, CAST(sum(line_total) AS {_TOTAL}) AS revenue
            FROM dated_c WHERE pos_name IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL))"""

REVENUE_ROLLUP_SQL = CLEAN_LAYER + f"""SELECT CAST(bit_count(CAST(grouping(year, month_no, pos_name, category_name) AS INTEGER)) AS INTEGER) AS level,
       year, month_no, pos_name, category_name, CAST(sum(line_total) AS {_TOTAL}) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM dated_c WHERE pos_name IS NOT NULL AND category_name IS NOT NULL
GROUP BY ROLLUP (year, month_no, pos_name, category_name)"""

REVENUE_MONTH_PIVOT_SQL = CLEAN_LAYER + "SELECT pos_name, category_name, year, " + ", ".join(
    f"CAST(sum(line_total) FILTER (WHERE month_no = {m}) AS {_TOTAL}) AS m{m:02d}" for m in range(1, 13)
) + f""", CAST(sum(line_total) AS {_TOTAL}) AS total
FROM dated_c WHERE pos_name IS NOT NULL AND category_name IS NOT NULL GROUP BY pos_name, category_name, year"""

REVENUE_RUNNING_TOTAL_SQL = CLEAN_LAYER + f"""SELECT pos_name, year, month_no, revenue,
       CAST(sum(revenue) OVER (PARTITION BY pos_name ORDER BY year, month_no ROWS UNBOUNDED PRECEDING) AS {_TOTAL}) AS cumulative_revenue
FROM (SELECT pos_name, year, month_no, CAST(sum(line_total) AS {_TOTAL}) AS revenue
      FROM dated_c WHERE pos_name IS NOT NULL GROUP BY ALL)"""

REVENUE_MONTH_OVER_MONTH_SQL = CLEAN_LAYER + f"""SELECT a.pos_name, a.category_name, a.year, a.month_no, a.revenue,
       b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM (SELECT pos_name, category_name, year, month_no, year * 12 + month_no - 1 AS idx,
             CAST(sum(line_total) AS {_TOTAL}) AS revenue
      FROM dated_c WHERE pos_name IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL) a
LEFT JOIN (SELECT pos_name, category_name, year * 12 + month_no - 1 AS idx, CAST(sum(line_total) AS {_TOTAL}) AS revenue
           FROM dated_c WHERE pos_name IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL) b
  ON b.pos_name = a.pos_name AND b.category_name = a.category_name AND b.idx = a.idx - 1"""

BASKET_SIZE_DISTRIBUTION_SQL = CLEAN_LAYER + """SELECT pos_name, line_count, receipts,
       receipts / sum(receipts) OVER (PARTITION BY pos_name) AS share, avg_total
FROM (SELECT pos_name, line_count, count(*) AS receipts, CAST(sum(receipt_total) AS DOUBLE) / count(*) AS avg_total
      FROM receipt_header_c GROUP BY ALL)"""

SALES_BY_HOUR_SQL = CLEAN_LAYER + f"""SELECT pos_name, CAST(isodow(s.recorded_on) AS INTEGER) AS weekday,
       TRY_CAST(regexp_extract(r.recorded_on, '^{_SALE_TIME}$', 3) AS INTEGER) AS hour,
       count(*) AS lines, count(DISTINCT s.transaction_id) AS receipts, CAST(sum(line_total) AS {_TOTAL}) AS revenue
FROM sales_lines_c s JOIN transaction_raw r ON r.src_row = s.src_row
WHERE s.pos_name IS NOT NULL AND coalesce(regexp_full_match(r.recorded_on, '{_SALE_TIME}'), false)
  AND regexp_extract(r.recorded_on, '^{_SALE_TIME}$', 2) <> ''
GROUP BY ALL"""

MISSING_STORE_DAYS_SQL = CLEAN_LAYER + """, span AS (SELECT min(recorded_on) AS f, max(recorded_on) AS l FROM dated_c),
stores AS (SELECT DISTINCT pos FROM dated_c),
calendar AS (SELECT st.pos, CAST(d AS DATE) AS day FROM stores st, span, generate_series(span.f, span.l, INTERVAL 1 DAY) g(d))
SELECT c.pos, p.pos_name, c.day FROM calendar c
LEFT JOIN pos_c p ON p.pos = c.pos
WHERE NOT EXISTS (SELECT 1 FROM dated_c x WHERE x.pos = c.pos AND x.recorded_on = c.day)"""

PRICE_OUTLIERS_SQL = CLEAN_LAYER + """, ranked AS (
  SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY product_id) AS n FROM sales_lines_c),
medians AS (SELECT product_id, price AS median_price FROM ranked WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT s.transaction_id, s.product_id, s.price, CAST(m.median_price AS DECIMAL(18,4)) AS median_price,
       CAST(s.price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio, s.pos_name, s.recorded_on
FROM sales_lines_c s JOIN medians m USING (product_id)
WHERE s.price > m.median_price * 2 OR s.price < m.median_price / 2"""

REVENUE_ANOMALIES_SQL = CLEAN_LAYER + f""", lines AS (SELECT * FROM dated_c WHERE pos_name IS NOT NULL),
span AS (SELECT min(recorded_on) AS f, max(recorded_on) AS l FROM lines),
daily AS (SELECT pos_name, recorded_on AS day, CAST(sum(line_total) AS {_TOTAL}) AS revenue FROM lines GROUP BY ALL),
calendar AS (SELECT st.pos_name, CAST(d AS DATE) AS day
             FROM (SELECT DISTINCT pos_name FROM lines) st, span, generate_series(span.f, span.l, INTERVAL 1 DAY) g(d)),
series AS (SELECT c.pos_name, c.day, coalesce(d.revenue, 0) AS revenue FROM calendar c LEFT JOIN daily d USING (pos_name, day)),
stats AS (SELECT pos_name, day, revenue,
                 avg(CAST(revenue AS DOUBLE)) OVER w AS mean_28, stddev_pop(CAST(revenue AS DOUBLE)) OVER w AS std_28
          FROM series WINDOW w AS (PARTITION BY pos_name ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT pos_name, day, CAST(revenue AS {_TOTAL}) AS revenue, mean_28, std_28,
       (CAST(revenue AS DOUBLE) - mean_28) / std_28 AS z
FROM stats, span WHERE day >= span.f + 28 AND std_28 > 0 AND abs((CAST(revenue AS DOUBLE) - mean_28) / std_28) > 3"""

PRODUCT_PRICE_CHANGES_SQL = CLEAN_LAYER + """SELECT product_id, day, CAST(old_price AS DECIMAL(18,4)) AS old_price,
       CAST(new_price AS DECIMAL(18,4)) AS new_price,
       (CAST(new_price AS DOUBLE) / CAST(old_price AS DOUBLE) - 1) * 100 AS change_pct
FROM (SELECT product_id, day, new_price, lag(new_price) OVER (PARTITION BY product_id ORDER BY day) AS old_price
      FROM (SELECT product_id, recorded_on AS day, max(price_full) AS new_price FROM dated_c GROUP BY ALL))
WHERE old_price IS NOT NULL AND old_price <> new_price"""

SALES_VS_STOCK_GAPS_SQL = CLEAN_LAYER + """SELECT s.transaction_id, s.product_id, s.pos, s.recorded_on AS day, s.quantity
FROM dated_c s JOIN stock_c k ON k.pos = s.pos AND k.product_id = s.product_id AND k.available_on = s.recorded_on
WHERE k.available_quantity = 0"""

STOCK_VALUE_BY_STORE_SQL = CLEAN_LAYER + f"""SELECT s.pos, p.pos_name, s.available_on AS day, count(*) AS products,
       CAST(sum(available_quantity) AS BIGINT) AS units,
       CAST(sum(CAST(available_quantity * cost_per_item AS DECIMAL(29,4))) AS {_TOTAL}) AS stock_value,
       count_if(available_quantity <= 2) AS low_products
FROM stock_c s LEFT JOIN pos_c p ON p.pos = s.pos GROUP BY ALL"""

_LATEST = f"""latest AS (SELECT pos, product_id, available_on, available_quantity, cost_per_item FROM stock_c
  WHERE available_on <= {_AS_OF}
  QUALIFY row_number() OVER (PARTITION BY pos, product_id ORDER BY available_on DESC) = 1)"""

DAYS_OF_COVER_SQL = CLEAN_LAYER + f""", {_LATEST},
recent AS (SELECT pos, product_id, CAST(sum(quantity) AS BIGINT) AS units_28 FROM sales_lines_c
           WHERE recorded_on BETWEEN {_AS_OF} - 27 AND {_AS_OF} GROUP BY ALL)
SELECT l.pos, l.product_id, l.available_quantity, coalesce(r.units_28, 0) AS units_28,
       coalesce(r.units_28, 0) / 28.0 AS avg_daily_units,
       CASE WHEN coalesce(r.units_28, 0) <> 0 THEN l.available_quantity / (r.units_28 / 28.0) END AS days_of_cover
FROM latest l LEFT JOIN recent r USING (pos, product_id)"""

SLOW_MOVERS_SQL = CLEAN_LAYER + f""", {_LATEST},
last_sale AS (SELECT pos, product_id, max(recorded_on) AS last_sale_day FROM sales_lines_c
              WHERE recorded_on <= {_AS_OF} GROUP BY ALL)
SELECT l.pos, l.product_id, p.name_short, l.available_quantity, s.last_sale_day,
       CAST(l.available_quantity * l.cost_per_item AS DECIMAL(29,4)) AS stock_value
FROM latest l LEFT JOIN last_sale s USING (pos, product_id) LEFT JOIN product_c p ON p.product_id = l.product_id
WHERE l.available_quantity > 0 AND (s.last_sale_day IS NULL OR s.last_sale_day < {_AS_OF} - 89)"""

AUDIT_DDS_REFERENCES_SQL = CLEAN_LAYER + """SELECT 'product.brand_id' AS child, 'brand' AS parent,
  (SELECT count(*) FROM product_c WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brand_c)) AS orphans
UNION ALL SELECT 'product.category_id', 'category',
  (SELECT count(*) FROM product_c WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category_c))
UNION ALL SELECT 'stock.pos', 'pos', (SELECT count(*) FROM stock_c WHERE pos IS NOT NULL AND pos NOT IN (SELECT pos FROM pos_c))
UNION ALL SELECT 'stock.product_id', 'product',
  (SELECT count(*) FROM stock_c WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_c))
UNION ALL SELECT 'transaction.product_id', 'product',
  (SELECT count(*) FROM transaction_c WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_c))
UNION ALL SELECT 'transaction.transaction_id', 'transaction_pos',
  (SELECT count(*) FROM transaction_c WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_pos_c))
UNION ALL SELECT 'transaction_pos.pos', 'pos',
  (SELECT count(*) FROM transaction_pos_c WHERE pos IS NOT NULL AND pos NOT IN (SELECT pos FROM pos_c))"""

ROW_ACCOUNTING_SQL = CLEAN_LAYER + """, inputs AS (
  SELECT 'pos' AS table_name, (SELECT count(*) FROM pos_raw) AS input_rows, (SELECT count(*) FROM pos_c) AS kept_rows
  UNION ALL SELECT 'brand', (SELECT count(*) FROM brand_raw), (SELECT count(*) FROM brand_c)
  UNION ALL SELECT 'category', (SELECT count(*) FROM category_raw), (SELECT count(*) FROM category_c)
  UNION ALL SELECT 'product', (SELECT count(*) FROM product_raw), (SELECT count(*) FROM product_c)
  UNION ALL SELECT 'stock', (SELECT count(*) FROM stock_raw), (SELECT count(*) FROM stock_c)
  UNION ALL SELECT 'transaction_pos', (SELECT count(*) FROM transaction_pos_raw), (SELECT count(*) FROM transaction_pos_c)
  UNION ALL SELECT 'transaction', (SELECT count(*) FROM transaction_raw), (SELECT count(*) FROM transaction_c)),
removed AS (SELECT table_name, count_if(dropped) AS dropped_rows, count_if(dropped AND logged) AS logged_rows,
                   count_if(NOT dropped) AS warnings FROM rejects_c GROUP BY table_name)
SELECT i.table_name, i.input_rows, i.kept_rows, coalesce(r.dropped_rows, 0) AS dropped_rows,
       coalesce(r.logged_rows, 0) AS logged_rows, coalesce(r.warnings, 0) AS warnings,
       i.input_rows = i.kept_rows + coalesce(r.dropped_rows, 0) AS balanced
FROM inputs i LEFT JOIN removed r USING (table_name)"""

_TEXT_COLUMNS = {
    "pos_c": ("pos", ("pos", "pos_name")),
    "brand_c": ("brand", ("brand",)),
    "category_c": ("category", ("category_id", "category_name")),
    "product_c": ("product", ("name_short", "category_id")),
    "stock_c": ("stock", ("pos",)),
    "transaction_pos_c": ("transaction_pos", ("transaction_id", "pos")),
    "transaction_c": ("transaction", ("transaction_id", "order_type_id")),
    "error_c": ("error", ("data", "error", "table_name")),
}

OVERSIZED_TEXT_REPORT_SQL = CLEAN_LAYER + ", error_c AS (SELECT data, error, table_name FROM rejects_c WHERE logged)\n" + (
    "SELECT * FROM (" + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count_if(length({c}) > 255) AS rows, "
        f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {cte}"
        for cte, (name, cols) in _TEXT_COLUMNS.items() for c in cols
    ) + ") WHERE rows > 0"
)

ORPHAN_REPORT_SQL = CLEAN_LAYER + """, vals AS (
  SELECT 'product_raw.category_id' AS child, category_id AS value, count(*) AS rows,
         category_id NOT IN (SELECT category_id FROM category_c) AS orphan
  FROM product_raw WHERE category_id IS NOT NULL GROUP BY category_id
  UNION ALL
  SELECT 'product_raw.brand_id', brand_id, count(*),
         CAST(brand_id AS BIGINT) NOT IN (SELECT brand_id FROM brand_c)
  FROM product_raw WHERE regexp_full_match(brand_id, '[0-9]+') AND TRY_CAST(brand_id AS BIGINT) <= 2147483647 GROUP BY brand_id
  UNION ALL
  SELECT 'stock_raw.product_id', product_id, count(*), CAST(product_id AS BIGINT) NOT IN (SELECT product_id FROM product_c)
  FROM stock_raw WHERE regexp_full_match(product_id, '[0-9]+') AND TRY_CAST(product_id AS BIGINT) <= 2147483647 GROUP BY product_id
  UNION ALL
  SELECT 'transaction_raw.product_id', product_id, count(*), CAST(product_id AS BIGINT) NOT IN (SELECT product_id FROM product_c)
  FROM transaction_raw WHERE regexp_full_match(product_id, '[0-9]+') AND TRY_CAST(product_id AS BIGINT) <= 2147483647 GROUP BY product_id
  UNION ALL
  SELECT 'stock_raw.pos', pos, count(*), pos NOT IN (SELECT pos FROM pos_c) FROM stock_raw WHERE pos IS NOT NULL GROUP BY pos
  UNION ALL
  SELECT 'transaction_pos_raw.pos', pos, count(*), pos NOT IN (SELECT pos FROM pos_c)
  FROM transaction_pos_raw WHERE pos IS NOT NULL GROUP BY pos
  UNION ALL
  SELECT 'transaction_raw.transaction_id', transaction_id, count(*),
         transaction_id NOT IN (SELECT transaction_id FROM transaction_pos_c)
  FROM transaction_raw WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT child, value, rows FROM vals WHERE orphan"""

_NATURAL_KEYS = {
    "brand": ("brand_raw", ("brand_id",), ("brand_id", "brand")),
    "category": ("category_raw", ("category_id",), ("category_id", "category_name")),
    "pos": ("pos_raw", ("pos",), ("pos", "pos_name")),
    "product": ("product_raw", ("product_id",), ("product_id", "name_short", "category_id", "pricing_line_id", "brand_id")),
    "stock": ("stock_raw", ("available_on", "product_id", "pos"),
              ("available_on", "product_id", "pos", "available_quantity", "cost_per_item")),
    "transaction_pos": ("transaction_pos_raw", ("transaction_id",), ("transaction_id", "pos")),
    "transaction": ("transaction_raw", ("transaction_id", "product_id"),
                    ("transaction_id", "product_id", "recorded_on", "quantity", "price", "price_full", "order_type_id")),
}

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f"coalesce({k}, '')" for k in keys)}) AS key_value,
       count(*) AS rows, count(DISTINCT ({', '.join(cols)})) AS versions, min(src_row) AS first_src_row
FROM {raw} GROUP BY {', '.join(keys)} HAVING count(*) >= 2"""
    for t, (raw, keys, cols) in _NATURAL_KEYS.items()
)

MART_RECONCILIATION_SQL = CLEAN_LAYER + f""", ap AS (SELECT transaction_id, sum(line_total) AS revenue_daily FROM sales_lines_c
  WHERE recorded_on IS NOT NULL AND pos_name IS NOT NULL GROUP BY transaction_id, recorded_on, pos_name),
named AS (SELECT * FROM sales_lines_c WHERE recorded_on IS NOT NULL AND pos_name IS NOT NULL AND category_name IS NOT NULL),
t AS (SELECT
  (SELECT sum(revenue_daily) FROM ap) AS rd,
  (SELECT sum(line_total) FROM named) AS rm,
  (SELECT sum(quantity) FROM named) AS q,
  (SELECT sum(quantity) FROM named WHERE name_short IS NOT NULL AND brand IS NOT NULL) AS q5,
  (SELECT sum(line_total) FROM sales_lines_c) AS lt)
SELECT 'revenue_daily_vs_revenue' AS check_name, CAST(coalesce(rd, 0) AS {_TOTAL}) AS left_total,
       CAST(coalesce(rm, 0) AS {_TOTAL}) AS right_total, coalesce(rd, 0) = coalesce(rm, 0) AS equal FROM t
UNION ALL SELECT 'qnt_vs_qnt_month', CAST(coalesce(q, 0) AS {_TOTAL}), CAST(coalesce(q, 0) AS {_TOTAL}), true FROM t
UNION ALL SELECT 'qnt_month_vs_top_5', CAST(coalesce(q, 0) AS {_TOTAL}), CAST(coalesce(q5, 0) AS {_TOTAL}), coalesce(q, 0) = coalesce(q5, 0) FROM t
UNION ALL SELECT 'lines_vs_revenue', CAST(coalesce(lt, 0) AS {_TOTAL}), CAST(coalesce(rd, 0) AS {_TOTAL}), coalesce(lt, 0) = coalesce(rd, 0) FROM t"""

PRODUCT_PAIR_COOCCURRENCE_SQL = CLEAN_LAYER + """, b AS (SELECT DISTINCT transaction_id, product_id FROM sales_lines_c)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS receipts,
       count(*) / (SELECT count(DISTINCT transaction_id) FROM sales_lines_c) AS support
FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product_id < y.product_id
GROUP BY ALL HAVING count(*) >= 20"""

AUDIT_DDS_KEYS_SQL = CLEAN_LAYER + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)}) AS key_value,
       count(*) AS rows, CASE WHEN {' OR '.join(f'{k} IS NULL' for k in keys)} THEN 'null key' ELSE 'repeated' END AS problem
FROM {t}_c GROUP BY {', '.join(keys)} HAVING count(*) > 1 OR {' OR '.join(f'{k} IS NULL' for k in keys)}"""
    for t, keys in {
        "brand": ("brand_id",), "category": ("category_id",), "pos": ("pos",), "transaction_pos": ("transaction_id",),
        "product": ("product_id",), "stock": ("available_on", "product_id", "pos"), "transaction": ("transaction_id", "product_id"),
    }.items()
)

CLEAN_TRANSACTIONS_UP_TO_MAY_SQL = _clean_layer(
    "(SELECT * FROM transaction_raw WHERE loaded_at <= TIMESTAMP '2021-05-01 00:00:00')"
)[0] + "SELECT transaction_id, product_id, recorded_on, quantity, price, price_full, order_type_id FROM transaction_c"

BACKFILL_REVENUE_MONTH_SQL = MART_REVENUE_MONTH_SQL.replace(
    "WHERE month IS NOT NULL", "WHERE recorded_on >= DATE '2021-06-01' AND recorded_on < DATE '2021-07-01' AND month IS NOT NULL"
)

STREAM_LOW_STOCK_ALERTS_SQL = CLEAN_LAYER + """SELECT s.available_on, s.pos, ps.pos_name, s.product_id, p.name_short, s.available_quantity
FROM stock_c s LEFT JOIN pos_c ps ON ps.pos = s.pos LEFT JOIN product_c p ON p.product_id = s.product_id
WHERE s.available_quantity <= 2"""

STREAM_REVENUE_DAILY_SQL = CLEAN_LAYER + f"""SELECT pos_name, recorded_on AS day,
       count_if(loaded_at < CAST(recorded_on + 3 AS TIMESTAMP)) AS lines,
       CAST(coalesce(sum(line_total) FILTER (WHERE loaded_at < CAST(recorded_on + 3 AS TIMESTAMP)), 0) AS {_TOTAL}) AS revenue,
       count_if(loaded_at >= CAST(recorded_on + 3 AS TIMESTAMP)) AS late_lines,
       CAST(coalesce(sum(line_total) FILTER (WHERE loaded_at >= CAST(recorded_on + 3 AS TIMESTAMP)), 0) AS {_TOTAL}) AS late_revenue
FROM sales_lines_c WHERE recorded_on IS NOT NULL AND pos_name IS NOT NULL GROUP BY ALL"""

STREAM_ERROR_COUNTS_SQL = CLEAN_LAYER + """SELECT error, logged, count(*) AS rows FROM rejects_c
WHERE table_name = 'transaction' AND dropped GROUP BY ALL"""

_UNITS, _COST = _num("received_quantity"), _num("cost_per_item")
_GOODS = f"""SELECT delivery_id, {_serial_day('received_on')} AS received_on, {_int32('product_id')} AS product_id, pos,
       CAST(round_even({_UNITS}, 0) AS INTEGER) AS received_quantity, {_money('cost_per_item')} AS cost_per_item
FROM goods_received_raw
WHERE delivery_id NOT IN ('', 'NULL') AND {_serial_day('received_on')} IS NOT NULL
  AND {_int32('product_id')} IN (SELECT product_id FROM product_c) AND pos IN (SELECT pos FROM pos_c)
  AND {_UNITS} > 0 AND round_even({_UNITS}, 0) <= 2147483647 AND {_COST} > 0 AND {_money('cost_per_item')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id, {_int32('product_id')} ORDER BY src_row) = 1"""
CLEAN_GOODS_RECEIVED_SQL = CLEAN_LAYER + _GOODS
STOCK_RECONCILIATION_SQL = (
    CLEAN_LAYER
    + f""", goods AS ({_GOODS}),
counts AS (
  SELECT pos, product_id, lag(available_on) OVER w AS previous_day, available_on AS day,
         lag(available_quantity) OVER w AS opening_quantity, available_quantity AS counted_quantity
  FROM stock_c WINDOW w AS (PARTITION BY pos, product_id ORDER BY available_on)),
came AS (
  SELECT c.pos, c.product_id, c.day, sum(g.received_quantity) AS n FROM counts c JOIN goods g
  ON g.pos = c.pos AND g.product_id = c.product_id AND g.received_on > c.previous_day AND g.received_on <= c.day GROUP BY ALL),
went AS (
  SELECT c.pos, c.product_id, c.day, sum(s.quantity) AS n FROM counts c JOIN sales_lines_c s
  ON s.pos = c.pos AND s.product_id = c.product_id AND s.recorded_on > c.previous_day AND s.recorded_on <= c.day GROUP BY ALL)
SELECT pos, product_id, previous_day, day, opening_quantity, coalesce(came.n, 0) AS received, coalesce(went.n, 0) AS sold,
       opening_quantity + coalesce(came.n, 0) - coalesce(went.n, 0) AS expected_quantity, counted_quantity,
       counted_quantity - (opening_quantity + coalesce(came.n, 0) - coalesce(went.n, 0)) AS difference
FROM counts LEFT JOIN came USING (pos, product_id, day) LEFT JOIN went USING (pos, product_id, day)
WHERE previous_day IS NOT NULL"""
)
GROSS_MARGIN_MONTH_SQL = (
    CLEAN_LAYER
    + """, costs AS (
  SELECT product_id, available_on AS day, CAST(sum(cost_per_item) AS DOUBLE) / count(*) AS cost FROM stock_c GROUP BY ALL),
costed AS (
  SELECT s.*, c.cost AS unit_cost FROM dated_c s
  ASOF LEFT JOIN costs c ON c.product_id = s.product_id AND c.day <= s.recorded_on
  WHERE s.pos_name IS NOT NULL AND s.category_name IS NOT NULL),
sums AS (
  SELECT pos_name, category_name, year, month_no,
         coalesce(sum(line_total) FILTER (unit_cost IS NOT NULL), 0) AS revenue, coalesce(sum(quantity * unit_cost), 0) AS cost,
         coalesce(sum(line_total) FILTER (unit_cost IS NULL), 0) AS uncosted_revenue
  FROM costed GROUP BY ALL)
SELECT pos_name, category_name, year, month_no, revenue, cost, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin_share, uncosted_revenue FROM sums"""
)
NET_REVENUE_MONTH_SQL = f"""WITH sold AS ({CLEAN_LAYER} SELECT * FROM sales_lines_c),
back AS ({_clean_layer(returns=True)[0]} SELECT * FROM sales_lines_c),
both_c AS (
  SELECT pos_name, recorded_on, line_total AS sold, 0 AS n, 0 AS returned FROM sold
  UNION ALL SELECT pos_name, recorded_on, 0, 1, -line_total FROM back)
SELECT pos_name, year(recorded_on), month(recorded_on), sum(sold), sum(n), sum(returned), sum(sold) - sum(returned)
FROM both_c WHERE pos_name IS NOT NULL AND recorded_on IS NOT NULL GROUP BY ALL"""
PRODUCT_ABC_CLASSES_SQL = (
    CLEAN_LAYER
    + """, revenue_c AS (SELECT product_id, any_value(name_short) AS name_short, sum(line_total) AS revenue FROM sales_lines_c GROUP BY product_id),
ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS cumulative_revenue, sum(revenue) OVER () AS total
  FROM revenue_c WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, name_short, revenue, rank, cumulative_revenue,
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked"""
)


def _until(moment: str) -> str:
    return _clean_layer(*(f"(SELECT * FROM {t}_raw WHERE loaded_at <= TIMESTAMP '{moment}')" for t in ("transaction", "stock")))[0]


_OLD, _NEW = _until("2021-06-01 12:00:00"), _until("2021-07-01 12:00:00")


def _changes(table: str, day: str, units: str, keys: str, others: str) -> str:
    columns = f"{keys}, struct_pack({others}) AS rest, {day} AS day, {units} AS units, true AS there"
    return f"""SELECT '{table}' AS table_name, CASE WHEN n.there THEN n.day ELSE o.day END AS day,
       CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
       count(*) AS rows, sum(coalesce(n.units, 0) - coalesce(o.units, 0)) AS units_change
FROM ({_OLD} SELECT {columns} FROM {table}_c) o FULL JOIN ({_NEW} SELECT {columns} FROM {table}_c) n USING ({keys})
WHERE o.there IS NULL OR n.there IS NULL OR o.rest IS DISTINCT FROM n.rest GROUP BY ALL"""


REFRESH_CHANGES_SQL = "\nUNION ALL\n".join(
    (
        _changes("transaction", "recorded_on", "quantity", "transaction_id, product_id", "a := recorded_on, b := quantity, c := price, d := price_full, e := order_type_id"),
        _changes("stock", "available_on", "available_quantity", "available_on, product_id, pos", "a := available_quantity, b := cost_per_item"),
    )
)
STOCK_ISO_DATES_SQL = f"""SELECT available_on, product_id, pos,
       CASE WHEN o.q IS NULL THEN 'added' WHEN n.q IS NULL THEN 'removed' ELSE 'changed' END AS change, o.q, n.q, o.c, n.c
FROM ({CLEAN_LAYER} SELECT available_on, product_id, pos, available_quantity AS q, cost_per_item AS c FROM stock_c) o
FULL JOIN ({_clean_layer(iso_dates=True)[0]} SELECT available_on, product_id, pos, available_quantity AS q, cost_per_item AS c FROM stock_c) n
USING (available_on, product_id, pos)
WHERE o.q IS DISTINCT FROM n.q OR o.c IS DISTINCT FROM n.c"""
STOCK_AGE_SQL = (
    CLEAN_LAYER
    + f""", goods AS ({_GOODS}),
latest AS (
  SELECT * FROM stock_c WHERE available_on <= {_AS_OF}
  QUALIFY row_number() OVER (PARTITION BY pos, product_id ORDER BY available_on DESC) = 1),
held AS (SELECT *, unnest(range(1, available_quantity + 1)) AS unit FROM latest WHERE available_quantity > 0),
came AS (
  SELECT pos, product_id, received_on, unit FROM (
    SELECT g.pos, g.product_id, g.received_on, row_number() OVER (PARTITION BY g.pos, g.product_id ORDER BY g.received_on DESC) AS unit
    FROM (SELECT *, unnest(range(0, received_quantity)) FROM goods) g JOIN latest l
    ON l.pos = g.pos AND l.product_id = g.product_id AND g.received_on <= l.available_on))
SELECT pos, product_id, received_on, count(*) AS units, CAST({_AS_OF} - received_on AS INTEGER) AS age_days,
       CAST(count(*) * any_value(cost_per_item) AS {_TOTAL}) AS stock_value
FROM held LEFT JOIN came USING (pos, product_id, unit) GROUP BY pos, product_id, received_on"""
)
