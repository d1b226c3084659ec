"""Column expressions that parse and render the raw text fields.

All of them are built-in Spark expressions (no Python UDFs), so they run inside
whole-stage code generation.  Every parse is guarded by a regular expression and
uses ``try_cast``, so malformed text gives NULL instead of failing under ANSI mode.
A parse names its column as few times as it can, because filters evaluate every
mention anew; casts ignore surrounding white space by themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import SERIAL_DAY_ZERO

# \A and \z anchor the whole string; '$' would also accept a trailing newline.
DIGITS = r"\A[0-9]+\z"
# Optional sign, digits, optional decimal part, optional exponent, surrounding
# white space ignored.  'NaN', '1,5', '1 200' and '' are not numbers.
NUMBER = r"\A\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"
INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
# yyyy-MM-dd, optionally followed by ' ' or 'T' and a valid HH:mm:ss with an optional fraction.
SALE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
# Largest day number that still gives a valid date (9999-12-31).
MAX_SERIAL_DAY = (dt.date(9999, 12, 31) - SERIAL_DAY_ZERO).days


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: str | Column) -> Column:
    """True for a non-empty run of ASCII digits; NULL text gives False."""
    return F.coalesce(col(c).rlike(DIGITS), F.lit(False))


def is_number(c: str | Column) -> Column:
    return F.coalesce(col(c).rlike(NUMBER), F.lit(False))


def number_value(c: str | Column) -> Column:
    """The numeric value of text that is a number, else NULL."""
    return F.when(is_number(c), col(c).try_cast("double"))


def int32_value(c: str | Column) -> Column:
    """The value of text that is an integer within 32 bits, else NULL."""
    return F.when(col(c).rlike(INTEGER), col(c).try_cast("int"))


def money_value(c: str | Column) -> Column:
    """Text that is a number, kept to four decimals; NULL if not a number or too large."""
    return F.when(is_number(c), col(c).try_cast("decimal(18,4)"))


def rounded_int(value: Column) -> Column:
    """A number rounded half to even (2.5 to 2, 3.5 to 4) as a 32-bit int; NULL when out of range."""
    r = F.bround(value)
    return F.when(r.between(INT32_MIN, INT32_MAX), r.cast("int"))


def serial_day(c: str | Column) -> Column:
    """Spreadsheet day number (a digit run) as a date: 1899-12-30 plus n days."""
    n = F.when(is_digits(c), col(c).try_cast("bigint"))
    return F.when(
        n <= MAX_SERIAL_DAY, F.date_add(F.lit(SERIAL_DAY_ZERO), n.cast("int"))
    )


def sale_date(c: str | Column) -> Column:
    """Date of a sale time written yyyy-MM-dd[( |T)HH:mm:ss[.fff]]; NULL when it is not one.

    The calendar date must exist and the time of day must be valid.
    """
    c = col(c)
    return F.when(c.rlike(SALE_TIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def sale_hour(c: str | Column) -> Column:
    """Hour written in a valid sale time, NULL when the text has no time of day."""
    c = col(c)
    return F.when(c.rlike(SALE_TIME), F.substring(c, 12, 2).try_cast("int"))


def default_label(c: str | Column, label: str) -> Column:
    """'' and 'NULL' become the label; SQL NULL and everything else stay."""
    c = col(c)
    return F.when(c.isin("", "NULL"), F.lit(label)).otherwise(c)


def month_name(day: str | Column, names: Sequence[str]) -> Column:
    """Name of the day's month from a list of twelve names; NULL for a NULL day."""
    day = col(day)
    return F.when(day.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), F.month(day)))


def sale_time_text(c: str | Column) -> Column:
    """A sale time as ``yyyy-MM-dd HH:mm:ss``, then six digits of a fraction unless it is zero; 'NaT' if missing."""
    c = col(c)
    clock = F.coalesce(F.nullif(F.substring(c, 12, 8), F.lit("")), F.lit("00:00:00"))
    fraction = F.rpad(F.substring(F.regexp_extract(c, r"\.([0-9]+)", 1), 1, 6), 6, "0")
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), clock, F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(""))
    return F.when(sale_date(c).isNotNull(), text).otherwise("NaT")


def day_text(c: str | Column) -> Column:
    """A date as the midnight that starts it."""
    return F.date_format(col(c), "yyyy-MM-dd 00:00:00")


def money_text(c: str | Column) -> Column:
    """Money with one to four decimals and no needless zeros."""
    return F.regexp_replace(col(c).cast("string"), r"(\.[0-9]+?)0+$", "$1")


def render_row(columns: Iterable[str | Column]) -> Column:
    """Values joined by single spaces, NULL written 'None'."""
    return F.concat_ws(" ", *[F.coalesce(col(c).cast("string"), F.lit("None")) for c in columns])


def is_true(c: Column) -> Column:
    """A condition with NULL read as False."""
    return F.coalesce(c, F.lit(False))
