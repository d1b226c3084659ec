"""Parsing and rendering expressions on hand-picked odd text."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tillroll.functions import text


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_number_accepts_signed_decimals_with_exponent(spark):
    values = ["1e3", " 3", "3 ", "-2.5", "007", "+4", "1,5", "NaN", "", None, "1 200.00", "x12", "5.", ".5", "\t9\n"]
    got = _eval(spark, values, text.number_value)
    assert got == [1000.0, 3.0, 3.0, -2.5, 7.0, 4.0, None, None, None, None, None, None, None, None, 9.0]


def test_int32_range_and_integer_text(spark):
    values = ["2147483647", "2147483648", "-2147483648", "1.5", "1e3", " 42 ", "99999999999", "0245"]
    assert _eval(spark, values, text.int32_value) == [2147483647, None, -2147483648, None, None, 42, None, 245]


def test_digits_rejects_trailing_newline(spark):
    assert _eval(spark, ["123", "123\n", "", None, "12a"], text.is_digits) == [True, False, False, False, False]


def test_serial_day(spark):
    got = _eval(spark, ["44377", "0", "44377.0", "-1", "2021-06-30", "99999999"], text.serial_day)
    assert got == [dt.date(2021, 6, 30), dt.date(1899, 12, 30), None, None, None, None]


def test_sale_date_requires_real_dates_and_times(spark):
    values = [
        "2021-06-30 10:15:00",
        "2021-06-30",
        "2021-06-30T10:15:00.123",
        "2021-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "2021-06-30 24:00:00",
        "30.06.2021 10:15",
        "soon",
        "2021-06-30 10:15",
    ]
    got = _eval(spark, values, text.sale_date)
    d = dt.date(2021, 6, 30)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_sale_hour_only_with_time(spark):
    assert _eval(spark, ["2021-06-30 07:05:00", "2021-06-30", None], text.sale_hour) == [7, None, None]


def test_money_keeps_four_decimals(spark):
    got = _eval(spark, ["12.5", "1e3", "12,50", "0.00001"], text.money_value)
    assert got == [decimal.Decimal("12.5000"), decimal.Decimal("1000.0000"), None, decimal.Decimal("0.0000")]


def test_rounding_is_half_to_even(spark):
    got = _eval(spark, ["2.5", "3.5", "0.5", "1.4999"], lambda c: text.rounded_int(text.number_value(c)))
    assert got == [2, 4, 0, 1]


def test_default_label_and_render(spark):
    got = _eval(spark, ["", "NULL", None, "x"], lambda c: text.default_label(c, "Не определено"))
    assert got == ["Не определено", "Не определено", None, "x"]
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    assert df.select(text.render_row(["x", "y", "z"])).first()[0] == "a None 3"


def test_month_name_is_null_for_null_day(spark):
    df = spark.createDataFrame([(dt.date(2021, 6, 1),), (None,)], "d date")
    names = ("Январь", "Февраль", "Март", "Апрель", "Май", "Июнь", "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь")
    assert [r[0] for r in df.select(text.month_name("d", names)).collect()] == ["Июнь", None]


def test_typed_values_in_the_error_log(spark):
    times = ["2021-06-30 14:05:00", "2021-06-30", "2021-06-30T14:05:00.120", "2021-06-30 14:05:00.000", "2021-06-30 14:05:00.1234567", "", None]
    assert _eval(spark, times, text.sale_time_text) == [
        "2021-06-30 14:05:00", "2021-06-30 00:00:00", "2021-06-30 14:05:00.120000", "2021-06-30 14:05:00", "2021-06-30 14:05:00.123456", "NaT", "NaT",
    ]
    money = _eval(spark, ["5", "12.25", "100.1000", "0.0001", "1200", "10.05"], lambda c: text.money_text(text.money_value(c)))
    assert money == ["5.0", "12.25", "100.1", "0.0001", "1200.0", "10.05"]
    assert _eval(spark, ["44377"], lambda c: text.day_text(text.serial_day(c))) == ["2021-06-30 00:00:00"]
