import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordercraft import functions as fn


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_sales(spark):
    values = ["$1,234.50", "($5.00)", "n/a", "NaN", "-$12.00", "152.3", " 7 ", "", "Infinity", "1e3", "$", "--5", None, "5.", ".5"]
    expected = [1234.5, None, None, None, -12.0, 152.3, 7.0, None, None, 1000.0, None, None, None, None, None]
    assert _apply(spark, values, fn.clean_money) == expected


def test_clean_profit_strips_parentheses_without_negating(spark):
    values = ["$12.50", "($12.50)", "-$1,012.50", "n/a", "(-$3.00)", None]
    assert _apply(spark, values, fn.clean_profit) == [12.5, 12.5, -1012.5, None, -3.0, None]


def test_clean_profit_negate(spark):
    values = ["($12.50)", "$12.50", "-$3.00", "(-$3.00)", "(12.50", "((5))", " ( 4 ) ", None]
    got = _apply(spark, values, lambda c: fn.clean_profit(c, "negate"))
    assert got == [-12.5, 12.5, -3.0, 3.0, None, None, -4.0, None]


def test_clean_profit_rejects_unknown_mode():
    with pytest.raises(ValueError):
        fn.clean_profit("x", "flip")


def test_clean_discount_always_divides(spark):
    values = ["20%", "20", "20.5%", "0.2", "0%", "n/a", None]
    got = _apply(spark, values, fn.clean_discount)
    assert got[5:] == [None, None]
    assert got[:5] == pytest.approx([0.2, 0.2, 0.205, 0.002, 0.0])


def test_clean_discount_percent_sign_mode(spark):
    got = _apply(spark, ["20%", "0.2"], lambda c: fn.clean_discount(c, "percent_sign"))
    assert got == [0.2, 0.2]


def test_clean_quantity(spark):
    values = ["3", "3.7", "-3.7", "0", "two", "1 box", "9999999999", "2147483647.9", None]
    assert _apply(spark, values, fn.clean_quantity) == [3, 3, -3, 0, None, None, None, 2147483647, None]


def test_parse_order_date(spark):
    values = ["01/05/2020", "1/5/2020", "02/29/2024", "02/30/2020", "2025-08-25", "1/5/2020 10:00", "1/5/20", "13/01/2020", " 1/5/2020", None]
    d = dt.date
    expected = [d(2020, 1, 5), d(2020, 1, 5), d(2024, 2, 29), None, None, None, None, None, None, None]
    assert _apply(spark, values, fn.parse_order_date) == expected


def test_parse_order_date_extra_formats(spark):
    got = _apply(spark, ["2025-08-25", "1/5/2020"], lambda c: fn.parse_order_date(c, ("yyyy-MM-dd",)))
    assert got == [dt.date(2025, 8, 25), dt.date(2020, 1, 5)]


def test_parse_ship_date(spark):
    values = ["05-Jan-21", "5-JAN-21", "29-Feb-96", "29-Feb-21", "01/05/2021", "2026-01-05", "5-jan-49", "5-jan-50", "5-Jnu-21", None]
    d = dt.date
    expected = [d(2021, 1, 5), d(2021, 1, 5), d(1996, 2, 29), None, None, None, d(2049, 1, 5), d(1950, 1, 5), None, None]
    assert _apply(spark, values, fn.parse_ship_date) == expected


def test_whole_number(spark):
    assert _apply(spark, ["12", " 7", "1.0", "x", None], fn.parse_whole_number) == [12, 7, None, None, None]


def test_money_sum_is_exact_and_skips_nan(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (float("nan"),), (None,)], "x double")
    assert df.agg(fn.money_sum("x")).first()[0] == 0.3
    empty = spark.createDataFrame([], "x double")
    assert empty.agg(fn.money_sum("x")).first()[0] is None
