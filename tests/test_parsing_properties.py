"""Parsers against a plain-Python statement of their grammar, on generated text."""

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordercraft import functions as fn

NUMBER = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def py_decimal(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    return float(m.group(1)) if m else None


def py_money(text, remove="$,"):
    return None if text is None else py_decimal(text.translate({ord(c): None for c in remove}))


def py_order_date(text):
    m = text is not None and re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not m:
        return None
    month, day, year = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if not (1 <= month <= 12 and year >= 1) or not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    return dt.date(year, month, day)


def py_ship_date(text):
    m = text is not None and re.fullmatch(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})", text)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    day, month, yy = int(m.group(1)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(3))
    year = 2000 + yy if yy < 50 else 1900 + yy
    if not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    return dt.date(year, month, day)


# Untidy money text: digits, separators, signs, symbols, words and spaces.
money_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789$,.-+()eE %\tnaNIfity", max_size=12),
    st.builds(lambda a, b: f"${a:,}.{b:02d}", st.integers(0, 10**7), st.integers(0, 99)),
)
order_dates = st.one_of(
    st.none(),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 14), st.integers(0, 33), st.integers(1, 2999)),
    st.text(alphabet="0123456789/- :", max_size=12),
)
ship_dates = st.one_of(
    st.none(),
    st.builds(lambda d, m, y: f"{d}-{m}-{y:02d}", st.integers(0, 32),
              st.sampled_from(MONTHS + ["JAN", "Feb", "xyz", "Sept"]), st.integers(0, 99)),
    st.text(alphabet="0123456789-JanFebDec ", max_size=10),
)

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@SETTINGS
@given(st.lists(money_text, min_size=1, max_size=40))
def test_money_matches_grammar(spark, values):
    got = _spark_values(spark, values, fn.clean_money)
    assert got == [py_money(v) for v in values]


@SETTINGS
@given(st.lists(order_dates, min_size=1, max_size=40))
def test_order_dates_match_calendar(spark, values):
    assert _spark_values(spark, values, fn.parse_order_date) == [py_order_date(v) for v in values]


@SETTINGS
@given(st.lists(ship_dates, min_size=1, max_size=40))
def test_ship_dates_match_calendar(spark, values):
    assert _spark_values(spark, values, fn.parse_ship_date) == [py_ship_date(v) for v in values]
