"""Parsers for the untidy text of delivered order lines.

All of them are plain Spark SQL expressions (regular expressions, ``translate``
and ``try_cast``), so they stay inside whole-stage code generation and work the
same in batch and streaming plans.  Unreadable text always becomes NULL; no
parser raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a number.
_WS = r"[ \t\n\x0B\f\r]*"
# A signed decimal number: digits, optional point and fraction, optional exponent.
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = "^" + _WS + "(" + _NUMBER + ")" + _WS + r"\z"
WHOLE_NUMBER_PATTERN = "^" + _WS + "([+-]?[0-9]+)" + _WS + r"\z"
# An accounting loss: one parenthesis first and one last around the number.
PARENTHESISED_PATTERN = "^" + _WS + r"\(([^()]*)\)" + _WS + r"\z"
# Order dates: month/day/four-digit year, one or two digits for month and day.
ORDER_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# ISO dates as the order simulator writes them.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Ship dates: day-month abbreviation-two-digit year.
SHIP_DATE_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z"
# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
# Two-digit years below this pivot are read as 20yy, the rest as 19yy.
CENTURY_PIVOT = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is exactly a signed decimal number, else NULL.

    ``NaN``, ``Infinity``, words, stray symbols and empty text are all NULL,
    unlike a bare cast, which accepts some of them.
    """
    digits = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Text to bigint when it is exactly a signed whole number, else NULL."""
    digits = F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def clean_money(c: Column | str, remove: str = "$,") -> Column:
    """Money text such as ``$1,234.50`` to double, after deleting ``remove``."""
    return parse_decimal(F.translate(_col(c), remove, ""))


def clean_profit(c: Column | str, parens: str = "strip") -> Column:
    """Profit money text to double.

    ``parens='strip'`` deletes parentheses and keeps the sign, so ``($12.50)``
    reads as 12.5 (the load's default rule).  ``parens='negate'`` reads a
    parenthesised amount as a loss, so ``($12.50)`` is -12.5.
    """
    if parens == "strip":
        return clean_money(c, "$,()")
    if parens != "negate":
        raise ValueError(f"parens must be 'strip' or 'negate', not {parens!r}")
    text = F.translate(_col(c), "$,", "")
    inner = F.regexp_extract(text, PARENTHESISED_PATTERN, 1)
    is_wrapped = text.rlike(PARENTHESISED_PATTERN)
    return F.when(is_wrapped, -parse_decimal(inner)).otherwise(parse_decimal(text))


def clean_discount(c: Column | str, divide: str = "always") -> Column:
    """Discount text to a fraction.

    ``divide='always'`` deletes ``%`` and divides by 100 whether or not the
    sign was there (``20`` and ``20%`` are 0.2, ``0.2`` is 0.002).
    ``divide='percent_sign'`` divides only text that carried a ``%``.
    """
    col = _col(c)
    value = parse_decimal(F.translate(col, "%", ""))
    if divide == "always":
        return value / F.lit(100.0)
    if divide != "percent_sign":
        raise ValueError(f"divide must be 'always' or 'percent_sign', not {divide!r}")
    return F.when(col.contains("%"), value / F.lit(100.0)).otherwise(value)


def clean_quantity(c: Column | str) -> Column:
    """Quantity text to int, dropping any fraction toward zero; NULL outside int range."""
    return parse_decimal(c).try_cast("int")


def parse_order_date(c: Column | str, extra_formats: tuple[str, ...] = ()) -> Column:
    """``M/d/yyyy`` text (one or two digit month and day) to a real date, else NULL.

    ``extra_formats`` are further datetime patterns tried in order when the main
    form does not match, for feeds that write another layout.
    """
    col = _col(c)
    month_day = F.translate(F.substring_index(col, "/", 2), "/", "-")
    # the cast reads yyyy-M-d, many times faster than a datetime pattern does
    iso = F.concat(F.substring(col, -4, 4), F.lit("-"), month_day)
    parsed = F.when(col.rlike(ORDER_DATE_PATTERN), iso.try_cast("date"))
    if not extra_formats:
        return parsed
    return F.coalesce(parsed, *[F.try_to_date(col, f) for f in extra_formats])


def parse_ship_date(c: Column | str) -> Column:
    """``d-MMM-yy`` text to a date; the month name in any case; yy < 50 is 20yy."""
    col = _col(c)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(months, F.lower(F.substring(col, -6, 3)))
    yy = F.substring(col, -2, 2)
    century = F.when(yy < F.lit(f"{CENTURY_PIVOT:02}"), F.lit("20")).otherwise(F.lit("19"))
    iso = F.concat(century, yy, F.lit("-"), month.cast("string"), F.lit("-"), F.substring_index(col, "-", 1))
    return F.when(col.rlike(SHIP_DATE_PATTERN), iso.try_cast("date"))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text (exactly that shape) to a real date, else NULL."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))
