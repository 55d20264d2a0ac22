"""Display formatting of dashboard figures: the last step, after every sum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_money(c: Column | str, digits: int = 2) -> Column:
    """``1234.5`` as ``$1,234.50`` and ``-3`` as ``-$3.00``; rounds half away from zero."""
    value = F.round(_col(c), digits)
    text = F.format_number(F.abs(value), digits)
    return F.when(value < 0, F.concat(F.lit("-$"), text)).otherwise(F.concat(F.lit("$"), text))


def format_percent(c: Column | str, digits: int = 1) -> Column:
    """``12.345`` as ``12.3%``."""
    return F.concat(F.format_number(F.round(_col(c), digits), digits), F.lit("%"))
