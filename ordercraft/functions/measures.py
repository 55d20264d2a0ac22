"""Expressions for aggregating measures the same way on every partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sums of money run in exact decimal arithmetic, so that equal totals tie whatever the
# order in which partitions are combined.  What the decimal cannot hold, amounts of 1e15
# and more and digits beyond the tenth place, is summed beside it as double.
EXACT = DecimalType(25, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def exact_part(c: Column | str) -> Column:
    """The part of an amount that a decimal sum holds exactly; NULL and NaN are NULL."""
    amount = nan_to_null(c)
    return F.when(amount.isNotNull(), F.coalesce(amount.try_cast(EXACT), F.lit(0).cast(EXACT)))


def rest_part(c: Column | str) -> Column:
    """What :func:`exact_part` leaves of an amount: zero for ordinary money."""
    return nan_to_null(c) - exact_part(c).cast("double")


def money_sum(c: Column | str) -> Column:
    """Sum of a double measure, NaN skipped like NULL, exact for ordinary amounts.

    NULL when no row has a value; wrap in :func:`zero_if_null` for "0 over none".
    """
    return F.sum(exact_part(c)).cast("double") + F.sum(rest_part(c))


def money_partials(c: str, name: str) -> list[Column]:
    """Both parts of a sum as columns ``name`` and ``name_rest``, for a later merge."""
    return [F.sum(exact_part(c)).alias(name), F.sum(rest_part(c)).alias(f"{name}_rest")]


def merged_money(name: str) -> Column:
    """Sum of the partial sums that :func:`money_partials` named ``name``."""
    return F.sum(name).cast("double") + F.sum(f"{name}_rest")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` when the denominator is positive, else 0."""
    return F.when(denominator > 0, F.lit(scale) * numerator / denominator).otherwise(F.lit(0.0))


def month_key(d: Column | str) -> Column:
    """Calendar month of a date as ``YYYY-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")


def null_last_key(*cols: Column | str) -> Column:
    """Struct that orders ascending by ``cols`` with NULLs after every value.

    ``min`` over it picks the first row by those columns, whatever the NULLs.
    """
    fields = []
    for i, c in enumerate(cols):
        col = _col(c)
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)


def first_by(value: Column | str, *keys: Column | str, where: Column | None = None) -> Column:
    """Aggregate: ``value`` of the row that is smallest by ``keys`` (NULLs last).

    ``where`` restricts the candidate rows; NULL when no row qualifies.

    Ties on the keys resolve by ``value`` itself, so the result is the same on
    every partitioning.  It is an ordinary ``min``, so partial aggregation
    applies and a hot group never gathers in one task.
    """
    val = _col(value)
    item = F.struct(null_last_key(*keys).alias("k"), val.isNull().alias("n"), val.alias("v"))
    if where is not None:
        item = F.when(where, item)
    return F.min(item)["v"]
