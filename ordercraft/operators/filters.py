"""Row filters of the load report, the model job and the dashboard.

Every filter is a predicate on stored columns, so Catalyst pushes it into the
Parquet scan; the month filter is written as a date range for that reason.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MONTH = re.compile(r"([0-9]{4})-(0[1-9]|1[0-2])")


def _is_set(value: str | None) -> bool:
    return value is not None and value != ""


def month_bounds(month: str) -> tuple[dt.date, dt.date] | None:
    """First and last day of ``YYYY-MM``, or None when not valid."""
    m = _MONTH.fullmatch(month)
    if not m:
        return None
    year, mon = int(m.group(1)), int(m.group(2))
    if year < 1:
        return None
    return dt.date(year, mon, 1), dt.date(year, mon, calendar.monthrange(year, mon)[1])


@dataclass(frozen=True)
class DashboardFilter:
    """The dashboard's filter choices; None or an empty string means all.

    Values match exactly (case, white space and Unicode count); a row whose
    filtered column is NULL fails that filter.  ``month`` is ``YYYY-MM``; a
    value that is not a valid month keeps no row.
    """

    category: str | None = None
    region: str | None = None
    segment: str | None = None
    month: str | None = None

    def condition(self, date_column: str = "order_date") -> Column:
        cond = F.lit(True)
        for name in ("category", "region", "segment"):
            value = getattr(self, name)
            if _is_set(value):
                cond = cond & (F.col(name) == F.lit(value))
        if _is_set(self.month):
            bounds = month_bounds(self.month)
            if bounds is None:
                return F.lit(False)
            start, end = bounds
            cond = cond & (F.col(date_column) >= F.lit(start)) & (F.col(date_column) <= F.lit(end))
        return cond

    def apply(self, df: DataFrame, date_column: str = "order_date") -> DataFrame:
        if not any(_is_set(getattr(self, n)) for n in ("category", "region", "segment", "month")):
            return df
        return df.filter(self.condition(date_column))


def filter_nulls(df: DataFrame, column: str, keep_missing: bool = True) -> DataFrame:
    """Rows whose ``column`` is missing (NULL, or NaN for floating point), or the rest."""
    col = F.col(column)
    missing = col.isNull()
    if dict(df.dtypes)[column] in ("double", "float"):
        missing = missing | F.isnan(col)
    return df.filter(missing if keep_missing else ~missing)


def filter_recent(df: DataFrame, as_of: dt.date | str, days: int = 7, date_column: str = "order_date") -> DataFrame:
    """Rows dated on or after ``as_of - days``; later dates, even future ones, stay."""
    return df.filter(F.col(date_column) >= F.date_sub(F.lit(as_of).cast("date"), days))


def filter_inliers(labelled: DataFrame, label_column: str = "anomaly") -> DataFrame:
    """Rows the anomaly detector did not flag (label other than -1)."""
    return labelled.filter(F.col(label_column) != -1)
