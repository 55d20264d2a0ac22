"""Exact order statistics with bounded memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of its
input in one buffer, which does not scale; ``percentile_approx`` scales but its
answer can change with the partitioning.  Here the value at a given rank is
found exactly by histogram refinement: each pass counts rows per bucket of the
current value range (at most ``buckets`` groups, partially aggregated per
task), keeps the bucket that holds the rank, and narrows the range to it.
Values in one bucket are re-bucketed between their own minimum and maximum, so
every pass strictly shrinks the candidate set; a few passes reach a single
value.  Results depend only on the multiset of values.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 65536


def _bucket(x: Column, lo: float, hi: float, buckets: int) -> Column:
    width = (hi - lo) / buckets
    raw = F.floor((x - F.lit(lo)) / F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1)).cast("int")


def stats_columns(column: str) -> list[Column]:
    """Count, minimum and maximum of a column's non-NULL values, for ``stats``."""
    x = F.col(column)
    return [F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")]


def value_at_rank(
    df: DataFrame, column: str, rank, buckets: int = DEFAULT_BUCKETS, stats: dict | None = None
) -> float | None:
    """The ``rank``-th smallest non-NULL value (0-based) of ``column``.

    ``rank`` may be a function of the value count, resolved after the first
    pass; None when there is no value.  ``stats`` (from :func:`stats_columns`,
    for example observed while the column was written) saves that pass.
    """
    x = F.col(column)
    rows = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    if stats is None:
        stats = rows.agg(*stats_columns("x")).first()
    if stats["n"] == 0:
        return None
    if callable(rank):
        rank = rank(stats["n"])
    if rank < 0 or rank >= stats["n"]:
        raise ValueError(f"rank {rank} outside 0..{stats['n'] - 1}")
    lo, hi = stats["lo"], stats["hi"]
    cond = F.lit(True)
    remaining = rank
    while lo < hi:
        b = _bucket(F.col("x"), lo, hi, buckets)
        hist = (
            rows.filter(cond)
            .groupBy(b.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .orderBy("b")
            .collect()
        )
        for h in hist:
            if remaining < h["c"]:
                cond = cond & (b == F.lit(h["b"]))
                lo, hi = h["lo"], h["hi"]
                break
            remaining -= h["c"]
        else:
            raise RuntimeError("rank not found; the input changed between passes")
    return lo


def exact_percentile(df: DataFrame, column: str, q: float, buckets: int = DEFAULT_BUCKETS) -> float | None:
    """Exact percentile with linear interpolation, as Spark's ``percentile`` defines it.

    NULL values are ignored; None when there is no value.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    x = F.col(column)
    n = df.filter(x.isNotNull()).count()
    if n == 0:
        return None
    position = q * (n - 1)
    lower, upper = math.floor(position), math.ceil(position)
    low_value = value_at_rank(df, column, lower, buckets)
    if upper == lower:
        return low_value
    probe = df.agg(
        F.count_if(x <= F.lit(low_value)).alias("le"),
        F.min(F.when(x > F.lit(low_value), x)).alias("next"),
    ).first()
    high_value = low_value if upper < probe["le"] else probe["next"]
    return (upper - position) * low_value + (position - lower) * high_value


def nearest_rank_percentile(
    df: DataFrame, column: str, q: float, buckets: int = DEFAULT_BUCKETS, stats: dict | None = None
) -> float | None:
    """The smallest value with at least a share ``q`` of the values at or below it.

    Unlike the interpolated percentile, at most ``1 - q`` of the values lie
    strictly above it, whatever the row count.
    """
    if not 0.0 < q <= 1.0:
        raise ValueError("q must lie in (0, 1]")
    share = Fraction(q).limit_denominator(10**9)
    return value_at_rank(df, column, lambda n: max(math.ceil(share * n) - 1, 0), buckets, stats)
