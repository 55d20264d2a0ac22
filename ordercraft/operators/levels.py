"""When a branch's monthly sales moved to a new lasting level."""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions import money_sum, zero_if_null

SHORTEST = 3


def _spreads(totals: list[float], start: int) -> Iterator[float]:
    """Sum of distances to the median of totals[start:end], for each end after ``start``."""
    low, high, below, above = [], [], 0.0, 0.0
    for value in totals[start:]:
        # two heaps hold the lower and the upper half, the lower one at most one value longer
        if len(low) == len(high):
            moved = heappushpop(high, value)
            above += value - moved
            below += moved
            heappush(low, -moved)
        else:
            moved = -heappushpop(low, -value)
            below += value - moved
            above += moved
            heappush(high, moved)
        yield above - below + (-low[0] if len(low) > len(high) else 0.0)


def level_starts(totals: list[float]) -> list[int]:
    """Where the levels of a series begin.

    Levels last at least three months; a shorter series is one level.  The cut makes the
    distances to each level's median, plus a price for every further level, smallest.  The
    price is the mean change from month to month times the logarithm of the length.  Of
    sums equal to nine digits the fewest levels win, then the earliest second one, and so on.
    """
    n = len(totals)
    if n < 2 * SHORTEST:
        return [0]
    price = sum(abs(b - a) for a, b in zip(totals, totals[1:])) / (n - 1) * math.log(n)
    spreads = [dict(enumerate(_spreads(totals, start), start + 1)) for start in range(n)]
    # rest[start]: by number of levels from there to the end, the smallest sum
    rest: list[dict[int, float]] = [{} for _ in range(n)] + [{0: 0.0}]

    def sums(start: int, levels: int) -> Iterator[tuple[int, float]]:
        """(end of the first level, smallest sum) for each way to begin, earliest end first."""
        for end in range(start + SHORTEST, n + 1):
            if levels - 1 in rest[end]:
                yield end, spreads[start][end] + (price if levels > 1 else 0.0) + rest[end][levels - 1]

    for start in range(n - SHORTEST, -1, -1):
        for levels in range(1, (n - start) // SHORTEST + 1):
            rest[start][levels] = min(total for _, total in sums(start, levels))
    least = min(rest[0].values())

    def smallest(total: float) -> bool:
        return math.isclose(total, least, rel_tol=1e-9, abs_tol=1e-9)

    levels = min(count for count, total in rest[0].items() if smallest(total))
    starts, spent = [0], 0.0
    for left in range(levels, 1, -1):
        end, total = next((end, total) for end, total in sums(starts[-1], left) if smallest(spent + total))
        spent += total - rest[end][left - 1]
        starts.append(end)
    return starts


def _state_levels(series: pd.DataFrame) -> pd.DataFrame:
    """One row per level of one state's monthly totals; months without lines total 0."""
    first, running = int(series["month"].min()), int(series["running"].iloc[0])
    totals = series.set_index("month")["sales"].reindex(range(first, running), fill_value=0.0)
    starts = level_starts(totals.tolist())
    label = lambda month: f"{(month - 1) // 12:04d}-{(month - 1) % 12 + 1:02d}"
    return pd.DataFrame([
        (series["state"].iloc[0], at, label(first + start), label(first + end - 1), end - start, totals.iloc[start:end].median())
        for at, (start, end) in enumerate(zip(starts, [*starts[1:], len(totals)]), 1)
    ])


def branch_level_shifts(lines: DataFrame) -> DataFrame:
    """Levels of each state's monthly sales, from its first month to the last complete one.

    The month of the latest order is still running and left out.  Lines are summed per
    state and month first, so a state's task holds one number per month, however many
    lines it has.
    """
    month = F.year("order_date") * 12 + F.month("order_date")
    monthly = lines.groupBy("state", month.alias("month")).agg(zero_if_null(money_sum("sales")).alias("sales")).where("month is not null")
    latest = monthly.agg(F.max("month").alias("running"))
    return monthly.join(F.broadcast(latest), F.col("month") < F.col("running")).groupBy("state").applyInPandas(
        _state_levels, "state string, level int, first_month string, last_month string, months int, median_sales double"
    )
