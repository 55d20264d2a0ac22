"""Levels against every possible cut, tiers against every possible grouping."""

import datetime as dt
import itertools
import math
import random
from statistics import mean, median

import numpy as np

from ordercraft.operators.levels import branch_level_shifts, level_starts
from ordercraft.operators.tiers import customer_tiers

LINE = "customer_id string, state string, order_date date, sales double"


def cuts(start, n):
    """Every list of level starts from ``start`` on, with three months or more each."""
    yield [start]
    for at in range(start + 3, n - 2):
        yield from ([start, *rest] for rest in cuts(at, n))


def cheapest_cut(totals):
    n = len(totals)
    price = mean(abs(a - b) for a, b in zip(totals, totals[1:])) * math.log(n) if n > 1 else 0

    def cost(starts):
        levels = [totals[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return sum(abs(x - median(level)) for level in levels for x in level) + price * (len(levels) - 1)

    return min(cuts(0, n), key=lambda starts: (float(f"{cost(starts):.9g}"), len(starts), starts))


def test_cheapest_cut_of_all():
    draw = random.Random(3)
    for n in [*range(1, 15)] * 8:
        totals = [float(draw.choice([0, 0, 5, 40]) + draw.randint(0, 3)) for _ in range(n)]
        assert level_starts(totals) == cheapest_cut(totals), totals
        assert level_starts([2 * t for t in totals]) == level_starts(totals)
    assert level_starts([7.0] * 30) == [0]


def test_running_month_left_out_and_empty_months_count(spark):
    rows = [("c", "x", dt.date(2025, m, 3), 10.0) for m in (1, 1, 3, 4)] + [("c", "x", dt.date(2025, m, 9), 900.0) for m in range(7, 13)]
    rows += [("c", None, dt.date(2025, 12, 1), float("nan")), ("c", "new", dt.date(2026, 1, 2), 5.0)]
    got = {tuple(r) for r in branch_level_shifts(spark.createDataFrame(rows, LINE)).collect()}
    assert got == {
        ("x", 1, "2025-01", "2025-06", 6, 5.0), ("x", 2, "2025-07", "2025-12", 6, 900.0), (None, 1, "2025-12", "2025-12", 1, 0.0),
    }
    assert branch_level_shifts(spark.createDataFrame([], LINE)).count() == 0


def squares(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))


def test_tiers_are_the_closest_groups(spark):
    draw = random.Random(8)
    rows = [
        (f"c{c}", None, dt.date(2026, 1, draw.randint(1, 28)), draw.choice([None, float("nan"), -3.0, 10.0 ** draw.randint(0, 4)]))
        for c in range(10) for _ in range(draw.choice([1, 2, 9]))
    ]
    got = customer_tiers(spark.createDataFrame(rows, LINE)).orderBy("customer_id").collect()
    assert len(got) == 10 and sum(r.purchases for r in got) == len(rows)
    points = np.array([(math.log1p(max(r.revenue, 0)), math.log(r.purchases), math.log1p(r.days_since)) for r in got])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    tiers = np.array([r.tier for r in got])
    assert set(tiers) == {"VIP", "Regular", "Occasional"}
    least = min(squares(points, np.array(groups)) for groups in itertools.product(range(3), repeat=10))
    assert squares(points, tiers) <= 1.01 * least
    revenue = [points[tiers == tier][:, 0].mean() for tier in ("VIP", "Regular", "Occasional")]
    assert revenue == sorted(revenue, reverse=True)


def test_few_different_customers(spark):
    day = dt.date(2026, 1, 1)
    rows = [(f"c{c}", None, day, 100.0 if c < 3 else 1.0) for c in range(7)]
    got = customer_tiers(spark.createDataFrame(rows, LINE)).collect()
    assert {(r.revenue, r.tier) for r in got} == {(100.0, "VIP"), (1.0, "Regular")}
    assert {r.tier for r in customer_tiers(spark.createDataFrame(rows[:3], LINE)).collect()} == {"VIP"}
    assert customer_tiers(spark.createDataFrame([], LINE)).count() == 0
