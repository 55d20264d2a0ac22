"""The incremental refresh: right table, right list of changes, untouched months."""

import datetime as dt
import os
from collections import Counter

from ordercraft.plans import changes
from ordercraft.plans.changes import MonthlyLines, refresh_changed_lines
from ordercraft.schema import ORDER_LINE_COLUMNS, TYPED_SCHEMA


def line(month, **values):
    values = {"order_date": dt.date(2026, month, 3), **values}
    return tuple(values.get(c) for c in ORDER_LINE_COLUMNS)


def files(path):
    return {f"{at}/{f}" for at, _, found in os.walk(path) for f in found if f.endswith(".parquet")}


def test_only_changed_months_are_written(spark, workdir):
    same = [line(1, sales=1.0), line(1, sales=1.0), line(1, profit=float("nan")), line(1, city="a")]
    before = same + [line(2, city="a"), line(2, sales=2.0), line(3, sales=3.0), line(4, state="x")]
    after = same + [line(2, state="a"), line(2, sales=2.0), line(2, sales=2.0), line(4, state="x"), line(5, quantity=1)]
    after[2] = line(1)
    table = MonthlyLines(f"{workdir}/sales_data")
    table.write(spark.createDataFrame(before, TYPED_SCHEMA))
    old = files(table.path)
    accepted = spark.createDataFrame(after, TYPED_SCHEMA)
    changes = {tuple(r) for r in refresh_changed_lines(spark, table, accepted).collect()}
    assert changes == {
        (*line(2, city="a"), 1, 0), (*line(2, state="a"), 0, 1), (*line(2, sales=2.0), 1, 2),
        (*line(3, sales=3.0), 1, 0), (*line(5, quantity=1), 0, 1),
    }
    kept = {f for f in old if "2026-01" in f or "2026-04" in f}
    assert old & files(table.path) == kept and kept
    stored = table.read(spark).select(*ORDER_LINE_COLUMNS).collect()
    clean = lambda rows: Counter(tuple(None if v != v else v for v in r) for r in rows)
    assert clean(stored) == clean(after)
    now = files(table.path)
    assert refresh_changed_lines(spark, table, accepted).count() == 0 and files(table.path) == now


def test_table_emptied_and_filled(spark, workdir):
    table, none = MonthlyLines(f"{workdir}/t"), spark.createDataFrame([], TYPED_SCHEMA)
    some = spark.createDataFrame([line(1), line(2, order_date=None)], TYPED_SCHEMA)
    table.write(none)
    assert refresh_changed_lines(spark, table, some).count() == 2 and table.read(spark).count() == 2
    assert refresh_changed_lines(spark, table, none).count() == 2 and table.read(spark).count() == 0


def test_months_without_changes_are_not_copied(spark, workdir, monkeypatch):
    copied, write = [], MonthlyLines.write
    monkeypatch.setattr(changes, "staged", lambda lines, job: copied.append(lines.collect()) or lines.localCheckpoint())
    monkeypatch.setattr(MonthlyLines, "write", lambda table, lines: copied.append(lines.collect()) or write(table, lines))
    table = MonthlyLines(f"{workdir}/t")
    write(table, spark.createDataFrame([line(1), line(2)], TYPED_SCHEMA))
    refresh_changed_lines(spark, table, spark.createDataFrame([line(1), line(2, city="a")], TYPED_SCHEMA))
    assert copied and all(r["order_date"].month == 2 for rows in copied for r in rows)
