import hashlib
import os
import uuid

import pytest
from pyspark.errors import AnalysisException

from ordercraft.schema import ORDER_LINE_COLUMNS, RAW_SCHEMA
from ordercraft.sources.csv import append_order_csv, land_raw, read_order_csv

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _raw(spark, names):
    """Made-up raw lines whose product names need quoting."""
    rows = []
    for i, name in enumerate(names):
        values = {c: f"{c}-{i}" for c in ORDER_LINE_COLUMNS}
        values["product_name"] = name
        values["customer_name"] = None if i % 2 else f"  Zoë {i} "
        rows.append(tuple(values[c] for c in ORDER_LINE_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


TRICKY = ['Shelf 24" wide, birch', "", "plain", '"quoted"', "a,b,c", "ünïcödé ✓", "x" * 5000, None]


def test_csv_round_trip_keeps_every_value(spark, workdir):
    df = _raw(spark, TRICKY)
    append_order_csv(df, f"{workdir}/csv")
    back = read_order_csv(spark, f"{workdir}/csv")
    assert back.columns == list(ORDER_LINE_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_line_breaks_need_multiline(spark, workdir):
    df = _raw(spark, ["two\nlines", "ok"])
    append_order_csv(df, f"{workdir}/csv")
    assert sorted(read_order_csv(spark, f"{workdir}/csv", multiline=True).collect()) == sorted(df.collect())


def test_append_only_adds_files(spark, workdir):
    folder = f"{workdir}/csv"
    append_order_csv(_raw(spark, ["a", "b"]), folder)
    before = {f: hashlib.sha256(open(os.path.join(folder, f), "rb").read()).hexdigest()
              for f in os.listdir(folder) if f.endswith(".csv")}
    append_order_csv(_raw(spark, ["c"]), folder)
    after = [f for f in os.listdir(folder) if f.endswith(".csv")]
    for f, digest in before.items():
        assert hashlib.sha256(open(os.path.join(folder, f), "rb").read()).hexdigest() == digest
    for f in set(after) - set(before):
        with open(os.path.join(folder, f), encoding="utf-8") as fh:
            first = fh.readline().strip()
        assert first in ("", ",".join(ORDER_LINE_COLUMNS))
    assert read_order_csv(spark, folder).count() == 3


def test_missing_csv_fails(spark, workdir):
    with pytest.raises(AnalysisException):
        read_order_csv(spark, f"{workdir}/absent").count()


def test_land_raw_replaces_and_keeps_copy_on_missing_source(spark, workdir):
    append_order_csv(_raw(spark, ["a", "b"]), f"{workdir}/src")
    landed = land_raw(spark, f"{workdir}/src", f"{workdir}/raw")
    assert landed.count() == 2 and dict(landed.dtypes) == dict.fromkeys(ORDER_LINE_COLUMNS, "string")
    with pytest.raises(AnalysisException):
        land_raw(spark, f"{workdir}/nothing-here", f"{workdir}/raw")
    assert spark.read.parquet(f"{workdir}/raw").count() == 2
