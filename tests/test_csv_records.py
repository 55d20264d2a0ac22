"""Large CSV files with line breaks in their fields, cut into ranges at any byte."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from ordercraft.schema import ORDER_LINE_COLUMNS
from ordercraft.sources.csv import read_order_csv
from ordercraft.sources.csv_records import csv_records, ends_inside


@pytest.fixture()
def small_ranges(spark):
    """Byte ranges of a few hundred bytes, so that most records with line breaks are cut."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "700")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


@pytest.mark.parametrize("line, outside, inside", [
    ("a,b", False, True), ('a,"b', True, False), ('"a,b', True, False), ('"a""b,c', True, False), ('"a","b",', False, False),
    ('5" tall,b', False, False), ('x",', False, False), ('x","', True, True), ('""', False, True), ('"""', True, False), ("", False, True), (',"', True, False),
])
def test_open_fields(line, outside, inside):
    assert (ends_inside(line, False), ends_inside(line, True)) == (outside, inside)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, workdir, small_ranges, line_end):
    chance = random.Random(4)
    pieces = ["a", "\n", '"', ",", '",\n"', "é ", "word", "\n\n", "", "x" * 900 + "\n"]
    # made-up order lines
    rows = [[f"{c}{i}" for c in ORDER_LINE_COLUMNS] for i in range(400)]
    for row in rows:
        row[chance.randrange(21)] = "".join(chance.choices(pieces, k=chance.randrange(6))) or None
    for name, part in (("one", rows[:390]), ("two", rows[390:]), ("none", [])):
        with open(f"{workdir}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows([ORDER_LINE_COLUMNS, *part])
    got = read_order_csv(spark, workdir)
    assert got.rdd.getNumPartitions() > 50
    assert sorted(map(str, map(list, got.collect()))) == sorted(map(str, rows))


def test_a_quote_that_is_never_closed(spark, workdir, small_ranges):
    with open(f"{workdir}/a.csv", "w") as file:
        file.write("h,i\n1,2\n" + '3,"4\n' + "5,6\n" * 500)
    got = [r[0] for r in csv_records(spark, workdir, ["h", "i"]).collect()]
    assert sorted(got) == ["1,2", '3,"4\n' + "5,6\n" * 499 + "5,6"]


def test_another_header_fails(spark, workdir):
    for name, order in (("a", 1), ("b", -1)):
        with open(f"{workdir}/{name}.csv", "w") as file:
            csv.writer(file).writerows([ORDER_LINE_COLUMNS[::order], ["1"] * 21])
    with pytest.raises(Exception, match="header"):
        read_order_csv(spark, workdir).collect()


def test_delivered_lines_equal_their_source(spark, sf_small, workdir, small_ranges):
    lines = spark.read.parquet(os.path.join(sf_small, "raw_order_lines.parquet")).withColumn("city", F.concat("city", F.lit('\n"x",')))
    lines.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{workdir}/csv")
    back = read_order_csv(spark, f"{workdir}/csv")
    assert lines.exceptAll(back).count() == 0 and back.exceptAll(lines).count() == 0
