"""Values at the edge of what the formats and figures allow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordercraft.functions import money_sum, parse_order_date, parse_ship_date
from ordercraft.operators.anomaly import IsolationForest, anomaly_count
from ordercraft.operators.cleaning import resolve_columns
from ordercraft.operators.filters import DashboardFilter
from ordercraft.operators.views import view_kpis, view_top_products
from ordercraft.schema import ORDER_LINE_COLUMNS, RAW_SCHEMA, TYPED_SCHEMA
from ordercraft.sources.csv import CSV_OPTIONS, append_order_csv, read_order_csv


@pytest.mark.parametrize("amounts, total", [
    ([1e29, 1.0], 1e29), ([9e27, 9e27], 1.8e28), ([5.0, 1e-11], 5.00000000001), ([0.1, 0.2], 0.3), ([float("nan"), None, 2.0], 2.0),
])
def test_money_sums_hold_any_amount(spark, amounts, total):
    df = spark.createDataFrame([(a,) for a in amounts], "x double")
    assert df.agg(money_sum("x")).first()[0] == total


def test_large_amounts_reach_views_and_equal_totals_tie(spark):
    def line(product, sales):
        return tuple({"product_name": product, "sales": sales, "customer_id": "c", "category": "a"}.get(c) for c in ORDER_LINE_COLUMNS)

    lines = spark.createDataFrame([line("b", 0.1), line("b", 0.2), line("a", 0.3), line("z", 1e29)], TYPED_SCHEMA)
    views = spark.createDataFrame([(i, "", "", "", "") for i in range(30)], "view_id long, category string, region string, segment string, month string")
    assert {r["total_sales"] for r in view_kpis(views, lines).collect()} == {1e29}
    top = view_top_products(views, lines, k=2).collect()
    assert len(top) == 60 and {(r["rank"], r["product_name"]) for r in top} == {(1, "z"), (2, "a")}


def test_dates_allow_nothing_after_them(spark):
    row = spark.range(1).select(
        parse_order_date(F.lit("1/5/2020\n")), parse_ship_date(F.lit("5-Jan-20\n")), parse_order_date(F.lit("1/5/2020"))
    ).first()
    assert tuple(row) == (None, None, dt.date(2020, 1, 5))


def test_last_month_of_the_calendar_is_whole(spark):
    df = spark.createDataFrame([(dt.date(9999, 12, 31),), (dt.date(9999, 11, 30),)], "order_date date")
    assert DashboardFilter(month="9999-12").apply(df).count() == 1
    assert DashboardFilter(month="9999-12\n").apply(df).count() == 0


def test_csv_keeps_line_breaks_and_follows_headers(spark, workdir):
    row = tuple(f"{c}\nsecond, \"line\"" for c in ORDER_LINE_COLUMNS)
    append_order_csv(spark.createDataFrame([row], RAW_SCHEMA), f"{workdir}/a")
    assert [tuple(r) for r in read_order_csv(spark, f"{workdir}/a").collect()] == [row]
    turned = spark.createDataFrame([row], RAW_SCHEMA).select(*reversed(ORDER_LINE_COLUMNS), F.lit("x").alias("More"))
    turned.withColumnsRenamed({"row_id": "Row ID", "sub_category": "Sub-Category"}).write.options(**CSV_OPTIONS).csv(f"{workdir}/b")
    assert [tuple(r) for r in read_order_csv(spark, f"{workdir}/b").collect()] == [row]
    turned.drop("sales").write.options(**CSV_OPTIONS).csv(f"{workdir}/c")
    with pytest.raises(ValueError, match="sales"):
        read_order_csv(spark, f"{workdir}/c")


def test_model_columns_by_name(spark):
    df = spark.createDataFrame([(1.0, 2, 3.0, 4.0)], "SALES double, Quantity int, sales_total double, profit double")
    with pytest.warns(UserWarning, match="discount"):
        assert resolve_columns(df).columns == ["sales", "quantity", "profit"]
    with pytest.raises(ValueError, match="profit"), pytest.warns(UserWarning):
        resolve_columns(df.select("SALES", "Quantity"))


def test_forest_splits_where_values_repeat(spark):
    usual = spark.range(400_000).select(
        (F.when(F.col("id") % 10 < 3, 7).otherwise(F.col("id") % 2000)).cast("double").alias("sales"),
        (F.col("id") % 3).cast("int").alias("quantity"), F.lit(0.1).alias("discount"), F.lit(1.0).alias("profit"),
    )
    far = spark.range(20).select((F.col("id") * 1000 + 1e6).alias("sales"), F.lit(99).alias("quantity"), F.lit(0.9).alias("discount"), F.lit(1.0).alias("profit"))
    forest = IsolationForest()
    lines = usual.unionByName(far)
    model = forest.fit(lines)
    assert (model.nodes[model.nodes["node"] == 0]["size"] == 256).all() and len(model.nodes) > 100 * 50
    labelled = forest.label(lines, model)
    assert labelled.where("quantity = 99 and anomaly = -1").count() == 20
    assert anomaly_count(labelled).first()["anomalies"] <= 0.05 * 400_020
