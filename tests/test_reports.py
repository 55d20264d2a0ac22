import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordercraft.operators import quality, reports, views
from ordercraft.operators.filters import DashboardFilter, filter_nulls, filter_recent, month_bounds
from ordercraft.operators.ranking import row_positions
from ordercraft.schema import TYPED_SCHEMA

D = dt.date


def _lines(spark, rows):
    """Made-up typed order lines; unspecified columns are NULL."""
    full = []
    for r in rows:
        base = dict.fromkeys(TYPED_SCHEMA.fieldNames())
        base.update(r)
        full.append(tuple(base[c] for c in TYPED_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, TYPED_SCHEMA)


@pytest.fixture()
def lines(spark):
    return _lines(spark, [
        {"row_id": 2, "order_date": D(2024, 3, 5), "customer_id": "C1", "customer_name": "", "segment": "Consumer",
         "region": "East", "category": "Toys", "product_name": "Kite", "sales": 10.0, "profit": 2.0, "quantity": 1, "discount": 0.1},
        {"row_id": 1, "order_date": D(2024, 3, 31), "customer_id": "C1", "customer_name": "Ann", "segment": None,
         "region": "East", "category": "Books", "product_name": "Kite", "sales": float("nan"), "profit": 1.0, "quantity": 2, "discount": 0.0},
        {"row_id": None, "order_date": D(2024, 4, 1), "customer_id": "C2", "customer_name": None, "segment": "Corporate",
         "region": "West", "category": "Toys", "product_name": None, "sales": -5.0, "profit": -1.0, "quantity": 1, "discount": 0.2},
        {"row_id": 3, "order_date": D(2024, 4, 2), "customer_id": "c2", "customer_name": "Bo", "segment": "Consumer",
         "region": None, "category": None, "product_name": "Mug", "sales": None, "profit": None, "quantity": None, "discount": None},
    ])


def test_kpis_and_empty_filter(lines):
    k = reports.kpi_summary(lines).first()
    assert (k.total_sales, k.total_profit, k.total_orders, k.unique_customers) == (5.0, 2.0, 4, 3)
    assert k.avg_order_value == pytest.approx(1.25)
    none = reports.kpi_summary(lines, DashboardFilter(region="east")).first()
    assert tuple(none) == (0.0, 0.0, 0, 0.0, 0)


def test_month_filter_and_invalid_month(lines):
    assert reports.kpi_summary(lines, DashboardFilter(month="2024-03")).first().total_orders == 2
    assert reports.kpi_summary(lines, DashboardFilter(month="2024-3")).first().total_orders == 0
    assert reports.kpi_summary(lines, DashboardFilter(month="")).first().total_orders == 4
    assert month_bounds("2024-12") == (D(2024, 12, 1), D(2024, 12, 31))
    assert month_bounds("2024-13") is None


def test_margin_is_zero_unless_sales_positive(lines):
    got = {r.region: r for r in reports.margin_by_region(lines).collect()}
    assert got["West"].margin_pct == 0.0 and got["West"].sales == -5.0
    assert got["East"].margin_pct == pytest.approx(30.0)
    assert got[None].sales == 0.0


def test_customer_summary_rules(lines):
    got = {r.customer_id: r for r in reports.customer_summary(lines).collect()}
    assert got["C1"].customer_name == "Ann"  # the empty name on row 2 is skipped
    assert got["C1"].segment is None  # segment of the smallest row_id, NULL kept
    assert got["C1"].days_active == 26 and got["C1"].purchases == 2
    assert got["C2"].customer_name == "C2" and got["c2"].customer_name == "Bo"
    assert got["c2"].total_revenue == 0.0 and got["c2"].avg_purchase_value == 0.0


def test_product_first_category_and_top_k(lines):
    got = {r.product_name: r for r in reports.product_summary(lines, (1.0, 1.0, 0.0, 0.0)).collect()}
    assert got["Kite"].category == "Books"  # row_id 1 comes first
    assert got["Kite"].avg_predicted_profit == pytest.approx(11.0)  # the NaN row has no prediction
    assert got["Mug"].avg_predicted_profit is None and got["Mug"].profit_sign == "positive"
    top = reports.top_products(lines, 2).collect()
    assert [(r["rank"], r.product_name) for r in top] == [(1, "Kite"), (2, "Mug")]
    assert reports.top_products(lines, 10).count() == 3


def test_views_equal_single_filters(spark, sf_small):
    wh = spark.read.parquet(f"{sf_small}/warehouse_lines.parquet")
    vws = spark.read.parquet(f"{sf_small}/dashboard_views.parquet")
    per_view = {r.view_id: r for r in views.view_kpis(vws, wh).collect()}
    assert len(per_view) == vws.count()
    for v in vws.limit(6).collect():
        filt = DashboardFilter(v.category, v.region, v.segment, v.month)
        assert tuple(reports.kpi_summary(wh, filt).first()) == tuple(per_view[v.view_id])[1:]
        tops = views.view_top_products(vws.filter(F.col("view_id") == v.view_id), wh).drop("view_id")
        assert sorted(tops.collect()) == sorted(reports.top_products(wh, 10, filt).collect())


def test_filters(lines):
    assert filter_nulls(lines, "sales").count() == 2
    assert filter_nulls(lines, "sales", keep_missing=False).count() == 2
    assert filter_recent(lines, D(2024, 4, 8)).count() == 2
    assert filter_recent(lines, "2024-04-08", days=0).count() == 0


def test_quality_reports(lines):
    checks = {r.check: (r.observed, r.status) for r in quality.quality_checks(lines).collect()}
    assert checks["Row count"] == (4, "PASS") and checks["Sales nulls"] == (2, "WARN")
    seg = {r.segment: r.pct for r in quality.segment_distribution(lines).collect()}
    assert sum(seg.values()) == pytest.approx(100.0) and seg[None] == 25.0
    empty = lines.limit(0)
    assert tuple(quality.quality_summary(empty).first())[:3] == (0, 0, 0)
    rates = quality.quality_rates(empty.withColumn("is_rejected", F.lit(False))).first()
    assert rates.input_rows == 0 and rates.accepted_share is None


def test_row_positions_are_consecutive(spark):
    df = spark.range(0, 2000).select((F.col("id") % 37).alias("k"), F.col("id").cast("string").alias("s"))
    got = row_positions(df.repartition(9), [F.col("k").desc(), F.col("s")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 2001))
    assert [(r.k, r.s) for r in got] == sorted(((r.k, r.s) for r in got), key=lambda t: (-t[0], t[1]))


def test_value_frequencies_sum_to_one(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/raw_order_lines.parquet")
    sums = reports.value_frequencies(raw).groupBy("column_name").agg(F.sum("share").alias("s")).collect()
    assert {r.column_name for r in sums} == {"product_id", "customer_id"}
    assert all(r.s == pytest.approx(1.0) for r in sums)
    assert reports.value_frequencies(raw.drop("product_id", "customer_id")).count() == 0


def test_kpis_by_distinct_order(spark):
    lines = _lines(spark, [
        {"order_id": "O1", "customer_id": "C", "sales": 10.0},
        {"order_id": "O1", "customer_id": "C", "sales": 20.0},
        {"order_id": "O2", "customer_id": "C", "sales": 30.0},
    ])
    k = reports.kpi_summary(lines, count_orders_by="order_id").first()
    assert k.total_orders == 2 and k.avg_order_value == 30.0


def test_display_formats(spark):
    from ordercraft.functions import format_money, format_percent

    df = spark.createDataFrame([(1234.5,), (-3.0,), (0.005,), (None,)], "x double")
    got = [tuple(r) for r in df.select(format_money("x"), format_percent("x")).collect()]
    assert got == [("$1,234.50", "1,234.5%"), ("-$3.00", "-3.0%"), ("$0.01", "0.0%"), (None, None)]
