"""Order history analyses, the dashboard cube, the recovery job and stream scoring on small rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordercraft.operators import cube, history, reports
from ordercraft.operators.filters import DashboardFilter
from ordercraft.schema import FEATURES, ORDER_LINE_COLUMNS, TARGET, TYPED_SCHEMA
from ordercraft.sources.csv import collect_order_csv
from ordercraft.streaming import scoring
from tests.test_streaming import FIRST, SECOND, _deliver


def _lines(spark, *rows):
    """Typed order lines, all NULL but for the given values."""
    return spark.createDataFrame([tuple({**dict.fromkeys(ORDER_LINE_COLUMNS), **r}.values()) for r in rows], TYPED_SCHEMA)


def _sold(state, year, month, sales, **more):
    return {"state": state, "order_date": dt.date(year, month, 9), "sales": sales, "profit": sales / 2, **more}


def test_forecast_follows_a_line_and_counts_empty_months(spark):
    lines = _lines(
        spark,
        *(_sold("Ohio", 2025, m, 100.0 * m) for m in range(1, 7)),
        _sold("Iowa", 2025, 3, 60.0), _sold("Iowa", 2025, 3, float("nan")),  # then three months without lines
        _sold(None, 2025, 6, 5.0), _sold("Utah", 2025, 7, 9.0), _sold("Ohio", 2025, 7, 1e6),
    )
    got = {r["state"]: r for r in history.branch_forecast(lines).collect()}
    assert set(got) == {"Ohio", "Iowa", None}
    assert (got["Ohio"]["months"], got["Ohio"]["predicted_sales"], got["Ohio"]["predicted_profit"]) == (6, 700.0, 350.0)
    assert (got["Iowa"]["months"], got["Iowa"]["predicted_sales"]) == (4, -30.0)
    assert (got[None]["months"], got[None]["predicted_sales"], got[None]["forecast_month"]) == (1, 5.0, "2025-07")


@pytest.mark.parametrize("analysis", [
    history.branch_forecast, history.customer_cohorts, history.products_bought_together, cube.dashboard_cube,
])
def test_no_lines_give_no_rows(spark, analysis):
    assert analysis(_lines(spark)).collect() == []


def test_cohorts_keep_their_laws(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/warehouse_lines.parquet")
    cohorts = history.customer_cohorts(lines)
    first = cohorts.where("months_since = 0")
    assert first.where("retention <> 1").count() == 0 and cohorts.where("retention > 1").count() == 0
    assert first.agg(F.sum("cohort_size")).first()[0] == lines.select("customer_id").distinct().count()


def test_cube_rows_equal_the_filtered_summary(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/warehouse_lines.parquet")
    figures = ["total_sales", "total_profit", "total_orders", "avg_order_value", "unique_customers"]
    rows = cube.dashboard_cube(lines)
    whole = rows.where("category is null and region is null and segment is null and month is null")
    assert whole.select(figures).collect() == reports.kpi_summary(lines, DashboardFilter()).select(figures).collect()
    one = rows.where("region = 'East' and segment = 'Consumer' and category is null and month is null")
    chosen = DashboardFilter(region="East", segment="Consumer")
    assert one.select(figures).collect() == reports.kpi_summary(lines, chosen).select(figures).collect()


def test_sources_with_other_column_orders(spark, workdir):
    values = {c: f"{c} value" for c in ORDER_LINE_COLUMNS}
    for name, columns in (("one", ORDER_LINE_COLUMNS), ("two", ORDER_LINE_COLUMNS[::-1]), ("short", ORDER_LINE_COLUMNS[1:])):
        row = spark.createDataFrame([tuple(values[c] for c in columns)], list(columns))
        row.write.option("header", "true").csv(f"{workdir}/{name}")
    got = collect_order_csv(spark, [f"{workdir}/one", f"{workdir}/two"]).collect()
    assert [r.asDict() for r in got] == [values, values]
    with pytest.raises(ValueError, match="row_id"):
        collect_order_csv(spark, [f"{workdir}/one", f"{workdir}/short"])


def test_stream_scores_with_saved_models(spark, sf_small, workdir):
    complete = spark.read.parquet(f"{sf_small}/warehouse_lines.parquet").dropna(subset=[*FEATURES, TARGET])
    complete = complete.where("not isnan(sales) and not isnan(profit) and not isnan(discount)")
    scoring.fit_order_models(complete).save(spark, f"{workdir}/models")
    scoring.fit_order_models(complete.limit(0)).save(spark, f"{workdir}/none")
    for phase in (FIRST, SECOND):
        for delivery in phase:
            _deliver(f"{workdir}/in", *delivery)
        for models in ("models", "none"):
            sinks = scoring.ScoreSinks(f"{workdir}/{models}-sink")
            scoring.start_scoring(
                spark, f"{workdir}/in", f"{workdir}/{models}", sinks, f"{workdir}/{models}-ckpt", available_now=True
            ).awaitTermination()
    sinks = scoring.ScoreSinks(f"{workdir}/models-sink")
    scored = {r["order_id"]: r for r in scoring.scored_orders(spark, sinks).collect()}
    assert sorted(scored) == ["order_id1", "order_id4", "order_id5", "order_id6"]
    assert scored["order_id5"]["anomaly"] is None and scored["order_id5"]["predicted_profit"] is None  # sales n/a
    assert scored["order_id1"]["anomaly"] in (1, -1) and scored["order_id1"]["predicted_profit"] is not None
    alerts = spark.read.parquet(sinks.alerts)
    assert alerts.count() == sum(r["anomaly"] == -1 for r in scored.values())
    assert scoring.report_error(spark, sinks).first()["rows"] == 3
    unscored = scoring.scored_orders(spark, scoring.ScoreSinks(f"{workdir}/none-sink"))
    assert unscored.count() == 4 and unscored.where("anomaly is not null or predicted_profit is not null").count() == 0
