"""Jobs without reference SQL, checked against brute force or their laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordercraft import jobs
from ordercraft.operators.cleaning import drop_incomplete

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_preview_is_a_sub_multiset(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = jobs.preview_rows(spark, folder).collect()
    table = Counter(jobs.warehouse(spark, folder).collect())
    assert len(rows) == 5
    assert not Counter(rows) - table
    assert jobs.preview_rows(spark, folder, n=0).count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_root, name):
    folder = f"{data_root}/{name}"
    approx = jobs.approx_distinct_counts(spark, folder).first()
    exact = jobs.distinct_counts(spark, folder).first()
    assert abs(approx.approx_customers - exact.unique_customers) <= 0.05 * exact.unique_customers
    assert abs(approx.approx_products - exact.unique_products) <= 0.05 * exact.unique_products


@pytest.mark.parametrize("name", FOLDERS)
def test_anomaly_outputs_obey_their_laws(spark, data_root, name):
    folder = f"{data_root}/{name}"
    complete = drop_incomplete(jobs.warehouse(spark, folder))
    points = jobs.anomaly_points(spark, folder).collect()
    want = Counter((r.sales, r.discount, r.profit) for r in complete.collect())
    assert Counter((p.sales, p.discount, p.profit) for p in points) == want
    flagged = sum(p.label == "Anomaly" for p in points)
    assert flagged <= 0.05 * len(points) and {p.label for p in points} <= {"Normal", "Anomaly"}
    inliers = Counter(jobs.inlier_rows(spark, folder).collect())
    assert not inliers - Counter(complete.collect())
    assert sum(inliers.values()) == len(points) - flagged
    counts = jobs.anomaly_count(spark, folder).first()
    assert (counts.anomalies, counts.scored_rows) == (flagged, len(points))


def test_prediction_sink_reads_back_the_job_output(spark, sf_small):
    first = jobs.profit_prediction_job(spark, sf_small)
    again = jobs.sink_predictions(spark, sf_small)
    assert first.columns == again.columns and first.columns[-2:] == ["anomaly", "predicted_profit"]
    key = [c for c in first.columns if c != "predicted_profit"]
    assert Counter(first.select(*key).collect()) == Counter(again.select(*key).collect())
    residual = again.agg(F.sum(F.col("profit") - F.col("predicted_profit"))).first()[0]
    assert abs(residual) < 1e-6 * again.count()


def test_forest_model_table(spark, sf_small):
    nodes = jobs.isolation_forest_fit(spark, sf_small)
    per_tree = nodes.groupBy("tree").agg(F.max("depth").alias("d"), F.count(F.lit(1)).alias("n")).collect()
    assert len(per_tree) == 100
    assert all(r.d <= 8 and r.n <= 511 for r in per_tree)
