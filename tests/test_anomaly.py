import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercraft.operators.anomaly import IsolationForest, anomaly_count, average_path_length
from ordercraft.operators.cleaning import drop_incomplete
from ordercraft.operators.quantiles import exact_percentile, nearest_rank_percentile, value_at_rank


def _cluster_with_outliers(spark, n=3000, outliers=40):
    rng = np.random.default_rng(3)
    rows = [(float(rng.normal(100, 5)), int(rng.integers(1, 4)), float(rng.uniform(0.1, 0.2)), 1.0) for _ in range(n)]
    far = [(float(5000 + 100 * i), 50 + i, 0.9, 1.0) for i in range(outliers)]
    return spark.createDataFrame(rows + far, "sales double, quantity int, discount double, profit double"), far


def test_average_path_length():
    assert average_path_length(np.array([0, 1, 2]))[:3].tolist() == [0.0, 0.0, 1.0]
    assert float(average_path_length(256)) == pytest.approx(10.244770920116851, rel=1e-9)


def test_far_points_are_flagged_and_share_is_bounded(spark):
    df, far = _cluster_with_outliers(spark)
    labelled = IsolationForest().label(df)
    counts = anomaly_count(labelled).first()
    assert counts["scored_rows"] == len(far) + 3000
    assert counts["anomalies"] <= 0.05 * counts["scored_rows"]
    flagged = {r["sales"] for r in labelled.filter(F.col("anomaly") == -1).collect()}
    assert {s for s, *_ in far} <= flagged


def test_labels_do_not_depend_on_partitioning(spark, sf_small):
    complete = drop_incomplete(spark.read.parquet(f"{sf_small}/warehouse_lines.parquet"))
    forest = IsolationForest()
    a = forest.label(complete.repartition(1))
    b = forest.label(complete.repartition(7, "customer_id"))
    key = ["row_id", "order_id", "product_id", "sales", "quantity", "discount", "profit", "anomaly"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
    share = anomaly_count(a).first()
    assert 0.04 * share["scored_rows"] <= share["anomalies"] <= 0.05 * share["scored_rows"]


def test_equal_features_share_a_label(spark, sf_small):
    complete = drop_incomplete(spark.read.parquet(f"{sf_small}/warehouse_lines.parquet"))
    labelled = IsolationForest().label(complete)
    mixed = labelled.groupBy("sales", "quantity", "discount").agg(F.countDistinct("anomaly").alias("k"))
    assert mixed.filter(F.col("k") > 1).count() == 0


def test_empty_and_tiny_inputs(spark):
    empty = spark.createDataFrame([], "sales double, quantity int, discount double, profit double")
    assert IsolationForest().label(empty).count() == 0
    one = spark.createDataFrame([(1.0, 1, 0.1, 1.0)], "sales double, quantity int, discount double, profit double")
    assert [r["anomaly"] for r in IsolationForest().label(one).collect()] == [1]


def test_exact_percentile_matches_spark(spark):
    rng = np.random.default_rng(11)
    values = [float(v) for v in np.round(rng.normal(0, 1, 5000), 2)] + [0.5] * 300
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for q in (0.0, 0.25, 0.95, 0.999, 1.0):
        want = df.agg(F.percentile("x", q)).first()[0]
        assert exact_percentile(df, "x", q, buckets=16) == pytest.approx(want, abs=1e-12)
    ordered = sorted(values)
    assert value_at_rank(df, "x", 1234, buckets=8) == ordered[1234]


def test_nearest_rank_percentile_bounds_the_share_above(spark):
    for n in (1, 19, 20, 21, 1375):
        df = spark.createDataFrame([(float(i),) for i in range(n)], "x double")
        cut = nearest_rank_percentile(df, "x", 0.95)
        above = df.filter(F.col("x") > cut).count()
        assert above <= 0.05 * n
        assert df.filter(F.col("x") <= cut).count() >= 0.95 * n


def test_every_tree_gets_a_full_sample(spark, sf_small):
    complete = drop_incomplete(spark.read.parquet(f"{sf_small}/warehouse_lines.parquet"))
    # A tiny candidate factor leaves trees short, which the fit must notice and redo.
    for forest in (IsolationForest(), IsolationForest(candidate_factor=0.5)):
        roots = forest.fit(complete).nodes.query("node == 0")
        assert len(roots) == 100 and (roots["size"] == 256).all()
