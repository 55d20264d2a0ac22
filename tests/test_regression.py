import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercraft.operators.cleaning import drop_incomplete
from ordercraft.operators.regression import fit_least_squares, predict, train_rmse


def _frame(spark, x, y):
    rows = [(float(a), int(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    return spark.createDataFrame(rows, "sales double, quantity int, discount double, profit double")


def test_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.uniform(1, 500, 400), rng.integers(1, 10, 400), rng.uniform(0, 0.5, 400)])
    y = 2 * x[:, 0] + 3 * x[:, 1] - 5 * x[:, 2] + 7
    fit = fit_least_squares(_frame(spark, x, y))
    assert fit.intercept == pytest.approx(7, abs=1e-6)
    assert fit.coefficients == pytest.approx((2, 3, -5), abs=1e-6)
    assert train_rmse(_frame(spark, x, y), fit).first()["train_rmse"] < 1e-6


def test_matches_numpy_on_warehouse(spark, sf_mid):
    complete = drop_incomplete(spark.read.parquet(f"{sf_mid}/warehouse_lines.parquet"))
    pdf = complete.select("sales", "quantity", "discount", "profit").toPandas()
    design = np.column_stack([np.ones(len(pdf)), pdf[["sales", "quantity", "discount"]].to_numpy(float)])
    expected, *_ = np.linalg.lstsq(design, pdf["profit"].to_numpy(float), rcond=None)
    fit = fit_least_squares(complete)
    assert fit.as_tuple() == pytest.approx(tuple(expected), rel=1e-7, abs=1e-9)
    assert fit.rows == len(pdf)
    residual = predict(complete, fit).agg(F.sum(F.col("profit") - F.col("predicted_profit"))).first()[0]
    assert abs(residual) < 1e-6 * len(pdf)


def test_constant_feature_gets_zero(spark):
    x = [(float(i), 3, 0.1 * (i % 4)) for i in range(50)]
    y = [1.5 * a - 2 * c + 4 for a, _, c in x]
    fit = fit_least_squares(_frame(spark, x, y))
    assert fit.coefficients[1] == 0.0
    assert fit.coefficients[0] == pytest.approx(1.5) and fit.intercept == pytest.approx(4)


def test_collinear_features_keep_least_squares_fit(spark):
    x = [(float(i), i, 2.0 * i) for i in range(1, 40)]
    y = [3.0 * a + 1 + (i % 3) for i, (a, _, _) in enumerate(x)]
    df = _frame(spark, x, y)
    fit = fit_least_squares(df)
    single = fit_least_squares(df.select("sales", "profit"), ("sales",))
    got = [r[0] for r in predict(df, fit).orderBy("sales").select("predicted_profit").collect()]
    want = [r[0] for r in predict(df, single).orderBy("sales").select("predicted_profit").collect()]
    assert got == pytest.approx(want, rel=1e-6)


def test_empty_input(spark):
    fit = fit_least_squares(_frame(spark, [], []))
    assert fit.rows == 0 and fit.intercept is None and fit.coefficients == (None, None, None)
    row = fit.to_frame(spark).first()
    assert row["rows"] == 0 and row["coef_sales"] is None
    assert train_rmse(_frame(spark, [], []), fit).first()["train_rmse"] is None
