"""Ordinary least squares of profit on the order-line features.

The fit needs only the first and second moments of the data, so it is one
aggregation: every task folds its rows into means and co-moments (Spark's
``covar_pop`` merges them stably), and only those few numbers reach the driver,
where a least-squares solve of the small normal system gives the coefficients.
Predictions and errors are then plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.schema import FEATURES, TARGET


@dataclass(frozen=True)
class LinearFit:
    """Coefficients of ``target = intercept + sum(coef_i * feature_i)``."""

    features: tuple[str, ...]
    intercept: float | None
    coefficients: tuple[float | None, ...]
    rows: int

    def prediction(self) -> Column:
        """The fitted value as a column expression (NULL when the fit had no rows)."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(self.intercept)
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(b) * F.col(name).cast("double")
        return expr

    def as_tuple(self) -> tuple[float, ...]:
        return (self.intercept, *self.coefficients)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        cols = ["intercept", *[f"coef_{f}" for f in self.features], "rows"]
        schema = ", ".join(f"{c} double" for c in cols[:-1]) + ", rows bigint"
        return spark.createDataFrame([(self.intercept, *self.coefficients, self.rows)], schema).toDF(*cols)


def moment_columns(features: tuple[str, ...], target: str, where: Column | None = None) -> list[Column]:
    """Aggregates of the row count, means and co-moments the fit needs.

    ``where`` restricts them to some rows, so other figures can share the pass.
    """
    names = [*features, target]
    cols = [F.col(c).cast("double") for c in names]
    if where is not None:
        cols = [F.when(where, c) for c in cols]
    aggs = [(F.count(F.lit(1)) if where is None else F.count_if(where)).alias("n")]
    aggs += [F.avg(c).alias(f"m_{n}") for c, n in zip(cols, names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"c_{i}_{j}"))
    return aggs


def solve(m: dict, features: tuple[str, ...] = FEATURES, target: str = TARGET) -> LinearFit:
    """Least-squares coefficients from the aggregates of :func:`moment_columns`.

    A feature that is constant over the rows gets coefficient 0.  With
    collinear features the minimum-norm solution is returned, whose fitted
    values are still the least-squares ones.  No rows gives NULL coefficients.
    """
    n = int(m["n"])
    k = len(features)
    if n == 0:
        return LinearFit(features, None, tuple(None for _ in features), 0)
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = m[f"c_{i}_{j}"] or 0.0
    sxx, sxy = cov[:k, :k], cov[:k, k]
    scale = np.sqrt(np.diag(sxx))
    varying = scale > 0
    beta = np.zeros(k)
    if varying.any():
        s = scale[varying]
        corr = sxx[np.ix_(varying, varying)] / np.outer(s, s)
        solved, *_ = np.linalg.lstsq(corr, sxy[varying] / s, rcond=None)
        beta[varying] = solved / s
    means = np.array([m[f"m_{f}"] for f in features])
    intercept = float(m[f"m_{target}"] - means @ beta)
    return LinearFit(features, intercept, tuple(float(b) for b in beta), n)


def fit_least_squares(
    complete: DataFrame, features: tuple[str, ...] = FEATURES, target: str = TARGET
) -> LinearFit:
    """Least-squares fit with intercept over ``complete`` (rows with no missing value)."""
    return solve(complete.agg(*moment_columns(features, target)).first().asDict(), features, target)


def predict(df: DataFrame, fit: LinearFit, name: str = "predicted_profit") -> DataFrame:
    """Add the fitted value as ``name``."""
    return df.withColumn(name, fit.prediction())


def train_rmse(df: DataFrame, fit: LinearFit, target: str = TARGET) -> DataFrame:
    """Root mean squared error of the fit over ``df`` and the row count (NULL, 0 when empty)."""
    residual = F.col(target).cast("double") - fit.prediction()
    return df.agg(
        F.sqrt(F.avg(residual * residual)).alias("train_rmse"),
        F.count(F.lit(1)).alias("rows"),
    )
