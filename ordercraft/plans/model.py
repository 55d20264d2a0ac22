"""The model job: complete rows -> isolation forest -> least squares -> predictions.

Labels are staged once as Parquet, so the forest scores every row exactly
once; the fit, the predictions and the error all read the staged rows.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.anomaly import IsolationForest
from ordercraft.operators.cleaning import drop_incomplete, model_columns
from ordercraft.operators.regression import LinearFit, moment_columns, predict, solve
from ordercraft.schema import FEATURES, PREDICTIONS_TABLE, TARGET
from ordercraft.sources.scratch import run_folder
from ordercraft.sources.tables import TableStore


log = logging.getLogger(__name__)


@dataclass
class ModelResult:
    predictions: DataFrame
    complete_rows: int
    anomaly_rows: int
    trained_rows: int
    fit: LinearFit
    train_rmse: float | None


def canonical_model_columns(
    lines: DataFrame, features: tuple[str, ...] = FEATURES, target: str = TARGET
) -> tuple[DataFrame, tuple[str, ...]]:
    """Rename the model columns to canonical names, matching names ignoring case.

    Returns the frame and the features present.  A missing feature is dropped
    from the model with a warning; a missing target, or no feature, raises.
    """
    held = model_columns(lines.columns, features, target)
    renamed = lines.withColumnsRenamed({name: c for c, name in held.items() if c != name})
    return renamed, tuple(c for c in held if c != target)


def run_profit_model(
    spark: SparkSession,
    lines: DataFrame,
    store: TableStore,
    forest: IsolationForest | None = None,
    staging: str | None = None,
) -> ModelResult:
    """Label anomalies, fit profit on the inliers, write ``sales_with_predictions``."""
    lines, features = canonical_model_columns(lines)
    forest = forest or IsolationForest(features=features)
    complete = drop_incomplete(lines, (*features, TARGET))
    model = forest.fit(complete)
    staging = staging or run_folder(spark, "profit-model")
    labelled = forest.label(complete, model, staging=staging)

    # One pass gives the label counts and the inliers' moments; the training
    # error is observed while the predictions are written.
    inlier = F.col("anomaly") != -1
    stats = labelled.agg(
        F.count(F.lit(1)).alias("complete"),
        F.count_if(~inlier).alias("anomalies"),
        *moment_columns(features, TARGET, where=inlier),
    ).first().asDict()
    counts = {"complete": stats["complete"], "anomalies": stats["anomalies"]}
    fit = solve(stats, features, TARGET)
    inliers = labelled.filter(inlier)
    residual = F.col(TARGET).cast("double") - fit.prediction()
    error = Observation("training_error")
    out = predict(inliers, fit).withColumn("anomaly", F.col("anomaly").cast("int"))
    out = out.select(*lines.columns, "anomaly", "predicted_profit").observe(
        error, F.avg(residual * residual).alias("mse")
    )
    store.write(out, PREDICTIONS_TABLE)
    mse = error.get["mse"]
    rmse = None if mse is None or math.isnan(mse) else math.sqrt(mse)
    log.info("anomalies: %d of %d complete rows", counts["anomalies"], counts["complete"])
    log.info("train_rmse: %s", rmse)
    return ModelResult(
        predictions=store.read(spark, PREDICTIONS_TABLE),
        complete_rows=counts["complete"],
        anomaly_rows=counts["anomalies"],
        trained_rows=counts["complete"] - counts["anomalies"],
        fit=fit,
        train_rmse=rmse,
    )
