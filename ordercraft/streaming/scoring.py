"""Stream scoring: arriving order lines meet the models trained on the warehouse.

The models are fitted once and saved; a stream, also a restarted one, scores with the
saved ones, so every line gets the same figures however arrivals are grouped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.operators.anomaly import IsolationForest, IsolationForestModel
from ordercraft.operators.regression import LinearFit, fit_least_squares
from ordercraft.schema import FEATURES, TARGET
from ordercraft.streaming.feed import (
    FEED_KEYS,
    TWO_MINUTES,
    DeliveryLedger,
    counted_rows,
    read_feed_stream,
    read_or_none,
    start_stream,
    validated_feed,
)

log = logging.getLogger(__name__)

SCORED_COLUMNS = (*FEED_KEYS, "order_id", "product_id", *FEATURES, TARGET)
SCORED_SCHEMA = (
    "feed_file string, arrived_at timestamp, order_id string, product_id string, sales double, quantity int, "
    "discount double, profit double, anomaly int, predicted_profit double"
)
FIGURES_SCHEMA = "sample_size long, trees long, cut double, intercept double, coefficients array<double>, rows long"


@dataclass(frozen=True)
class OrderModels:
    """The isolation forest, the score above which a line is an anomaly, and the profit formula."""

    forest: IsolationForestModel
    cut: float | None
    fit: LinearFit

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models to ``path``, replacing earlier ones there."""
        figures = (self.forest.sample_size, self.forest.n_trees, self.cut, self.fit.intercept, list(self.fit.coefficients), self.fit.rows)
        self.forest.nodes_frame(spark).write.mode("overwrite").parquet(f"{path}/forest")
        spark.createDataFrame([figures], FIGURES_SCHEMA).write.mode("overwrite").parquet(f"{path}/figures")

    @staticmethod
    def load(spark: SparkSession, path: str) -> OrderModels:
        held = spark.read.parquet(f"{path}/figures").first()
        nodes = spark.read.parquet(f"{path}/forest").toPandas()  # bounded by trees and sample size
        return OrderModels(
            IsolationForestModel(FEATURES, held["sample_size"], held["trees"], nodes),
            held["cut"],
            LinearFit(FEATURES, held["intercept"], tuple(held["coefficients"]), held["rows"]),
        )

    def columns(self, spark: SparkSession) -> dict[str, Column]:
        """``anomaly`` (-1 or 1) and ``predicted_profit``; NULL where a feature is missing."""
        if self.cut is None:
            return {"anomaly": F.lit(None).cast("int"), "predicted_profit": F.lit(None).cast("double")}
        known = F.lit(True)
        for feature in FEATURES:
            known = known & F.col(feature).isNotNull()
        flag = F.when(self.forest.score_column(spark) > self.cut, -1).otherwise(1)
        return {"anomaly": F.when(known, flag).cast("int"), "predicted_profit": F.when(known, self.fit.prediction())}


def fit_order_models(complete: DataFrame, forest: IsolationForest = IsolationForest()) -> OrderModels:
    """Fit the forest on ``complete`` rows and the profit formula on those that it keeps."""
    model = forest.fit(complete)
    if model.sample_size == 0:
        return OrderModels(model, None, LinearFit(FEATURES, None, tuple(None for _ in FEATURES), 0))
    scored, cut = forest.scored(complete.select(*FEATURES, TARGET), model)
    return OrderModels(model, cut, fit_least_squares(scored.where(F.col("_score") <= cut)))


@dataclass(frozen=True)
class ScoreSinks:
    """Folders of the scored lines, the alerts among them, the error report and the ledger."""

    root: str

    @property
    def scored(self) -> str:
        return f"{self.root}/scored"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"

    @property
    def error(self) -> str:
        return f"{self.root}/error"

    @property
    def ledger(self) -> DeliveryLedger:
        return DeliveryLedger(f"{self.root}/deliveries")


def start_scoring(
    spark: SparkSession,
    landing_root: str,
    models: str,
    sinks: ScoreSinks,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = TWO_MINUTES,
) -> StreamingQuery:
    """Score accepted lines of arriving deliveries with the models saved at ``models``.

    A replayed micro-batch rewrites its own folders and so changes nothing.
    """
    scores = OrderModels.load(spark, models).columns(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, deliveries = counted_rows(batch, sinks.ledger, batch_id)
        accepted = validated_feed(rows).where("not is_rejected").select(*SCORED_COLUMNS)
        own = f"batch_id={batch_id}"
        accepted.withColumns(scores).write.mode("overwrite").parquet(f"{sinks.scored}/{own}")
        # read back, so that no line is scored twice
        scored = batch.sparkSession.read.schema(SCORED_SCHEMA).parquet(f"{sinks.scored}/{own}")
        scored.where("anomaly = -1").write.mode("overwrite").parquet(f"{sinks.alerts}/{own}")
        sinks.ledger.record(deliveries, batch_id)

    return start_stream(read_feed_stream(spark, landing_root), handle, checkpoint, available_now, processing_time)


def scored_orders(spark: SparkSession, sinks: ScoreSinks) -> DataFrame:
    """Every line scored so far; no rows before the first delivery."""
    scored = read_or_none(spark, sinks.scored)
    if scored is None:
        return spark.createDataFrame([], SCORED_SCHEMA)
    return scored.select(*SCORED_COLUMNS, "anomaly", "predicted_profit")


def report_error(spark: SparkSession, sinks: ScoreSinks) -> DataFrame:
    """Write, log and return the root mean squared error over scored lines with a profit."""
    miss = F.col(TARGET) - F.col("predicted_profit")
    error = scored_orders(spark, sinks).agg(F.sqrt(F.avg(miss * miss)).alias("rmse"), F.count(miss).alias("rows"))
    error.write.mode("overwrite").parquet(sinks.error)
    written = spark.read.parquet(sinks.error)
    log.info("error of the profit predictions: %s over %d lines", *written.first())
    return written
