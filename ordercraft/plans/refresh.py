"""The whole refresh: land the raw file, load it, model the rows just accepted.

Each step runs only when the one before succeeded; an exception stops the
refresh and the later steps never start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.plans.load import run_sales_load
from ordercraft.plans.model import run_profit_model
from ordercraft.schema import ACCEPTED_TABLE
from ordercraft.sources.csv import land_raw
from ordercraft.sources.scratch import run_folder
from ordercraft.sources.tables import TableStore

SUMMARY_SCHEMA = (
    "input_rows bigint, accepted_rows bigint, rejected_rows bigint, complete_rows bigint, "
    "anomaly_rows bigint, trained_rows bigint, train_rmse double"
)


def run_sales_refresh(
    spark: SparkSession,
    source_csv: str,
    raw_zone: str,
    store: TableStore,
    work: str | None = None,
) -> DataFrame:
    """Land, load and model; returns the one-row summary of the run."""
    work = work or run_folder(spark, "sales-refresh")
    landed = land_raw(spark, source_csv, raw_zone)
    load = run_sales_load(spark, landed, store, staging=f"{work}/validated")
    accepted = store.read(spark, ACCEPTED_TABLE)
    model = run_profit_model(spark, accepted, store, staging=f"{work}/labelled")
    row = (
        load.input_rows,
        load.accepted_rows,
        load.rejected_rows,
        model.complete_rows,
        model.anomaly_rows,
        model.trained_rows,
        model.train_rmse,
    )
    return spark.createDataFrame([row], SUMMARY_SCHEMA)
