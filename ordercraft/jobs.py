"""Named jobs over a folder of order-line tables.

Each job takes a session and the folder that holds ``raw_order_lines``,
``warehouse_lines``, ``feed_rows``, ``customer_profiles`` and
``dashboard_views`` as Parquet, and returns a DataFrame.  They are what a
scheduler or a notebook calls; the operators they compose live in
:mod:`ordercraft.operators`.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators import anomaly as anomaly_ops
from ordercraft.operators import campaigns, cube, deliveries, drift, history, identities, levels, quality, reports, tiers, views
from ordercraft.operators.anomaly import IsolationForest
from ordercraft.operators.cleaning import coerce_features, drop_incomplete, parse_order_lines
from ordercraft.operators.filters import DashboardFilter, filter_inliers, filter_nulls, filter_recent
from ordercraft.operators.regression import fit_least_squares, predict, train_rmse
from ordercraft.operators.validation import validate
from ordercraft.plans.load import run_sales_load, validated_lines
from ordercraft.plans.model import run_profit_model
from ordercraft.plans.recovery import run_recovery
from ordercraft.schema import ACCEPTED_TABLE, CUBE_TABLE, FEATURES, PREDICTIONS_TABLE, REJECTED_TABLE, TARGET
from ordercraft.sources.scratch import run_folder
from ordercraft.sources.tables import ParquetStore, TableStore
from ordercraft import functions as fn

ROOT = Path(__file__).parent

# Default reference date of the health check and the recent-orders filter, so
# that a run over a fixed snapshot is repeatable; scheduled runs pass today's
# date (``datetime.date.today()``).
DEFAULT_AS_OF = dt.date(2026, 6, 30)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that keeps at most half of the cores busy.

    A small table stored as one Parquet row group scans in a single task, and
    every narrow step after it (parsing, scoring, partial aggregation) would
    run on one core, so its rows are shuffled once to put all cores to work.
    Other tables pass through unchanged: the shuffle sorts all rows of a task
    in memory, and a large table can have just fewer splits than there are cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines; parsing is CPU heavy, so a small scan is spread first."""
    return spread(table(spark, folder, "raw_order_lines"))


def warehouse(spark: SparkSession, folder: str, heavy: bool = False) -> DataFrame:
    """Typed warehouse lines; ``heavy`` spreads a small scan for CPU-heavy jobs."""
    lines = table(spark, folder, "warehouse_lines")
    return spread(lines) if heavy else lines


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns, when one exists."""
    hits = list(ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    return hits[0].read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in ROOT.rglob("*.sql"))


# Parsing -----------------------------------------------------------------

def _parsed(spark: SparkSession, folder: str, column: str, out: str, expr) -> DataFrame:
    return raw_lines(spark, folder).select(F.col(column).alias(f"{out}_text"), expr(F.col(column)).alias(out))


def clean_sales(spark, folder):
    return _parsed(spark, folder, "sales", "sales", fn.clean_money)


def clean_profit(spark, folder):
    return _parsed(spark, folder, "profit", "profit", fn.clean_profit)


def clean_profit_negated(spark, folder):
    return _parsed(spark, folder, "profit", "profit", lambda c: fn.clean_profit(c, "negate"))


def clean_discount(spark, folder):
    return _parsed(spark, folder, "discount", "discount", fn.clean_discount)


def clean_quantity(spark, folder):
    return _parsed(spark, folder, "quantity", "quantity", fn.clean_quantity)


def parse_order_date(spark, folder):
    return _parsed(spark, folder, "order_date", "order_date", fn.parse_order_date)


def parse_ship_date(spark, folder):
    return _parsed(spark, folder, "ship_date", "ship_date", fn.parse_ship_date)


def coerce_model_features(spark, folder):
    lines = raw_lines(spark, folder).select(*FEATURES, TARGET)
    return coerce_features(lines).select(*FEATURES, TARGET)


# Load job figures over raw lines --------------------------------------------

def quality_rates(spark, folder):
    return quality.quality_rates(validated_lines(raw_lines(spark, folder)))


def rejection_breakdown(spark, folder):
    return quality.rejection_breakdown(validated_lines(raw_lines(spark, folder)))


def rejection_reason_counts(spark, folder):
    return quality.rejection_reason_counts(validate(parse_order_lines(raw_lines(spark, folder))))


def sort_report(spark, folder):
    return quality.sort_report(quality.rejection_breakdown(validated_lines(raw_lines(spark, folder))))


def value_frequencies(spark, folder):
    return reports.value_frequencies(raw_lines(spark, folder))


# Accepted-table reports -------------------------------------------------------

def null_counts(spark, folder):
    return quality.null_counts(warehouse(spark, folder))


def distinct_counts(spark, folder):
    return quality.distinct_counts(warehouse(spark, folder))


def approx_distinct_counts(spark, folder):
    return quality.approx_distinct_counts(warehouse(spark, folder))


def date_range(spark, folder):
    return quality.date_range(warehouse(spark, folder))


def sales_stats(spark, folder):
    return quality.sales_stats(warehouse(spark, folder))


def segment_distribution(spark, folder):
    return quality.segment_distribution(warehouse(spark, folder))


def quality_checks(spark, folder):
    return quality.quality_checks(warehouse(spark, folder))


def quality_summary(spark, folder):
    return quality.quality_summary(warehouse(spark, folder))


def health_check(spark, folder, as_of: dt.date = DEFAULT_AS_OF):
    return reports.health_check(warehouse(spark, folder), as_of)


def preview_rows(spark, folder, n: int = 5):
    return reports.preview_rows(warehouse(spark, folder), n)


def filter_sales_nulls(spark, folder, column: str = "sales", keep_missing: bool = True):
    return filter_nulls(warehouse(spark, folder), column, keep_missing)


def recent_orders(spark, folder, as_of: dt.date = DEFAULT_AS_OF, days: int = 7):
    return filter_recent(warehouse(spark, folder), as_of, days)


# Dashboard ------------------------------------------------------------------------

def dimension_filter(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return filt.apply(warehouse(spark, folder))


def kpi_summary(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return reports.kpi_summary(warehouse(spark, folder), filt)


def sales_by_category(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return reports.sales_by_category(warehouse(spark, folder), filt)


def monthly_sales(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return reports.monthly_sales(warehouse(spark, folder), filt)


def margin_by_region(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return reports.margin_by_region(warehouse(spark, folder), filt)


def rows_by_segment(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return reports.rows_by_segment(warehouse(spark, folder), filt)


def product_summary(spark, folder, filt: DashboardFilter = DashboardFilter()):
    lines = warehouse(spark, folder)
    fit = fit_least_squares(drop_incomplete(lines))
    return reports.product_summary(lines, fit.as_tuple(), filt)


def top_products(spark, folder, k: int = 10, filt: DashboardFilter = DashboardFilter()):
    return reports.top_products(warehouse(spark, folder), k, filt)


def customer_summary(spark, folder):
    return reports.customer_summary(warehouse(spark, folder))


def top_customers(spark, folder, k: int = 10):
    return reports.top_customers(warehouse(spark, folder), k)


def customer_table(spark, folder, k: int = 10):
    return reports.customer_table(warehouse(spark, folder), table(spark, folder, "customer_profiles"), k)


def distinct_values(spark, folder):
    return reports.distinct_values(warehouse(spark, folder))


def view_kpis(spark, folder):
    return views.view_kpis(table(spark, folder, "dashboard_views"), warehouse(spark, folder))


def view_top_products(spark, folder, k: int = 10):
    return views.view_top_products(table(spark, folder, "dashboard_views"), warehouse(spark, folder, heavy=True), k)


def view_margin_by_region(spark, folder):
    return views.view_margin_by_region(table(spark, folder, "dashboard_views"), warehouse(spark, folder))


# Model ----------------------------------------------------------------------------------

def complete_rows(spark, folder, heavy: bool = False):
    return drop_incomplete(warehouse(spark, folder, heavy))


def profit_model_fit(spark, folder):
    return fit_least_squares(complete_rows(spark, folder)).to_frame(spark)


def predict_profit(spark, folder):
    complete = complete_rows(spark, folder)
    return predict(complete, fit_least_squares(complete))


def prediction_rmse(spark, folder):
    complete = complete_rows(spark, folder)
    return train_rmse(complete, fit_least_squares(complete))


def isolation_forest_fit(spark, folder):
    return IsolationForest().fit(complete_rows(spark, folder)).nodes_frame(spark)


def anomaly_labels(spark, folder):
    return IsolationForest().label(complete_rows(spark, folder, heavy=True))


def _labelled_measures(spark, folder):
    """Labels beside the model's columns alone, so that no others are staged."""
    return IsolationForest().label(complete_rows(spark, folder, heavy=True).select(*FEATURES, TARGET))


def anomaly_count(spark, folder):
    return anomaly_ops.anomaly_count(_labelled_measures(spark, folder))


def anomaly_points(spark, folder):
    return anomaly_ops.anomaly_points(_labelled_measures(spark, folder))


def inlier_rows(spark, folder):
    return filter_inliers(anomaly_labels(spark, folder)).drop("anomaly")


# Jobs that write tables ------------------------------------------------------------------

def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or ParquetStore(run_folder(spark, "tables"))


def sales_load(spark, folder, store: TableStore | None = None):
    """Run the load job; returns the validated rows as staged."""
    return run_sales_load(spark, raw_lines(spark, folder), _store(spark, store)).validated


def sink_accepted(spark, folder, store: TableStore | None = None):
    store = _store(spark, store)
    run_sales_load(spark, raw_lines(spark, folder), store)
    return store.read(spark, ACCEPTED_TABLE)


def sink_rejected(spark, folder, store: TableStore | None = None):
    store = _store(spark, store)
    run_sales_load(spark, raw_lines(spark, folder), store)
    return store.read(spark, REJECTED_TABLE)


def profit_prediction_job(spark, folder, store: TableStore | None = None):
    """Run the model job on the warehouse table; returns sales_with_predictions."""
    return run_profit_model(spark, warehouse(spark, folder, heavy=True), _store(spark, store)).predictions


def sink_predictions(spark, folder, store: TableStore | None = None):
    store = _store(spark, store)
    run_profit_model(spark, warehouse(spark, folder, heavy=True), store)
    return store.read(spark, PREDICTIONS_TABLE)


def recover_rejected_lines(spark, folder, store: TableStore | None = None):
    """Run the recovery job on the feed; returns every line it read again."""
    return run_recovery(spark, table(spark, folder, "feed_rows"), _store(spark, store))


def dashboard_cube(spark, folder, store: TableStore | None = None):
    """Replace the table of headline figures that the dashboard reads, and return it."""
    store = _store(spark, store)
    store.write(cube.dashboard_cube(warehouse(spark, folder, heavy=True)), CUBE_TABLE)
    return store.read(spark, CUBE_TABLE)


def month_filter(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return filt.apply(warehouse(spark, folder))


def accepted_margin_by_region(spark, folder):
    """Profit margin by region over the raw lines that pass validation."""
    validated = validated_lines(raw_lines(spark, folder))
    return reports.margin_by_region(validated.filter(~F.col("is_rejected")))


# Order history ---------------------------------------------------------------------------

def customer_cohorts(spark, folder):
    return history.customer_cohorts(warehouse(spark, folder))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the whole warehouse as display text."""
    return reports.kpi_cards(warehouse(spark, folder))


def campaign_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by the newsletter and voucher setting that held on the day of the order."""
    return campaigns.campaign_sales(table(spark, folder, "warehouse_lines"), table(spark, folder, "customer_profiles"))


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Customer IDs of the order file, the warehouse and the feed, joined to persons."""
    return identities.customer_identities(
        *(table(spark, folder, name) for name in ("raw_order_lines", "warehouse_lines", "feed_rows"))
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's accepted feed lines are from the warehouse lines."""
    return drift.feature_drift(warehouse(spark, folder), table(spark, folder, "feed_rows"))


def customer_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """VIP, regular and occasional customers of the warehouse."""
    return tiers.customer_tiers(warehouse(spark, folder))


def branch_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When each state's monthly sales moved to a new lasting level."""
    return levels.branch_level_shifts(warehouse(spark, folder))


def products_bought_together(spark, folder):
    return history.products_bought_together(warehouse(spark, folder))


def branch_forecast(spark, folder):
    return history.branch_forecast(warehouse(spark, folder))


# Feed and profile checks ------------------------------------------------------------------

def late_feed_rows(spark, folder, days: int = 7):
    return deliveries.late_feed_rows(table(spark, folder, "feed_rows"), days)


def rejections_by_feed_file(spark, folder):
    return deliveries.rejections_by_feed_file(table(spark, folder, "feed_rows"))


def buyers_without_profile(spark, folder):
    return reports.buyers_without_profile(warehouse(spark, folder), table(spark, folder, "customer_profiles"))


def profile_quality(spark, folder, min_age: int = 16, max_age: int = 110):
    return reports.profile_quality(
        table(spark, folder, "customer_profiles"), warehouse(spark, folder), min_age, max_age
    )


def segment_monthly_sales(spark, folder, filt: DashboardFilter = DashboardFilter()):
    return reports.segment_monthly_sales(warehouse(spark, folder), filt)


def ship_delay_by_mode(spark, folder):
    return reports.ship_delay_by_mode(warehouse(spark, folder))
