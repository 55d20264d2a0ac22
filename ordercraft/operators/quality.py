"""Data quality reports of the load job.

Each report is one aggregation (one scan, partial aggregation before the
shuffle); the several figures of a summary share that scan rather than running
one action each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import money_sum, nan_to_null
from ordercraft.operators.ranking import row_positions
from ordercraft.operators.validation import rule_failures, segment_is_invalid


def quality_rates(validated: DataFrame) -> DataFrame:
    """Input, accepted and rejected counts, with shares of the input (NULL when empty)."""
    counts = validated.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~F.col("is_rejected")).alias("accepted_rows"),
        F.count_if(F.col("is_rejected")).alias("rejected_rows"),
    )
    return counts.select(
        "input_rows",
        "accepted_rows",
        "rejected_rows",
        F.try_divide(F.col("accepted_rows").cast("double"), F.col("input_rows")).alias("accepted_share"),
        F.try_divide(F.col("rejected_rows").cast("double"), F.col("input_rows")).alias("rejected_share"),
    )


def rejection_breakdown(validated: DataFrame) -> DataFrame:
    """Rejected rows per distinct reason string (the bad segment value included)."""
    return (
        validated.filter(F.col("is_rejected"))
        .groupBy("rejection_reasons")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def sort_report(breakdown: DataFrame) -> DataFrame:
    """The breakdown numbered in report order: most rows first, ties by reason text."""
    positioned = row_positions(
        breakdown, [F.col("rows").desc(), F.col("rejection_reasons").asc()], "position"
    )
    return positioned.select("position", "rejection_reasons", "rows")


def rejection_reason_counts(validated: DataFrame) -> DataFrame:
    """Rows failing each single rule; all five rules always appear."""
    failures = rule_failures()
    agg = validated.agg(*[F.count_if(cond).alias(f"r{i}") for i, cond in enumerate(failures.values())])
    pairs = [
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("rows"))
        for i, name in enumerate(failures)
    ]
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select("r.rule", "r.rows")


def null_counts(accepted: DataFrame) -> DataFrame:
    """Rows with missing (NULL or NaN) sales and profit."""
    return accepted.agg(
        F.count_if(nan_to_null("sales").isNull()).alias("sales_nulls"),
        F.count_if(nan_to_null("profit").isNull()).alias("profit_nulls"),
    )


def distinct_counts(accepted: DataFrame) -> DataFrame:
    """Exact distinct customer and product IDs, compared byte for byte."""
    return accepted.agg(
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def approx_distinct_counts(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and products.

    The sketch has a fixed size, so the estimate costs one partial aggregate
    per task however many keys there are; ``rsd=0.01`` keeps the error well
    inside 5%.
    """
    return accepted.agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )


def date_range(accepted: DataFrame) -> DataFrame:
    return accepted.agg(
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
    )


def _sales_stats_columns():
    sales = nan_to_null("sales")
    return [
        F.min(sales).alias("min_sales"),
        F.max(sales).alias("max_sales"),
        (money_sum("sales") / F.count(sales)).alias("avg_sales"),
    ]


def sales_stats(accepted: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of sales over rows that have a sales value."""
    return accepted.agg(*_sales_stats_columns())


def segment_distribution(accepted: DataFrame) -> DataFrame:
    """Rows per segment (NULL is a group) and their percentage of all rows."""
    per_segment = accepted.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"))
    every = F.sum("rows").over(Window.partitionBy())  # over one row per segment
    return per_segment.select("segment", "rows", (F.lit(100.0) * F.col("rows") / every).alias("pct"))


# Checks of the load report: (name, severity, kind); kind says what passes.
QUALITY_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("Row count", "critical", "positive"),
    ("Order ID not null", "critical", "zero"),
    ("Customer ID not null", "critical", "zero"),
    ("Product ID not null", "critical", "zero"),
    ("Segment values valid", "critical", "zero"),
    ("Sales nulls", "warning", "zero"),
    ("Profit nulls", "warning", "zero"),
)


def quality_checks(accepted: DataFrame) -> DataFrame:
    """Seven computed checks: five critical (PASS/FAIL) and two warnings (PASS/WARN)."""
    observed = [
        F.count(F.lit(1)),
        F.count_if(F.col("order_id").isNull()),
        F.count_if(F.col("customer_id").isNull()),
        F.count_if(F.col("product_id").isNull()),
        F.count_if(segment_is_invalid()),
        F.count_if(nan_to_null("sales").isNull()),
        F.count_if(nan_to_null("profit").isNull()),
    ]
    agg = accepted.agg(*[o.alias(f"c{i}") for i, o in enumerate(observed)])
    rows = []
    for i, (name, severity, kind) in enumerate(QUALITY_CHECKS):
        value = F.col(f"c{i}")
        ok = value > 0 if kind == "positive" else value == 0
        bad = "FAIL" if severity == "critical" else "WARN"
        rows.append(
            F.struct(
                F.lit(name).alias("check"),
                F.lit(severity).alias("severity"),
                value.alias("observed"),
                F.when(ok, F.lit("PASS")).otherwise(F.lit(bad)).alias("status"),
            )
        )
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def quality_summary(accepted: DataFrame) -> DataFrame:
    """Every figure of the load summary from one scan of the accepted rows."""
    return accepted.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        *_sales_stats_columns(),
        F.count_if(nan_to_null("sales").isNull()).alias("sales_nulls"),
        F.count_if(nan_to_null("profit").isNull()).alias("profit_nulls"),
    )


__all__ = [
    "approx_distinct_counts",
    "date_range",
    "distinct_counts",
    "null_counts",
    "quality_checks",
    "quality_rates",
    "quality_summary",
    "rejection_breakdown",
    "rejection_reason_counts",
    "sales_stats",
    "segment_distribution",
    "sort_report",
]
