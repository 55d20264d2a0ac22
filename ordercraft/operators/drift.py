"""Whether arriving order lines still look like those the models learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.functions import nan_to_null
from ordercraft.operators.cleaning import parse_order_lines
from ordercraft.operators.deliveries import DELIVERY, first_deliveries
from ordercraft.operators.validation import validate
from ordercraft.schema import FEATURES, TARGET
from ordercraft.sources.scratch import staged


def _value_counts(lines: DataFrame, month: Column) -> DataFrame:
    """(feature, month, value, n): how often each value occurs; NULL and NaN count as no value."""
    values = F.array(*(
        F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in (*FEATURES, TARGET)
    ))
    return lines.select(month.alias("month"), F.inline(values)).groupBy("feature", "month", "value").agg(
        F.count("value").alias("n")
    )


def feature_drift(warehouse: DataFrame, feed: DataFrame) -> DataFrame:
    """Largest gap between the distribution of the warehouse's values and that of each month's feed.

    One row per feature and month (UTC) of arrival with accepted lines; ``distance`` is the
    two-sample Kolmogorov-Smirnov statistic, NULL if either side has no value.  Re-sent
    files count once.

    Lines become counts per value before anything is sorted.  The values are spread over
    partitions by range, each works out its own running counts, and one count per
    partition and month says what lies below it, so no feature passes through one task.
    """
    accepted = validate(parse_order_lines(first_deliveries(feed), keep=DELIVERY)).where("not is_rejected")
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))
    learned = _value_counts(warehouse, F.lit(None).cast("string")).withColumn("learned", F.col("n")).withColumn("n", F.lit(0))
    arrived = _value_counts(accepted, F.date_format(day, "yyyy-MM")).withColumn("learned", F.lit(0))
    counts = staged(
        learned.unionByName(arrived).repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()),
        "value-counts",
    )

    def up_to_value(count: str, *keys: str) -> Column:
        """Running count within the partition, rows of equal value included."""
        return F.sum(count).over(Window.partitionBy("part", *keys).orderBy("value"))

    def below_partition(count: str, *keys: str) -> DataFrame:
        """Counts of all earlier partitions, one row per partition and key, and the total."""
        earlier = Window.partitionBy(*keys).orderBy("part")
        return counts.groupBy("part", *keys).agg(F.sum(count).alias("own")).select(
            "part", *keys, (F.sum("own").over(earlier) - F.col("own")).alias(f"{count}_below"),
            F.sum("own").over(Window.partitionBy(*keys)).alias(f"{count}_total"),
        )

    placed = counts.select(
        "*", up_to_value("learned", "feature").alias("learned_here"), up_to_value("n", "feature", "month").alias("n_here"),
        F.sum("learned").over(Window.partitionBy("part", "feature", "value")).alias("learned_at"),
    ).where("month is not null")
    placed = placed.join(below_partition("learned", "feature"), ["part", "feature"]).join(
        below_partition("n", "feature", "month"), ["part", "feature", "month"]
    )
    learned_upto, n_upto = F.expr("learned_below + learned_here"), F.expr("n_below + n_here")

    def gap(learned_count: Column, n_count: Column) -> Column:
        return F.abs(F.try_divide(learned_count, F.col("learned_total")) - F.try_divide(n_count, F.col("n_total")))

    # between two arriving values only the warehouse's share moves, so its extremes lie at or just below one
    widest = F.greatest(gap(learned_upto, n_upto), gap(learned_upto - F.col("learned_at"), n_upto - F.col("n")))
    return placed.groupBy("feature", "month").agg(
        F.max("learned_total").alias("warehouse_values"), F.max("n_total").alias("feed_values"), F.max(widest).alias("distance")
    )
