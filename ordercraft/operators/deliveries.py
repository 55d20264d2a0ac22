"""Reports on feed deliveries: which rows count, how late they are, why they fail.

A delivery is one file of the feed; a file delivered again adds nothing, so
only the rows of each file's earliest delivery count, as in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.functions import parse_iso_date, parse_order_date
from ordercraft.operators.cleaning import parse_order_lines
from ordercraft.operators.validation import validate

DELIVERY = ("feed_file", "arrived_at")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Rows of each file's earliest delivery.

    The delivery list has one row per file, never per line, so the semi-join
    moves only it; a file holding a third of all lines is never gathered.
    """
    firsts = feed.groupBy("feed_file").agg(F.min("arrived_at").alias("arrived_at"))
    return feed.join(firsts, list(DELIVERY), "left_semi")


def late_feed_rows(feed: DataFrame, days: int = 7) -> DataFrame:
    """Per counted delivery: rows, rows with a readable order date, rows ordered
    more than ``days`` days before the arrival day (UTC), and the largest gap.

    Both the load's ``M/d/yyyy`` and the simulator's ``yyyy-MM-dd`` dates count
    as readable here: lateness is about arrival, not validation.
    """
    rows = first_deliveries(feed)
    order_day = F.coalesce(parse_order_date("order_date"), parse_iso_date("order_date"))
    # Days since 1970-01-01 on both sides keeps the gap free of session time zones.
    arrival_day = F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int")
    gap = arrival_day - F.unix_date(order_day)
    return rows.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(order_day).alias("dated_rows"),
        F.count_if(gap > days).alias("late_rows"),
        F.max(gap).alias("max_days_late"),
    )


def rejections_by_feed_file(feed: DataFrame) -> DataFrame:
    """Rejected rows per counted delivery file and reason string."""
    checked = validate(parse_order_lines(first_deliveries(feed), keep=DELIVERY))
    return (
        checked.filter(F.col("is_rejected"))
        .groupBy("feed_file", "rejection_reasons")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
