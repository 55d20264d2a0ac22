"""Positions and top-k without funnelling an unbounded result into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k heap merged once, so
    at most ``k`` rows per partition move; only the final ``k`` rows are ranked
    in a single window.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def row_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1, 2, 3... by ``order`` (ties broken arbitrarily but stably).

    A range partitioning spreads the rows; each partition numbers its own rows
    and adds the count of all rows in earlier partitions.  Only one count per
    partition passes through a single task, never the rows themselves.
    """
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
