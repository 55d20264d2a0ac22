"""Running figures over the feed, current after every trigger.

``start_native_figure`` is Spark's own streaming aggregation in complete mode: the
state store holds one row per group (reason string, region, month, or a single
total), and the file source never reads a path twice.

After every trigger the whole state is written to one of two slots (batch id
modulo 2) and a one-row pointer, written last, names it, so readers always see a
complete state and a replayed trigger changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.functions import month_key, ratio_or_zero
from ordercraft.functions.measures import EXACT, exact_part, rest_part
from ordercraft.streaming.feed import (
    FEED_SCHEMA, TWO_MINUTES, read_feed_stream, read_or_none, session_settings, validated_feed,
)


@dataclass(frozen=True)
class RunningFigure:
    """A figure kept current: grouping keys, additive state and the final projection."""

    name: str
    keys: tuple[str, ...]
    accepted_only: bool
    state: Callable[[], dict]  # state column -> expression over validated rows, summed
    finish: Callable[[], dict]  # output column -> expression over the merged state
    derived_keys: Callable[[], dict] = dict  # key column -> expression, for keys not in the rows

    def batch_state(self, validated: DataFrame) -> DataFrame:
        rows = validated.filter(~F.col("is_rejected")) if self.accepted_only else validated
        derived = {"month": month_key("order_date"), **self.derived_keys()}
        keyed = rows.withColumns({k: v for k, v in derived.items() if k in self.keys})
        aggs = [F.sum(expr).alias(col) for col, expr in self.state().items()]
        if self.keys:
            return keyed.groupBy(*self.keys).agg(*aggs)
        return keyed.agg(*aggs)

    def present(self, state: DataFrame) -> DataFrame:
        return state.select(*self.keys, *[expr.alias(c) for c, expr in self.finish().items()])


def _money(c: str) -> dict:
    """State of a money sum: what a decimal holds exactly, and the rest."""
    return {
        c: F.coalesce(exact_part(c), F.lit(0).cast(EXACT)),
        f"{c}_rest": F.coalesce(rest_part(c), F.lit(0.0)),
    }


def _count() -> Column:
    return F.lit(1).cast("bigint")


def _as_double(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double") + F.col(f"{c}_rest"), F.lit(0.0))


def _rows() -> Column:
    return F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))


QUALITY_COUNTS = RunningFigure(
    "quality_counts",
    ("rejection_reasons",),
    False,
    lambda: {"rows": _count()},
    lambda: {"rows": _rows()},
)
MARGIN_BY_REGION = RunningFigure(
    "margin_by_region",
    ("region",),
    True,
    lambda: {**_money("sales"), **_money("profit")},
    lambda: {
        "sales": _as_double("sales"),
        "profit": _as_double("profit"),
        "margin_pct": ratio_or_zero(_as_double("profit"), _as_double("sales"), 100.0),
    },
)
MONTHLY_SALES = RunningFigure(
    "monthly_sales",
    ("month",),
    True,
    lambda: _money("sales"),
    lambda: {"sales": _as_double("sales")},
)
KPI_TOTALS = RunningFigure(
    "kpi_totals",
    (),
    True,
    lambda: {**_money("sales"), **_money("profit"), "rows": _count()},
    lambda: {
        "total_sales": _as_double("sales"),
        "total_profit": _as_double("profit"),
        "total_orders": _rows(),
        "avg_order_value": ratio_or_zero(_as_double("sales"), _rows()),
    },
)


def _arrival_day() -> Column:
    # The UTC calendar day of arrival, free of the session time zone.
    return F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int"))


# Rows ordered more than this many days before their arrival day count as late.
LATE_AFTER_DAYS = 7

LATE_ROWS = RunningFigure(
    "late_rows",
    ("arrival_day",),
    False,
    lambda: {
        "rows": _count(),
        "late_rows": F.when(
            F.datediff(_arrival_day(), F.col("order_date")) > LATE_AFTER_DAYS, F.lit(1)
        ).otherwise(F.lit(0)).cast("bigint"),
    },
    lambda: {"rows": _rows(), "late_rows": F.coalesce(F.col("late_rows"), F.lit(0).cast("bigint"))},
    lambda: {"arrival_day": _arrival_day()},
)


@dataclass(frozen=True)
class FigureSink:
    root: str

    def slot(self, batch_id: int) -> str:
        return f"{self.root}/state/slot={batch_id % 2}"

    @property
    def pointer(self) -> str:
        return f"{self.root}/committed"

    def state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state written by ``batch_id``."""
        return spark.read.parquet(self.slot(batch_id))

    def committed(self, spark: SparkSession) -> int | None:
        """The last batch whose state is complete, None before the first."""
        pointer = read_or_none(spark, self.pointer)
        return None if pointer is None else pointer.first()["batch_id"]


# Deliveries of one trigger.  Each trigger writes the whole state, so few large ones cost less.
MAX_FILES = 10_000


def figure_stream(spark: SparkSession, figure: RunningFigure, landing_root: str, **parse_options) -> DataFrame:
    """The figure's state as a native streaming aggregation over the feed.

    Spark's state store keeps one row per group (checkpointed, restored on
    restart); no watermark, so late order dates always count.  A re-sent file
    lands on the path it was first read from, which the file source skips.
    """
    stream = read_feed_stream(spark, landing_root, max_files_per_trigger=MAX_FILES)
    return figure.batch_state(validated_feed(stream, **parse_options))


def start_native_figure(
    spark: SparkSession,
    figure: RunningFigure,
    landing_root: str,
    sink: FigureSink,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = TWO_MINUTES,
    state_partitions: int = 16,
    **parse_options,
) -> StreamingQuery:
    """Keep ``figure`` with Spark's own streaming aggregation in complete mode.

    After every trigger the complete current state is written to the sink's
    next slot and the pointer moves to it, so readers always see a whole state
    and a replayed trigger rewrites the same slot.  ``state_partitions`` is settled at the
    first start: every trigger opens and saves each of them, and the groups are few.
    """
    state = figure_stream(spark, figure, landing_root, **parse_options)

    def publish(current: DataFrame, batch_id: int) -> None:
        current.write.mode("overwrite").parquet(sink.slot(batch_id))
        pointer = current.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch_id")
        pointer.write.mode("overwrite").parquet(sink.pointer)

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    # a stream keeps this setting as it was when it started
    with session_settings(spark, {"spark.sql.shuffle.partitions": state_partitions}):
        return writer.start()


def current_figure(spark: SparkSession, figure: RunningFigure, sink: FigureSink) -> DataFrame:
    """The latest committed figure; before any delivery, what it is over no rows."""
    committed = sink.committed(spark)
    if committed is None:
        return figure.present(figure.batch_state(validated_feed(spark.createDataFrame([], FEED_SCHEMA))))
    return figure.present(sink.state(spark, committed))
