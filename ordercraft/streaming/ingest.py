"""Stream ingestion: route newly arrived rows to the accepted and rejected sinks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.schema import ORDER_LINE_COLUMNS
from ordercraft.streaming.feed import (
    FEED_KEYS,
    FEED_SCHEMA,
    TWO_MINUTES,
    DeliveryLedger,
    counted_rows,
    read_feed_stream,
    read_or_none,
    start_stream,
    validated_feed,
)


@dataclass(frozen=True)
class FeedSinks:
    """Folders of the ingested feed: accepted rows, rejected rows and the ledger."""

    root: str

    @property
    def accepted(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def ledger(self) -> DeliveryLedger:
        return DeliveryLedger(f"{self.root}/deliveries")


def ingest_batch(sinks: FeedSinks, **parse_options):
    """The ``foreachBatch`` handler that appends one micro-batch to both sinks."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, deliveries = counted_rows(batch, sinks.ledger, batch_id)
        # Both sinks read the same parsed rows: keep them for the two writes.
        checked = validated_feed(rows, **parse_options).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = checked.filter(~F.col("is_rejected")).select(*FEED_KEYS, *ORDER_LINE_COLUMNS)
            rejected = checked.filter(F.col("is_rejected")).select(
                *FEED_KEYS, *ORDER_LINE_COLUMNS, "rejection_reasons"
            )
            accepted.write.mode("overwrite").parquet(f"{sinks.accepted}/batch_id={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{sinks.rejected}/batch_id={batch_id}")
        finally:
            checked.unpersist()
        sinks.ledger.record(deliveries, batch_id)

    return handle


def start_ingest(
    spark: SparkSession,
    landing_root: str,
    sinks: FeedSinks,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = TWO_MINUTES,
    **parse_options,
) -> StreamingQuery:
    """Start the ingestion stream (a timer trigger, two minutes by default, or once over all files)."""
    stream = read_feed_stream(spark, landing_root)
    return start_stream(stream, ingest_batch(sinks, **parse_options), checkpoint, available_now, processing_time)


def ingested_rows(spark: SparkSession, sinks: FeedSinks) -> DataFrame:
    """Everything ingested so far: both sinks, with ``rejection_reasons`` and ``is_rejected``."""
    accepted, rejected = read_or_none(spark, sinks.accepted), read_or_none(spark, sinks.rejected)
    if accepted is None or rejected is None:  # nothing has arrived yet
        none = validated_feed(spark.createDataFrame([], FEED_SCHEMA))
        return none.select(*FEED_KEYS, *ORDER_LINE_COLUMNS, "rejection_reasons", "is_rejected")
    accepted = accepted.select(
        *FEED_KEYS, *ORDER_LINE_COLUMNS, F.lit("").alias("rejection_reasons"), F.lit(False).alias("is_rejected")
    )
    rejected = rejected.select(*FEED_KEYS, *ORDER_LINE_COLUMNS, "rejection_reasons", F.lit(True).alias("is_rejected"))
    return accepted.unionByName(rejected)
