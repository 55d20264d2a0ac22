"""Structured Streaming over a landing folder of order-line CSV deliveries.

A delivery is one CSV file; ``feed_file`` is its path relative to the landing
root and ``arrived_at`` its modification time.  The file source hands each
file whole to one micro-batch, oldest first.  Each micro-batch is handled in
``foreachBatch``:

* deliveries of a ``feed_file`` already counted in an earlier batch add
  nothing (a ledger of counted deliveries, one row per file, is kept beside
  the sink); within a batch only the earliest delivery of a file counts;
* rows are parsed and validated with the batch rules, so a stream and a load
  of the same rows agree;
* everything a batch writes goes to folders keyed by its batch id with
  overwrite, and the ledger entry is written last, so a replayed batch
  rewrites the same content and changes nothing.

No watermark is used: arrival orders the work, and rows with old order
dates are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordercraft.operators.cleaning import parse_order_lines
from ordercraft.operators.validation import validate
from ordercraft.schema import ORDER_LINE_COLUMNS, RAW_SCHEMA
from ordercraft.sources.csv import READ_OPTIONS

FEED_KEYS = ("feed_file", "arrived_at")
#: Raw order lines with their delivery.
FEED_SCHEMA = StructType([*RAW_SCHEMA.fields]).add("feed_file", "string").add("arrived_at", "timestamp")
TWO_MINUTES = "2 minutes"
#: Most tasks that look up new files at once; Spark otherwise runs one for every file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, int]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_feed_stream(
    spark: SparkSession,
    landing_root: str,
    max_files_per_trigger: int = 1000,
    multiline: bool = True,
    max_file_age: str = "100000d",
) -> DataFrame:
    """Streaming order lines (all text) with ``feed_file``, ``arrived_at`` and ``_source``.

    ``max_files_per_trigger`` bounds the deliveries of one micro-batch, which
    also bounds the per-batch delivery list that is broadcast.  The file
    source remembers every path it has read (kept in its checkpoint), so a file
    re-sent to the same path is not read again; ``max_file_age`` is so long that no
    file is ever passed over or forgotten for its age.  Where files are many, set
    ``LISTING_TASKS`` on the session while the stream runs.
    """
    root_path = urlparse(landing_root).path.rstrip("/") + "/"
    stream = (
        spark.readStream.schema(RAW_SCHEMA)
        .options(**READ_OPTIONS)
        .option("multiLine", str(multiline).lower())
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("maxFileAge", max_file_age)
        .csv(landing_root)
    )
    # Spark gives the path as a URL; a plus sign in it is a plus sign
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.substring(path, F.instr(path, F.lit(root_path)) + F.lit(len(root_path)), 1 << 30)
    return stream.select(
        *ORDER_LINE_COLUMNS,
        relative.alias("feed_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        path.alias("_source"),
    )


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if nothing was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class DeliveryLedger:
    """Deliveries already counted, one row per ``feed_file``, partitioned by batch id."""

    path: str

    def counted_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None  # nothing was counted before the first batch
        seen = read_or_none(spark, self.path)
        if seen is None:
            return None
        return seen.filter(F.col("batch_id") < batch_id).select("feed_file")

    def record(self, deliveries: DataFrame, batch_id: int) -> None:
        deliveries.select(*FEED_KEYS).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def counted_rows(batch: DataFrame, ledger: DeliveryLedger, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """(rows that count, their deliveries) of one micro-batch.

    A file counts once: its earliest delivery in this batch, unless an earlier
    batch counted it already.  The delivery list has one row per file of the
    batch, bounded by ``maxFilesPerTrigger``, so it is broadcast.
    """
    spark = batch.sparkSession
    first = batch.groupBy("feed_file").agg(F.min(F.struct("arrived_at", "_source")).alias("d")).select(
        "feed_file", F.col("d.arrived_at").alias("arrived_at"), F.col("d._source").alias("_source")
    )
    seen = ledger.counted_before(spark, batch_id)
    if seen is not None:
        first = first.join(seen, "feed_file", "left_anti")
    rows = batch.join(F.broadcast(first), ["feed_file", "arrived_at", "_source"], "left_semi")
    return rows, first


def validated_feed(rows: DataFrame, **parse_options) -> DataFrame:
    """Feed rows parsed and validated by the load rules, led by their delivery columns."""
    return validate(parse_order_lines(rows, keep=FEED_KEYS, **parse_options))


BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = TWO_MINUTES,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch with a checkpoint, on a timer or once over all files."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
