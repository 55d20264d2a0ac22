"""Contiguous shards of nearly equal size in bytes.

Rows are put in order across partitions; one total per partition gives every row its
place in the running sum of all bytes, and the sum is cut at equal targets.  Only
built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordercraft.llm.shared import settled


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one; a NULL text has none.  Shards follow
    the order of doc_id, so each is a range of it; a row belongs to the shard in which
    its middle byte falls, which keeps shards within one document of each other.
    ``slot`` counts from 0 within the shard.  Rows that are equal in every respect
    take neighbouring places; a NULL doc_id comes first.
    """
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "text_crc32", "size", "read_at"]
    placed = settled(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("read_at"),
        )
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    running = Window.partitionBy("part").orderBy(*order)
    up_to = F.col("bytes_before") + F.sum("size").over(running)
    cut = settled(
        placed.join(F.broadcast(parts), "part").select(
            "doc_id", "size", "text_crc32",
            F.expr("bytes_before").alias("bytes_before"),
            (2 * up_to - F.col("size")).alias("middle"), "total",
            (F.col("rows_before") + F.row_number().over(running) - 1).alias("place"),
        )
        .withColumn("shard", F.floor(F.col("middle") * shards / (2 * F.col("total"))).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "place")
    )
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
