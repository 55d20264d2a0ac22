"""What the corpus operators share: lineage cuts, the labelled rows and table reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercraft.sources.scratch import checkpoint_root, run_folder

#: One fifth of all documents, chosen by their number, is never learned from.
HELD_OUT_OF = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that the
    loss of an executor neither repeats nor changes what was computed."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id="doc_id"):
    """True for documents kept for testing: crc32 of the number's text divisible by five."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == 0


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the documents to learn from: labelled 0 or 1 and not held out.

    A document labelled several times counts once, with its largest label.
    """
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` documents to learn from.

    Those whose numbers have the smallest hashes are taken, the same on every run.
    """
    known = F.broadcast(known_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: like ``settled``, but
    Spark then knows its size and broadcasts it in joins only if it is small."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
