"""Importance resampling: draw the documents whose words are most like a target's.

Separators collapse to single spaces; an overlapped regular expression then gives, at
every word, the run of words that starts there, and a running CRC-32 files the run and
its beginnings into buckets.  Buckets that are more frequent in the target than in the
corpus add to a document's weight, and a Gumbel number made from the document's own
number turns the highest weights into a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

from ordercraft.llm.shared import settled, written

#: ASCII capitals are lowered; all other ASCII but letters and digits is a separator.
_SIGNS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_line(text: bytes) -> bytes:
    """The words of a UTF-8 text with single spaces before, between and after them."""
    return b" ".join((b"", *text.translate(_SIGNS).split(), b""))


def ngram_checksums(line: bytes, most_words: int = 2) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``most_words`` words of a ``word_line``, repeats included."""
    runs = regex.compile(rb" ([^ ]+)" + rb"( [^ ]+)?" * (most_words - 1) + rb"(?= )")
    for run in runs.finditer(line, overlapped=True):
        checksum = 0
        for part in run.groups():
            if part is None:
                break
            checksum = zlib.crc32(part, checksum)
            yield checksum


def ngram_table(docs: DataFrame, most_words: int = 2, buckets: int = 10_000) -> DataFrame:
    """``docs`` with its text replaced by ``n_words`` and ``features``, the bucket of every
    run of words as 16-bit integers.  NULL counts as the empty text."""
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets are numbered in 16 bits")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features = [], []
            for text in batch.column("text"):
                line = word_line(text.as_py())
                words.append(line.count(b" ") - 1)
                own = np.fromiter(ngram_checksums(line, most_words), np.uint32) % buckets
                features.append(own.astype("<u2").tobytes())
            rest = [batch.column(name) for name in batch.schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(words, pa.int64()), pa.array(features, pa.binary())], [*batch.schema.names[:-1], "n_words", "features"])

    own = docs.select(*(c for c in docs.columns if c != "text"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kept = own.drop("text")
    shape = kept.withColumns({"n_words": F.lit(0).cast("long"), "features": F.lit(b"")}).schema
    return own.mapInArrow(scan, shape)


def bucket_counts(table: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Occurrences of each bucket in all rows of an ``ngram_table``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features, "<u2"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counts = np.zeros(buckets, np.int64)
    for row in table.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = (target + 1.0) * (all_corpus + size) / ((corpus + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel number that depends on the document's number and ``seed`` alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
    most_words: int = 2, buckets: int = 10_000,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    ``weight`` is the mean gain of the document's runs of words towards ``target``
    (text), 0 without any.  Of the documents with at least ``least_words`` words,
    ``percent`` per hundred are drawn: those of the highest ``score``, equal ones by
    smaller doc_id.  ``rank`` counts the drawn ones from 1 and is NULL for the rest.
    Every row takes part by itself, also if its number repeats or is NULL; an empty
    ``target`` weighs by rarity alone.
    """
    scanned = written(ngram_table(docs.select("doc_id", "text"), most_words, buckets), "word-runs")
    gains = bucket_gains(
        bucket_counts(scanned, buckets), bucket_counts(ngram_table(target.select("text"), most_words, buckets), buckets)
    )

    @F.pandas_udf("long")
    def weigh(features: pd.Series) -> pd.Series:
        own = (gains[np.frombuffer(f, "<u2")] for f in features)
        return pd.Series([int(g.sum()) // max(1, len(g)) for g in own], dtype="int64")

    weighed = scanned.select(
        "doc_id", (F.octet_length("features") / 2).cast("long").alias("n_features"), weigh("features").alias("weight"),
        (F.col("n_words") < least_words).alias("short"),
    ).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    order = ["short", F.desc("score"), "doc_id", "n_features"]
    placed = settled(weighed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(~F.col("short")).alias("long_enough"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = parts.select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
        F.floor(F.sum("long_enough").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return placed.join(F.broadcast(parts), "part").withColumn("place", place).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank")
    )
