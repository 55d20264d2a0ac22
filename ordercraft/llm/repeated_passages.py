"""Removal of passages that occur twice, found with prefix-partitioned suffix trees.

A passage counts as repeated from ``WINDOW`` words on, and every word it covers goes.
Only suffixes that can share so much are worth a place in a tree.  So each window is
filed under one prefix inside it, the run of ``PREFIX`` words with the smallest hash:
equal windows have the same one, and neighbouring windows mostly share it, which lets
them travel as one stretch of text.  Prefixes that occur once are dropped.  The others
part the remaining suffixes; small ones fill up a subtree's memory together, and one with
too many different stretches is lengthened to the whole window, of which only the count
matters.  In a subtree every node ``WINDOW`` deep with two leaves is a repeated passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ordercraft.llm.shared import written

WINDOW = 35
PREFIX = 8
#: Different stretches that one prefix may bring into a subtree.
MOST_STRETCHES = 4096
#: Words in a subtree, about; prefixes are never split over subtrees.
TREE_WORDS = 1 << 20


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of each pair of hashes."""
    with np.errstate(over="ignore"):
        both = a * np.uint64(0x9E3779B97F4A7C15) ^ b + np.uint64(0x7F4A7C15)
        both ^= both >> np.uint64(32)
        both *= np.uint64(0xD6E8FEB86659FD93)
        return both ^ both >> np.uint64(32)


def run_hashes(words: list[bytes], longest: int) -> dict[int, np.ndarray]:
    """Hash of the run of 1, 2, 4... words that starts at each word."""
    found, size = {1: np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))}, 1
    while 2 * size <= longest:
        found[2 * size] = _joined(found[size][:-size], found[size][size:])
        size *= 2
    return found


def stretches(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(prefix, first, windows, digest): neighbouring windows that share their prefix.

    Windows ``first`` to ``first + windows - 1`` have the smallest hash of a run of words,
    ``prefix``, in common; ``digest`` tells their text from others with that prefix.
    """
    if len(words) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int32, np.int32, np.int64))
    hashes = run_hashes(words, window)
    size = min(PREFIX, 1 << window.bit_length() - 1)
    own, span, wide = hashes[size], window - size + 1, 1
    # the hash's upper half, then the place: of equal hashes the first is taken
    least = own >> np.uint64(32) << np.uint64(32) | np.arange(len(own), dtype=np.uint64)
    while 2 * wide <= span:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    if wide < span:
        least = np.minimum(least[:wide - span], least[span - wide:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(np.append(first, len(at)))
    # two runs from either end cover all words of one window, and so do those of all windows
    long = max(hashes)
    ends = _joined(hashes[long][first], hashes[long][first + window - long])
    last = first + count - 1
    ends = _joined(ends, _joined(hashes[long][last], hashes[long][last + window - long]))
    digest = _joined(ends, count.astype(np.uint64))
    return own[at[first]].view(np.int64), first.astype(np.int32), count.astype(np.int32), digest.view(np.int64)


def repeated_in_tree(passages: list[bytes], copies: list[int], window: int = WINDOW) -> np.ndarray:
    """For each passage the windows that occur twice, bit i for the one from its word i.

    ``copies`` says how often a whole passage occurs.  The tree holds the suffixes of all
    passages down to ``window`` words; its nodes are numbered level by level, each up to
    twice as deep as the last, and a suffix is a leaf below the node it ends at.
    """
    words = [p.split() for p in passages]
    names: dict[bytes, int] = {}
    node = np.array([names.setdefault(w, len(names)) for own in words for w in own], np.int64)
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        node = np.unique(node[:-step] * len(node) + node[step:], return_inverse=True)[1]
        depth += step
    sizes = np.array([len(own) for own in words])
    windows = sizes - window + 1
    begins = np.cumsum(windows) - windows
    place = np.arange(windows.sum()) - np.repeat(begins, windows)
    own = node[np.repeat(np.cumsum(sizes) - sizes, windows) + place]
    leaves = np.bincount(own, np.repeat(copies, windows))
    return np.bitwise_or.reduceat((leaves[own] > 1).astype(np.int64) << place, begins)


def repeated_windows(docs: DataFrame, window: int = WINDOW, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """(own, text_hash, first, repeated) of the stretches of ``docs`` (own, text_hash, text)
    that hold repeated windows; bit i of ``repeated`` stands for the window from word first + i."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(t.as_py().split(), window) for t in batch.column("text")]
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            keys = [batch.column(c).take(pa.array(row)) for c in ("own", "text_hash")]
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([*keys, *columns], ["own", "text_hash", "prefix", "first", "windows", "digest"])

    every = written(docs.mapInArrow(scan, "own long, text_hash long, prefix long, first int, windows int, digest long"), "stretches")
    # written, so that Spark can split a frequent prefix when it joins the two
    shared = written(every.groupBy("prefix").count().where("count > 1").select("prefix"), "shared-prefixes")
    some = written(every.join(shared, "prefix"), "shared-stretches")
    # one sample of each different stretch goes into a tree
    different = written(some.groupBy("prefix", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("own", "text_hash", "first", "windows")).alias("sample"),
    ), "different-stretches")
    crowded = different.groupBy("prefix").count().where(F.col("count") > most_stretches).select("prefix", F.lit(True).alias("crowded"))
    samples = (
        different.join(crowded, "prefix", "left")
        .select("sample.*", F.struct("prefix", "digest", "copies", "sample.first", "sample.windows", F.coalesce("crowded", F.lit(False)).alias("crowded")).alias("stretch"))
        .groupBy("own", "text_hash").agg(F.collect_list("stretch").alias("stretches"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["prefix", "digest", "copies", "at", "passage", "whole"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        out = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        rows: list[tuple] = []
        for batch in batches:
            for text, held in zip(batch.column("text"), batch.column("stretches")):
                words = text.as_py().split()
                for s in held.as_py():
                    for at, n in ((i, 1) for i in range(s["windows"])) if s["crowded"] else ((0, s["windows"]),):
                        start = s["first"] + at
                        passage = b" ".join(words[start:start + n + window - 1])
                        whole = hashlib.md5(passage).digest() if s["crowded"] else None
                        rows.append((s["prefix"], s["digest"], s["copies"], at, None if whole else passage, whole))
                if len(rows) >= 1 << 14:
                    yield out(rows)
                    rows = []
        if rows:
            yield out(rows)

    parts = written(
        docs.join(samples, ["own", "text_hash"]).select("text", "stretches")
        .mapInArrow(cut, "prefix long, digest long, copies long, at int, passage binary, whole binary"), "suffixes",
    )

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def tree(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop_duplicates(["prefix", "digest"])
            repeated = repeated_in_tree(rows["passage"].tolist(), rows["copies"].tolist(), window)
            return pd.DataFrame({"prefix": rows["prefix"], "digest": rows["digest"], "repeated": repeated})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) * window >= TREE_WORDS:
                rows = pd.concat(held)
                last = rows["prefix"] == rows["prefix"].iloc[-1]  # more of it may follow
                if not last.all():
                    yield tree(rows[~last])
                held = [rows[last]]
        if held and sum(map(len, held)):
            yield tree(pd.concat(held))

    trees = (
        parts.where("passage is not null").select("prefix", "digest", "copies", "passage")
        .repartition("prefix").sortWithinPartitions("prefix")
        .mapInPandas(grow, "prefix long, digest long, repeated long").where("repeated <> 0")
    )
    lengthened = parts.where("whole is not null").select("prefix", "digest", "copies", "at", "whole")
    twice = lengthened.groupBy("whole").agg(F.sum("copies").alias("n")).where("n > 1").select("whole")
    counted = lengthened.join(twice, "whole").groupBy("prefix", "digest").agg(F.expr("bit_or(shiftleft(1L, at))").alias("repeated"))
    return some.join(trees.unionByName(counted), ["prefix", "digest"]).select("own", "text_hash", "first", "repeated")


def remove_repeated(docs: DataFrame, window: int = WINDOW, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    Words are parted by ASCII white space; ``kept`` joins those outside repeated passages
    of ``window`` (8 to 64) words by single spaces.  All copies of a passage go, also within one
    document, and rows that repeat a document lose what they share.  NULL counts as the
    empty text, which has no words; an empty table gives no rows.
    """
    if not PREFIX <= window <= 64:
        raise ValueError("a stretch marks at most 64 windows")
    text = F.coalesce("text", F.lit(""))
    # equal numbers and texts are interchangeable, so two hashes tell rows apart well enough
    own = docs.select("doc_id", F.xxhash64(text, "doc_id").alias("own"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    marks = (
        repeated_windows(own.select("own", "text_hash", "text"), window, most_stretches)
        .groupBy("own", "text_hash").agg(F.collect_set(F.struct("first", "repeated")).alias("marks"))
    )

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marks in zip(batch.column("text"), batch.column("marks")):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, np.int64)
                for mark in marks.as_py() or ():
                    bits = np.array([mark["repeated"]], "<i8").view(np.uint8)
                    starts = mark["first"] + np.flatnonzero(np.unpackbits(bits, bitorder="little"))
                    edges[starts] += 1
                    edges[starts + window] -= 1
                kept = [w for w, over in zip(words, np.cumsum(edges[:-1]).tolist()) if not over]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            columns = list(zip(*rows)) or [[]] * 3
            types = [pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_words", "n_removed", "kept"]
            )

    joined = own.join(marks, ["own", "text_hash"], "left").select("doc_id", "text", "marks")
    shape = joined.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit(b"").alias("kept")).schema
    return joined.mapInArrow(clean, shape).withColumn("kept", F.col("kept").cast("string"))
