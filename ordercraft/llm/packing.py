"""Packing tokenised documents into fixed-length training sequences.

A document fills whole sequences first.  What is left of it, cut in two if longer than
half a sequence because small pieces balance better, is combined with other documents' by Karmarkar-Karp differencing: partial
partitions are merged large sums to small until every window holds nearly the same
number of tokens, and the number of windows rises as long as one is over capacity.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
from array import array
from bisect import insort
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

#: Remainders balanced together; more would fill windows only slightly better.
GROUP = 1024


def balanced_windows(sizes: list[int], count: int) -> list[list[int]]:
    """Split items into ``count`` windows of nearly equal total size; returns item numbers.

    Every item starts as a partition with one filled window.  The two partitions with
    the widest gap between their fullest and emptiest window are merged, the fullest
    windows of one taking the emptiest of the other, until one partition is left.
    """
    by_size = itemgetter(0)
    # windows by rising size as (size, items); the empty ones are not listed
    heap = [(-size, at, [(size, [at])]) for at, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        one, two = sorted((heapq.heappop(heap)[2], heapq.heappop(heap)[2]), key=len, reverse=True)
        free = count - len(one)
        meet = max(0, len(two) - free)
        joined = [(a + b, x + y) for (a, x), (b, y) in zip(one, reversed(two[:meet]))]
        one = one[meet:]
        for window in joined + two[meet:]:
            insort(one, window, key=by_size)
        emptiest = one[0][0] if len(one) == count else 0
        heapq.heappush(heap, (emptiest - one[-1][0], made, one))
        made += 1
    return [items for _, items in heap[0][2]] if heap else []


def windows_within(sizes: list[int], capacity: int) -> list[list[int]]:
    """Nearly equal windows of at most ``capacity``; their number rises while one is over it."""
    count = -(-sum(sizes) // capacity)
    while True:
        windows = balanced_windows(sizes, count)
        if all(sum(sizes[i] for i in w) <= capacity for w in windows):
            return windows
        count += max(1, count // 128)


#: Contractions, words, numbers, signs and white space are separate before bytes merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that long exhausts the pattern's search for its last character.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{65536,}")


def encoder(ranks: str):
    """Function from a text to its token ids under a byte-level BPE vocabulary, as
    unsigned 32-bit integers in the machine's (little-endian) order.  Tokens that the
    tokenizer's JSON beside ``ranks`` adds to the vocabulary keep their own ids."""
    import tiktoken

    with open(ranks, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{ranks.removesuffix('.tiktoken')}.json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens=added)
    unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=known, special_tokens={})

    def encode(text: str) -> bytes:
        ids, at = array("I"), 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 65536 else ():
            # the last character of white space belongs to the word after it
            end = space.end()
            end -= end < len(text) and not text.startswith(tuple(added), end)
            ids.extend(encoding.encode(text[at:space.start()], allowed_special="all"))
            ids.extend(unsplit.encode_ordinary(text[space.start():end]))
            at = end
        ids.extend(encoding.encode(text[at:], allowed_special="all"))
        return ids.tobytes()

    return encode


def pack_documents(docs: DataFrame, ranks: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (the document's ids, with ``end_id`` as the last), ``sequence_id``
    and ``offset`` in the sequence.  NULL and empty texts give the end id alone; a text of
    any length is tokenised whole.
    ``ranks`` is a byte-level BPE vocabulary that every executor can read, one token
    in base64 and its rank per line, with the tokenizer's JSON beside it.  Texts are
    read, tokenised and packed in the same task, so nothing is shuffled; each task
    numbers its sequences in a range of its own.
    """
    key = docs.schema["doc_id"]
    schema = StructType([key]).simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    columns = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        done: list[tuple] = []
        left: list[tuple] = []
        kind = None

        def out() -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            arrays = [pa.array(c, t) for c, t in zip(zip(*done), types)]
            done.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        def combine() -> None:
            nonlocal sequence
            for window in windows_within([len(x[2]) // 4 for x in left], length):
                offset = 0
                for at in window:
                    doc_id, start, ids, total = left[at]
                    done.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            left.clear()

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids, doc_id = encode(text.as_py() or "") + end, doc_id.as_py()
                total = len(ids) // 4
                whole = total - total % length
                for start in range(0, whole, length):
                    done.append((doc_id, start, length, ids[4 * start:4 * (start + length)], total, sequence, 0))
                    sequence += 1
                half = -(-(total - whole) // 2) if total - whole > length // 2 else length
                for start in range(whole, total, half):
                    left.append((doc_id, start, ids[4 * start:4 * min(start + half, total)], total))
                if len(left) >= GROUP:
                    combine()
                if len(done) >= GROUP:
                    yield out()
        if left:
            combine()
        if done:
            yield out()

    return docs.select("doc_id", "text").mapInArrow(pack, f"{schema}, {columns}")


def packing_report(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """One row: sequences, tokens and the share of positions that are padding."""
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"))
    return sequences.agg(
        F.count("*").alias("sequences"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
        F.coalesce(1 - F.sum("tokens") / (F.count("*") * length), F.lit(0.0)).alias("padding"),
    )
