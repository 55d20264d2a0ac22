"""Near-duplicate documents by SimHash fingerprints and anchor points.

Two fingerprints link when at most two of their 64 bits differ.  The anchors are the
codewords of the perfect (63, 57) Hamming code, which lies within one bit of every
63-bit word.  Two linked fingerprints have a midpoint at most one bit from either,
and the anchor of that midpoint is at most one bit further: so both lie within two
bits, the covering radius plus half the threshold, of one anchor.  Each fingerprint is
copied to the anchors that near (32 at most) and compared with what else arrived
there.  Only 4,034 different fingerprints can share an anchor, so no group is large,
however many documents are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ordercraft.llm.shared import settled
from ordercraft.operators.components import connected_components

SHINGLE = 3
MOST_BITS = 2
_CODE_BITS = 63


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text, as a signed integer.

    ASCII capitals are lowered, words end at ASCII white space, and each run of
    ``shingle`` words (the whole text, if shorter) votes with its XXH64 hash of seed
    42; a bit is set if over half the votes have it.  No words: zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(line[a:b], 42) for a, b in zip(first, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(votes), 65536):
        ones += np.unpackbits(votes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(votes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash fingerprint of each text as a long; NULL counts as empty and gives zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _flips() -> np.ndarray:
    """For each of the 64 syndromes, the bit flips of at most two bits that lead to a codeword."""
    bit = lambda at: np.uint64(1) << np.uint64(at - 1) if at else np.uint64(0)
    return np.array([
        [bit(0)] * 32 if not s else [bit(i) ^ bit(i ^ s) for i in range(_CODE_BITS + 1) if i < i ^ s]
        for s in range(_CODE_BITS + 1)
    ])


def anchors_near(fingerprints: np.ndarray) -> np.ndarray:
    """The anchors within two bits of each fingerprint, one row each (repeats where there are fewer)."""
    words = fingerprints.view(np.uint64) & np.uint64((1 << _CODE_BITS) - 1)
    syndrome = np.zeros(len(words), np.int64)
    for at in range(_CODE_BITS):
        syndrome ^= np.where(words >> np.uint64(at) & np.uint64(1), at + 1, 0)
    return (words[:, None] ^ _flips()[syndrome]).view(np.int64)


def _links_at_anchor(members: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join what is joined at one anchor: a spanning forest, not every pair."""
    words, left, found = members.view(np.uint64), np.ones(len(members), bool), []
    for start in range(len(members)):
        if not left[start]:
            continue
        left[start], queue = False, [start]
        while queue:
            at = queue.pop()
            near = np.flatnonzero(left)
            near = near[np.bitwise_count(words[near] ^ words[at]) <= most_bits]
            left[near] = False
            queue += near.tolist()
            found += [(int(members[start]), int(members[x])) for x in near]
    return found


def fingerprint_links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) between different fingerprints that join exactly those within reach of
    each other by steps of at most ``most_bits`` (0 to 2) bits.

    ``fingerprints`` has one long column; repeats and NULLs add nothing.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError("anchors of this code meet for at most 2 differing bits")

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.iloc[:, 0].to_numpy(np.int64)
            for at in range(0, len(own), 4096):
                near = anchors_near(own[at:at + 4096])
                copies = pd.DataFrame({"anchor": near.ravel(), "member": np.repeat(own[at:at + 4096], near.shape[1])})
                yield copies.drop_duplicates()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for members in batch["members"] for x in _links_at_anchor(np.array(members, np.int64), most_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64").drop_duplicates()

    own = fingerprints.dropna().distinct()
    return (
        own.mapInPandas(replicate, "anchor long, member long")
        .groupBy("anchor").agg(F.collect_list("member").alias("members")).where("size(members) > 1")
        .select("members").mapInPandas(compare, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links; a document
    without any has its own.  Documents of equal fingerprint, empty and NULL texts
    among them, are linked.  Only fingerprints travel; texts stay where they are read.
    """
    marked = settled(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(marked.select("fingerprint"), most_bits))
    rooted = settled(
        firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
