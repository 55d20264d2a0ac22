"""Near-duplicate vectors by cosine, found with a small-world graph per shard.

Equal vectors are compared once.  Each shard builds its graph once, looks for near copies
of some of its own vectors and widens the beam until they are found, or compares
everything if they are not.  The written graphs answer for all vectors, block by block.  Shards return a count per vector and as few links as join what belongs together, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ordercraft.llm.hnsw import BATCH, SmallWorld
from ordercraft.llm.shared import settled
from ordercraft.llm.vectors import SHARD_ROWS, asked_of_indexes, built_indexes, matrix, shard_count, usable_vectors
from ordercraft.operators.components import connected_components

FIRST_BEAM = 16
#: A full comparison costs less than wider beams.
WIDEST_BEAM = 1024
AUDITED = 256
LEAST_RECALL = 0.995


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sufficient_beam(graph: SmallWorld, least: float) -> int | None:
    """Narrowest tried beam that finds what a full comparison finds for planted near copies.

    Every planted copy counts alike, however many matches it has.  None if no beam
    suffices, so that everything has to be compared.
    """
    chance = np.random.default_rng(1)
    own = graph.vectors[np.linspace(0, len(graph.vectors) - 1, min(AUDITED, len(graph.vectors))).astype(int)]
    aside = chance.normal(size=own.shape)
    aside -= np.einsum("id,id->i", aside, own)[:, None] * own
    norm = np.linalg.norm(aside, axis=1, keepdims=True)
    near = (least + 1) / 2
    planted = (near * own + np.sqrt(1 - near**2) * aside / np.where(norm > 0, norm, 1)).astype(np.float32)
    matches = lambda beam: np.bincount(graph.within(planted, least, beam)[0], minlength=len(planted))
    truth = matches(None)
    beam = FIRST_BEAM
    while beam <= min(WIDEST_BEAM, len(graph.vectors)):
        if np.mean(matches(beam)[truth > 0] / truth[truth > 0]) >= LEAST_RECALL:
            return beam
        beam *= 2
    return None


class Groups:
    """Disjoint sets over numbers, merged many pairs at a time; each set is known by its smallest."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, at: np.ndarray) -> np.ndarray:
        up = self.parent[at]
        while (over := self.parent[up]).tobytes() != up.tobytes():
            up = over
        self.parent[at] = up
        return up

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.find(a), self.find(b)
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(self.parent, a, b)


def vector_near_duplicates(embeddings: DataFrame, least: float = 0.95, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Vectors link when the cosine of the originals, in double precision, is ``least`` or
    more; vectors of different lengths never do.  ``n_links`` counts the other rows a vector links to directly, component_id is
    the smallest vec_id reachable over links, and ``kept`` marks one row per component.
    Rows that cannot be compared link with nothing and are kept.

    A row that is repeated, number and vector alike, comes back as often but counts as
    one.  Rows that share only their number are vectors of their own.
    """
    vectors = usable_vectors(embeddings)
    alike = settled(vectors.distinct().groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    # numbers that several vectors share cannot name them, so vectors are named anew
    alike = settled(alike.withColumns({"lowest": F.col("first"), "first": F.monotonically_increasing_id()}))
    rows = alike.count()

    def build(entries: pd.DataFrame) -> tuple:
        own = _unit(matrix(entries["vector"]))
        graph = SmallWorld(own)
        return entries["first"].to_numpy(), entries["copies"].to_numpy(), own, graph, sufficient_beam(graph, least)

    def compare(index: tuple, wanted: pd.DataFrame) -> pd.DataFrame:
        ids, copies, own, graph, beam = index
        full, asked = _unit(matrix(wanted["vector"])), wanted["first"].to_numpy()
        names = np.unique(np.concatenate((ids, asked)))
        groups, links = Groups(len(names)), np.zeros(len(asked), np.int64)
        entry_at, query_at = np.searchsorted(names, ids), np.searchsorted(names, asked)
        for low in range(0, len(asked), BATCH):
            q, at, near = graph.within(full[low:low + BATCH].astype(np.float32), least - 1e-5, beam)
            q = q + low
            close = near < least + 1e-5
            exact = np.ones(len(q), bool)
            exact[close] = np.einsum("id,id->i", full[q[close]], own[at[close]]) >= least
            exact &= asked[q] != ids[at]
            q, at = q[exact], at[exact]
            links += np.bincount(q, copies[at], len(asked)).astype(np.int64)
            groups.join(query_at[q], entry_at[at])
        smallest = names[groups.find(np.arange(len(names)))]
        counted = links > 0
        joined = smallest != names
        return pd.DataFrame({
            "first": np.concatenate((asked[counted], names[joined])),
            "links": np.concatenate((links[counted], np.zeros(joined.sum(), np.int64))),
            "joined": np.concatenate((asked[counted], smallest[joined])),
        })

    shards = shard_count(rows, shard_rows)
    indexes = built_indexes(alike.select("first", "copies", "vector"), shards, build)
    found = settled(asked_of_indexes(
        indexes, alike.select("first", "vector"), shards, max(1, -(-rows // shard_rows)), compare, "first long, links long, joined long"
    ))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("first").alias("a"), F.col("joined").alias("b")))
    known = settled(
        alike.join(counts, "first", "left").join(roots, F.col("first") == F.col("node"), "left")
        .select("vector", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("root"))
    )
    smallest = known.groupBy("root").agg(F.min("lowest").alias("component_id"))
    linked = known.where("n_links > 0").join(smallest, "root").select("vector", "n_links", "component_id")
    return embeddings.select("vec_id", F.col("embedding").alias("vector")).join(linked, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
