"""Nearest neighbours through an inverted multi-index.

Each half of a shard's vectors has its own codebook, and a vector is filed under the pair of
its nearest centroids.  A query visits the pairs in order of summed distance, taken
from a heap, until it has seen a share of the entries; those are ranked by their
exact distance.  Every shard measures its recall with some of its own vectors against a
full comparison and widens the share until it suffices.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ordercraft.llm.vectors import SHARD_ROWS, asked_of_indexes, built_indexes, matrix, shard_count, usable_vectors

#: Centroids per half; vectors the codebooks are learned from, at most.
CENTROIDS = 32
EXAMPLES = 20_000
#: Queries compared in one task at most, on average.
BLOCK_ROWS = 65_536
#: Recall that each shard must show, and the number of queries it is measured on.
LEAST_RECALL = 0.97
AUDITED = 32


def codebook(vectors: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``vectors`` by Lloyd's algorithm, from evenly spaced first rows."""
    found = vectors[np.linspace(0, len(vectors) - 1, min(centroids, len(vectors))).astype(int)].copy()
    for _ in range(rounds):
        nearest = squared_distances(vectors, found).argmin(axis=1)
        for k in np.unique(nearest):
            found[k] = vectors[nearest == k].mean(axis=0)
    return found


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass
class MultiIndex:
    """The entries of one shard, filed by pairs of centroids."""

    ids: np.ndarray
    vectors: np.ndarray
    books: tuple[np.ndarray, np.ndarray]

    def __post_init__(self):
        self.half = self.books[0].shape[1]
        self.repeated = len(np.unique(self.ids)) < len(self.ids)
        first = squared_distances(self.vectors[:, : self.half], self.books[0]).argmin(axis=1)
        second = squared_distances(self.vectors[:, self.half:], self.books[1]).argmin(axis=1)
        cell = first * len(self.books[1]) + second
        self.order = np.argsort(cell, kind="stable")
        self.bounds = np.searchsorted(cell[self.order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))

    def entries(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """At least ``wanted`` entries from the pairs of centroids nearest to ``query``."""
        near = [squared_distances(q[None], b)[0] for q, b in zip((query[: self.half], query[self.half:]), self.books)]
        ranks = [np.argsort(d, kind="stable") for d in near]
        near = [d[r].tolist() for d, r in zip(near, ranks)]
        ranks = [r.tolist() for r in ranks]
        heap, seen, total, found = [(near[0][0] + near[1][0], 0, 0)], {(0, 0)}, 0, []
        while heap and total < wanted:
            _, i, j = heapq.heappop(heap)
            cell = ranks[0][i] * len(self.books[1]) + ranks[1][j]
            low, high = self.bounds[cell], self.bounds[cell + 1]
            if high > low:
                found.append(self.order[low:high])
                total += high - low
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(near[0]) and b < len(near[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (near[0][a] + near[1][b], a, b))
        return np.concatenate(found)

    def nearest(self, own: int, query: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest entries but those numbered ``own``; equal distances by number.

        A number with several vectors has the nearest of them.
        """
        among = self.entries(query, int(np.ceil(share * len(self.ids)))) if share < 1 else np.arange(len(self.ids))
        among = among[self.ids[among] != own]
        distance = np.sqrt(np.square(self.vectors[among] - query).sum(axis=1))
        if self.repeated:
            order = np.lexsort((distance, self.ids[among]))
            order = order[np.unique(self.ids[among[order]], return_index=True)[1]]
            among, distance = among[order], distance[order]
        if len(among) > k:
            keep = distance <= np.partition(distance, k - 1)[k - 1]
            among, distance = among[keep], distance[keep]
        best = np.lexsort((self.ids[among], distance))[:k]
        return self.ids[among[best]], distance[best]

    def sufficient_share(self, own: np.ndarray, queries: np.ndarray, k: int) -> float:
        """Smallest tried share of the entries that finds enough of the true neighbours."""
        audited = np.linspace(0, len(own) - 1, min(AUDITED, len(own))).astype(int)
        truth = [set(self.nearest(own[q], queries[q], k, 1.0)[0].tolist()) for q in audited]
        share = 0.05
        while share < 1:
            hits = sum(len(t & set(self.nearest(own[q], queries[q], k, share)[0].tolist())) for q, t in zip(audited, truth))
            if hits >= LEAST_RECALL * sum(map(len, truth)):
                return share
            share *= 1.5
        return 1.0


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest rows of ``embeddings`` for each query.

    Both tables have vec_id and embedding.  ``score`` is the Euclidean distance in
    double precision; a query is not its own neighbour.  Rows that cannot be compared
    take no part, neighbours have the query's length, and an empty table gives no rows.
    A vec_id is one query and one neighbour however often it occurs: of several vectors
    under one number a query has the first in order and a neighbour the nearest.

    Every shard builds its index once and tests it with vectors of its own.  Queries are
    put to every shard in blocks; a shard returns ``k`` rows per query at most.
    """
    named = lambda df: usable_vectors(df).withColumnRenamed("vec_id", "first")
    entries, asked = named(embeddings).distinct(), named(queries).groupBy("first").agg(F.min("vector").alias("vector"))

    def build(rows: pd.DataFrame) -> tuple[MultiIndex, float]:
        vectors = matrix(rows["vector"])
        examples, half = vectors[:EXAMPLES], vectors.shape[1] // 2
        books = codebook(examples[:, :half], CENTROIDS), codebook(examples[:, half:], CENTROIDS)
        index = MultiIndex(rows["first"].to_numpy(), vectors, books)
        return index, index.sufficient_share(index.ids[:AUDITED], vectors[:AUDITED], k)

    def search(found: tuple[MultiIndex, float], wanted: pd.DataFrame) -> pd.DataFrame:
        index, share = found
        nearest = [
            pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), (own, *index.nearest(own, point, k, share)))))
            for own, point in zip(wanted["first"].to_numpy(), matrix(wanted["vector"]))
        ]
        return pd.concat(nearest)

    shards = shard_count(entries.count(), shard_rows)
    indexes = built_indexes(entries, shards, build)
    found = asked_of_indexes(indexes, asked, shards, max(1, -(-asked.count() // BLOCK_ROWS)), search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
