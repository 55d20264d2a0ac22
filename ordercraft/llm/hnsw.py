"""Hierarchical navigable small-world graph over unit vectors, worked on in batches.

Vectors are in random order and layer l holds the first n / 16**l of them, so that a
vector has the same number in every layer.  Inserting and searching move many
queries at once, one step of every beam at a time.

Crowds of near copies would link only to each other and become islands, so a vector
very near to one in the graph is not linked itself but joins that one's crowd.
"""

from __future__ import annotations

import numpy as np

#: Links per vector when inserted; twice as many fit before the least useful are dropped.
LINKS = 16
#: Each layer above holds one in so many vectors; the top one is small enough to scan.
THINNING = 16
TOP = 64
BATCH = 256
#: Width of the beam that finds a new vector's neighbours.
BUILD_BEAM = 48
#: Beam in the layers above the full one.
ENTRY_BEAM = 8
#: Cosine from which a vector joins another's crowd.
CROWD = 0.975
#: Pairs compared at a time when crowds are searched.
PAIRS = 262_144


def _similar(vectors: np.ndarray, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Cosine of each query with its own row of vector numbers."""
    return np.einsum("qkd,qd->qk", vectors[at], queries)


def _diverse(vectors: np.ndarray, found: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` of each row's candidates ``found`` (-1: none, similarities ``near``).

    A candidate is preferred if it is nearer to the row's own vector than to any
    preferred before it, so that links lead in different directions; the nearest of
    the others fill up the rest.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[found]
    between = points @ points.transpose(0, 2, 1)
    covered = np.full(found.shape, -2.0, np.float32)
    kept, count = np.zeros(found.shape, bool), np.zeros(len(found), int)
    for at in range(found.shape[1]):
        good = (found[:, at] >= 0) & (near[:, at] > covered[:, at]) & (count < width)
        kept[:, at] = good
        count += good
        covered = np.where(good[:, None], np.maximum(covered, between[:, at]), covered)
    rank = np.argsort(np.where(found < 0, 2, ~kept), axis=1, kind="stable")[:, :width]
    out = np.take_along_axis(found, rank, 1)
    return np.pad(out, ((0, 0), (0, max(0, width - out.shape[1]))), constant_values=-1)


class SmallWorld:
    """The graph; ``vectors`` are unit rows in random order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        #: Whose crowd each vector is in; its own, if it is linked.
        self.leader = np.arange(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(max(TOP, sizes[-1] // THINNING))
        self.top, self.layers = sizes.pop(), []  # layers from the smallest down to the full one
        for size in reversed(sizes):
            self.layers.append(self._layer(size))
        self.members = np.argsort(self.leader, kind="stable")
        self.bounds = np.searchsorted(self.leader[self.members], np.arange(len(vectors) + 1))

    def _join_crowds(self, new: np.ndarray, beside: np.ndarray) -> None:
        """Let vectors join the crowd of an earlier one of the same batch."""
        for at in np.flatnonzero((np.tril(beside, -1) >= CROWD).any(axis=1)):
            ahead = np.flatnonzero((beside[at, :at] >= CROWD) & (self.leader[new[:at]] == new[:at]))
            if len(ahead) and self.leader[new[at]] == new[at]:
                self.leader[new[at]] = new[ahead[0]]

    def _layer(self, size: int) -> np.ndarray:
        v, links = self.vectors, np.full((size, 2 * LINKS), -1, np.int32)
        start = min(size, TOP)
        near = v[:start] @ v[:start].T
        self._join_crowds(np.arange(start), near)
        first = np.flatnonzero(self.leader[:start] == np.arange(start)).astype(np.int32)
        near = near[np.ix_(first, first)]
        np.fill_diagonal(near, -2)
        every = np.tile(first, (len(first), 1))
        np.fill_diagonal(every, -1)
        links[first, :LINKS] = _diverse(v, every, near, LINKS)
        while start < size:
            new = np.arange(start, min(size, start + min(start, BATCH)), dtype=np.int32)
            start += len(new)
            new = new[self.leader[new] == new]
            found, near, _ = self._walk(links, v[new], self._enter(v[new], self.layers), BUILD_BEAM)
            joins = near[:, 0] >= CROWD
            self.leader[new[joins]] = found[joins, 0]
            new, found, near = new[~joins], found[~joins], near[~joins]
            self._join_crowds(new, v[new] @ v[new].T)
            own = self.leader[new] == new
            new, found, near = new[own], found[own], near[own]
            if not len(new):
                continue
            # vectors of the same batch may be neighbours too
            beside = v[new] @ v[new].T
            np.fill_diagonal(beside, -2)
            k = min(LINKS, len(new) - 1)
            at = np.argsort(-beside, axis=1, kind="stable")[:, :k]
            found = np.hstack((found, new[at]))
            near = np.hstack((near, np.take_along_axis(beside, at, 1)))
            links[new, :LINKS] = chosen = _diverse(v, found, near, LINKS)
            self._link_back(links, np.repeat(new, LINKS), chosen.ravel())
        return links

    def _link_back(self, links: np.ndarray, new: np.ndarray, to: np.ndarray) -> None:
        """Add links from the vectors ``to`` to those that chose them, the nearest first."""
        new, to = new[to >= 0], to[to >= 0]
        near = np.einsum("id,id->i", self.vectors[new], self.vectors[to])
        order = np.lexsort((-near, to))
        new, to = new[order], to[order]
        target, first = np.unique(to, return_index=True)
        rank = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
        added = np.full((len(target), LINKS), -1, np.int32)
        fits = rank < LINKS
        added[np.searchsorted(target, to[fits]), rank[fits]] = new[fits]
        own = links[target]
        added[(added[:, :, None] == own[:, None, :]).any(axis=2)] = -1
        both = np.hstack((own, added))
        similar = np.where(both < 0, -2, _similar(self.vectors, self.vectors[target], both))
        links[target] = _diverse(self.vectors, both, similar, 2 * LINKS)

    def _enter(self, queries: np.ndarray, above: list[np.ndarray]) -> np.ndarray:
        """Where to start in a layer: the best vectors of the layers ``above`` it."""
        near = np.where(self.leader[: self.top] == np.arange(self.top), queries @ self.vectors[: self.top].T, -2)
        at = np.argsort(-near, axis=1)[:, :4].astype(np.int32)
        for links in above:
            at = self._walk(links, queries, at, ENTRY_BEAM)[0][:, :4]
        return at

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
        """(numbers, similarities, seen) of the best ``beam`` vectors reached by each query."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links)), bool)
        found = np.full((len(queries), beam), -1, np.int32)
        near = np.full((len(queries), beam), -2, np.float32)
        width = min(start.shape[1], beam)
        found[:, :width] = start[:, :width]
        near[:, :width] = np.where(start[:, :width] < 0, -2, _similar(self.vectors, queries, start[:, :width]))
        seen[rows[:, None], np.maximum(start, 0)] = True
        done = found < 0
        while len(rows):
            # the three best vectors of each beam whose links are still unread
            open_near = np.where(done[rows], -3, near[rows])
            best = np.argpartition(-open_near, min(3, beam - 1), axis=1)[:, :3]
            live = np.take_along_axis(open_near, best, 1) > -2
            more = live.any(axis=1)
            rows, best, live = rows[more], best[more], live[more]
            if not len(rows):
                break
            read = np.where(live, found[rows[:, None], best], -1)
            done[rows[:, None], best] = True
            next_ = np.where(read[:, :, None] < 0, -1, links[read]).reshape(len(rows), -1)
            fresh = (next_ >= 0) & ~seen[rows[:, None], next_]
            q, k = np.nonzero(fresh)
            key = np.unique(rows[q].astype(np.int64) * len(links) + next_[q, k])
            q, at = key // len(links), (key % len(links)).astype(np.int32)
            seen[q, at] = True
            similar = np.einsum("id,id->i", self.vectors[at], queries[q])
            useful = similar > near[q].min(axis=1)
            q, at, similar = q[useful], at[useful], similar[useful]
            place = np.searchsorted(rows, q)
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            wide = int(rank.max(initial=-1)) + 1
            if not wide:
                continue
            new, new_near = np.full((len(rows), wide), -1, np.int32), np.full((len(rows), wide), -2, np.float32)
            new[place, rank], new_near[place, rank] = at, similar
            all_near = np.hstack((near[rows], new_near))
            keep = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[rows] = np.take_along_axis(all_near, keep, 1)
            found[rows] = np.take_along_axis(np.hstack((found[rows], new)), keep, 1)
            done[rows] = np.take_along_axis(np.hstack((done[rows], new < 0)), keep, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1), seen

    def within(self, queries: np.ndarray, least: float, beam: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, cosine) of the pairs found with a cosine of ``least`` or more.

        The beam leads each query to its neighbourhood; from there all links between
        vectors near enough are followed, however many there are, and the crowds of
        all vectors that may hold a match are compared.  Without a beam, each query is
        compared with every vector.
        """
        if beam is None or not self.layers:
            near = queries @ self.vectors.T
            q, at = np.nonzero(near >= least)
            return q, at, near[q, at]
        links = self.layers[-1]
        found, near, seen = self._walk(links, queries, self._enter(queries, self.layers[:-1]), beam)
        # a match is at most so far from the head of its crowd
        reach = np.cos(np.arccos(least) + np.arccos(CROWD)) - 1e-5
        q, k = np.nonzero((near >= reach) & (found >= 0))
        hits = [(q, found[q, k], near[q, k])]
        while len(q := hits[-1][0]):
            next_ = links[hits[-1][1]]
            q = np.repeat(q, next_.shape[1])
            at = next_.ravel()
            fresh = (at >= 0) & ~seen[q, at]
            key = np.unique(q[fresh].astype(np.int64) * len(links) + at[fresh])
            q, at = key // len(links), key % len(links)
            seen[q, at] = True
            similar = np.einsum("id,id->i", self.vectors[at], queries[q])
            good = similar >= reach
            hits.append((q[good], at[good], similar[good]))
        q, heads, _ = (np.concatenate(x) for x in zip(*hits))
        sizes = self.bounds[heads + 1] - self.bounds[heads]
        ends = np.cumsum(sizes)
        matches = [(q[:0], heads[:0], near[:0, 0])]
        for low in range(0, int(sizes.sum()), PAIRS):
            place = np.arange(low, min(low + PAIRS, ends[-1]))
            pair = np.searchsorted(ends, place, side="right")
            at = self.members[self.bounds[heads[pair]] + place - (ends - sizes)[pair]]
            similar = np.einsum("id,id->i", self.vectors[at], queries[q[pair]])
            good = similar >= least
            matches.append((q[pair][good], at[good], similar[good]))
        return tuple(np.concatenate(x) for x in zip(*matches))
