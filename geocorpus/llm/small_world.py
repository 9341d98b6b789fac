"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Layers are nested random subsets of the vectors, each a tenth or so of the one
below.  A search walks greedily down the layers and then follows a beam of best
candidates in the lowest one.  Many queries advance in step, so that every move
is one batched matrix product.
"""

from __future__ import annotations

import numpy as np

NEIGHBOURS = 32
BUILD_BEAM = 48
BATCH = 256
LAYER_RATIO = 12


class SmallWorld:
    """The graph of one shard; ``vectors`` are rows of unit length."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        random = np.random.default_rng(seed)
        order = random.permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > 4 * BATCH:
            sizes.append(sizes[-1] // LAYER_RATIO)
        self.layers: list[np.ndarray] = []  # top first; neighbours by vector, -1 where there are fewer
        for size in reversed(sizes):
            self.layers.append(np.full((len(vectors), NEIGHBOURS), -1, np.int32))
            self._build(order[:size])
        self.entry = int(order[0]) if len(order) else -1

    def _build(self, members: np.ndarray) -> None:
        graph = self.layers[-1]
        self.entry = int(members[0])
        for at in range(0, len(members), BATCH):
            new = members[at:at + BATCH]
            near = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(near, -2)
            ids, scores = np.broadcast_to(new, near.shape), near
            if at:
                found, found_scores = self.search(self.vectors[new], BUILD_BEAM)
                ids, scores = np.concatenate([found, ids], axis=1), np.concatenate([found_scores, scores], axis=1)
            graph[new] = self._spread(ids, scores)
            self._link_back(graph, new)

    def _spread(self, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Choose neighbours that are near but not all in one spot: half by distance, half by not being near a chosen one."""
        width = min(BUILD_BEAM, ids.shape[1])
        best = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        ids, scores = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)
        vectors = self.vectors[np.maximum(ids, 0)]
        mutual = vectors @ vectors.transpose(0, 2, 1)
        diverse = np.zeros(ids.shape, bool)
        for k in range(width):
            diverse[:, k] = ~(diverse[:, :k] & (mutual[:, k, :k] > scores[:, k, None])).any(axis=1)
        rank = np.where(diverse, np.arange(width), np.arange(width) + NEIGHBOURS // 2)
        rank = np.where((ids < 0) | (scores <= -2), 1 << 20, rank)
        chosen = np.argsort(rank, axis=1, kind="stable")[:, :NEIGHBOURS]
        out = np.full((len(ids), NEIGHBOURS), -1, np.int32)
        out[:, :chosen.shape[1]] = np.where(np.take_along_axis(rank, chosen, 1) < 1 << 20, np.take_along_axis(ids, chosen, 1), -1)
        return out

    def _link_back(self, graph: np.ndarray, new: np.ndarray) -> None:
        sources, targets = np.repeat(new, NEIGHBOURS), graph[new].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        nodes, starts, counts = np.unique(targets, return_index=True, return_counts=True)
        if not len(nodes):
            return
        offered = np.full((len(nodes), int(counts.max())), -1, np.int64)
        row = np.repeat(np.arange(len(nodes)), counts)
        offered[row, np.arange(len(targets)) - starts[row]] = sources
        offered[(offered[:, :, None] == graph[nodes][:, None, :]).any(axis=2)] = -1
        ids = np.concatenate([graph[nodes], offered], axis=1)
        scores = np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[np.maximum(ids, 0)])
        graph[nodes] = self._spread(ids, np.where(ids < 0, -2, scores))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` vectors found for each query, best first; -1 and score -2 where fewer were found."""
        starts = np.full(len(queries), self.entry)
        for graph in self.layers[:-1]:
            starts = self._walk(graph, queries, starts, 4)[0][:, 0]
        return self._walk(self.layers[-1], queries, starts, beam)

    def _walk(self, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        count = len(queries)
        ids, scores = np.full((count, beam), -1, np.int64), np.full((count, beam), -2, np.float32)
        ids[:, 0], scores[:, 0] = starts, np.einsum("nd,nd->n", queries, self.vectors[starts])
        done = ids < 0
        seen = np.zeros((count, len(self.vectors)), bool)
        seen[np.arange(count), starts] = True
        while True:
            active = np.flatnonzero(~done.all(axis=1))
            if not len(active):
                return ids, scores
            at = np.argmin(done[active], axis=1)
            done[active, at] = True
            near = graph[ids[active, at]].astype(np.int64)
            fresh = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(near >= 0, near, ids[active, at][:, None])] = True
            new = np.where(fresh, (self.vectors[near] @ queries[active][:, :, None])[:, :, 0], -2)
            all_scores = np.concatenate([scores[active], new], axis=1)
            best = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            scores[active] = np.take_along_axis(all_scores, best, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, near, -1)], axis=1), best, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), best, 1)
