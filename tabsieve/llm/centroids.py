"""The in-memory part of the vector index: balanced centroids and a navigable graph over them (Chen et al., 2021).

All vectors are L2-normalised, so the squared distance is 2 minus twice the cosine similarity.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

# A vector is also assigned to a centroid whose squared distance is within this factor of the nearest centroid's.
_BOUNDARY_RATIO = 1.1
_BOUNDARY_CANDIDATES = 8

_MIN_SAMPLES_PER_LIST = 4
_KMEANS_ITERATIONS = 8
_IMBALANCE_PENALTY = 0.02
_GRAPH_DEGREE = 24
_ENTRY_POINTS = 16
_MIN_BEAM_WIDTH = 16
_INITIAL_PRUNING_RATIO = 4.0
_MAX_TRIAL_QUERIES = 256

# Maximum number of cells in the similarity matrix of one batch.
MAX_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class Centroids:
    """A centroid index that assigns vectors to posting lists and selects the lists to probe for a query.

    A query runs a beam search of width ``beam`` over the graph, and keeps the centroids whose squared distance is
    within a factor of ``pruning_ratio`` of the nearest centroid's.
    """

    points: np.ndarray
    graph: np.ndarray
    replicas: int
    beam: int = _MIN_BEAM_WIDTH
    pruning_ratio: float = _INITIAL_PRUNING_RATIO

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        replicas: int,
        neighbours: int,
        recall: float,
    ) -> Self:
        """Cluster a shuffled sample, then widen the search until held-out queries reach ``recall`` on that sample."""
        sample = sample.astype(np.float32)
        holdout, train = np.split(sample, [min(_MAX_TRIAL_QUERIES, len(sample) // 4)])
        centroids = _fit_balanced_centroids(
            train, max(1, min(lists, len(train) // _MIN_SAMPLES_PER_LIST))
        )
        return cls(centroids, _build_navigable_graph(centroids), replicas)._widened(
            holdout, train, neighbours, recall
        )

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest posting list, plus replica lists for boundary vectors. Unused entries are -1.

        A list is skipped if its centroid is closer to an already selected centroid than to the vector, since a query
        that probes one will also probe the other.
        """
        nearest, similarities = find_most_similar(
            vectors.astype(np.float32), self.points, _BOUNDARY_CANDIDATES
        )
        is_selected = 1 - similarities <= _BOUNDARY_RATIO * (1 - similarities[:, :1])
        is_selected[:, 0] = True
        for rank in range(1, nearest.shape[1]):
            centroid_similarity = np.einsum(
                "vd,vrd->vr",
                self.points[nearest[:, rank]],
                self.points[nearest[:, :rank]],
            )
            is_redundant = (
                is_selected[:, :rank] & (centroid_similarity >= similarities[:, [rank]])
            ).any(axis=1)
            is_selected[:, rank] &= ~is_redundant & (
                is_selected[:, :rank].sum(axis=1) < self.replicas
            )
        return np.where(is_selected, nearest, -1)

    def probes(self, query: np.ndarray, at_least: int) -> np.ndarray:
        """Return the posting lists to probe, nearest first, with a minimum of ``at_least`` if that many exist."""
        query = query.astype(np.float32)
        distances = np.full(len(self.points), np.inf)
        is_expanded = np.zeros(len(self.points), bool)
        beam = np.empty(0, np.int64)
        frontier = np.arange(0, len(self.points), -(-len(self.points) // _ENTRY_POINTS))
        while len(frontier):
            distances[frontier] = np.abs(1 - self.points[frontier] @ query)
            beam = np.concatenate([beam, frontier])
            beam = beam[
                np.argsort(distances[beam], kind="stable")[: max(self.beam, at_least)]
            ]
            adjacent = self.graph[beam[~is_expanded[beam]]].ravel()
            is_expanded[beam] = True
            frontier = np.unique(adjacent[np.isinf(distances[adjacent])])
        return beam[
            : max(
                at_least,
                np.count_nonzero(
                    distances[beam] <= self.pruning_ratio * distances[beam[0]]
                ),
            )
        ]

    def _widened(
        self, queries: np.ndarray, vectors: np.ndarray, neighbours: int, recall: float
    ) -> Self:
        if not len(queries):
            return self
        ground_truth, _ = find_most_similar(queries, vectors, neighbours)
        assigned_lists = self.lists_of(vectors[ground_truth.ravel()]).reshape(
            *ground_truth.shape, -1
        )
        index = self
        while index.beam < 4 * len(self.points):
            probed_lists = [index.probes(query, neighbours + 1) for query in queries]
            if (
                np.mean(
                    [
                        np.isin(*pair).any(axis=1)
                        for pair in zip(assigned_lists, probed_lists)
                    ]
                )
                >= recall
            ):
                break
            index = replace(
                index,
                beam=index.beam * 5 // 4,
                pruning_ratio=index.pruning_ratio * 1.25,
            )
        return index


def find_most_similar(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each query's top ``k`` candidates, most similar first."""
    k = min(k, len(candidates))
    indices = np.empty((len(queries), k), np.int64)
    similarities = np.empty((len(queries), k))
    for batch in blocks(len(queries), len(candidates)):
        similarity_matrix = queries[batch] @ candidates.T
        top_k = np.argpartition(similarity_matrix, -k, axis=1)[:, -k:]
        order = np.argsort(
            -np.take_along_axis(similarity_matrix, top_k, axis=1), axis=1, kind="stable"
        )
        indices[batch] = np.take_along_axis(top_k, order, axis=1)
        similarities[batch] = np.take_along_axis(
            similarity_matrix, indices[batch], axis=1
        )
    return indices, similarities


def blocks(row_count: int, column_count: int) -> list[slice]:
    """Return slices that split a matrix's rows into batches of bounded size."""
    batch_size = max(1, MAX_CELLS_PER_BATCH // max(1, column_count))
    return [
        slice(start, start + batch_size) for start in range(0, row_count, batch_size)
    ]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-20)


def _bisect_clusters(vectors: np.ndarray, lists: int) -> list[np.ndarray]:
    """Split the vectors into equal-sized clusters with balanced bisecting k-means, and return each cluster's sum."""
    if lists == 1:
        return [vectors.sum(axis=0)]
    split = len(vectors) * (lists // 2) // lists
    for _ in range(_KMEANS_ITERATIONS):
        direction = vectors[split:].mean(axis=0) - vectors[:split].mean(axis=0)
        vectors = vectors[np.argpartition(vectors @ direction, split)]
    return _bisect_clusters(vectors[:split], lists // 2) + _bisect_clusters(
        vectors[split:], lists - lists // 2
    )


def _fit_balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Refine equal-sized clusters with k-means, applying a distance penalty to oversized clusters."""
    centroids, penalties = _l2_normalise(
        np.array(_bisect_clusters(vectors, lists))
    ), np.ones(lists, np.float32)
    for _ in range(_KMEANS_ITERATIONS if lists > 1 else 0):
        costs = (
            (1 - vectors[batch] @ centroids.T) * penalties
            for batch in blocks(len(vectors), lists)
        )
        assignments = np.concatenate([batch.argmin(axis=1) for batch in costs])
        sizes = np.bincount(assignments, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, vectors)
        centroids = np.where(sizes[:, None] > 0, _l2_normalise(sums), centroids)
        penalties *= 1 + _IMBALANCE_PENALTY * np.tanh(sizes * lists / len(vectors) - 1)
    # Drop centroids with no assigned vectors, since their empty posting lists would still count as probes.
    return (
        centroids[np.unique(find_most_similar(vectors, centroids, 1)[0])]
        if len(vectors)
        else centroids
    )


def _build_navigable_graph(centroids: np.ndarray) -> np.ndarray:
    """Link each centroid to its nearest neighbours in diverse directions, plus a ring edge for connectivity."""
    graph = np.repeat(
        np.roll(np.arange(len(centroids)), -1)[:, None], _GRAPH_DEGREE + 1, axis=1
    )
    for node in range(len(centroids)):
        similarities = centroids @ centroids[node]
        candidates = np.argsort(-similarities, kind="stable")
        candidates = candidates[candidates != node]
        for edge in range(_GRAPH_DEGREE):
            if not len(candidates):
                break
            graph[node, edge], candidates = candidates[0], candidates[1:]
            candidates = candidates[
                centroids[candidates] @ centroids[graph[node, edge]]
                < similarities[candidates]
            ]
    return graph
