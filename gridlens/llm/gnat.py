"""A geometric near-neighbour access tree (Brin, "Near Neighbor Search in Large Metric Spaces", 1995).

Each node assigns its vectors to the child with the nearest *split point*, so children are separated by
hyperplanes. Each child stores the range of distances from every sibling's split point to the vectors in
its subtree. By the triangle inequality, these ranges bound a query's distance to all of those vectors.

Queries specify *windows* (ranges) of inner products. Since ``|q - x|^2 = |q|^2 + |x|^2 - 2 q.x``, a window maps to an
annulus around the query given bounds on a subtree's norms. The origin therefore acts as an extra split point.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from gridlens.llm.batches import find_equal_runs

DEGREE = 16
CANDIDATES_PER_SPLIT = 3
# Don't split a node if one child would get more than this fraction of its vectors, e.g. with many duplicates.
MAX_CHILD_FRACTION = 0.9
# Relative tolerance used to widen distance bounds. It is far larger than floating-point rounding error.
DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Tree:
    """A GNAT with nodes numbered breadth-first from the root (0). Each node has an entry in ``points`` and ``children``.

    ``low`` and ``high`` have one row per node: the minimum and maximum distance of its vectors from the origin,
    followed by those from the split point of each of its parent's children.
    """

    points: np.ndarray
    children: list[range]
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def grow(vectors: np.ndarray, leaf_rows: int) -> "Tree":
        """Build a tree with at most roughly ``leaf_rows`` vectors per leaf. Distance ranges are left empty."""
        points = [np.zeros(vectors.shape[1])]
        children = []
        queue = deque([vectors.astype(float)])
        while queue:
            node_vectors = queue.popleft()
            partitions = _partition_vectors(
                node_vectors, min(-(-len(node_vectors) // leaf_rows), DEGREE)
            )
            children.append(range(len(points), len(points) + len(partitions)))
            points.extend(point for point, _ in partitions)
            queue.extend(members for _, members in partitions)
        empty_bounds = np.full((len(points), 1 + DEGREE), np.inf)
        return Tree(np.array(points), children, empty_bounds, -empty_bounds)

    def place(self, vectors: np.ndarray, node: int = 0) -> np.ndarray:
        """Return the leaf under ``node`` that each vector is assigned to."""
        leaves = np.full(len(vectors), node)
        children = self.children[node]
        if children:
            for nearest, rows in groups(
                _pairwise_distances(vectors, self.points[children]).argmin(axis=1)
            ):
                leaves[rows] = self.place(vectors[rows], children[nearest])
        return leaves

    def covering(self, vectors: np.ndarray, leaves: np.ndarray) -> "Tree":
        """Return a copy with distance ranges expanded to cover ``vectors``, given their assigned ``leaves``."""
        parents = np.repeat(
            np.arange(-1, len(self.points)), [1, *map(len, self.children)]
        )
        low = self.low.copy()
        high = self.high.copy()
        nodes = leaves
        while nodes.any():
            vectors = vectors[nodes > 0]
            nodes = nodes[nodes > 0]
            for node, rows in groups(nodes):
                distances = self._from_references(parents[node], vectors[rows])
                bounds_index = node, slice(distances.shape[1])
                low[bounds_index] = np.minimum(low[bounds_index], distances.min(axis=0))
                high[bounds_index] = np.maximum(
                    high[bounds_index], distances.max(axis=0)
                )
            nodes = parents[nodes]
        return replace(self, low=low, high=high)

    def visits(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        among: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that may contain a score within a query's windows, with the indices of those queries.

        ``among`` optionally restricts the search to the given query indices. ``min_scores`` and ``max_scores`` have
        one row per query. Raising ``min_scores`` in place during iteration affects the rest of the traversal.
        """

        def descend(
            node: int, query_indices: np.ndarray
        ) -> Iterator[tuple[int, np.ndarray]]:
            if not self.children[node]:
                yield node, query_indices
                return
            distances = self._from_references(node, queries[query_indices])
            for child in self.children[node]:
                overlaps = self._meets_annuli(
                    child,
                    distances,
                    min_scores[query_indices],
                    max_scores[query_indices],
                )
                if overlaps.any():
                    yield from descend(child, query_indices[overlaps])

        return descend(0, np.arange(len(queries)) if among is None else among)

    def _from_references(self, node: int, vectors: np.ndarray) -> np.ndarray:
        """Compute distances to the origin (the root's point) and to the split points of the node's children."""
        return _pairwise_distances(vectors, self.points[[0, *self.children[node]]])

    def _meets_annuli(
        self,
        node: int,
        distances: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the queries with at least one annulus that overlaps the node's distance bounds."""
        low = self.low[node, : distances.shape[1]]
        high = self.high[node, : distances.shape[1]]
        if low[0] > high[0]:
            return np.zeros(len(distances), dtype=bool)
        tolerance = DISTANCE_TOLERANCE * (distances.max(axis=1) + high.max())
        min_distance = (
            np.maximum(distances - high, low - distances).max(axis=1) - tolerance
        ).clip(0)
        max_distance = (distances + high).min(axis=1) + tolerance
        inner_radius = np.sqrt(
            (distances[:, :1] ** 2 + low[0] ** 2 - 2.0 * max_scores).clip(0)
        )
        outer_radius = np.sqrt(
            (distances[:, :1] ** 2 + high[0] ** 2 - 2.0 * min_scores).clip(0)
        )
        return (
            (min_distance[:, None] <= outer_radius)
            & (max_distance[:, None] >= inner_radius)
            & (min_scores <= max_scores)
        ).any(axis=1)


def groups(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    for start, size in zip(*find_equal_runs(values[order]), strict=True):
        yield values[order[start]], order[start : start + size]


def _partition_vectors(
    vectors: np.ndarray, degree: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Select split points by farthest-first traversal and return each with the vectors nearest to it."""
    if degree < 2:
        return []
    candidates = vectors[
        np.linspace(0, len(vectors) - 1, CANDIDATES_PER_SPLIT * degree).astype(int)
    ]
    distances = _pairwise_distances(candidates, candidates)
    selected = [0]
    while len(selected) < degree:
        selected.append(distances[selected].min(axis=0).argmax())
    points = candidates[selected]
    partitions = [
        (points[nearest], vectors[rows])
        for nearest, rows in groups(_pairwise_distances(vectors, points).argmin(axis=1))
    ]
    return (
        partitions
        if max(len(members) for _, members in partitions)
        <= MAX_CHILD_FRACTION * len(vectors)
        else []
    )


def _pairwise_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float, copy=False)
    squared_distances = (
        np.square(vectors).sum(axis=1)[:, None]
        + np.square(points).sum(axis=1)
        - 2 * vectors @ points.T
    )
    return np.sqrt(squared_distances.clip(0))
