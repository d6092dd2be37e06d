"""Task-local bounding-box pruning for nearest-neighbour and radius searches over stations.

Both queries run against the cell index and against the stations within a cell, which are treated
as zero-size boxes. Distances are *chord* lengths: Euclidean distances between unit vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

_PAIRS_PER_BATCH = 32_768
# Under a micrometre on the Earth's surface but above rounding error, so ties are preserved for the final ranking.
_DISTANCE_TOLERANCE = 1e-13

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoundingBoxes:
    """Axis-aligned bounding boxes, with the min corner, max corner and station count of each."""

    low: np.ndarray
    high: np.ndarray
    n_stations: np.ndarray

    def near(
        self, points: np.ndarray, k: int, reach: np.ndarray
    ) -> tuple[Pairs, np.ndarray]:
        """Find (point, box) pairs where the box may contain one of the ``k`` nearest stations within ``reach``.

        Also returns each point's search radius, tightened to a distance guaranteed to cover ``k`` stations.
        """

        def is_candidate(
            _point_idx: np.ndarray,
            box_idx: np.ndarray,
            min_dist: np.ndarray,
            max_dist: np.ndarray,
        ) -> np.ndarray:
            return min_dist <= self._passing(k, box_idx, max_dist[None])

        reach, pairs = reach.astype(float), []
        for point_idx, box_idx, min_dist, max_dist in self._neighbourhoods(
            points, is_candidate
        ):
            reach[point_idx] = np.minimum(
                reach[point_idx], self._passing(k, box_idx, max_dist)
            )
            pairs.append(
                _select_pairs(
                    point_idx,
                    box_idx,
                    min_dist <= reach[point_idx, None] + _DISTANCE_TOLERANCE,
                )
            )
        return _sort_pairs_by_point(pairs), reach

    def around(self, points: np.ndarray, reach: float) -> tuple[Pairs, np.ndarray]:
        """Find (point, box) pairs where the box is only partly within the search radius ``reach``.

        Also returns each point's station count over the boxes that are fully within the radius.
        """
        counts = np.zeros(len(points), dtype=np.int64)
        pairs = []

        def count_and_prune(
            point_idx: np.ndarray,
            box_idx: np.ndarray,
            min_dist: np.ndarray,
            max_dist: np.ndarray,
        ) -> np.ndarray:
            counts[point_idx] += (max_dist <= reach) @ self.n_stations[box_idx]
            return (min_dist <= reach) & (max_dist > reach)

        for point_idx, box_idx, min_dist, max_dist in self._neighbourhoods(
            points, count_and_prune
        ):
            pairs.append(
                _select_pairs(
                    point_idx,
                    box_idx,
                    count_and_prune(point_idx, box_idx, min_dist, max_dist),
                )
            )
        return _sort_pairs_by_point(pairs), counts

    def _neighbourhoods(
        self, points: np.ndarray, box_filter: Callable[..., np.ndarray]
    ) -> Iterator[tuple]:
        """Yield small groups of nearby points with their candidate boxes and the min and max distances to them.

        Points are bisected recursively. At each split, ``box_filter`` receives distance bounds for each box
        that hold for the whole group, and returns a mask of the boxes that remain candidates.
        """
        stack = [(np.arange(len(points)), np.arange(len(self.low)))]
        while stack:
            point_idx, box_idx = stack.pop()
            group_points = points[point_idx]
            if len(point_idx) == 1 or len(point_idx) * len(box_idx) <= _PAIRS_PER_BATCH:
                if len(box_idx):
                    yield point_idx, box_idx, *self._chords(group_points, box_idx)
                continue
            centroid = group_points.mean(axis=0, keepdims=True)
            radius = (
                np.linalg.norm(group_points - centroid, axis=1).max()
                + 2 * _DISTANCE_TOLERANCE
            )
            (min_dist,), (max_dist,) = self._chords(centroid, box_idx)
            box_idx = box_idx[
                box_filter(point_idx, box_idx, min_dist - radius, max_dist + radius)
            ]
            widest_axis_order = point_idx[
                group_points[:, np.ptp(group_points, axis=0).argmax()].argsort()
            ]
            stack += [(half, box_idx) for half in np.array_split(widest_axis_order, 2)]

    def _chords(
        self, points: np.ndarray, box_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum distance from each point to each box."""
        if self.low is self.high:
            dist = np.sqrt(
                sum(
                    np.subtract.outer(a, b) ** 2
                    for a, b in zip(points.T, self.low[box_idx].T, strict=True)
                )
            )
            return dist, dist
        min_dist_sq, max_dist_sq = np.zeros((2, len(points), len(box_idx)))
        for coord, low, high in zip(
            points.T, self.low[box_idx].T, self.high[box_idx].T, strict=True
        ):
            below = low - coord[:, None]
            above = coord[:, None] - high
            min_dist_sq += np.maximum(np.maximum(below, above), 0) ** 2
            max_dist_sq += np.minimum(below, above) ** 2
        return np.sqrt(min_dist_sq), np.sqrt(max_dist_sq)

    def _passing(self, k: int, box_idx: np.ndarray, max_dist: np.ndarray) -> np.ndarray:
        """For each row of ``max_dist``, return the smallest radius enclosing boxes with ``k`` or more stations in total."""
        closest = np.argpartition(max_dist, min(k, len(box_idx)) - 1, axis=1)[:, :k]
        closest = np.take_along_axis(
            closest, np.take_along_axis(max_dist, closest, 1).argsort(axis=1), 1
        )
        has_k = self.n_stations[box_idx[closest]].cumsum(axis=1) >= k
        return np.where(has_k, np.take_along_axis(max_dist, closest, 1), np.inf).min(
            axis=1
        )


def _select_pairs(
    point_idx: np.ndarray, box_idx: np.ndarray, mask: np.ndarray
) -> Pairs:
    rows, cols = np.nonzero(mask)
    return point_idx[rows], box_idx[cols]


def _sort_pairs_by_point(pairs: list[Pairs]) -> Pairs:
    point_idx, box_idx = np.concatenate([np.empty((2, 0), dtype=int), *pairs], axis=1)
    order = point_idx.argsort(kind="stable")
    return point_idx[order], box_idx[order]
