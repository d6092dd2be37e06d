"""Exact search within one task's block of vectors: prune with a local tree, then scan the remaining leaves."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from gridlens.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    enumerate_segments,
)
from gridlens.llm.gnat import Tree, groups
from gridlens.operators.arrow import column_to_numpy

LEAF_ROWS = 512
# Labels are bucketed because, at high cardinality, per-label trees would be too small to be worthwhile.
LABEL_BUCKETS = 17
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Quantizer:
    """Quantizes components to the integers ``floor(scale * x)``, whose absolute value is at most ``largest``."""

    scale: float
    dimensions: int
    largest: int

    def round_down(self, embeddings: pa.Array) -> np.ndarray:
        """Quantize each embedding to a row of integers, zero-padding shorter embeddings."""
        return np.floor(
            self.scale * _to_padded_matrix(embeddings, 0.0, self.dimensions)
        ).astype(self._stored_as)

    def pack(self, vectors: np.ndarray) -> pa.Array:
        """Serialize each vector to bytes to reduce shuffle size."""
        return to_binary_array(
            vectors.ravel(),
            np.arange(len(vectors) + 1) * self.dimensions * vectors.itemsize,
        )

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Deserialize the output of :meth:`pack` to the fastest dtype that keeps all inner products exact."""
        max_score = self.dimensions * self.largest**2
        exact_dtype = (
            np.float32
            if max_score < 2**24
            else np.float64 if max_score < 2**53 else np.int64
        )
        return (
            to_bytes_and_offsets(packed)[0]
            .view(self._stored_as)
            .reshape(-1, self.dimensions)
            .astype(exact_dtype)
        )

    @property
    def _stored_as(self) -> np.dtype:
        return np.min_scalar_type(-self.largest - 1)


class VectorBlock:
    """A searchable block of rows with ``vec_id``, ``label`` and a packed ``vector``, sorted by id.

    With ``same_label``, a query matches other rows with its label. Each label bucket then has its own tree,
    and a query searches only one. Otherwise, a query matches rows with a different label.
    """

    def __init__(self, rows: pa.RecordBatch, grid: Quantizer, same_label: bool) -> None:
        self.grid = grid
        self.ids = column_to_numpy(rows, "vec_id")
        self.labels = column_to_numpy(rows, "label")
        self.vectors = grid.unpack(rows["vector"])
        self.same_label = same_label
        self.trees = {
            bucket: self._grow(bucket_rows)
            for bucket, bucket_rows in self._families(self.labels)
        }

    def search(self, queries: pa.RecordBatch, k: int) -> "Shortlists":
        """Return the top ``k`` rows in each score window of each query."""
        vectors = self.grid.unpack(queries["vector"])
        ids = column_to_numpy(queries, "vec_id")
        labels = column_to_numpy(queries, "label")
        top_k = Shortlists(*get_window_bounds(queries), k)
        for leaf_rows, leaf_queries in self._leaves(vectors, labels, top_k):
            for rows in np.split(
                leaf_rows, range(LEAF_ROWS, len(leaf_rows), LEAF_ROWS)
            ):
                scores = vectors[leaf_queries] @ self.vectors[rows].T
                min_scores = (
                    top_k.floors[leaf_queries]
                    .min(axis=1, keepdims=True)
                    .astype(scores.dtype)
                )
                query, row = np.divmod(np.flatnonzero(scores >= min_scores), len(rows))
                score = scores[query, row].astype(np.int64)
                query = leaf_queries[query]
                row = rows[row]
                is_eligible = (
                    (labels[query] == self.labels[row]) == self.same_label
                ) & (ids[query] != self.ids[row])
                top_k.offer(query[is_eligible], row[is_eligible], score[is_eligible])
        return top_k

    def _families(self, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        return groups(labels % (LABEL_BUCKETS if self.same_label else 1))

    def _grow(self, bucket_rows: np.ndarray) -> tuple[Tree, dict[int, np.ndarray]]:
        """Build a tree over the given rows and return it with the row indices in each leaf."""
        vectors = self.vectors[bucket_rows]
        tree = Tree.grow(vectors, LEAF_ROWS)
        leaves = tree.place(vectors)
        return tree.covering(vectors, leaves), {
            leaf: bucket_rows[rows] for leaf, rows in groups(leaves)
        }

    def _leaves(
        self, vectors: np.ndarray, labels: np.ndarray, top_k: "Shortlists"
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices of each unpruned leaf and the indices of the queries that must scan it."""
        for bucket, bucket_queries in self._families(labels):
            if bucket in self.trees:
                tree, rows_by_leaf = self.trees[bucket]
                for leaf, leaf_queries in tree.visits(
                    vectors, top_k.floors, top_k.ceilings, among=bucket_queries
                ):
                    yield rows_by_leaf[leaf], leaf_queries


class Shortlists:
    """The running top-k ``scores`` and ``rows``, indexed by query, window and rank. Ties go to the earlier row.

    An empty slot has the window's lower bound as its score and ``HIGHEST`` as its row. As a result, ``floors``,
    a view of the last slots, always holds the minimum score a candidate needs.
    """

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, k: int) -> None:
        self.scores = np.repeat(floors[..., None], k, axis=2)
        self.rows = np.full_like(self.scores, HIGHEST)
        self.floors = self.scores[..., -1]
        self.ceilings = ceilings
        self.k = k

    def offer(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Insert each candidate into its query's top-k lists where it fits the window and outranks the last entry."""
        floors = self.floors[query]
        candidate_scores = score[:, None]
        outranks_last = (candidate_scores > floors) | (
            (candidate_scores == floors) & (row[:, None] < self.rows[query, :, -1])
        )
        candidate, window = np.nonzero(
            outranks_last & (candidate_scores <= self.ceilings[query])
        )
        target_lists = query[candidate] * floors.shape[1] + window

        scores = self.scores.reshape(-1, self.k)
        rows = self.rows.reshape(-1, self.k)
        changed_lists = np.unique(target_lists)
        list_ids = np.concatenate([np.repeat(changed_lists, self.k), target_lists])
        all_scores = np.concatenate([scores[changed_lists].ravel(), score[candidate]])
        all_rows = np.concatenate([rows[changed_lists].ravel(), row[candidate]])
        order = np.lexsort([all_rows, ~all_scores, list_ids])
        top_k_idx = order[
            np.searchsorted(list_ids[order], changed_lists)[:, None] + np.arange(self.k)
        ]
        scores[changed_lists], rows[changed_lists] = (
            all_scores[top_k_idx],
            all_rows[top_k_idx],
        )


def get_window_bounds(queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return ``floors`` and ``ceilings`` as matrices, padding shorter rows with empty windows."""
    return _to_padded_matrix(queries["floors"], HIGHEST), _to_padded_matrix(
        queries["ceilings"], LOWEST
    )


def _to_padded_matrix(lists: pa.Array, fill_value: float, width: int = 1) -> np.ndarray:
    """Convert an array column to a matrix of at least ``width`` columns, right-padded with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = np.full((len(lists), lengths.max(initial=width)), fill_value)
    values[enumerate_segments(lengths)] = lists.flatten().to_numpy()
    return values
