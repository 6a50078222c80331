"""Inverted multi-index for exact inner product search over one shard of integer vectors.

Following Babenko and Lempitsky, "The Inverted Multi-Index" (2012), each vector is split into two subvectors. Each is
assigned to the nearest centroid in its codebook, and the centroid pair identifies the vector's cell. A subvector
within radius ``r`` of centroid ``c`` scores at most ``q . c + |q| r``, so the sum of two such bounds is an upper bound
for the cell. A query visits cells in descending bound order and stops when no remaining cell can change its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Codebooks = tuple[np.ndarray, np.ndarray]

# Bounds of a window that accepts every score. The two values below it are sentinels for empty slots and excluded rows.
LEAST_SCORE = -(2**63) + 2
GREATEST_SCORE = 2**63 - 1

_EXCLUDED = np.int64(-(2**63))
_KMEANS_STEPS = 8
_ROWS_PER_BATCH = 512
_MAX_CELLS_PER_FETCH = 256
# Relative margin added to the radii; far larger than any rounding error in a bound.
_TOLERANCE = 1e-9


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float64), 2, axis=1)


def _exact_dtype(max_abs_score: float) -> type:
    """Return the fastest dtype that is exact for integers up to ``max_abs_score``, and so for every partial sum."""
    return (
        np.float32
        if max_abs_score < 2**23
        else np.float64 if max_abs_score < 2**52 else np.int64
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids * centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(
        axis=1
    )


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_STEPS):
        members = (
            _nearest_centroids(points, centroids) == np.arange(len(centroids))[:, None]
        )
        is_used = members.any(axis=1)
        centroids[is_used] = (
            members[is_used] @ points / members[is_used].sum(axis=1, keepdims=True)
        )
    return centroids


def fit_codebooks(sample: np.ndarray, num_centroids: int) -> Codebooks:
    """Fit up to ``num_centroids`` per subspace from a shuffled sample. Codebooks affect speed but never results."""
    first, second = (
        _kmeans(subvectors, num_centroids) for subvectors in _split_subvectors(sample)
    )
    return first, second


class MultiSequence:
    """Enumerates each query's cells in descending order of summed bounds, without computing all the sums.

    With the bounds of both subspaces sorted, every row of the sum matrix is descending. Each query has a max-heap
    of the first unvisited cell in each row. The heaps are rows of one array, so all queries advance in a single step.
    """

    def __init__(self, first_bounds: np.ndarray, second_bounds: np.ndarray):
        self._orders = [
            np.argsort(-bounds, axis=1) for bounds in (first_bounds, second_bounds)
        ]
        # Two trailing sentinels represent an exhausted row and the missing children of a leaf node.
        self._bounds = [
            np.pad(
                np.take_along_axis(bounds, order, axis=1),
                ((0, 0), (0, 2)),
                constant_values=-np.inf,
            )
            for bounds, order in zip((first_bounds, second_bounds), self._orders)
        ]
        self._sums = self._bounds[0] + self._bounds[1][:, :1]
        self._firsts = np.tile(np.arange(self._sums.shape[1]), (len(self._sums), 1))
        self._seconds = np.zeros_like(self._firsts)

    def next_bounds(self, query_ids: np.ndarray) -> np.ndarray:
        """Return each query's upper bound over its unvisited cells, or negative infinity if none remain."""
        return self._sums[query_ids, 0]

    def pop(self, query_ids: np.ndarray) -> np.ndarray:
        """Remove and return the next cell for each given query."""
        first_ranks = self._firsts[query_ids, 0]
        second_ranks = self._seconds[query_ids, 0]
        self._sums[query_ids, 0] = (
            self._bounds[0][query_ids, first_ranks]
            + self._bounds[1][query_ids, second_ranks + 1]
        )
        self._seconds[query_ids, 0] += 1
        self._sift_down(query_ids)
        return (
            self._orders[0][query_ids, first_ranks] * self._orders[1].shape[1]
            + self._orders[1][query_ids, second_ranks]
        )

    def _sift_down(self, query_ids: np.ndarray) -> None:
        nodes = np.zeros_like(query_ids)
        while len(query_ids):
            children = np.minimum(2 * nodes + 1, self._orders[0].shape[1])
            children += (
                self._sums[query_ids, children + 1] > self._sums[query_ids, children]
            )
            needs_swap = self._sums[query_ids, children] > self._sums[query_ids, nodes]
            query_ids = query_ids[needs_swap]
            nodes = nodes[needs_swap]
            children = children[needs_swap]
            for heap in (self._sums, self._firsts, self._seconds):
                heap[query_ids, nodes], heap[query_ids, children] = (
                    heap[query_ids, children],
                    heap[query_ids, nodes],
                )
            nodes = children


class WindowedTopK:
    """Tracks the top ``k`` rows found so far for each query and score window.

    Attributes:
        scores: Scores indexed by query, window and rank. Sorted descending, with ties broken by lowest row index.
        rows: The corresponding row indices; -1 marks an empty slot.
    """

    def __init__(self, min_scores: np.ndarray, max_scores: np.ndarray, k: int):
        self._highs = max_scores
        self.scores = np.where(
            min_scores <= max_scores, min_scores - 1, GREATEST_SCORE
        )[:, :, None].repeat(k, axis=2)
        self.rows = np.full(self.scores.shape, -1)

    def needed(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the minimum score that could still enter any of a query's windows. Anything lower can be pruned."""
        return self.scores[query_ids, :, -1].min(axis=1)

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a query-by-row ``scores`` matrix into the top-k results. ``rows`` must be in ascending order."""
        in_window = (scores[:, None] >= self.scores[query_ids, :, -1:]) & (
            scores[:, None] <= self._highs[query_ids, :, None]
        )
        query_idx, window_idx = np.nonzero(in_window.any(axis=2))
        candidate_scores = np.where(
            in_window[query_idx, window_idx], scores[query_idx], _EXCLUDED
        )
        slots = (query_ids[query_idx], window_idx)
        k = self.scores.shape[2]
        pair_idx = np.arange(len(query_idx))
        all_scores = [self.scores[slots]]
        all_rows = [self.rows[slots]]
        for _ in range(k):
            best = candidate_scores.argmax(axis=1)
            all_scores.append(candidate_scores[pair_idx, best])
            all_rows.append(rows[best])
            candidate_scores[pair_idx, best] = _EXCLUDED
        all_scores = np.column_stack(all_scores)
        all_rows = np.column_stack(all_rows)
        top_k_idx = pair_idx[:, None], np.lexsort((all_rows, ~all_scores))[:, :k]
        self.scores[slots], self.rows[slots] = (
            all_scores[top_k_idx],
            all_rows[top_k_idx],
        )


class MultiIndex:
    """Indexes a shard's vectors by cell and stores each centroid's radius within the shard."""

    def __init__(self, codebooks: Codebooks, vectors: np.ndarray, labels: np.ndarray):
        self._vectors = vectors
        self._labels = labels
        self._words = []
        self._radii = []
        self._longest = np.linalg.norm(vectors, axis=1).max()
        cells = np.zeros(len(vectors), np.int64)
        for subvectors, centroids in zip(_split_subvectors(vectors), codebooks):
            used, codes = np.unique(
                _nearest_centroids(subvectors, centroids), return_inverse=True
            )
            centroids = centroids[used]
            radii = np.zeros(len(used))
            np.maximum.at(
                radii, codes, np.linalg.norm(subvectors - centroids[codes], axis=1)
            )
            self._words.append(centroids)
            self._radii.append(
                radii + _TOLERANCE * (radii + np.linalg.norm(centroids, axis=1))
            )
            cells = cells * len(used) + codes
        self._members = np.argsort(cells, kind="stable")
        self._starts = np.searchsorted(
            cells[self._members],
            np.arange(len(self._words[0]) * len(self._words[1]) + 1),
        )

    def search(
        self,
        queries: np.ndarray,
        labels: np.ndarray,
        same_label: bool,
        top_k: WindowedTopK,
    ) -> int:
        """Fill each query's windows with same-label or different-label rows. Return the number of pairs scored."""
        max_abs_score = np.linalg.norm(queries, axis=1).max() * self._longest
        if max_abs_score * (1 + _TOLERANCE) >= GREATEST_SCORE:
            raise OverflowError(
                "Inner products of these vectors may not fit 64 bits; choose a smaller scale."
            )
        query_matrix = queries.astype(_exact_dtype(max_abs_score))
        bounds = (
            subvectors @ centroids.T
            + np.linalg.norm(subvectors, axis=1, keepdims=True) * radii
            for subvectors, centroids, radii in zip(
                _split_subvectors(queries), self._words, self._radii
            )
        )
        cell_queue = MultiSequence(*bounds)
        active = np.arange(len(queries))
        fetch_size = 1
        num_scored = 0
        # Grow the fetch size between threshold checks so that many queries share each cell's matrix multiplication.
        while len(active):
            cells, query_ids, active = self._draw(
                cell_queue, active, top_k.needed(active), fetch_size
            )
            by_cell = np.argsort(cells)
            unique_cells, cell_starts = np.unique(cells[by_cell], return_index=True)
            for cell, cell_query_ids in zip(
                unique_cells, np.split(query_ids[by_cell], cell_starts[1:])
            ):
                for rows in self._rows_of(cell):
                    scores = (
                        query_matrix[cell_query_ids]
                        @ self._vectors[rows].astype(query_matrix.dtype).T
                    )
                    num_scored += scores.size
                    # Once a query's windows are full, few cells contain a row that could improve them.
                    can_improve = scores.max(axis=1).astype(np.int64) >= top_k.needed(
                        cell_query_ids
                    )
                    if len(ids_to_update := cell_query_ids[can_improve]):
                        is_eligible = (
                            labels[ids_to_update, None] == self._labels[rows]
                        ) == same_label
                        candidate_scores = np.where(
                            is_eligible, scores[can_improve].astype(np.int64), _EXCLUDED
                        )
                        top_k.offer(ids_to_update, rows, candidate_scores)
            fetch_size = min(2 * fetch_size, _MAX_CELLS_PER_FETCH)
        return num_scored

    def _rows_of(self, cell: int) -> Iterator[np.ndarray]:
        """Yield a cell's rows in ascending order, batched because duplicates of one vector may fill much of a shard."""
        members = self._members[self._starts[cell] : self._starts[cell + 1]]
        return (
            members[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(members), _ROWS_PER_BATCH)
        )

    @staticmethod
    def _draw(
        cell_queue: MultiSequence,
        active: np.ndarray,
        thresholds: np.ndarray,
        fetch_size: int,
    ) -> tuple[np.ndarray, ...]:
        """Pop up to ``fetch_size`` cells per query. Return the cells, their query ids and the queries still active."""
        cells, query_ids = [], []
        while len(active) and len(cells) < fetch_size:
            is_active = cell_queue.next_bounds(active) >= thresholds
            active = active[is_active]
            thresholds = thresholds[is_active]
            cells.append(cell_queue.pop(active))
            query_ids.append(active)
        return np.concatenate(cells), np.concatenate(query_ids), active
