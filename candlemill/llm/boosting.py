"""Gradient-boosted trees for binary classification on small integer features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from candlemill.llm.texts import to_binary_array, flatten_texts

# Feature values are in [0, LEVELS), so each value has its own histogram bin.
LEVELS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row. Nodes are numbered from 1; node n has children 2n and 2n + 1.

    Attributes:
        features: Split feature of each internal node; values above its threshold in ``limits`` go to the right child.
        leaves: Each leaf's contribution to the log-odds.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class log-odds per feature row. Duplicate rows, common with tables, are scored once."""
        encoded = to_binary_array(
            rows.astype(np.uint8).ravel(), rows.shape[1] * np.arange(len(rows) + 1)
        ).dictionary_encode()
        distinct_rows = flatten_texts(encoded.dictionary)[0].reshape(-1, rows.shape[1])
        return self._summed_leaves(distinct_rows)[encoded.indices.to_numpy()]

    def _summed_leaves(self, rows: np.ndarray) -> np.ndarray:
        num_leaves = self.leaves.shape[1]
        margins = np.zeros(len(rows))
        flat_rows = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for features, thresholds, leaf_values in zip(
            self.features, self.limits, self.leaves
        ):
            nodes = np.ones(len(rows), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_rows[row_offsets + features[nodes]] > thresholds[nodes]
                )
            margins += leaf_values[nodes - num_leaves]
        return margins


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
    l2_reg: float,
) -> Forest:
    """Fit boosted trees by Newton steps on the logistic loss, growing each tree level-wise from histograms.

    ``l2_reg`` is the L2 regularisation strength for leaf values. With no training rows, every margin is zero.
    """
    (num_rows, num_features), num_leaves = rows.shape, 2**depth
    forest = Forest(
        np.zeros((num_trees, num_leaves), np.int64),
        np.zeros((num_trees, num_leaves), np.uint8),
        np.zeros((num_trees, num_leaves)),
    )
    bins = rows + LEVELS * np.arange(num_features)
    margins = np.zeros(num_rows)
    for tree in range(num_trees):
        probs = sigmoid(margins)
        gradients, hessians, nodes = (
            probs - labels,
            probs * (1 - probs),
            np.zeros(num_rows, np.int64),
        )
        weights = [values.repeat(num_features) for values in (gradients, hessians)]
        for num_nodes in (2**level for level in range(depth)):
            bin_indices = (bins + (nodes * num_features * LEVELS)[:, None]).ravel()
            cum_grad, cum_hess = (
                np.bincount(bin_indices, values, num_nodes * num_features * LEVELS)
                .reshape(num_nodes, num_features, LEVELS)
                .cumsum(axis=2)
                for values in weights
            )
            gains = cum_grad**2 / (cum_hess + l2_reg) + (
                cum_grad[..., -1:] - cum_grad
            ) ** 2 / (cum_hess[..., -1:] - cum_hess + l2_reg)
            features, thresholds = np.divmod(
                gains.reshape(num_nodes, -1).argmax(axis=1), LEVELS
            )
            (
                forest.features[tree, num_nodes : 2 * num_nodes],
                forest.limits[tree, num_nodes : 2 * num_nodes],
            ) = (features, thresholds)
            nodes = 2 * nodes + (
                rows[np.arange(num_rows), features[nodes]] > thresholds[nodes]
            )
        forest.leaves[tree] = (
            -learning_rate
            * np.bincount(nodes, gradients, num_leaves)
            / (np.bincount(nodes, hessians, num_leaves) + l2_reg)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def fit_isotonic(hits: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing isotonic regression to ``hits / trials`` using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([hits, trials, np.ones(len(hits))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_hits, pooled_trials, sizes = np.transpose(pools)
    return np.repeat(pooled_hits / pooled_trials, sizes.astype(np.int64))
