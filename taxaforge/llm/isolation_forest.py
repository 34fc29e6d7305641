"""An isolation forest (Liu, Ting and Zhou, 2008) with support for out-of-sample scoring."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    if n_rows <= 2:
        return max(n_rows - 1, 0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


@dataclass(frozen=True)
class IsolationTree:
    """An array-backed complete binary tree; the children of node ``n`` are ``2n`` and ``2n + 1``.

    Each internal node splits on ``feature`` at the random threshold ``cut``. ``low`` and ``high``
    are the range of the node's training values, widened by the margin. ``remaining`` is the
    expected remaining path length at a leaf, and NaN at an internal node.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cut: np.ndarray
    remaining: np.ndarray

    @classmethod
    def grow(
        cls, rows: np.ndarray, margin: float, rng: np.random.Generator
    ) -> IsolationTree:
        max_leaves = 2 ** math.ceil(math.log2(len(rows)))
        feature = rng.integers(rows.shape[1], size=2 * max_leaves)
        low, high, threshold, remaining = np.zeros((4, 2 * max_leaves))
        stack = [(1, rows)]
        while stack:
            node, node_rows = stack.pop()
            if len(node_rows) < 2 or node >= max_leaves:
                remaining[node] = average_path_length(len(node_rows))
                continue
            values = node_rows[:, feature[node]]
            min_value, max_value = values.min(), values.max()
            low[node], high[node], remaining[node] = (
                min_value - margin,
                max_value + margin,
                np.nan,
            )
            threshold[node] = rng.uniform(min_value, max_value)
            right_mask = values > threshold[node]
            stack += [
                (2 * node, node_rows[~right_mask]),
                (2 * node + 1, node_rows[right_mask]),
            ]
        return cls(feature, low, high, threshold, remaining)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's expected path length as if it had been in the training sample.

        A value outside a node's range would have widened that range, so the row is treated as
        isolated at that node with the probability that the threshold falls in the extension.
        """
        lengths = np.zeros(len(rows))
        active = np.arange(len(rows))
        nodes = np.ones(len(rows), int)
        reach_prob = np.ones(len(rows))
        while len(active):
            remaining = self.remaining[nodes]
            is_internal = np.isnan(remaining)
            lengths[active] += reach_prob * np.where(is_internal, 1, remaining)
            active = active[is_internal]
            nodes = nodes[is_internal]
            reach_prob = reach_prob[is_internal]
            values = rows[active, self.feature[nodes]]
            low = self.low[nodes]
            high = self.high[nodes]
            reach_prob *= (high - low) / (
                np.maximum(high, values) - np.minimum(low, values)
            )
            nodes = 2 * nodes + (values > self.cut[nodes])
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees, in which anomalies have short average path lengths."""

    trees: tuple[IsolationTree, ...]
    rows_per_tree: int

    @classmethod
    def grow(
        cls,
        rows: np.ndarray,
        n_trees: int,
        rows_per_tree: int,
        margin: float,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on a random subsample of ``rows``.

        Values within ``margin`` of a node's range count as in range. A single row yields no trees.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        samples = (
            rng.choice(rows, sample_size, replace=False)
            for _ in range(n_trees if sample_size > 1 else 0)
        )
        return cls(
            tuple(IsolationTree.grow(sample, margin, rng) for sample in samples),
            sample_size,
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 or less for inliers, approaching 1 for outliers."""
        if not self.trees:
            return np.full(len(rows), 0.5)
        mean_path_length = sum(tree.path_lengths(rows) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / average_path_length(self.rows_per_tree))
