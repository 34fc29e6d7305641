"""Gini split selection for classification trees, from counts per leaf, feature, bin and class."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from taxaforge.functions.hashing import uniform
from taxaforge.learning.models import State
from taxaforge.learning.scans import Aggregates
from taxaforge.learning.trees import (
    SplitThresholds,
    Forest,
    count_keys,
    gini_purity,
    find_run_starts,
    round_to_fixed_point,
)

N_BINS = 128

# Poisson bootstrap: the number of times a row is sampled follows a Poisson(1) distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


@dataclass(frozen=True)
class GiniSplitter:
    """Selects each leaf's lowest-impurity split among ``n_draws`` randomly sampled features.

    More features are sampled only if all those tried so far are constant within the leaf. With
    ``random_cuts``, one random threshold is evaluated per feature; otherwise all thresholds are.
    During training, the forest stores its thresholds as bin indices.
    """

    cuts: SplitThresholds
    class_sizes: np.ndarray
    n_draws: int
    max_depth: float
    resample: bool
    random_cuts: bool

    def members(
        self, forest: Forest, bins: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the open leaf and row index of every sampled copy of a row, across all trees."""
        sample_counts = np.ones((len(forest.roots), len(bins)), int)
        if self.resample:
            sample_counts = _POISSON_CDF.searchsorted(
                uniform(forest.key[forest.roots, None], keys)
            )
        trees, rows = np.nonzero(sample_counts)
        nodes = forest.routes.descend(forest.roots[trees], rows, bins)
        indices = np.arange(len(nodes)).repeat(
            sample_counts[trees, rows] * forest.is_open[nodes]
        )
        return nodes[indices], rows[indices]

    def count(
        self,
        forest: Forest,
        nodes: np.ndarray,
        rows: np.ndarray,
        bins: np.ndarray,
        targets,
    ) -> Aggregates:
        """Count the ``members`` by open leaf, sampled feature, bin and class."""
        n_classes = len(self.class_sizes)
        leaf_indices = forest.is_open.cumsum()[nodes] - 1
        sampled_features = self._drawn(forest)
        row_offsets = rows * bins.shape[1]
        hist_size = N_BINS * n_classes
        # Small leaves have sparse histograms, so sort-based counting is cheaper.
        if len(sampled_features) * hist_size > 2 * len(nodes):
            bin_indices = bins.take(
                sampled_features[leaf_indices] + row_offsets[:, None]
            )
            pair_ids = (leaf_indices * self.n_draws)[:, None] + np.arange(self.n_draws)
            return count_keys(
                (pair_ids * N_BINS + bin_indices) * n_classes + targets[rows, None]
            )
        counts = np.empty((len(sampled_features), self.n_draws, hist_size), np.int32)
        hist_offsets = leaf_indices * hist_size + targets[rows]
        for draw, features in enumerate(sampled_features.T):
            flat_indices = hist_offsets + bins.take(
                row_offsets + features[leaf_indices]
            ) * np.int64(n_classes)
            counts[:, draw] = np.bincount(
                flat_indices, None, len(sampled_features) * hist_size
            ).reshape(-1, hist_size)
        keys = np.flatnonzero(counts > 0)
        return keys, counts.take(keys).astype(int)

    def choose(self, forest: Forest, totals: Aggregates) -> tuple[np.ndarray, ...]:
        """Return ``(leaves, features, cuts, below, above)``: each non-empty open leaf's best split.

        ``below`` and ``above`` are class counts; ``above`` is zero if no sampled feature can split.
        """
        leaves = np.flatnonzero(forest.is_open)
        bin_keys, classes = np.divmod(totals[0], len(self.class_sizes))
        bin_starts = find_run_starts(bin_keys)
        histogram = np.zeros((len(self.class_sizes), len(bin_starts)))
        histogram[classes, _run_numbers(bin_starts, len(bin_keys))] = totals[1]
        pair_ids, bins = np.divmod(bin_keys[bin_starts], N_BINS)
        leaf_indices = pair_ids // self.n_draws
        next_bins = np.roll(bins, -1)

        pair_starts = find_run_starts(pair_ids)
        pair_ends = np.roll(pair_starts, -1) - 1
        pair_indices = _run_numbers(pair_starts, len(pair_ids))
        cumulative = histogram.cumsum(axis=1)
        below = cumulative - (
            cumulative[:, pair_starts] - histogram[:, pair_starts]
        ).take(pair_indices, axis=1)
        above = cumulative[:, pair_ends].take(pair_indices, axis=1) - cumulative
        is_candidate = above.any(axis=0)
        cuts = (bins + next_bins - 1) // 2
        if self.random_cuts:
            fractions = uniform(
                ~forest.key[leaves[leaf_indices[pair_starts]]],
                pair_ids[pair_starts] % self.n_draws,
            )
            cuts = (
                bins[pair_starts] + fractions * (bins[pair_ends] - bins[pair_starts])
            ).astype(int)[pair_indices]
            is_candidate &= (bins <= cuts) & (cuts < next_bins)

        purities = is_candidate * (gini_purity(below) + gini_purity(above))
        leaf_starts = find_run_starts(leaf_indices)
        max_purities = np.maximum.reduceat(purities, leaf_starts)[
            _run_numbers(leaf_starts, len(leaf_indices))
        ]
        max_indices = np.flatnonzero(purities == max_purities)
        best = max_indices[max_indices.searchsorted(leaf_starts)]
        features = self._drawn(forest).ravel()[pair_ids[best]]
        return (
            leaves[leaf_indices[best]],
            features,
            cuts[best],
            below[:, best],
            above[:, best],
        )

    def split(
        self, forest: Forest, examined: np.ndarray, best_splits: tuple[np.ndarray, ...]
    ) -> None:
        """Apply ``best_splits`` to the ``examined`` leaves and close any that cannot split further."""
        leaves, features, cuts, below, above = best_splits
        forest.sums[leaves] = (below + above).T
        forest.n_tried[examined] += self.n_draws
        can_split = above.any(axis=0) & (np.count_nonzero(below + above, axis=0) > 1)
        gains = np.maximum(
            gini_purity(below) + gini_purity(above) - gini_purity(below + above), 0
        )
        left = forest.split(
            leaves[can_split], features[can_split], cuts[can_split], gains[can_split]
        )
        forest.sums[left], forest.sums[left + 1] = (
            below.T[can_split],
            above.T[can_split],
        )
        changed = np.concatenate([examined, left, left + 1])
        is_impure = np.count_nonzero(forest.sums[changed], axis=1) > 1
        within_limits = (forest.depth[changed] < self.max_depth) & (
            forest.n_tried[changed] < forest.width
        )
        forest.is_open[changed] &= is_impure & within_limits

    def complete(
        self,
        forest: Forest,
        nodes: np.ndarray,
        rows: np.ndarray,
        bins: np.ndarray,
        targets,
    ) -> None:
        """Fully grow the open leaves in memory, given all of their ``members``."""
        while len(nodes):
            best_splits = self.choose(
                forest, self.count(forest, nodes, rows, bins, targets)
            )
            self.split(forest, np.flatnonzero(forest.is_open), best_splits)
            is_above = bins[rows, forest.feature[nodes]] > forest.threshold[nodes]
            nodes = forest.left[nodes] + is_above
            nodes, rows = nodes[forest.is_open[nodes]], rows[forest.is_open[nodes]]

    def state(self, forest: Forest) -> State:
        """Export feature-value thresholds and class probabilities. Empty trees use the prior."""
        sums = np.where(
            forest.sums.any(axis=1, keepdims=True), forest.sums, self.class_sizes
        )
        state = forest.state(round_to_fixed_point(sums.T / sums.sum(axis=1), 40))
        is_internal = ~forest.is_leaf
        cut_indices = self.cuts.starts[forest.feature[is_internal]] + forest.threshold[
            is_internal
        ].astype(int)
        state["routes"][1, is_internal] = self.cuts.threshold[cut_indices]
        return state | {"node_ids": (forest.key >> np.uint64(11)).astype(float)}

    def _drawn(self, forest: Forest) -> np.ndarray:
        """Return the next ``n_draws`` features to evaluate for each open leaf."""
        keys = forest.key[forest.is_open, None]
        n_tried = forest.n_tried[forest.is_open, None]
        shuffled = np.argsort(uniform(keys, np.arange(forest.width)), axis=1)
        return np.take_along_axis(
            shuffled, (n_tried + np.arange(self.n_draws)) % forest.width, 1
        )


def _run_numbers(starts: np.ndarray, length: int) -> np.ndarray:
    return np.arange(len(starts)).repeat(np.diff(starts, append=length))
