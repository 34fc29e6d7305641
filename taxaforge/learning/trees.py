"""Shared utilities for tree learners: array-based trees and candidate split thresholds.

Thresholds are derived from exact counts and all sums are exact, so a fitted tree does not depend
on how the rows are partitioned into blocks.
"""

from __future__ import annotations

import copy
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np

from taxaforge.functions.hashing import mix
from taxaforge.learning.models import State
from taxaforge.learning.scans import ScanRequest, Aggregates

# Approximate number of values a fit requests per scan. Remaining leaves are deferred to later scans.
NUMBERS_PER_REQUEST = 2**21

# Values are quantized to doubles with 10 mantissa bits (about 0.1% relative spacing) for counting.
_DROPPED_BITS = 42
_GRID_BITS = 65 - _DROPPED_BITS


class RoutingTable(NamedTuple):
    """The split feature, threshold and left child of each node.

    The right child is at ``left + 1``. A leaf is its own left child.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    @classmethod
    def of_state(cls, state: State) -> tuple[RoutingTable, np.ndarray]:
        """Return the routing table and root nodes of a serialized forest."""
        feature, threshold, left = state["routes"]
        return cls(feature.astype(int), threshold, left.astype(int)), state["roots"][
            0
        ].astype(int)

    def leaves(self, roots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the leaf index of each sample in each tree, with shape (n_trees, n_samples)."""
        rows = np.tile(np.arange(len(values)), len(roots))
        leaves = self.descend(roots.repeat(len(values)), rows, values)
        return leaves.reshape(len(roots), len(values))

    def descend(
        self, nodes: np.ndarray, rows: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return the leaf each of ``rows`` reaches, starting from its entry in ``nodes``."""
        flat_values, leaves = values.ravel(), nodes.copy()
        active = np.flatnonzero(self.left[nodes] != nodes)
        nodes = nodes[active]
        offsets = rows[active] * values.shape[1]
        while len(active):
            goes_right = (
                flat_values[offsets + self.feature[nodes]] > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
            is_internal = self.left[nodes] != nodes
            # Leaves point to themselves, so compaction can wait until a third of the rows are done.
            if 3 * np.count_nonzero(is_internal) <= 2 * len(nodes):
                leaves[active], remaining = nodes, np.flatnonzero(is_internal)
                active = active[remaining]
                nodes = nodes[remaining]
                offsets = offsets[remaining]
        return leaves


class Forest:
    """A forest being trained, stored as parallel arrays with one entry per node.

    ``sums`` are aggregated over the node's rows. ``key`` is a hash of the path to the node, so
    random choices seeded by it do not depend on the order in which nodes are grown.
    """

    _PER_NODE = (
        "feature threshold gain left depth tree key n_tried sums is_open".split()
    )

    def __init__(self, width: int, n_sums: int, tree_ids: np.ndarray, seed: int = 0):
        self.feature, self.left, self.depth, self.tree, self.n_tried = np.empty(
            (5, 0), int
        )
        self.threshold, self.gain = np.empty((2, 0))
        self.key = np.empty(0, np.uint64)
        self.is_open = np.empty(0, bool)
        self.sums = np.empty((0, n_sums))
        self.width = width
        self._add_leaves(tree_ids, np.zeros_like(tree_ids), mix(tree_ids + 1, seed))

    @property
    def routes(self) -> RoutingTable:
        return RoutingTable(self.feature, self.threshold, self.left)

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        gains: np.ndarray,
    ) -> np.ndarray:
        """Split each leaf in ``nodes`` into two open children and return the left child indices."""
        parents = nodes.repeat(2)
        keys = mix(self.key[nodes, None], np.array([1, 2])).ravel()
        left = self._add_leaves(self.tree[parents], self.depth[parents] + 1, keys)[::2]
        self.feature[nodes], self.threshold[nodes], self.left[nodes] = (
            features,
            thresholds,
            left,
        )
        self.is_open[nodes], self.gain[nodes] = False, gains
        return left

    def unsplit(self, nodes: np.ndarray) -> None:
        """Prune the splits at ``nodes``, turning them back into leaves."""
        self.threshold[nodes], self.left[nodes], self.gain[nodes] = np.inf, nodes, 0

    def of_trees(self, tree_ids: np.ndarray) -> tuple[Forest, np.ndarray]:
        """Return a copy of the given trees and the indices of their nodes in this forest."""
        nodes = np.flatnonzero(np.isin(self.tree, tree_ids))
        return self.of_nodes(nodes), nodes

    def of_nodes(self, nodes: np.ndarray) -> Forest:
        """Return a copy of ``nodes``, which must be sorted and include all their children."""
        subset = copy.copy(self)
        for name in self._PER_NODE:
            setattr(subset, name, getattr(self, name)[nodes])
        subset.left = nodes.searchsorted(subset.left)
        return subset

    def state(self, outputs: np.ndarray) -> State:
        """Serialize the forest with its node outputs and the total gain of each feature.

        ``outputs`` has one row per output and one column per node.
        """
        return {
            "routes": np.vstack(self.routes),
            "roots": self.roots,
            "outputs": outputs,
            "importances": np.bincount(self.feature, self.gain, self.width),
        }

    def _add_leaves(
        self, tree_ids: np.ndarray, depths: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        nodes = len(self.left) + np.arange(len(tree_ids))
        initial = {
            "threshold": np.inf,
            "left": nodes,
            "depth": depths,
            "tree": tree_ids,
            "key": keys,
        }
        for name in self._PER_NODE:
            existing = getattr(self, name)
            fill_value = initial.get(name, name == "is_open")
            added = np.full(
                (len(nodes), *existing.shape[1:]), fill_value, existing.dtype
            )
            setattr(self, name, np.concatenate([existing, added]))
        return nodes


def concat_states(states: Sequence[State]) -> State:
    """Concatenate several ``Forest.state`` results into one, offsetting their node indices."""
    offsets = np.cumsum([0, *(state["routes"].shape[1] for state in states)])
    return {
        "routes": np.hstack(
            [
                state["routes"] + [[0], [0], [offset]]
                for state, offset in zip(states, offsets)
            ]
        ),
        "roots": np.hstack(
            [state["roots"] + offset for state, offset in zip(states, offsets)]
        ),
        "outputs": np.hstack([state["outputs"] for state in states]),
        "importances": sum(state["importances"] for state in states),
    }


class SplitThresholds(NamedTuple):
    """Candidate split thresholds, sorted by feature and then by value.

    The thresholds of feature ``f`` begin at ``starts[f]``. Every feature has at least one.
    """

    feature: np.ndarray
    threshold: np.ndarray
    starts: np.ndarray

    def locate(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and the index of the highest threshold exceeded for each value.

        Values that exceed none of their feature's thresholds are omitted. In a non-negative sparse
        matrix these include all zeros, so only the positive entries need to be searched.
        """
        starts = self.starts
        columns, rows = np.nonzero((values > self.threshold[starts[:-1]]).T)
        by_feature = np.split(
            values[rows, columns], columns.searchsorted(range(1, len(starts)))
        )
        threshold_ids = [
            start - 1 + self.threshold[start:end].searchsorted(feature_values)
            for start, end, feature_values in zip(starts, starts[1:], by_feature)
        ]
        return rows, np.concatenate(threshold_ids)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index: the number of its feature's thresholds that it exceeds."""
        bins, (rows, threshold_ids) = np.zeros(values.shape, np.uint8), self.locate(
            values
        )
        bins[rows, self.feature[threshold_ids]] = (
            threshold_ids + 1 - self.starts[self.feature[threshold_ids]]
        )
        return bins

    def sums_above(self, histogram: np.ndarray) -> np.ndarray:
        """Convert per-bin sums on the last axis into sums over all values above each threshold."""
        cumulative = histogram.cumsum(axis=-1, dtype=float)
        return (
            cumulative.take(self.starts[self.feature + 1] - 1, axis=-1)
            - cumulative
            + histogram
        )


def count_keys(keys: np.ndarray) -> Aggregates:
    """Return the sorted distinct values of the non-negative ``keys`` and their counts."""
    sorted_keys = np.sort(keys, axis=None)
    run_starts = find_run_starts(sorted_keys)
    return sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys))


def merge_counts(left: Aggregates, right: Aggregates) -> Aggregates:
    """Merge two ``count_keys`` results, summing the counts by key."""
    keys, counts = map(np.concatenate, zip(left, right))
    order = np.argsort(keys, stable=True)
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )


def find_thresholds(n_bins: int) -> Generator[ScanRequest, Aggregates, SplitThresholds]:
    """Compute thresholds for at most ``n_bins`` bins per feature in a single scan.

    The minimum value, usually zero, gets its own bin. The remaining values get one bin each for
    low-cardinality features, and approximately equal-frequency bins otherwise.
    """
    keys, counts = yield ScanRequest(_count_grid_points, merge_counts)
    features = keys >> _GRID_BITS
    points = keys % 2**_GRID_BITS - 2 ** (_GRID_BITS - 1)
    first_idx = find_run_starts(features)
    n_distinct = np.diff(first_idx, append=len(keys))
    last_idx = first_idx + n_distinct - 1
    cum_counts = counts.cumsum() - counts.cumsum()[first_idx][features]
    quantile_bins = (
        cum_counts * (n_bins - 1) // np.maximum(cum_counts[last_idx], 1)[features]
    )
    is_threshold = (np.diff(quantile_bins, prepend=0) > 0) | (
        n_distinct[features] <= n_bins
    )
    is_threshold[last_idx], is_threshold[first_idx] = False, True
    upper_points = np.roll(points, -1) - 1
    upper_points[last_idx] = points[last_idx]
    midpoints = _grid_values(points) / 2 + _grid_values(upper_points) / 2
    starts = features[is_threshold].searchsorted(range(len(first_idx) + 1))
    return SplitThresholds(features[is_threshold], midpoints[is_threshold], starts)


def _count_grid_points(values: np.ndarray, _targets: np.ndarray) -> Aggregates:
    """Round values up to the quantization grid and count each (feature, grid point) pair.

    Relies on the bit patterns of non-negative doubles sorting in the same order as their values.
    """
    signed_bits = np.abs(values, dtype=float).view(np.int64) * np.where(
        values < 0, -1, 1
    )
    points = 2 ** (_GRID_BITS - 1) - (-signed_bits >> _DROPPED_BITS)
    return count_keys((np.arange(values.shape[1]) << _GRID_BITS) + points)


def _grid_values(points: np.ndarray) -> np.ndarray:
    return np.sign(points) * (np.abs(points) << _DROPPED_BITS).view(float)


def round_to_fixed_point(values: np.ndarray, fraction_bits: int = 24) -> np.ndarray:
    """Round to fixed-point precision so that sums do not depend on summation order."""
    return np.rint(values * 2.0**fraction_bits) / 2.0**fraction_bits


def gini_purity(class_weights: np.ndarray) -> np.ndarray:
    """Return total weight minus weighted Gini impurity, with classes along the first axis."""
    return (class_weights**2).sum(axis=0) / np.maximum(class_weights.sum(axis=0), 1e-12)
