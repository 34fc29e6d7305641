"""Multiclass gradient-boosted trees, trained on gradient histograms of the log loss.

Spark ML supports only binary boosting and fits one model at a time. Here one scan processes a tree
level for all classes, folds and candidates. Stages are trained sequentially. After a split, only
the smaller child's histogram is computed; its sibling's is derived by subtraction from the parent.
"""

from __future__ import annotations

import heapq
from collections.abc import Generator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from taxaforge.learning.blocks import DatasetMetadata
from taxaforge.learning.linear import log_probabilities, n_margins
from taxaforge.learning.models import State
from taxaforge.learning.scans import ScanRequest, Aggregates, TrainingLoop, UpdateFn
from taxaforge.learning.totals import IterativeLearner
from taxaforge.learning.trees import (
    NUMBERS_PER_REQUEST,
    SplitThresholds,
    Forest,
    RoutingTable,
    find_thresholds,
    concat_states,
    round_to_fixed_point,
)

MIN_GAIN = 1e-6


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. A child's weight is the sum of its samples' hessians.

    With ``max_leaves`` set, the resulting trees match those of best-first (leaf-wise) growth.
    """

    max_depth: int
    learning_rate: float = 0.1
    n_stages: int = 100
    max_leaves: int | None = None
    min_leaf_samples: int = 1
    min_child_weight: float = 1e-3
    l2: float = 1e-3
    n_bins: int = 16

    def can_hold(self, sums: np.ndarray, n_leaves: int) -> np.ndarray:
        """Return whether each node has enough weight and samples for ``n_leaves`` leaves."""
        has_weight = sums[1] >= n_leaves * self.min_child_weight
        return has_weight & (sums[2] >= n_leaves * self.min_leaf_samples)


class _BlockCache(NamedTuple):
    """A block's cached margins, cell count per row, and histogram column per cell in row order.

    Every row has an extra cell in the last column, so that column accumulates the totals.
    """

    margins: np.ndarray
    n_cells: np.ndarray
    columns: np.ndarray


class _SplitCandidate(NamedTuple):
    """A leaf's best split, with the gradient, hessian and count sums above the threshold."""

    cut_no: int
    above: np.ndarray
    histogram: np.ndarray


def _init_cache(
    cuts: SplitThresholds, n_outputs: int, values: np.ndarray, _memo: None
) -> _BlockCache:
    rows, cut_indices = cuts.locate(values)
    rows = np.append(rows, np.arange(len(values)))
    columns = np.append(cut_indices, np.full(len(values), len(cuts.feature)))
    return _BlockCache(
        np.zeros((n_outputs, len(values))),
        np.bincount(rows),
        columns[np.argsort(rows, stable=True)].astype(
            np.min_scalar_type(len(cuts.feature))
        ),
    )


def _update_margins(
    routes: RoutingTable, steps: np.ndarray, values: np.ndarray, memo: _BlockCache
) -> _BlockCache:
    leaves = routes.leaves(np.arange(len(memo.margins)), values)
    return memo._replace(margins=memo.margins + steps[leaves])


def _compute_histograms(
    routes: RoutingTable,
    examined: np.ndarray,
    n_classes: int,
    values: np.ndarray,
    targets: np.ndarray,
    memo: _BlockCache,
) -> Aggregates:
    """Sum gradients, hessians and sample counts per examined leaf and histogram column."""
    n_outputs = len(memo.margins)
    n_columns = int(memo.columns[-1]) + 1
    probs = np.exp(log_probabilities(memo.margins, n_classes))[-n_outputs:]
    gradients = round_to_fixed_point(
        probs - (targets == np.arange(n_classes)[-n_outputs:, None])
    )
    # With one tree per class, all trees update the same probabilities, so shrink each tree's step.
    hessians = round_to_fixed_point(
        probs * (1 - probs) * n_outputs / max(n_outputs - 1, 1)
    )
    if len(routes.left) == n_outputs:
        return (_compute_root_histograms(gradients, hessians, memo),)
    offsets = np.full(len(routes.left), -1)
    offsets[examined] = np.arange(len(examined)) * n_columns
    offsets = offsets[routes.leaves(np.arange(n_outputs), values)]
    active = np.flatnonzero(offsets >= 0)
    lengths = memo.n_cells[active % len(values)]
    ends = memo.n_cells.cumsum()[active % len(values)]
    cell_rows = np.arange(len(active)).repeat(lengths)
    cells = (ends - lengths.cumsum()).take(cell_rows) + np.arange(len(cell_rows))
    flat_indices = offsets.take(active).take(cell_rows) + memo.columns.take(cells)
    weights = (stat.take(active).take(cell_rows) for stat in (gradients, hessians))
    sums = [
        np.bincount(flat_indices, w, len(examined) * n_columns)
        for w in (*weights, None)
    ]
    return (np.array(sums, float).reshape(3, len(examined), n_columns),)


def _compute_root_histograms(
    gradients: np.ndarray, hessians: np.ndarray, memo: _BlockCache
) -> np.ndarray:
    """Compute the root histograms, sharing cells and counts since every root contains all rows."""
    rows = np.arange(len(memo.n_cells)).repeat(memo.n_cells)
    columns = memo.columns.astype(int)
    sums = [np.bincount(columns, stat.take(rows)) for stat in (*gradients, *hessians)]
    return np.reshape(
        sums + [np.bincount(columns)] * len(gradients), (3, len(gradients), -1)
    )


def _find_best_splits(
    config: BoostingParams, cuts: SplitThresholds, histograms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf's best threshold index, its gain, and the sums above that threshold."""

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    parents = histograms[:, :, -1]
    above = cuts.sums_above(histograms[:, :, :-1])
    below = parents[:, :, None] - above
    is_valid = config.can_hold(above, 1) & config.can_hold(below, 1)
    scores = np.where(is_valid, leaf_score(above) + leaf_score(below), -np.inf)
    best = np.arange(len(scores)), scores.argmax(axis=1)
    return best[1], scores[best] - leaf_score(parents), above[:, *best]


def _select_best_first_nodes(
    forest: Forest, gains: dict[int, float], max_leaves: int
) -> list[int]:
    """Return the nodes that best-first growth would split in each tree, given the known gains.

    Splitting them all at once costs one scan per level instead of one per leaf. Some splits are
    later displaced by higher-gain splits found deeper in the tree, and are then pruned.
    """
    selected = []
    for root in forest.roots.tolist():
        heap = [(0.0, root)] * (root in gains)
        limit = len(selected) + max_leaves - 1
        while heap and len(selected) < limit:
            selected.append(node := heapq.heappop(heap)[1])
            if (left := int(forest.left[node])) != node:
                for child in gains.keys() & (left, left + 1):
                    heapq.heappush(heap, (-gains[child], child))
    return selected


def _grow_stage(
    config: BoostingParams,
    cuts: SplitThresholds,
    shape: DatasetMetadata,
    update: UpdateFn,
) -> Generator[ScanRequest, Aggregates, Forest]:
    """Grow one tree per margin, applying ``update`` to refresh the cached margins first."""
    forest = Forest(shape.width, 3, np.arange(n_margins(shape.n_classes)))
    leaves_per_scan = max(1, NUMBERS_PER_REQUEST // (3 * len(cuts.feature)))
    gains: dict[int, float] = {}
    pending_splits: dict[int, _SplitCandidate] = {}

    def make_histogram_fn(leaves: np.ndarray) -> partial:
        return partial(_compute_histograms, forest.routes, leaves, shape.n_classes)

    def queue_splits(leaves: np.ndarray, histograms: np.ndarray) -> None:
        cut_indices, best_gains, above = _find_best_splits(config, cuts, histograms)
        for i in np.flatnonzero(best_gains > MIN_GAIN):
            gains[leaf := int(leaves[i])] = float(best_gains[i])
            pending_splits[leaf] = _SplitCandidate(
                cut_indices[i], above[:, i], histograms[:, i]
            )

    (histograms,) = yield ScanRequest(
        make_histogram_fn(forest.roots), update=update, only_compares=True
    )
    forest.sums[:] = histograms[:, :, -1].T
    queue_splits(forest.roots, histograms)
    while True:
        selected = (
            _select_best_first_nodes(forest, gains, config.max_leaves)
            if config.max_leaves
            else [*gains]
        )
        # Split the newest leaves first to bound the number of pending histograms in memory.
        parents = [leaf for leaf in selected if leaf in pending_splits][
            -leaves_per_scan:
        ]
        if not parents:
            forest.unsplit(np.setdiff1d(np.arange(len(forest.left)), selected))
            return forest
        cut_indices, above, parent_hists = map(
            np.array, zip(*map(pending_splits.pop, parents))
        )
        features = cuts.feature[cut_indices]
        thresholds = cuts.threshold[cut_indices]
        left = forest.split(
            np.array(parents), features, thresholds, list(map(gains.get, parents))
        )
        forest.sums[left], forest.sums[left + 1] = forest.sums[parents] - above, above

        can_split = (forest.depth < config.max_depth) & config.can_hold(
            forest.sums.T, 2
        )
        can_grow = can_split[left] | can_split[left + 1]
        if len(left := left[can_grow]):
            right_is_smaller = forest.sums[left + 1, 2] < forest.sums[left, 2]
            (histograms,) = yield ScanRequest(
                make_histogram_fn(left + right_is_smaller), only_compares=True
            )
            child_hists = np.hstack(
                [histograms, parent_hists[can_grow].swapaxes(0, 1) - histograms]
            )
            queue_splits(
                np.append(left + right_is_smaller, left + ~right_is_smaller),
                child_hists,
            )


def _train(shape: DatasetMetadata, **params) -> TrainingLoop:
    config, stages = BoostingParams(**params), []
    cuts = yield from find_thresholds(config.n_bins)
    update = partial(_init_cache, cuts, n_margins(shape.n_classes))
    for _ in range(config.n_stages):
        forest = yield from _grow_stage(config, cuts, shape, update)
        gradients, hessians, _ = forest.sums.T
        steps = -config.learning_rate * gradients / (hessians + config.l2)
        stages.append(forest.state(steps))
        update = partial(_update_margins, forest.routes, steps)
    return {**concat_states(stages), "n_classes": shape.n_classes}


def _score(state: State, values: np.ndarray) -> np.ndarray:
    routes, roots = RoutingTable.of_state(state)
    n_classes = int(state["n_classes"].item())
    stages = roots.reshape(-1, n_margins(n_classes))
    margins = sum(
        state["outputs"][0, routes.leaves(stage_roots, values)]
        for stage_roots in stages
    )
    return np.exp(log_probabilities(margins, n_classes)).T


GRADIENT_BOOSTING = IterativeLearner(_train, _score, fits_per_pass=32)
