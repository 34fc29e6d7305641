"""Multiclass AdaBoost with decision stumps (SAMME; Zhu et al., 2009).

A sample's weight is derived from the stumps that misclassified it. Tasks recompute the weights on
the fly, so no weight column is rewritten and each stump is fitted in a single scan.
"""

from __future__ import annotations

from functools import partial

import numpy as np

from taxaforge.learning.blocks import DatasetMetadata
from taxaforge.learning.models import State
from taxaforge.learning.scans import ScanRequest, Aggregates, TrainingLoop
from taxaforge.learning.totals import IterativeLearner
from taxaforge.learning.trees import (
    SplitThresholds,
    find_thresholds,
    gini_purity,
    round_to_fixed_point,
)

# Tolerance for treating a stump's error as zero or as no better than random guessing.
_EPSILON = 1e-10


def _predict_stumps(stumps: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each stump's predicted class for each sample.

    Each row of ``stumps`` is (feature, threshold, class below, class above, voting weight).
    """
    features, thresholds, class_below, class_above, _ = stumps.T
    return np.where(
        values[:, features.astype(int)] > thresholds, class_above, class_below
    )


def _compute_weight_histograms(
    cuts: SplitThresholds,
    n_classes: int,
    stumps: np.ndarray,
    log_scale: float,
    values: np.ndarray,
    targets: np.ndarray,
) -> Aggregates:
    """Sum the sample weights by class, and by class and bin (highest split threshold exceeded)."""
    is_misclassified = _predict_stumps(stumps, values) != targets[:, None]
    weights = round_to_fixed_point(np.exp(is_misclassified @ stumps[:, -1] - log_scale))
    rows, bin_indices = cuts.locate(values)
    n_cuts = len(cuts.feature)
    histogram = np.bincount(
        targets[rows] * n_cuts + bin_indices, weights[rows], n_classes * n_cuts
    )
    return np.bincount(targets, weights, n_classes), histogram.reshape(
        n_classes, n_cuts
    )


def _train(
    shape: DatasetMetadata, learning_rate: float, n_stumps: int = 50, n_bins: int = 255
) -> TrainingLoop:
    cuts = yield from find_thresholds(n_bins)
    stumps, log_scale = np.empty((0, 5)), 0.0
    while len(stumps) < n_stumps:
        aggregate_fn = partial(
            _compute_weight_histograms, cuts, shape.n_classes, stumps, log_scale
        )
        totals, histogram = yield ScanRequest(aggregate_fn)
        log_scale += np.log(totals.sum() / shape.n_samples)
        above = cuts.sums_above(histogram) / totals.sum()
        below = totals[:, None] / totals.sum() - above
        best = np.argmax(gini_purity(above) + gini_purity(below))
        below, above = below[:, best], above[:, best]

        error = 1 - below.max() - above.max()
        is_perfect = error < _EPSILON
        is_chance_level = error > 1 - 1 / shape.n_classes - _EPSILON
        if is_chance_level and len(stumps):
            break
        odds = (1 - error) / max(error, _EPSILON) * (shape.n_classes - 1)
        weight = 1.0 if is_chance_level else learning_rate * np.log(odds)
        stump = (
            cuts.feature[best],
            cuts.threshold[best],
            below.argmax(),
            above.argmax(),
            weight,
        )
        stumps = np.vstack([stumps, stump])
        if is_perfect or is_chance_level:
            break
    importances = np.bincount(stumps[:, 0].astype(int), stumps[:, -1], shape.width)
    return {
        "stumps": stumps,
        "importances": importances / importances.sum(),
        "n_classes": shape.n_classes,
    }


def _predict_vote_fractions(state: State, values: np.ndarray) -> np.ndarray:
    predictions = _predict_stumps(state["stumps"], values)
    weights = state["stumps"][:, -1]
    votes = [
        (predictions == code) @ weights
        for code in range(int(state["n_classes"].item()))
    ]
    return np.column_stack(votes) / weights.sum()


ADABOOST = IterativeLearner(_train, _predict_vote_fractions, fits_per_pass=128)
