"""Naive Bayes classifiers, fitted from per-class feature sums."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np

from taxaforge.learning.linear import log_probabilities
from taxaforge.learning.models import Scorer, State
from taxaforge.learning.scans import Aggregates
from taxaforge.learning.totals import IterativeLearner, one_pass_learner

# Fraction of the largest feature variance added to every variance to keep it nonzero.
VARIANCE_SMOOTHING = 1e-9


def _class_sums(values: np.ndarray, targets: np.ndarray, n_classes: int) -> Aggregates:
    one_hot = (targets == np.arange(n_classes)[:, None]).astype(float)
    return one_hot.sum(axis=1, keepdims=True), one_hot @ values


def _class_moments(
    values: np.ndarray, targets: np.ndarray, n_classes: int
) -> Aggregates:
    counts, sums = _class_sums(values, targets, n_classes)
    means = sums / np.maximum(counts, 1)
    return (
        counts,
        means,
        _class_sums((values - means[targets]) ** 2, targets, n_classes)[1],
    )


def _merge_moments(left: Aggregates, right: Aggregates) -> Aggregates:
    """Merge counts, means and sums of squared deviations (M2).

    Unlike raw sums of squares, M2 avoids catastrophic cancellation.
    """
    (n_left, mean_left, m2_left), (n_right, mean_right, m2_right) = left, right
    delta = mean_right - mean_left
    right_weight = n_right / np.maximum(n_left + n_right, 1)
    m2 = m2_left + m2_right + n_left * right_weight * delta**2
    return n_left + n_right, mean_left + right_weight * delta, m2


def _finalize_gaussian(totals: Aggregates) -> State:
    counts, means, m2 = totals
    priors = counts / counts.sum()
    variances = m2 / counts
    total_var = (
        priors * (variances + (means - (priors * means).sum(axis=0)) ** 2)
    ).sum(axis=0)
    variances += VARIANCE_SMOOTHING * (total_var.max() or 1.0)
    constants = np.log(priors[:, 0]) - np.log(2 * np.pi * variances).sum(axis=1) / 2
    return {"constants": constants, "means": means, "variances": variances}


def _score_gaussian(state: State, values: np.ndarray) -> np.ndarray:
    class_params = zip(state["means"], state["variances"])
    distances = [
        (values - means) ** 2 @ (1 / variances) for means, variances in class_params
    ]
    return state["constants"] - np.column_stack(distances) / 2


def _presence_sums(
    values: np.ndarray, targets: np.ndarray, n_classes: int
) -> Aggregates:
    return _class_sums(values > 0, targets, n_classes)


def _finalize_bernoulli(totals: Aggregates) -> State:
    counts, n_present = totals
    feature_probs = (n_present + 1) / (counts + 2)
    log_absent = np.log1p(-feature_probs)
    constants = np.log(counts[:, 0] / counts.sum()) + log_absent.sum(axis=1)
    return {"constants": constants, "log_terms": np.log(feature_probs) - log_absent}


def _finalize_multinomial(totals: Aggregates) -> State:
    counts, sums = totals
    feature_probs = (sums + 1) / (sums + 1).sum(axis=1, keepdims=True)
    return {
        "constants": np.log(counts[:, 0] / counts.sum()),
        "log_terms": np.log(feature_probs),
    }


def _score_multinomial(state: State, values: np.ndarray) -> np.ndarray:
    return state["constants"] + values @ state["log_terms"].T


def _score_bernoulli(state: State, values: np.ndarray) -> np.ndarray:
    return _score_multinomial(state, values > 0)


def _predict_posteriors(
    log_joint: Scorer, state: State, values: np.ndarray
) -> np.ndarray:
    scores = log_joint(state, values).T
    return np.exp(log_probabilities(scores, len(scores))).T


def with_posteriors(learner: IterativeLearner) -> IterativeLearner:
    """Return a copy of ``learner`` that outputs class probabilities, for ROC curves and log loss."""
    return replace(learner, score=partial(_predict_posteriors, learner.score))


# All three learners score each class by its joint log-likelihood with the sample.
GAUSSIAN = one_pass_learner(
    _class_moments, _finalize_gaussian, _score_gaussian, _merge_moments
)
BERNOULLI = one_pass_learner(_presence_sums, _finalize_bernoulli, _score_bernoulli)
MULTINOMIAL = one_pass_learner(_class_sums, _finalize_multinomial, _score_multinomial)
