"""Linear classifiers: logistic regression, linear SVM and five one-vs-rest losses.

Spark ML has no squared hinge, Huber or perceptron loss, and it fits one model at a time. This
module computes the gradients for all folds, scalers and penalties in the same scan.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from dataclasses import dataclass
from functools import partial

import numpy as np

from taxaforge.learning.blocks import DatasetMetadata
from taxaforge.learning.models import State
from taxaforge.learning.scans import ScanRequest, Aggregates, TrainingLoop
from taxaforge.learning.solvers import quasi_newton, subgradient_descent
from taxaforge.learning.totals import IterativeLearner

# Elastic net mixing ratio, and the per-sample regularisation strength used with MARGIN_LOSSES.
L1_RATIO = 0.15
ALPHA = 1e-4

Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def n_margins(n_classes: int) -> int:
    """Return the number of margins. Binary problems need only the second class's margin."""
    return 1 if n_classes == 2 else n_classes


def log_probabilities(margins: np.ndarray, n_classes: int) -> np.ndarray:
    """Apply log-softmax to ``(n_margins, n_samples)`` margins, returning one row per class."""
    if len(margins) < n_classes:
        margins = np.vstack([np.zeros(margins.shape), margins])
    shifted = margins - margins.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def log_loss(
    n_classes: int, margins: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the summed log loss and its gradient with respect to the margins."""
    log_probs = log_probabilities(margins, n_classes)
    target_indices = targets, np.arange(len(targets))
    residuals = np.exp(log_probs)
    residuals[target_indices] -= 1
    return -log_probs[target_indices].sum(), residuals[-len(margins) :]


def _hinge_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(1 - agreement, 0), -1.0 * (agreement < 1)


def _log_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    losses = np.logaddexp(0, -agreement)
    return losses, np.expm1(-losses)


def _modified_huber_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slack = np.clip(1 - agreement, 0, 2)
    return np.where(agreement < -1, -4 * agreement, slack**2), -2 * slack


def _squared_hinge_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slack = np.maximum(1 - agreement, 0)
    return slack**2, -2 * slack


def _perceptron_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(-agreement, 0), -1.0 * (agreement <= 0)


# Each function returns the loss and its derivative at ``agreement``: the margin times the +1/-1 label.
MARGIN_LOSSES = {
    "hinge": _hinge_loss,
    "log": _log_loss,
    "modified_huber": _modified_huber_loss,
    "squared_hinge": _squared_hinge_loss,
    "perceptron": _perceptron_loss,
}


def _one_vs_rest_loss(
    name: str, margins: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    signs = np.where(targets == np.arange(len(margins))[:, None], 1.0, -1.0)
    losses, derivatives = MARGIN_LOSSES[name](signs * margins)
    return losses.sum(), signs * derivatives


def feature_sums(values: np.ndarray, _targets: np.ndarray) -> Aggregates:
    """Return the sum and the sum of squares of each feature."""
    return values.sum(axis=0), (values * values).sum(axis=0)


def _loss_and_gradient(
    loss: Loss, model: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> Aggregates:
    total_loss, derivatives = loss(model[:, :-1] @ values.T + model[:, -1:], targets)
    return float(total_loss), np.column_stack(
        [derivatives @ values, derivatives.sum(axis=1)]
    )


@dataclass(frozen=True)
class _Objective:
    """Mean ``loss`` plus a per-feature L2 penalty, whose last entry applies to the intercept.

    Solvers optimise over centred, rescaled features, which takes far fewer scans. This is only a
    reparameterisation: penalties still apply to the weights of the original features.
    """

    shape: DatasetMetadata
    loss: Loss
    l2: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def prepare(cls, shape: DatasetMetadata, loss: Loss, l2: np.ndarray) -> Generator:
        sums, sums_of_squares = yield ScanRequest(feature_sums)
        means = sums / shape.n_samples
        variances = np.maximum(sums_of_squares / shape.n_samples - means**2, 0)
        return cls(shape, loss, l2, means, np.sqrt(np.append(variances, 1) + l2))

    def l1_penalties(self, l1: np.ndarray, n_rows: int) -> np.ndarray:
        return np.tile(l1 / self.scales, (n_rows, 1))

    def model_at(self, point: np.ndarray) -> np.ndarray:
        model = point / self.scales
        model[:, -1] -= model[:, :-1] @ self.means
        return model

    def evaluate(self, point: np.ndarray) -> Generator:
        model = self.model_at(point)
        total_loss, gradient = yield ScanRequest(
            partial(_loss_and_gradient, self.loss, model)
        )
        gradient = gradient / self.shape.n_samples + self.l2 * model
        gradient[:, :-1] -= gradient[:, -1:] * self.means
        penalty = np.vdot(self.l2 * model, model) / 2
        return total_loss / self.shape.n_samples + penalty, gradient / self.scales

    def state_at(self, point: np.ndarray, converged: bool) -> State:
        model = self.model_at(point)
        metadata = {"n_classes": self.shape.n_classes, "converged": converged}
        return {"weights": model[:, :-1], "intercepts": model[:, -1], **metadata}


def _elastic_net_penalties(
    n_features: int, strength: float
) -> tuple[np.ndarray, np.ndarray]:
    per_weight = np.append(np.full(n_features, strength), 0)
    return L1_RATIO * per_weight, (1 - L1_RATIO) * per_weight


def _shift_to_min_penalty(scales: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Shift each feature's weights equally across classes to minimise the elastic net penalty.

    The shift does not change the probabilities, so gradient steps make little progress in that
    direction. The optimal shift is a median (Li and Osher, 2009).
    """
    offsets = (
        np.linspace(-1, 1, len(point) + 1)[:, None]
        * (L1_RATIO / (1 - L1_RATIO))
        * scales
    )
    return (
        point
        - np.sort(np.vstack([point, point.mean(axis=0) + offsets]), axis=0)[len(point)]
    )


def _train_logistic(
    shape: DatasetMetadata, c: float, max_passes: int = 200
) -> TrainingLoop:
    """Minimise ``c`` times the summed multinomial log loss plus an elastic net penalty."""
    l1, l2 = _elastic_net_penalties(shape.width, 1 / (c * shape.n_samples))
    objective = yield from _Objective.prepare(
        shape, partial(log_loss, shape.n_classes), l2
    )
    penalties = objective.l1_penalties(l1, n_margins(shape.n_classes))
    refine = (
        partial(_shift_to_min_penalty, objective.scales)
        if shape.n_classes > 2
        else np.asarray
    )
    solution = yield from quasi_newton(
        objective.evaluate, penalties, max_passes, polish=refine
    )
    return objective.state_at(*solution)


def _train_svm(shape: DatasetMetadata, c: float, max_passes: int = 500) -> TrainingLoop:
    """Minimise ``c`` times the summed squared hinge loss plus half the sum of squared weights."""
    l2 = np.full(shape.width + 1, 1 / (c * shape.n_samples))
    objective = yield from _Objective.prepare(
        shape, partial(_one_vs_rest_loss, "squared_hinge"), l2
    )
    zero_l1 = np.zeros((shape.n_classes, shape.width + 1))
    # Margins are unbounded, so they are more sensitive to early stopping than probabilities are.
    solution = yield from quasi_newton(
        objective.evaluate, zero_l1, max_passes, tolerance=5e-10
    )
    return objective.state_at(*solution)


def _train_with_loss(
    shape: DatasetMetadata, loss: str, max_passes: int = 30
) -> TrainingLoop:
    """Optimise the mean of a loss from ``MARGIN_LOSSES`` plus a small elastic net penalty."""
    l1, l2 = _elastic_net_penalties(shape.width, ALPHA)
    objective = yield from _Objective.prepare(
        shape, partial(_one_vs_rest_loss, loss), l2
    )
    solver = subgradient_descent if loss == "perceptron" else quasi_newton
    penalties = objective.l1_penalties(l1, shape.n_classes)
    return objective.state_at(
        *(yield from solver(objective.evaluate, penalties, max_passes))
    )


def _predict_margins(state: State, values: np.ndarray) -> np.ndarray:
    return values @ state["weights"].T + state["intercepts"]


def _predict_probabilities(state: State, values: np.ndarray) -> np.ndarray:
    return np.exp(
        log_probabilities(_predict_margins(state, values).T, state["n_classes"].item())
    ).T


LOGISTIC = IterativeLearner(_train_logistic, _predict_probabilities)
LINEAR_SVM = IterativeLearner(_train_svm, _predict_margins)
LINEAR_WITH_LOSS = IterativeLearner(_train_with_loss, _predict_margins)
