"""Solvers that minimise an L1-regularised loss using one scan of the data per step.

They are generators, so the steps of many fits can share a scan. ``evaluate(point)`` yields
the request for that scan and returns the loss and its gradient.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator

import numpy as np

from taxaforge.learning.scans import ScanRequest, Aggregates

ObjectiveFn = Callable[
    [np.ndarray], Generator[ScanRequest, Aggregates, tuple[float, np.ndarray]]
]
# A solver returns its final iterate and whether it met its stopping criterion.
SolverLoop = Generator[ScanRequest, Aggregates, tuple[np.ndarray, bool]]

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4


def quasi_newton(
    evaluate: ObjectiveFn,
    l1: np.ndarray,
    max_passes: int,
    tolerance: float = 1e-8,
    polish: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> SolverLoop:
    """Run orthant-wise L-BFGS (Andrew and Gao, 2007) from zero, with per-entry penalties ``l1``.

    Stops when the predicted decrease in the objective for the next step is below ``tolerance``.
    ``polish`` can refine each trial point without accessing the data.
    """
    point = np.zeros(l1.shape)
    objective, gradient = yield from evaluate(point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_passes - 1):
        pseudo_gradient = np.where(
            point == 0, _soft_threshold(gradient, l1), gradient + l1 * np.sign(point)
        )
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[(l1 > 0) & (point == 0) & (direction * pseudo_gradient >= 0)] = 0
        if -step_size * np.vdot(pseudo_gradient, direction) < tolerance:
            return point, True
        trial_point = point + step_size * direction
        trial_point[(l1 > 0) & (trial_point * point < 0)] = 0
        trial_point = polish(trial_point)
        loss, trial_gradient = yield from evaluate(trial_point)
        trial_objective = loss + np.vdot(l1, np.abs(trial_point))
        step = trial_point - point
        if trial_objective >= objective + SUFFICIENT_DECREASE * min(
            np.vdot(pseudo_gradient, step), 0
        ):
            step_size /= 3
            continue
        gradient_diff = np.where(step == 0, 0, trial_gradient - gradient)
        curvature = np.vdot(step, gradient_diff)
        if curvature > 0:
            history.append((step, gradient_diff, curvature))
        point = trial_point
        objective = trial_objective
        gradient = trial_gradient
        step_size = 1.0
    return point, False


def subgradient_descent(
    evaluate: ObjectiveFn, l1: np.ndarray, max_passes: int
) -> SolverLoop:
    """Run subgradient descent from zero, with a full first step and then a decaying step size.

    Intended for the perceptron loss, which has a degenerate minimum at zero. Steps that are small
    relative to the weights rotate them towards fewer errors while barely shrinking their norm.
    """
    point = np.zeros(l1.shape)
    for iteration in range(max_passes):
        _, gradient = yield from evaluate(point)
        weight_norms = np.linalg.norm(point, axis=1, keepdims=True)
        # Correlated features produce large gradients, so cap each step at half the weight norm.
        gradient_scale = np.maximum(
            2 * np.linalg.norm(gradient, axis=1, keepdims=True), 0.5
        )
        step_size = np.where(
            weight_norms > 0,
            weight_norms / gradient_scale / np.sqrt(iteration + 1),
            1.0,
        )
        point = _soft_threshold(point - step_size * gradient, step_size * l1)
    return point, True


def _soft_threshold(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - thresholds, 0)


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    result, alphas = gradient.copy(), []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(np.vdot(step, result) / curvature)
        result -= alphas[-1] * gradient_diff
    if history:
        _, gradient_diff, curvature = history[-1]
        result *= curvature / np.vdot(gradient_diff, gradient_diff)
    for step, gradient_diff, curvature in history:
        result += (alphas.pop() - np.vdot(gradient_diff, result) / curvature) * step
    return result
