"""Multilayer perceptron with one ReLU hidden layer and L2 regularisation, which Spark ML lacks."""

from __future__ import annotations

from collections.abc import Generator
from functools import partial

import numpy as np

from taxaforge.learning.blocks import DatasetMetadata
from taxaforge.learning.linear import feature_sums, log_loss, log_probabilities
from taxaforge.learning.models import State
from taxaforge.learning.scans import ScanRequest, Aggregates, TrainingLoop
from taxaforge.learning.solvers import quasi_newton
from taxaforge.learning.totals import IterativeLearner


def _forward_layer(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Apply a dense layer (one row per unit, bias last) to inputs with one column per sample."""
    outputs = layer[:, :-1] @ inputs
    outputs += layer[:, -1:]
    return outputs


def _layer_gradient(derivatives: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([derivatives @ inputs.T, derivatives.sum(axis=1)])


def loss_and_gradients(
    hidden: np.ndarray, output: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> Aggregates:
    """Return the summed log loss and its gradients for the hidden and output layers."""
    activations = _forward_layer(hidden, values.T)
    np.maximum(activations, 0, out=activations)
    loss, output_delta = log_loss(
        len(output), _forward_layer(output, activations), targets
    )
    output_grad = _layer_gradient(output_delta, activations)
    is_active = activations > 0
    hidden_delta = np.matmul(output[:, :-1].T, output_delta, out=activations)
    hidden_delta *= is_active
    return loss, _layer_gradient(hidden_delta, values.T), output_grad


def _train(
    shape: DatasetMetadata,
    penalty: float,
    hidden_units: int = 100,
    max_passes: int = 80,
    seed: int = 0,
) -> TrainingLoop:
    """Optimise the summed log loss plus ``penalty`` times half the squared non-bias weights."""
    sums, _ = yield ScanRequest(feature_sums)
    means = sums / shape.n_samples
    rng = np.random.default_rng(seed)
    layer_sizes = [(hidden_units, shape.width + 1), (shape.n_classes, hidden_units + 1)]
    is_weight = np.concatenate(
        [np.indices(size)[1] < size[1] - 1 for size in layer_sizes], axis=None
    )
    initial_layers = [
        rng.normal(0, np.sqrt(2 / sum(size)), size) for size in layer_sizes
    ]
    initial_params = np.concatenate(initial_layers, axis=None) * is_weight

    def unpack_layers(point: np.ndarray) -> list[np.ndarray]:
        """Convert a solver point to layer matrices for the uncentred features.

        The solver optimises over centred features, which takes far fewer scans.
        """
        hidden, output = map(
            np.reshape,
            np.split(initial_params + point, [initial_layers[0].size]),
            layer_sizes,
        )
        hidden[:, -1] -= hidden[:, :-1] @ means
        return [hidden, output]

    def evaluate(point: np.ndarray) -> Generator:
        loss, hidden_grad, output_grad = yield ScanRequest(
            partial(loss_and_gradients, *unpack_layers(point))
        )
        hidden_grad[:, :-1] -= hidden_grad[:, -1:] * means
        weights = (initial_params + point) * is_weight
        gradient = (
            np.concatenate([hidden_grad, output_grad], axis=None) + penalty * weights
        )
        objective = loss + penalty * weights @ weights / 2
        return objective / shape.n_samples, gradient / shape.n_samples

    point, converged = yield from quasi_newton(
        evaluate, np.zeros(len(initial_params)), max_passes, 1e-6
    )
    return dict(zip(("hidden", "output"), unpack_layers(point)), converged=converged)


def _predict_probabilities(state: State, values: np.ndarray) -> np.ndarray:
    logits = _forward_layer(
        state["output"], np.maximum(_forward_layer(state["hidden"], values.T), 0)
    )
    return np.exp(log_probabilities(logits, len(logits))).T


REGULARISED_MLP = IterativeLearner(_train, _predict_probabilities, fits_per_pass=64)
