"""A binary linear-chain conditional random field (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# The names of the active features for each item in a sequence.
Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """A fitted linear-chain CRF.

    ``weights`` holds the feature weights for label 1, and ``transitions[a][b]`` is the score of a
    transition from label ``a`` to label ``b``.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Features, Sequence[int]]],
        l2_penalty: float = 1.0,
        n_steps: int = 120,
    ) -> ChainCrf:
        """Fit the model by maximising the L2-regularised log-likelihood with Rprop."""
        chains = LabelledChains(examples)
        params = np.zeros(len(chains.names) + 4)
        step_sizes = np.full(len(params), 0.1)
        prev_sign = np.zeros(len(params))
        for _ in range(n_steps):
            grad_sign = np.sign(chains.gradient(params) - l2_penalty * params)
            agreement = grad_sign * prev_sign
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
            )
            prev_sign = np.where(agreement < 0, 0, grad_sign)
            params += step_sizes * prev_sign
        return cls(
            dict(zip(chains.names, params.tolist())), params[-4:].reshape(2, 2).tolist()
        )

    def decode(self, features: Features) -> list[int]:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = score_1 = 0.0
        backpointers = []
        for position, names in enumerate(features):
            if position:
                paths_to_0 = score_0 + trans_00, score_1 + trans_10
                paths_to_1 = score_0 + trans_01, score_1 + trans_11
                backpointers.append(
                    (paths_to_0[1] > paths_to_0[0], paths_to_1[1] > paths_to_1[0])
                )
                score_0 = max(paths_to_0)
                score_1 = max(paths_to_1)
            score_1 += sum(self.weights.get(name, 0.0) for name in names)
        labels = [int(score_1 > score_0)] if features else []
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


class LabelledChains:
    """Training sequences, concatenated so that each time step is vectorised across all of them."""

    def __init__(self, examples: Sequence[tuple[Features, Sequence[int]]]):
        items = [sorted(names) for features, _ in examples for names in features]
        if not items:
            raise ValueError("there is nothing to learn from")
        names, self.features = np.unique(np.concatenate(items), return_inverse=True)
        self.names = names.tolist()
        self.owners = np.repeat(np.arange(len(items)), [len(item) for item in items])
        self.labels = np.concatenate([labels for _, labels in examples]).astype(int)
        positions = np.concatenate([np.arange(len(labels)) for _, labels in examples])
        self.following = np.flatnonzero(positions)
        # Item indices grouped by time step, starting from the second item of each sequence.
        self.steps = np.split(np.argsort(positions), np.cumsum(np.bincount(positions)))[
            1:-1
        ]

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient using the forward-backward algorithm.

        Returns observed minus expected counts for the features, followed by the four transitions.
        """
        scores = np.bincount(self.owners, params[self.features], len(self.labels))
        probs = (1 + np.tanh(np.clip(scores, -30, 30) / 2)) / 2
        emissions = np.column_stack([1 - probs, probs])
        transitions = np.exp(params[-4:]).reshape(2, 2)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for idx in self.steps:
            forward[idx] = _normalise_rows(
                forward[idx - 1] @ transitions * emissions[idx]
            )
        for idx in reversed(self.steps):
            backward[idx - 1] = _normalise_rows(
                (emissions[idx] * backward[idx]) @ transitions.T
            )
        residuals = self.labels - _normalise_rows(forward * backward)[:, 1]
        idx = self.following
        pairwise = (
            forward[idx - 1, :, None]
            * transitions
            * (emissions[idx] * backward[idx])[:, None, :]
        )
        observed = np.bincount(2 * self.labels[idx - 1] + self.labels[idx], minlength=4)
        expected = _normalise_rows(pairwise.reshape(-1, 4)).sum(axis=0)
        return np.append(
            np.bincount(self.features, residuals[self.owners]), observed - expected
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
