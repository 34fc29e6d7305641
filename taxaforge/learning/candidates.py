"""Scaler, classifier and candidate definitions for model selection."""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import TYPE_CHECKING, Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from taxaforge.learning.splits import SPLIT_KEY, Split

if TYPE_CHECKING:
    from taxaforge.learning.models import Learner
    from taxaforge.operators.distribution import ValueCounts

TRIAL_KEY = ["candidate_no", *SPLIT_KEY]


class ScalerStatistics(NamedTuple):
    """The statistics a scaler needs. ``fit`` returns a ``parameters`` array for each feature."""

    name: str
    fit: Callable[[ValueCounts], DataFrame]


@dataclass(frozen=True)
class Scaler:
    """A feature scaler whose ``apply`` transforms a samples-by-features matrix.

    If the scaler has ``statistics``, ``apply`` also receives their parameters, one array per
    feature, fitted on the training samples only.
    """

    name: str
    apply: Callable[..., np.ndarray]
    statistics: ScalerStatistics | None = None


@dataclass(frozen=True)
class Classifier:
    """A ``learner`` with its ``params`` and its hyperparameter search ``grid``."""

    name: str
    learner: Learner
    params: Mapping[str, Any] = field(default_factory=dict)
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    needs_scaling: bool = True

    def with_params(self, **params: Any) -> Classifier:
        return replace(self, params={**self.params, **params})

    def variants(self) -> list[Classifier]:
        """Return one classifier for each parameter combination in the grid."""
        combinations = itertools.product(*self.grid.values())
        return [
            self.with_params(**dict(zip(self.grid, values))) for values in combinations
        ]


class Candidate(NamedTuple):
    """A numbered scaler and classifier pair in a search. Ties go to the lower number."""

    number: int
    scaler: Scaler
    classifier: Classifier

    def describe(self) -> tuple[int, str, str, str]:
        """Return the ``candidate_no``, ``scaler``, ``classifier`` and ``params`` column values."""
        params = json.dumps(dict(self.classifier.params), sort_keys=True)
        return self.number, self.scaler.name, self.classifier.name, params


class Trial(NamedTuple):
    """A candidate run on one split. Predicts the test set, or all samples if ``predicts_all``."""

    candidate: Candidate
    split: Split
    predicts_all: bool = False

    @property
    def key(self) -> tuple[int, int, int]:
        """The values of the ``TRIAL_KEY`` columns."""
        return self.candidate.number, *self.split.key

    @property
    def scaler(self) -> Scaler:
        return self.candidate.scaler

    @property
    def params(self) -> Mapping[str, Any]:
        return self.candidate.classifier.params


def expand_candidates(
    scalers: Sequence[Scaler], classifiers: Iterable[Classifier], search: bool = False
) -> list[Candidate]:
    """Pair every classifier with every scaler, expanding parameter grids if ``search`` is set.

    Classifiers that need no scaling, such as trees, are paired with the identity scaler only.
    """
    pairs = [
        (scaler, variant)
        for classifier in classifiers
        for variant in (classifier.variants() if search else [classifier])
        for scaler in (scalers if classifier.needs_scaling else [IDENTITY])
    ]
    return [Candidate(number, *pair) for number, pair in enumerate(pairs)]


IDENTITY = Scaler("identity", np.asarray)
