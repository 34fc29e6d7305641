"""Stratified train/test splits for nested cross-validation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPLIT_KEY = ["outer_fold", "inner_fold"]
NO_FOLD = -1


class Fold(NamedTuple):
    """Fold ``number`` (zero-based) when each class is divided into ``count`` contiguous folds."""

    number: int
    count: int

    def bounds(self, class_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fold's start position and length for each class size."""
        base_size, remainder = np.divmod(class_sizes, self.count)
        start = self.number * base_size + np.minimum(self.number, remainder)
        return start, base_size + (self.number < remainder)


@dataclass(frozen=True)
class Split:
    """A split that holds out the ``outer`` fold, then the ``inner`` fold of the remaining samples.

    Both folds are optional. The model is trained on the samples that are left and tested on the
    last fold that was held out.
    """

    outer: Fold | None = None
    inner: Fold | None = None

    @property
    def key(self) -> tuple[int, int]:
        """The values of the ``outer_fold`` and ``inner_fold`` columns."""
        return tuple(
            fold.number if fold else NO_FOLD for fold in (self.outer, self.inner)
        )

    def masks(
        self, positions: np.ndarray, class_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the train and test masks, given each sample's position and class size."""
        train_mask = np.ones(len(positions), bool)
        test_mask = np.zeros(len(positions), bool)
        for fold in filter(None, (self.outer, self.inner)):
            start, length = fold.bounds(class_sizes)
            test_mask = train_mask & (positions >= start) & (positions < start + length)
            train_mask = train_mask & ~test_mask
            positions = np.where(positions >= start, positions - length, positions)
            class_sizes = class_sizes - length
        return train_mask, test_mask

    def training_sizes(self, class_sizes: np.ndarray) -> np.ndarray:
        """Return the number of training samples in each class."""
        for fold in filter(None, (self.outer, self.inner)):
            class_sizes = class_sizes - fold.bounds(class_sizes)[1]
        return class_sizes


ALL_SAMPLES = Split()
HOLDOUT_SPLIT = Split(inner=Fold(0, 5))


def inner_splits(n_folds: int, outer: Fold | None = None) -> list[Split]:
    """Return cross-validation splits over all samples, excluding the ``outer`` fold if given."""
    return [Split(outer, Fold(number, n_folds)) for number in range(n_folds)]


def outer_splits(n_folds: int) -> list[Split]:
    """Return one split per outer fold, with that fold as the test set."""
    return [Split(Fold(number, n_folds)) for number in range(n_folds)]
