"""Learners that are fitted using only aggregates over the training rows."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from taxaforge.learning.blocks import BlockedDatasets, DatasetMetadata
from taxaforge.learning.candidates import Trial
from taxaforge.learning.models import (
    STATE_SCHEMA,
    ArrayLearner,
    Scorer,
    State,
    state_table,
)
from taxaforge.learning.scans import (
    MergeFn,
    ScanRequest,
    Aggregates,
    TrainingLoop,
    add_totals,
    train_by_scans,
    train_locally,
)
from taxaforge.workspace import checkpoint_and_union


@dataclass(frozen=True)
class IterativeLearner(ArrayLearner):
    """Fits models with repeated scans, each shared by up to ``fits_per_pass`` fits.

    ``train(shape, **params)`` is a generator that yields scan requests and returns the model.
    Models are checkpointed in batches as they finish, so at most ``2 * fits_per_pass`` are in memory.
    """

    train: Callable[..., TrainingLoop]
    score: Scorer
    fits_per_pass: int = 2048

    def fit_in_task(
        self, shape: DatasetMetadata, values: np.ndarray, targets: np.ndarray, **params
    ) -> State:
        """Fit a model locally on training rows from a single block."""
        return train_locally(self.train(shape, **params), values, targets)

    def parts_in_task(
        self,
        shape: DatasetMetadata,
        values: np.ndarray,
        targets: np.ndarray,
        keys: np.ndarray,
        **params,
    ) -> list[State]:
        return [self.fit_in_task(shape, values, targets, **params)]

    def fit_by_scans(self, data: BlockedDatasets, trials: Sequence[Trial]) -> DataFrame:
        fit_results = train_by_scans(data, trials, self.train, self.fits_per_pass)
        tables = map(state_table, itertools.batched(fit_results, self.fits_per_pass))
        state_dfs = (
            data.spark.createDataFrame(table, STATE_SCHEMA) for table in tables
        )
        return checkpoint_and_union(data.spark, state_dfs, STATE_SCHEMA)


def one_pass_learner(
    measure: Callable[..., Aggregates],
    finish: Callable[[Aggregates], State],
    score: Scorer,
    merge: MergeFn = add_totals,
) -> IterativeLearner:
    """Build a learner that applies ``finish`` to the merged ``measure(values, targets, n_classes)``."""
    return IterativeLearner(partial(_train_one_pass, measure, finish, merge), score)


def _train_one_pass(
    measure: Callable, finish: Callable, merge: MergeFn, shape: DatasetMetadata
) -> TrainingLoop:
    return finish(
        (yield ScanRequest(partial(measure, n_classes=shape.n_classes), merge))
    )
