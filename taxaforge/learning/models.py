"""Learner interfaces for hyperparameter search, and fitted models stored as matrices."""

from __future__ import annotations

import time
import warnings
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.learning.blocks import Block, BlockedDatasets, DatasetMetadata
from taxaforge.learning.candidates import TRIAL_KEY, Trial
from taxaforge.learning.predictions import (
    TrialOutcome,
    aggregate_votes,
    by_view,
    to_prediction_batches,
    prediction_schema,
    rows_to_predict,
)
from taxaforge.operators.joins import LookupTable
from taxaforge.sources.sinks import OutputFolder
from taxaforge.workspace import checkpoint_and_measure

State = dict[str, np.ndarray]
Scorer = Callable[[State, np.ndarray], np.ndarray]

CANDIDATE_KEY = ["dataset", "candidate_no"]
# One row per model or model part. Matrices are serialised as row-major little-endian doubles.
# A part with a ``branch_no`` scores only the samples that another part routes to that branch.
STATE_SCHEMA = (
    "dataset string, candidate_no int, outer_fold int, inner_fold int, class_names array<string>, "
    "state array<struct<name: string, height: bigint, numbers: binary>>, fit_seconds double, "
    "converged boolean, weights array<array<double>>, intercepts array<double>, "
    "importances array<double>, branch_no bigint"
)
WEIGHT_SCHEMA = (
    "dataset string, candidate_no int, label string, column_no int, weight double"
)
_MATRIX_TYPE = pa.struct(
    [("name", pa.string()), ("height", pa.int64()), ("numbers", pa.binary())]
)


class FitResult(NamedTuple):
    """A fitted model or model part, with the CPU time spent fitting it."""

    shape: DatasetMetadata
    trial: Trial
    state: State
    seconds: float


class ConvergenceWarning(UserWarning):
    """Issued when a solver reaches ``max_passes`` before meeting its tolerance."""


def checkpoint_and_warn(df: DataFrame) -> DataFrame:
    """Checkpoint models or their predictions, and warn if any fit did not converge."""
    checkpointed_df, metrics = checkpoint_and_measure(
        df, n_stopped=F.count_if(~F.col("converged"))
    )
    if metrics["n_stopped"]:
        warnings.warn(
            "some fits did not converge; raise max_passes", ConvergenceWarning, 2
        )
    return checkpointed_df


class Models(ABC):
    """A learner's fitted models, one per dataset and trial."""

    @abstractmethod
    def predict(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        """Return each trial's predictions for its samples in ``data``, in ``prediction_schema``."""

    @abstractmethod
    def save(self, folder: OutputFolder, choices: DataFrame) -> None:
        """Save the models whose dataset and candidate appear in ``choices``."""

    def weights(self) -> DataFrame | None:
        """Return per-label coefficients and importances (null label) in ``WEIGHT_SCHEMA``."""
        return None


class Learner(ABC):
    """Base class for classifier training algorithms."""

    # Number of candidates per search batch for large datasets; None puts them all in one batch.
    candidates_at_once: int | None = None

    @abstractmethod
    def fit(self, data: BlockedDatasets, trials: Sequence[Trial]) -> Models:
        """Fit every trial on every dataset in which it has training samples."""

    @abstractmethod
    def load(self, folder: OutputFolder) -> Models:
        """Load the models written by ``Models.save``."""

    def fit_predict(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        """Fit and predict on the same blocks, for callers that do not need the models."""
        return self.fit(data, trials).predict(data, trials, with_scores)


class ArrayLearner(Learner):
    """Base class for learners that produce ``ArrayModels``.

    Large datasets are fitted by scanning their blocks. A small dataset occupies a single block,
    so its fits run as independent tasks with no coordination, however many datasets there are.
    """

    score: Scorer
    # Whether a model may have multiple parts, whose scores are summed as votes.
    has_parts = False

    @abstractmethod
    def fit_by_scans(self, data: BlockedDatasets, trials: Sequence[Trial]) -> DataFrame:
        """Fit models on datasets of any size and return them in ``STATE_SCHEMA``."""

    @abstractmethod
    def parts_in_task(
        self,
        shape: DatasetMetadata,
        values: np.ndarray,
        targets: np.ndarray,
        keys: np.ndarray,
        **params,
    ) -> Iterable[State]:
        """Fit the same model as ``fit_by_scans`` locally, on a single block's training rows."""

    def models(self, states: DataFrame) -> ArrayModels:
        """Wrap a DataFrame in ``STATE_SCHEMA`` as ``ArrayModels``."""
        return ArrayModels(states, self.score, self.has_parts)

    def fit(self, data: BlockedDatasets, trials: Sequence[Trial]) -> ArrayModels:
        sorted_trials = sorted(trials, key=by_view)

        def fit_and_serialise(
            block: Block, task_trials: Sequence[Trial]
        ) -> Iterator[pa.RecordBatch]:
            for fit in self._fit_block(block, task_trials):
                yield from state_table([fit]).to_batches()

        states = data.by_size(
            if_small=lambda small_data: small_data.deal(
                sorted_trials, fit_and_serialise, STATE_SCHEMA
            ),
            if_large=lambda large_data: self.fit_by_scans(large_data, sorted_trials),
        )
        return self.models(checkpoint_and_warn(states))

    def fit_predict(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        sorted_trials = sorted(trials, key=by_view)
        needs_scores = with_scores or self.has_parts

        def fit_predict_block(
            block: Block, task_trials: Sequence[Trial]
        ) -> Iterator[pa.RecordBatch]:
            outcomes = (
                _predict_outcome(
                    block,
                    trial,
                    shape.class_names,
                    self.score,
                    as_matrices(state),
                    seconds,
                )
                for shape, trial, state, seconds in self._fit_block(block, task_trials)
            )
            return to_prediction_batches(
                block, _merge_partial_outcomes(outcomes), needs_scores
            )

        def fit_predict_large(large_data: BlockedDatasets) -> DataFrame:
            return self.models(self.fit_by_scans(large_data, sorted_trials)).by_part(
                large_data, sorted_trials, needs_scores
            )

        schema = prediction_schema(needs_scores)
        predictions = data.by_size(
            lambda small_data: small_data.deal(
                sorted_trials, fit_predict_block, schema
            ),
            fit_predict_large,
        )
        return (
            aggregate_votes(predictions, with_scores) if self.has_parts else predictions
        )

    def load(self, folder: OutputFolder) -> ArrayModels:
        return self.models(folder.read_table("states"))

    def _fit_block(self, block: Block, trials: Sequence[Trial]) -> Iterator[FitResult]:
        for trial in filter(block.shape.trains, trials):
            start_time = time.thread_time()
            shape = block.shape.within(trial.split)
            training_data = *block.training(trial.scaler, trial.split), block.row_keys(
                trial.split
            )
            for state in self.parts_in_task(shape, *training_data, **trial.params):
                yield FitResult(shape, trial, state, time.thread_time() - start_time)
                start_time = time.thread_time()


def as_matrices(state: State) -> State:
    """Convert every state entry to a matrix, the format used for storage and scoring."""
    return {name: np.atleast_2d(array) for name, array in state.items()}


def state_table(fits: Sequence[FitResult]) -> pa.Table:
    """Serialise fitted models to an Arrow table in ``STATE_SCHEMA``."""
    shapes, trials, states, seconds = zip(*fits)

    def serialise_state(state: State) -> list[tuple]:
        matrices = as_matrices(state).items()
        return [
            (name, len(matrix), matrix.astype("<f8").tobytes())
            for name, matrix in matrices
        ]

    def build_optional_column(name: str, data_type: pa.DataType) -> pa.Array:
        return pa.array(
            [state[name].tolist() if name in state else None for state in states],
            data_type,
        )

    return pa.table(
        {
            "dataset": [shape.dataset for shape in shapes],
            **dict(
                zip(TRIAL_KEY, np.array([trial.key for trial in trials], "int32").T)
            ),
            "class_names": [shape.class_names for shape in shapes],
            "state": pa.array(map(serialise_state, states), pa.list_(_MATRIX_TYPE)),
            "fit_seconds": pa.array(seconds, pa.float64()),
            "converged": list(map(_has_converged, states)),
            "weights": build_optional_column(
                "weights", pa.list_(pa.list_(pa.float64()))
            ),
            "intercepts": build_optional_column("intercepts", pa.list_(pa.float64())),
            "importances": build_optional_column("importances", pa.list_(pa.float64())),
            "branch_no": build_optional_column("branch_no", pa.int64()),
        }
    )


@dataclass(frozen=True)
class ArrayModels(Models):
    """Models backed by a DataFrame in ``STATE_SCHEMA``; ``score`` applies one to a feature matrix.

    Reports use a state's ``weights`` or ``importances``, if present.
    """

    states: DataFrame
    score: Scorer
    has_parts: bool = False

    def predict(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        predictions = self.by_part(data, trials, with_scores or self.has_parts)
        return (
            aggregate_votes(predictions, with_scores) if self.has_parts else predictions
        )

    def by_part(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        """Return partial predictions, in which a multi-part model's votes may span several rows."""
        models = self.states.select(
            "dataset", *TRIAL_KEY, "class_names", "fit_seconds", "state"
        )
        process = partial(
            _apply_models,
            self.score,
            {trial.key: trial for trial in trials},
            with_scores,
        )
        return data.scan_with(models, process, prediction_schema(with_scores))

    def save(self, folder: OutputFolder, choices: DataFrame) -> None:
        folder.write_table(
            "states", LookupTable(choices, CANDIDATE_KEY).onto(self.states, "left_semi")
        )

    def weights(self) -> DataFrame:
        # Binary models report a single weight vector, for the class that sorts last.
        n_vectors = F.when(F.size("class_names") == 2, 1).otherwise(
            F.size("class_names")
        )
        class_weights = F.arrays_zip(
            F.slice("class_names", -n_vectors, n_vectors),
            F.slice("weights", -n_vectors, n_vectors),
        )
        coefficients = self.states.select(
            *CANDIDATE_KEY, F.inline(class_weights).alias("label", "row")
        ).select(
            *CANDIDATE_KEY, "label", F.posexplode("row").alias("column_no", "weight")
        )
        normalised_gain = F.try_divide(
            "gain", F.sum("gain").over(Window.partitionBy(*CANDIDATE_KEY))
        )
        importances = (
            self.states.select(
                *CANDIDATE_KEY, F.posexplode("importances").alias("column_no", "gain")
            )
            .groupBy(*CANDIDATE_KEY, "column_no")
            .agg(F.sum("gain").alias("gain"))
            .select(
                *CANDIDATE_KEY,
                "column_no",
                F.coalesce(normalised_gain, F.lit(0.0)).alias("weight"),
            )
        )
        return coefficients.unionByName(importances, allowMissingColumns=True)


def _has_converged(state: State) -> bool:
    return bool(np.all(state.get("converged", True)))


def _apply_models(
    score: Scorer,
    trials: Mapping[tuple, Trial],
    with_scores: bool,
    block: Block,
    models: pa.StructArray,
) -> Iterator[pa.RecordBatch]:
    outcomes = (
        _predict_outcome(
            block,
            trial,
            row["class_names"].as_py(),
            score,
            state,
            row["fit_seconds"].as_py(),
        )
        for trial, state, row in iter_stored_models(trials, models)
    )
    return to_prediction_batches(block, _merge_partial_outcomes(outcomes), with_scores)


def iter_stored_models(
    trials: Mapping[tuple, Trial], models: pa.StructArray
) -> Iterator[tuple[Trial, State, pa.StructScalar]]:
    """Yield ``(trial, state, row)`` for each stored model in ``trials``, grouped by trial."""
    keys = zip(*(models.field(name).to_pylist() for name in TRIAL_KEY))
    matches = [(trials[key], row) for key, row in zip(keys, models) if key in trials]
    for trial, row in sorted(matches, key=lambda pair: (by_view(pair[0]), pair[0].key)):
        yield trial, read_state(row["state"]), row


def read_state(serialised: pa.ListScalar) -> State:
    """Deserialise a ``state`` column value into its matrices."""
    return {
        entry["name"]: np.frombuffer(entry["numbers"], "<f8").reshape(
            entry["height"], -1
        )
        for entry in serialised.as_py()
    }


def _merge_partial_outcomes(outcomes: Iterable[TrialOutcome]) -> Iterator[TrialOutcome]:
    """Merge consecutive outcomes of the same trial by summing their scores and fit times."""

    def merge(left: TrialOutcome, right: TrialOutcome) -> TrialOutcome:
        seconds = left.fit_seconds + right.fit_seconds
        return left._replace(scores=left.scores + right.scores, fit_seconds=seconds)

    return (
        reduce(merge, parts)
        for _, parts in groupby(outcomes, lambda outcome: outcome.trial.key)
    )


def _predict_outcome(
    block: Block,
    trial: Trial,
    class_names: list[str],
    score: Scorer,
    state: State,
    seconds: float,
) -> TrialOutcome:
    rows = rows_to_predict(block, trial)
    scores = score(state, block.scaled(trial.scaler, trial.split)[rows])
    return TrialOutcome(
        trial, rows, class_names, scores, seconds, _has_converged(state)
    )
