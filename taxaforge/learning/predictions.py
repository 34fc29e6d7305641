"""Prediction schema and Arrow batch builders shared by all classifiers."""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrow import to_lists
from taxaforge.learning.blocks import Block, BlockedDatasets
from taxaforge.learning.candidates import TRIAL_KEY, Trial

_SAMPLE_SCHEMA = (
    "dataset string, candidate_no int, outer_fold int, inner_fold int, sample_id string, "
    "label string, position bigint, held_out boolean"
)
SAMPLE_COLUMNS = ["dataset", *TRIAL_KEY, "sample_id", "label", "position", "held_out"]
FIT_METADATA_COLUMNS = ["fit_seconds", "converged"]
_TRIALS_PER_BATCH = 64


def prediction_schema(with_scores: bool) -> str:
    """Return the DDL schema for predictions.

    It contains ``SAMPLE_COLUMNS``, ``FIT_METADATA_COLUMNS``, the ``predicted`` label and,
    optionally, per-class ``scores``.
    """
    scores = (
        ", scores array<struct<class_name: string, score: double>>"
        if with_scores
        else ""
    )
    return f"{_SAMPLE_SCHEMA}, fit_seconds double, converged boolean, predicted string{scores}"


def aggregate_votes(partial_predictions: DataFrame, with_scores: bool) -> DataFrame:
    """Aggregate the predictions of a model's parts into one per sample, scored by vote share.

    All parts of a model list the same sorted classes, so their votes are summed element-wise.
    """
    class_names = F.col("class_names")
    votes = F.col("votes")
    zero_votes = F.array_repeat(F.lit(0.0), F.size(class_names))
    aggregated_df = (
        partial_predictions.groupBy(*SAMPLE_COLUMNS)
        .agg(
            F.sum("fit_seconds").alias("fit_seconds"),
            F.lit(True).alias("converged"),
            F.first("scores.class_name").alias("class_names"),
            F.collect_list("scores.score").alias("parts"),
        )
        .withColumn("votes", F.aggregate("parts", zero_votes, _add_arrays))
    )
    predicted = F.get(
        class_names, (F.array_position(votes, F.array_max(votes)) - 1).cast("int")
    )
    vote_shares = F.aggregate(
        votes,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(votes, lambda x: x / total),
    )
    class_scores = F.arrays_zip(
        class_names.alias("class_name"), vote_shares.alias("score")
    ).alias("scores")
    scores = [class_scores] if with_scores else []
    return aggregated_df.select(
        *SAMPLE_COLUMNS, *FIT_METADATA_COLUMNS, predicted.alias("predicted"), *scores
    )


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def build_class_scores(class_names: Column, scores: Column) -> Column:
    """Build the ``scores`` column from parallel arrays of class names and scores."""

    def build_entry(name: Column, index: Column) -> Column:
        return F.struct(name.alias("class_name"), F.get(scores, index).alias("score"))

    return F.transform(class_names, build_entry).alias("scores")


def get_class_score(class_name: Column, scores: str = "scores") -> Column:
    """Return a class's score from a ``scores`` column, or 0 if it was not seen in training."""
    return F.coalesce(
        F.try_element_at(F.map_from_entries(scores), class_name), F.lit(0.0)
    )


def by_view(trial: Trial) -> tuple:
    """Return a sort key that groups trials which read the same scaled values."""
    return trial.scaler.name, trial.split.key


def rows_to_predict(block: Block, trial: Trial) -> np.ndarray:
    """Return the indices of the block's rows that ``trial`` predicts."""
    train_mask, test_mask = block.masks(trial.split)
    return np.flatnonzero(train_mask | test_mask if trial.predicts_all else test_mask)


class TrialOutcome(NamedTuple):
    """A trial's ``scores`` for the given ``rows`` of a block, with one column per class."""

    trial: Trial
    rows: np.ndarray
    class_names: Sequence[str]
    scores: np.ndarray
    fit_seconds: float
    converged: bool = True


def _build_sample_columns(
    block: Block, trials: Sequence[Trial], rows: Sequence[np.ndarray]
) -> dict:
    all_rows = np.concatenate(rows)
    keys = np.array([trial.key for trial in trials], "int32").T.repeat(
        list(map(len, rows)), axis=1
    )
    held_out = [
        block.masks(trial.split)[1][trial_rows]
        for trial, trial_rows in zip(trials, rows)
    ]
    return {
        "dataset": pa.repeat(block.dataset, len(all_rows)),
        **dict(zip(TRIAL_KEY, keys)),
        "sample_id": block.row["sample_ids"].values.take(all_rows),
        "label": block.row["labels"].values.take(all_rows),
        "position": block.positions[all_rows],
        "held_out": np.concatenate(held_out),
    }


def to_prediction_batches(
    block: Block, outcomes: Iterable[TrialOutcome], with_scores: bool
) -> Iterator[pa.RecordBatch]:
    """Convert outcomes to Arrow batches in ``prediction_schema``. Ties go to the earlier class."""
    for batch in itertools.batched(outcomes, _TRIALS_PER_BATCH):
        trials, rows, class_names, scores, *fit_metadata = zip(*batch)
        flat_names = pa.array(itertools.chain(*class_names), pa.string())
        n_classes = np.array(list(map(len, class_names)))
        starts = n_classes.cumsum() - n_classes
        columns = _build_sample_columns(block, trials, rows)
        for name, fit_values in zip(FIT_METADATA_COLUMNS, fit_metadata):
            columns[name] = np.repeat(fit_values, list(map(len, rows)))
        columns["predicted"] = flat_names.take(
            np.concatenate(
                [
                    start + trial_scores.argmax(axis=1)
                    for start, trial_scores in zip(starts, scores)
                ]
            )
        )
        if with_scores:
            name_indices = [
                start + np.indices(trial_scores.shape)[1]
                for start, trial_scores in zip(starts, scores)
            ]
            entries = pa.StructArray.from_arrays(
                [
                    flat_names.take(np.concatenate(name_indices, None)),
                    np.concatenate(scores, None),
                ],
                ["class_name", "score"],
            )
            offsets = np.append(0, n_classes.repeat(list(map(len, rows))).cumsum())
            columns["scores"] = pa.ListArray.from_arrays(
                offsets.astype("int32"), entries
            )
        yield pa.record_batch(columns)


def _iter_scaled_batches(
    trials: Sequence[Trial], blocks: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        for trial in filter(block.shape.enters, trials):
            if trial.predicts_all or block.shape.trains(trial):
                start_time = time.thread_time()
                rows = rows_to_predict(block, trial._replace(predicts_all=True))
                columns = _build_sample_columns(block, [trial], [rows])
                columns["values"] = to_lists(
                    block.scaled(trial.scaler, trial.split)[rows]
                )
                columns["seconds"] = np.full(
                    len(rows), time.thread_time() - start_time
                ) / len(rows)
                yield pa.record_batch(columns)


def get_scaled_rows(data: BlockedDatasets, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial and sample.

    Each row has ``SAMPLE_COLUMNS``, the scaled ``values`` and the per-row CPU time in ``seconds``.
    """
    process = partial(_iter_scaled_batches, sorted(trials, key=by_view))
    schema = f"{_SAMPLE_SCHEMA}, values array<double>, seconds double"
    return data.scan(process, schema, with_identities=True)
