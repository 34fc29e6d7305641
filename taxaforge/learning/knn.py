"""K-nearest neighbours (KNN) classification by majority vote."""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrays import collect_sorted
from taxaforge.learning.blocks import Block, BlockedDatasets, row_id
from taxaforge.learning.candidates import TRIAL_KEY, Trial
from taxaforge.learning.models import CANDIDATE_KEY, Learner, Models
from taxaforge.learning.predictions import (
    FIT_METADATA_COLUMNS,
    SAMPLE_COLUMNS,
    TrialOutcome,
    by_view,
    build_class_scores,
    to_prediction_batches,
    prediction_schema,
    rows_to_predict,
    get_scaled_rows,
)
from taxaforge.learning.splits import ALL_SAMPLES
from taxaforge.operators.joins import LookupTable
from taxaforge.operators.neighbours import (
    EXACT,
    find_nearest_points,
    nearest_neighbours,
    majority_vote,
)
from taxaforge.sources.sinks import OutputFolder
from taxaforge.workspace import (
    checkpoint,
    create_literal_df,
    repartition_across_cores,
    store,
)

SHORTLIST_FACTOR = 4


@dataclass(frozen=True)
class KnnLearner(Learner):
    """KNN learner with the neighbour count ``k`` as its hyperparameter.

    See ``nearest_neighbours`` for ``recall``. Fitting only scales the training samples, so the
    reported fit time is the scaling time.
    """

    recall: float = EXACT

    def fit(self, data: BlockedDatasets, trials: Sequence[Trial]) -> Models:
        return _KnnModels(
            get_scaled_rows(data, trials).where("NOT held_out"), self.recall
        )

    def fit_predict(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        def predict_small(small_data: BlockedDatasets) -> DataFrame:
            """Predict without a join, as a single-block dataset holds all its training samples."""
            by_scaling = itertools.groupby(sorted(trials, key=by_view), _scaling_key)
            groups = [list(group) for _, group in by_scaling]
            process = partial(_predict_block, with_scores)
            return small_data.deal(groups, process, prediction_schema(with_scores))

        def predict_large(large_data: BlockedDatasets) -> DataFrame:
            """Predict with a join, sharing neighbour searches if every dataset runs all trials."""
            if not large_data.datasets.where("entered IS NOT NULL").isEmpty():
                return self._per_split(large_data, trials, with_scores, shared=False)
            shared_scalers = {
                name
                for (name, _), group in itertools.groupby(
                    sorted(trials, key=by_view), _scaling_key
                )
                if len({trial.split for trial in group}) > 1
            }
            shortlist_trials = [
                trial for trial in trials if trial.scaler.name in shared_scalers
            ]
            dfs = (
                [self._by_shortlists(large_data, shortlist_trials, with_scores)]
                if shortlist_trials
                else []
            )
            if remaining_trials := [
                trial for trial in trials if trial.scaler.name not in shared_scalers
            ]:
                dfs.append(
                    self._per_split(
                        large_data, remaining_trials, with_scores, shared=True
                    )
                )
            return reduce(DataFrame.unionByName, dfs)

        return data.by_size(predict_small, predict_large)

    def _per_split(
        self,
        data: BlockedDatasets,
        trials: Sequence[Trial],
        with_scores: bool,
        shared: bool,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Run a neighbour search per split, reusing it for all values of ``k`` if ``shared``."""
        search_trials = {
            t.key: t
            for t in (_map_shared_searches(trials).values() if shared else trials)
        }
        rows = store(get_scaled_rows(data, list(search_trials.values())))
        models = _KnnModels(rows.where("NOT held_out"), self.recall, shared)
        return models.decide(rows, trials, with_scores, only)

    def _by_shortlists(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        """Search all samples once per scaler, then filter to each split's training samples.

        If a sample's shortlist has too few training neighbours for a split, the search is
        repeated for that sample and split only.
        """
        search_trials = {
            t.scaler.name: Trial(t.candidate, ALL_SAMPLES, True) for t in trials
        }
        rows = store(
            get_scaled_rows(data, list(search_trials.values())).withColumns(
                _search_key_columns()
            )
        )
        shortlist_size = SHORTLIST_FACTOR * max(trial.params["k"] for trial in trials)
        points = rows.withColumn("label", F.concat_ws(" ", "position", "label"))
        neighbour = F.struct(
            F.substr("neighbour_label", F.instr("neighbour_label", " ") + 1).alias(
                "label"
            ),
            F.substring_index("neighbour_label", " ", 1)
            .cast("bigint")
            .alias("position"),
        )
        shortlists = (
            nearest_neighbours(rows, points, shortlist_size, self.recall)
            .groupBy("group", "id")
            .agg(collect_sorted(neighbour, "neighbour_no").alias("listed"))
            .join(rows.drop("values"), ["group", "id"])
        )
        classes = LookupTable(
            data.datasets.select("dataset", "class_names", "class_sizes"), ["dataset"]
        )
        by_search = {
            search_trial.key[0]: [
                trial for trial in trials if trial.scaler.name == name
            ]
            for name, search_trial in search_trials.items()
        }
        sorted_df = repartition_across_cores(
            classes.onto(shortlists), "id"
        ).sortWithinPartitions("group", F.size("listed"))
        process = partial(_predict_from_shortlists, by_search, with_scores)
        predictions = store(
            sorted_df.mapInArrow(process, prediction_schema(with_scores))
        )
        unresolved = predictions.where("predicted IS NULL")
        retry_fits = checkpoint(unresolved.select("dataset", *TRIAL_KEY).distinct())
        retry_keys = set(map(tuple, retry_fits.select(*TRIAL_KEY).distinct().collect()))
        if not retry_keys:
            return predictions
        retry_trials = [trial for trial in trials if trial.key in retry_keys]
        retried = self._per_split(
            data.only(retry_fits),
            retry_trials,
            with_scores,
            shared=True,
            only=unresolved,
        )
        return predictions.where("predicted IS NOT NULL").unionByName(retried)

    def load(self, folder: OutputFolder) -> Models:
        return _KnnModels(folder.read_table("voters"), self.recall)


@dataclass(frozen=True)
class _KnnModels(Models):
    """Fitted KNN models, stored as their scaled training samples (``voters``)."""

    voters: DataFrame
    recall: float
    shared: bool = False

    def predict(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        fitted_data = data.only(self.voters.select("dataset").distinct())
        return self.decide(get_scaled_rows(fitted_data, trials), trials, with_scores)

    def save(self, folder: OutputFolder, choices: DataFrame) -> None:
        folder.write_table(
            "voters", LookupTable(choices, CANDIDATE_KEY).onto(self.voters, "left_semi")
        )

    def decide(
        self,
        rows: DataFrame,
        trials: Sequence[Trial],
        with_scores: bool,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Predict labels for scaled ``rows``, optionally restricted to the samples in ``only``.

        ``rows`` is the output of ``get_scaled_rows`` for the trials that run the searches; see
        ``_map_shared_searches``.
        """
        key_columns = _search_key_columns()
        searches = (
            _map_shared_searches(trials) if self.shared else {t.key: t for t in trials}
        )
        trial_params = create_literal_df(
            rows.sparkSession,
            [
                (*searches[t.key].key, t.key[0], t.params["k"], t.predicts_all)
                for t in trials
            ],
            "candidate_no int, outer_fold int, inner_fold int, wished int, k int, is_all boolean",
        )
        to_predict = (
            LookupTable(trial_params, TRIAL_KEY)
            .onto(rows)
            .where("held_out OR is_all")
            .withColumns(key_columns)
        )
        if only is not None:
            to_predict = to_predict.join(
                only.withColumns(key_columns), [*key_columns], "left_semi"
            )
        queries = to_predict.where("wished = candidate_no")
        points = self.voters.withColumns(key_columns)
        max_k = max(trial.params["k"] for trial in trials)
        neighbours = (
            nearest_neighbours(queries, points, max_k, self.recall)
            .join(
                to_predict.drop("values").withColumn("candidate_no", F.col("wished")),
                ["group", "id"],
            )
            .where(F.col("neighbour_no") <= F.col("k"))
        )
        fit_metadata = points.groupBy("group").agg(
            F.sort_array(F.collect_set("label")).alias("classes"),
            F.sum("seconds").alias("fit_seconds"),
            F.lit(True).alias("converged"),
        )
        n_votes = F.aggregate(F.map_values("votes"), F.lit(0), lambda acc, x: acc + x)
        vote_shares = F.transform(
            "classes",
            lambda name: F.coalesce(F.try_element_at("votes", name), F.lit(0))
            / n_votes,
        )
        scores = (
            [build_class_scores(F.col("classes"), vote_shares)] if with_scores else []
        )
        predictions = LookupTable(fit_metadata, ["group"]).onto(
            majority_vote(neighbours, ["group", "id", *SAMPLE_COLUMNS])
        )
        return predictions.select(
            *SAMPLE_COLUMNS, *FIT_METADATA_COLUMNS, "predicted", *scores
        )


def _search_key_columns() -> dict[str, Column]:
    return {"group": F.concat_ws("/", *TRIAL_KEY, "dataset"), "id": row_id()}


def _predict_from_shortlists(
    by_search: Mapping[int, Sequence[Trial]],
    with_scores: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all trials' predictions, null where a shortlist has too few training neighbours."""
    for batch in batches:
        group_keys = zip(
            batch["group"].to_pylist(), batch["listed"].value_lengths().to_pylist()
        )
        offsets = np.cumsum(
            [0, *(len(list(group)) for _, group in itertools.groupby(group_keys))]
        )
        for start, end in itertools.pairwise(offsets):
            rows = batch[start:end]
            neighbours = pa.RecordBatch.from_struct_array(rows["listed"].flatten())
            query_block = _to_fold_block(rows, rows)
            neighbour_block = _to_fold_block(rows, neighbours)
            shortlists = np.arange(len(neighbour_block.codes)).reshape(len(rows), -1)
            trials = by_search[rows["candidate_no"][0].as_py()]
            seconds = np.mean(rows["seconds"]) * query_block.shape.n_samples
            for split_trials in _group_by_split(
                filter(query_block.shape.trains, trials)
            ):
                query_indices = rows_to_predict(query_block, split_trials[0])
                neighbour_indices, is_incomplete = _select_training_neighbours(
                    shortlists[query_indices], neighbour_block, split_trials
                )
                outcomes = _aggregate_votes(
                    neighbour_block,
                    split_trials,
                    query_indices,
                    neighbour_indices,
                    seconds,
                )
                for predictions in to_prediction_batches(
                    query_block, outcomes, with_scores
                ):
                    null_mask = np.resize(is_incomplete, len(predictions))
                    labels = pc.if_else(null_mask, None, predictions["predicted"])
                    yield predictions.set_column(
                        len(SAMPLE_COLUMNS + FIT_METADATA_COLUMNS), "predicted", labels
                    )


def _to_fold_block(rows: pa.RecordBatch, samples: pa.RecordBatch) -> Block:
    """Build a featureless block of ``samples`` for fold assignment, with metadata from ``rows``."""
    columns = {
        "sample_ids": rows["sample_id"],
        "labels": samples["label"],
        "positions": samples["position"],
        "codes": pc.index_in(samples["label"], rows["class_names"][0].values),
        "values": pa.array([], pa.float64()),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(array)], array)[0]
        for name, array in columns.items()
    }
    row |= {name: rows[name][0] for name in ("dataset", "class_names", "class_sizes")}
    return Block(row | {"width": pa.scalar(0), "entered": pa.scalar(None)}, None)


def _map_shared_searches(trials: Sequence[Trial]) -> dict[tuple, Trial]:
    """Map each trial key to the first trial that differs only in ``k``, whose search it reuses."""
    first_trials: dict[tuple, Trial] = {}
    return {
        t.key: first_trials.setdefault((by_view(t), t.predicts_all), t) for t in trials
    }


def _scaling_key(trial: Trial) -> tuple:
    """Return a grouping key for trials that share scaled values and thus a neighbour search."""
    return trial.scaler.name, trial.split if trial.scaler.statistics else None


def _predict_block(
    with_scores: bool, block: Block, groups: Sequence[Sequence[Trial]]
) -> Iterator[pa.RecordBatch]:
    outcomes = (
        outcome for trials in groups for outcome in _compute_outcomes(block, trials)
    )
    return to_prediction_batches(block, outcomes, with_scores)


def _compute_outcomes(block: Block, trials: Sequence[Trial]) -> Iterator[TrialOutcome]:
    """Shortlist each row's neighbours once, then score each split using only its training rows."""
    trials = list(filter(block.shape.trains, trials))
    if not trials:
        return
    start_time = time.thread_time()
    values = block.scaled(trials[0].scaler, trials[0].split)
    seconds = time.thread_time() - start_time
    max_k = max(trial.params["k"] for trial in trials)
    shortlists = _find_nearest_rows(values, values, SHORTLIST_FACTOR * max_k)
    for split_trials in _group_by_split(trials):
        rows = rows_to_predict(block, split_trials[0])
        train_mask = block.masks(split_trials[0].split)[0]
        neighbour_indices, is_incomplete = _select_training_neighbours(
            shortlists[rows], block, split_trials
        )
        if is_incomplete.any():
            nearest = _find_nearest_rows(
                values[rows[is_incomplete]],
                values[train_mask],
                neighbour_indices.shape[1],
            )
            neighbour_indices[is_incomplete] = np.flatnonzero(train_mask)[nearest]
        yield from _aggregate_votes(
            block, split_trials, rows, neighbour_indices, seconds
        )


def _group_by_split(trials: Iterable[Trial]) -> Iterator[list[Trial]]:
    groups = itertools.groupby(
        sorted(trials, key=by_view), attrgetter("split", "predicts_all")
    )
    return (list(group) for _, group in groups)


def _select_training_neighbours(
    shortlists: np.ndarray, block: Block, split_trials: Sequence[Trial]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shortlist's first ``k`` training rows and a mask of shortlists with too few."""
    split = split_trials[0].split
    k = min(
        max(trial.params["k"] for trial in split_trials),
        block.shape.within(split).n_samples,
    )
    train_mask = block.masks(split)[0]
    neighbour_indices = np.take_along_axis(
        shortlists, np.argsort(~train_mask[shortlists], stable=True)[:, :k], axis=1
    )
    return neighbour_indices, ~train_mask[neighbour_indices[:, -1]] | (
        neighbour_indices.shape[1] < k
    )


def _aggregate_votes(
    block: Block,
    split_trials: Sequence[Trial],
    rows: np.ndarray,
    neighbour_indices: np.ndarray,
    seconds: float,
) -> Iterator[TrialOutcome]:
    split = split_trials[0].split
    trained_codes = np.flatnonzero(split.training_sizes(block.shape.class_sizes))
    cumulative_votes = (
        block.codes[neighbour_indices][:, :, None] == trained_codes
    ).cumsum(axis=1)
    class_names = block.shape.within(split).class_names
    for trial in split_trials:
        n_neighbours = min(trial.params["k"], neighbour_indices.shape[1])
        yield TrialOutcome(
            trial,
            rows,
            class_names,
            cumulative_votes[:, n_neighbours - 1] / n_neighbours,
            seconds,
        )


def _find_nearest_rows(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    _, nearest, _ = find_nearest_points(
        queries, points, k, np.full(len(queries), np.inf)
    )
    return nearest.reshape(len(queries), -1)
