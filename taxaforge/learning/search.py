"""Cross-validated search over candidates, for one dataset or many at once."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.folds import INNER_FOLDS, OUTER_FOLDS
from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.candidates import TRIAL_KEY, Candidate, Classifier, Trial
from taxaforge.learning.criteria import (
    ACCURACIES,
    FROM_SCORES,
    check_criterion,
    score_predictions,
)
from taxaforge.learning.models import checkpoint_and_warn
from taxaforge.learning.predictions import FIT_METADATA_COLUMNS, prediction_schema
from taxaforge.learning.splits import (
    ALL_SAMPLES,
    NO_FOLD,
    Split,
    inner_splits,
    outer_splits,
)
from taxaforge.operators.cv_results import summarise_candidates
from taxaforge.operators.joins import LookupTable
from taxaforge.sources.sinks import OutputFolder
from taxaforge.workspace import checkpoint, create_literal_df, run_concurrently, store

# Grouping key for ranking candidates: a dataset and its held-out outer fold (NO_FOLD for none).
CONTEST = ["dataset", "outer_fold"]
CLASSIFIERS_AT_ONCE = 8


def build_candidate_table(
    spark: SparkSession, candidates: Sequence[Candidate]
) -> DataFrame:
    """Build one row per candidate: ``candidate_no``, ``scaler``, ``classifier``, JSON ``params``."""
    return create_literal_df(
        spark,
        [candidate.describe() for candidate in candidates],
        "candidate_no int, scaler string, classifier string, params string",
    )


def group_by_classifier(
    trials: Sequence[Trial],
) -> list[tuple[Classifier, list[Trial]]]:
    """Group trials by classifier name, so that each learner can fit its trials together."""
    groups: dict[str, list[Trial]] = {}
    for trial in trials:
        groups.setdefault(trial.candidate.classifier.name, []).append(trial)
    return [(group[0].candidate.classifier, group) for group in groups.values()]


def fit_and_predict(
    data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool = True
) -> DataFrame:
    """Fit every trial on every dataset and checkpoint the predictions. Scalers must be fitted."""

    def run_classifier(
        classifier: Classifier, classifier_trials: list[Trial]
    ) -> DataFrame:
        predictions = classifier.learner.fit_predict(
            data, classifier_trials, with_scores
        )
        return checkpoint_and_warn(predictions).drop(*FIT_METADATA_COLUMNS)

    if not trials:
        return create_literal_df(data.spark, [], prediction_schema(with_scores)).drop(
            *FIT_METADATA_COLUMNS
        )
    jobs = [partial(run_classifier, *group) for group in group_by_classifier(trials)]
    return reduce(
        DataFrame.unionByName, run_concurrently(data.spark, jobs, CLASSIFIERS_AT_ONCE)
    )


@dataclass(frozen=True)
class SearchResult:
    """The scores of a model search, along with its data blocks and fitted scalers.

    ``fold_scores`` has one row per dataset and trial, including the fit time and a ``converged``
    flag. ``summary`` ranks the candidates within each ``CONTEST`` group.
    """

    data: BlockedDatasets
    candidates: Sequence[Candidate]
    outer: Sequence[Split]
    fold_scores: DataFrame
    summary: DataFrame

    @classmethod
    def of(
        cls,
        data: BlockedDatasets,
        candidates: Sequence[Candidate],
        outer: Sequence[Split],
        scores: DataFrame,
    ) -> SearchResult:
        """Rank the candidates by their trial scores from ``ModelSearch.score``."""
        fold_scores = scores.join(
            build_candidate_table(data.spark, candidates), "candidate_no"
        )
        n_unconverged = F.count_if(~F.col("converged")).alias("n_unconverged")
        summary = checkpoint(
            summarise_candidates(fold_scores, CONTEST, further=[n_unconverged])
        )
        return cls(data, candidates, outer, fold_scores, summary)

    @property
    def ranking(self) -> DataFrame:
        """The cross-validation summary for each full dataset, with no outer fold held out."""
        return self.summary.where(F.col("outer_fold") == NO_FOLD).drop("outer_fold")

    @property
    def winners(self) -> DataFrame:
        """The best row of ``ranking`` for each dataset."""
        return self.ranking.where("is_best")

    def winning_candidates(self) -> list[Candidate]:
        """Return the candidates that rank best on at least one dataset."""
        best_numbers = {
            number
            for (number,) in self.winners.select("candidate_no").distinct().collect()
        }
        return [
            candidate
            for candidate in self.candidates
            if candidate.number in best_numbers
        ]

    def nested_predictions(self, with_scores: bool = True) -> DataFrame:
        """Predict each sample with the best candidate selected while its outer fold was held out.

        Model selection never sees the fold it is evaluated on, so these predictions estimate how
        well the whole search generalises.
        """
        best_df = self.summary.where(
            F.col("is_best") & (F.col("outer_fold") != NO_FOLD)
        )
        join_keys = [*CONTEST, "candidate_no"]
        best_lookup = LookupTable(
            best_df.select(*join_keys, "scaler", "classifier"), join_keys
        )
        candidates_by_number = {
            candidate.number: candidate for candidate in self.candidates
        }
        # Collects at most (candidates x folds) rows, regardless of the number of datasets.
        candidate_folds = (
            best_lookup.frame.select("candidate_no", "outer_fold").distinct().collect()
        )
        trials = [
            Trial(candidates_by_number[number], self.outer[fold])
            for number, fold in sorted(candidate_folds)
        ]
        return best_lookup.onto(
            fit_and_predict(self.data.entering(best_lookup.frame), trials, with_scores)
        )


@dataclass(frozen=True)
class ModelSearch:
    """Compares candidates by cross-validation.

    If a ``work`` folder is set, each classifier's scores are written as soon as they are computed,
    keyed by a hash of the data and settings. A restarted search then computes only what is missing.
    Scalers and classifiers are hashed by name, so rename one if you change its behaviour.
    """

    scoring: str = "accuracy"
    inner_folds: int = INNER_FOLDS
    outer_folds: int = OUTER_FOLDS
    work: OutputFolder | None = None

    def run(
        self,
        data: BlockedDatasets,
        candidates: Sequence[Candidate],
        nested: bool,
        entrants: DataFrame | None = None,
    ) -> SearchResult:
        """Cross-validate on all samples and, if ``nested``, also with each outer fold held out.

        ``entrants`` restricts which ``scaler`` and ``classifier`` are tried on each ``dataset``.
        """
        check_criterion(self.scoring, data.datasets)
        outer = outer_splits(self.outer_folds) if nested else []
        parent_splits = [ALL_SAMPLES, *outer]
        splits = [
            split
            for parent in parent_splits
            for split in inner_splits(self.inner_folds, parent.outer)
        ]
        data = data.fit_scalers(
            [candidate.scaler for candidate in candidates], [*splits, *parent_splits]
        )

        def load_or_compute_scores(batch: Sequence[Candidate]) -> DataFrame:
            scaler = batch[0].scaler.name
            classifier = batch[0].classifier.name
            matches_batch = (F.col("scaler") == scaler) & (
                F.col("classifier") == classifier
            )
            blocks = (
                data if entrants is None else data.only(entrants.where(matches_batch))
            )
            # Training scores are reported only for the cross-validation over all samples.
            trials = [
                Trial(candidate, split, split.outer is None)
                for candidate in batch
                for split in splits
            ]
            if self.work is None:
                return self._fit_and_score(blocks, trials)
            cache_key = (
                blocks.fingerprint,
                self.scoring,
                splits,
                [candidate.describe() for candidate in batch],
            )
            name = f"{classifier}-{hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]}"
            return self.work.reuse_or_write(
                name, partial(self._fit_and_score, blocks, trials)
            )

        batches = _batch_candidates(
            candidates, data.n_large > 0, by_scaler=entrants is not None
        )
        jobs = [partial(load_or_compute_scores, batch) for batch in batches]
        scores = reduce(
            DataFrame.union, run_concurrently(data.spark, jobs, CLASSIFIERS_AT_ONCE)
        )
        return SearchResult.of(data, candidates, outer, scores)

    def tune_winners(
        self, data: BlockedDatasets, comparison: SearchResult
    ) -> SearchResult:
        """Run a nested grid search on each dataset's best candidate, keeping its scaler fixed."""
        best_candidates = comparison.winning_candidates() or comparison.candidates[:1]
        variants = [
            (best.scaler, variant)
            for best in best_candidates
            for variant in best.classifier.variants()
        ]
        candidates = [
            Candidate(number, *variant) for number, variant in enumerate(variants)
        ]
        entrants = comparison.winners if len(best_candidates) > 1 else None
        return self.run(data, candidates, nested=True, entrants=entrants)

    def _fit_and_score(
        self, data: BlockedDatasets, trials: Sequence[Trial]
    ) -> DataFrame:
        """Fit and score a batch of trials that share a classifier."""
        learner = trials[0].candidate.classifier.learner
        predictions = learner.fit_predict(data, trials, self.scoring in FROM_SCORES)
        predictions = predictions.drop("sample_id", "position")
        return self.score(
            data, predictions if self.scoring in ACCURACIES else store(predictions)
        )

    def score(self, data: BlockedDatasets, predictions: DataFrame) -> DataFrame:
        """Compute each trial's ``test_score``, ``train_score`` and fit metadata.

        Accuracy reads the predictions only once. For other metrics, materialize them first.
        """
        keys = ["dataset", *TRIAL_KEY]
        metadata_aggs = [F.max(name).alias(name) for name in FIT_METADATA_COLUMNS]
        if self.scoring in ACCURACIES:
            is_correct = (F.col("label") == F.col("predicted")).cast("int")
            test_score = F.avg(F.when(F.col("held_out"), is_correct)).alias(
                "test_score"
            )
            train_score = F.avg(F.when(~F.col("held_out"), is_correct)).alias(
                "train_score"
            )
            return checkpoint(
                predictions.groupBy(*keys).agg(test_score, train_score, *metadata_aggs)
            )
        scores = score_predictions(
            predictions, [*keys, "held_out"], self.scoring, data.datasets
        )
        fit_metadata = predictions.groupBy(*keys).agg(*metadata_aggs)
        trial_scores = scores.groupBy(*keys).agg(
            F.max(F.when(F.col("held_out"), F.col("score"))).alias("test_score"),
            F.max(F.when(~F.col("held_out"), F.col("score"))).alias("train_score"),
        )
        return checkpoint(trial_scores.join(fit_metadata, keys))


def _batch_candidates(
    candidates: Sequence[Candidate], has_large_datasets: bool, by_scaler: bool
) -> Iterator[Sequence[Candidate]]:
    """Yield batches of candidates that are fitted together and whose scores are stored together."""

    def group_key(candidate: Candidate) -> tuple:
        return candidate.classifier.name, by_scaler and candidate.scaler.name

    for _, (*group,) in itertools.groupby(candidates, group_key):
        batch_size = (
            has_large_datasets and group[0].classifier.learner.candidates_at_once
        )
        yield from itertools.batched(group, batch_size or len(group))
