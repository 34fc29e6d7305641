"""Tests for cross-validation, model search, selection criteria, and saved models."""

import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from taxaforge.learning import blocks, forests, network
from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.candidates import Candidate, Trial, expand_candidates
from taxaforge.learning.classifiers import (
    CLASSIFIERS,
    DEFAULT_CLASSIFIERS,
    build_candidates,
)
from taxaforge.learning.models import ConvergenceWarning
from taxaforge.learning.scalers import SCALERS
from taxaforge.learning.search import ModelSearch, fit_and_predict
from taxaforge.learning.spark_ml import SparkLearner
from taxaforge.learning.splits import ALL_SAMPLES, inner_splits
from taxaforge.plans.inputs import read_filtered_matrix
from taxaforge.sources.sinks import OutputFolder
from taxaforge.workspace import checkpoint
from tests import naive
from tests.naive import DenseMatrix
from tests.tables import SMALL_DATA_DIR, write_matrix, assert_same_rows, collect_rows

STATELESS_SCALERS = {"identity": np.asarray, "binarize": np.sign, "log1p": np.log1p}


@pytest.fixture(scope="module")
def matrix(spark):
    return read_filtered_matrix(spark, SMALL_DATA_DIR)


@pytest.fixture(scope="module")
def examples(matrix):
    return checkpoint(matrix.examples())


def fold_accuracies(predict, x: np.ndarray, y: np.ndarray) -> list[float]:
    folds = naive.assign_folds(y, 5)
    test_masks = [folds == fold for fold in np.unique(folds)]
    return [
        np.mean(predict(x[~mask], y[~mask], x[mask]) == y[mask]) for mask in test_masks
    ]


def expected_nested_predictions(matrix: DenseMatrix) -> list[dict]:
    rows = []
    outer_folds = naive.assign_folds(matrix.y, 10)
    for fold in np.unique(outer_folds).tolist():
        train, test = matrix.rows(outer_folds != fold), matrix.rows(outer_folds == fold)
        means = {
            name: np.mean(fold_accuracies(naive.gaussian_nb, scale(train.x), train.y))
            for name, scale in STATELESS_SCALERS.items()
        }
        best = next(
            name for name, mean in means.items() if mean >= max(means.values()) - 1e-9
        )
        predicted = naive.gaussian_nb(
            STATELESS_SCALERS[best](train.x), train.y, STATELESS_SCALERS[best](test.x)
        )
        columns = {"sample_id": test.ids, "label": test.y, "predicted": predicted}
        rows += (
            pd.DataFrame(columns)
            .assign(outer_fold=fold, scaler=best)
            .to_dict("records")
        )
    return rows


def check_leakage_free_cv(rows: list[dict], matrix: DenseMatrix) -> None:
    folds = naive.assign_folds(matrix.y, 5)
    assert sorted(row["fold"] for row in rows) == list(range(5))
    for row in rows:
        filtered = matrix.rows(folds != row["fold"]).filtered()
        selected = filtered.columns(
            [column for column, _, _ in naive.mrmr(filtered, 20)]
        )
        class_counts = np.unique_counts(selected.y).counts
        assert (row["n_kept"], row["picks"]) == (
            len(filtered.features),
            list(selected.features),
        )
        assert row["n_train"] == len(class_counts) * class_counts.max()
        assert row["n_test"] == (folds == row["fold"]).sum()
    assert (
        np.mean([row["accuracy"] for row in rows])
        > naive.majority_class_fraction(matrix.y) + 0.1
    )


def test_defaults_expand_to_63_pairs_and_231_grid_points():
    scalers = list(SCALERS.values())
    assert len(expand_candidates(scalers, DEFAULT_CLASSIFIERS)) == 63
    assert len(expand_candidates(scalers, DEFAULT_CLASSIFIERS, search=True)) == 231


def test_restart_reuses_saved_scores_unless_data_changed(spark, matrix, tmp_path):
    search = ModelSearch(work=OutputFolder(spark, str(tmp_path)))
    (working,) = build_candidates(["log1p"], ["gaussian_nb"])

    def fail_on_fit(_metadata):
        raise RuntimeError("fitted again")

    broken = working._replace(
        classifier=replace(working.classifier, learner=SparkLearner(fail_on_fit))
    )
    with BlockedDatasets.of(matrix.examples()) as data:
        first_ranking = collect_rows(search.run(data, [working], nested=False).ranking)
        assert_same_rows(
            search.run(data, [broken], nested=False).ranking, first_ranking
        )
    with BlockedDatasets.of(matrix.examples().where("position < 20")) as data:
        with pytest.raises(RuntimeError, match="fitted again"):
            search.run(data, [broken], nested=False)


def create_two_datasets_df(spark):
    # KNN can separate the XOR pattern; naive Bayes is more robust to a high-variance noise feature.
    rng, rows = np.random.default_rng(7), []
    for position, class_idx in itertools.product(range(30), (0, 1)):
        corner = [position % 2, (position + class_idx) % 2] + rng.normal(0, 0.05, 2)
        noisy = [class_idx, 0] + rng.normal(0, [0.05, 100])
        for dataset, values in (("corners", corner), ("noisy", noisy)):
            rows.append(
                (
                    dataset,
                    f"{class_idx}-{position}",
                    "ab"[class_idx],
                    position,
                    values.tolist(),
                )
            )
    return spark.createDataFrame(
        rows, ["dataset", "sample_id", "label", "position", "values"]
    )


def test_tunes_best_candidate_per_dataset(spark):
    candidates = build_candidates(["identity"], ["knn", "gaussian_nb"])
    search = ModelSearch(outer_folds=2)
    with BlockedDatasets.of(create_two_datasets_df(spark)) as data:
        tuned = search.tune_winners(data, search.run(data, candidates, nested=False))
    counts_df = tuned.ranking.groupBy("dataset", "classifier").count()
    assert sorted(counts_df.collect()) == [
        ("corners", "knn", 4),
        ("noisy", "gaussian_nb", 1),
    ]


def test_single_block_and_join_based_knn_match_brute_force(matrix):
    dense = DenseMatrix.load(SMALL_DATA_DIR).filtered()
    candidates = build_candidates(["binarize"], ["knn"], search=True)[:2]
    trials = [
        Trial(candidate, split) for candidate in candidates for split in inner_splits(5)
    ]
    results = []
    for block_rows in (1000, 50):
        with BlockedDatasets.of(matrix.examples(), block_rows) as data:
            results.append(collect_rows(fit_and_predict(data, trials)))
    assert_same_rows(*results)
    is_test = naive.assign_folds(dense.y, 5) == 2
    actual = pd.DataFrame(results[0]).query("candidate_no == 1 and inner_fold == 2")
    expected = naive.knn_predict(
        np.sign(dense.x[~is_test]), dense.y[~is_test], np.sign(dense.x[is_test]), 10
    )
    assert list(actual.sort_values("sample_id").predicted) == list(expected)


def test_knn_requeries_when_duplicate_test_samples_fill_shortlist(spark):
    rows = [("d", f"{i:03}", "ab"[i % 2], i // 2, [float(i // 90)]) for i in range(120)]
    duplicates_df = spark.createDataFrame(
        rows, ["dataset", "sample_id", "label", "position", "values"]
    )
    results = []
    for block_rows in (1000, 50):
        with BlockedDatasets.of(duplicates_df, block_rows) as data:
            results.append(collect_rows(fit_and_predict(data, make_trials(knn={}))))
    assert_same_rows(*results)


def make_trials(**params_by_name: dict) -> list[Trial]:
    return [
        Trial(
            Candidate(i, SCALERS["log1p"], CLASSIFIERS[name].with_params(**params)),
            split,
        )
        for i, (name, params) in enumerate(params_by_name.items())
        for split in inner_splits(3)
    ]


def test_multi_block_training_matches_single_block(matrix):
    trials = make_trials(
        logistic={"max_passes": 6}, extra_trees={"max_depth": 3}, bernoulli_nb={}
    )
    results = []
    for block_rows in (1000, 50):
        with BlockedDatasets.of(matrix.examples(), block_rows) as data:
            results.append(collect_rows(fit_and_predict(data, trials)))
    assert_same_rows(*results)


TREE_LEARNERS = {
    "decision_tree": {},
    "bagged_trees": {},
    "random_forest": {"n_trees": 20},
    "extra_trees": {},
    "gradient_boosting": {"n_stages": 4},
    "regularized_boosting": {"n_stages": 4},
    "leafwise_boosting": {"n_stages": 3, "min_leaf_samples": 5, "max_leaves": 7},
    "adaptive_boosting": {"n_stumps": 8},
}


def test_nested_search_of_deep_forests_keeps_model_rows_small(
    examples, as_if_large, monkeypatch
):
    monkeypatch.setattr(forests, "CELLS_PER_PART", 2000)
    monkeypatch.setattr(blocks, "BUNDLE_BYTES", 100_000)
    candidates = build_candidates(["identity"], ["extra_trees"], search=True)[::4]
    with BlockedDatasets.of(examples, 60) as data:
        result = ModelSearch(inner_folds=2, outer_folds=2).run(
            data, candidates, nested=True
        )
        predictions = result.nested_predictions(with_scores=False).toPandas()
        parts = forests.EXTRA_TREES.fit(
            data, [Trial(candidates[-1], ALL_SAMPLES)]
        ).states.collect()
    assert len(predictions) == examples.count()
    assert (
        predictions.label == predictions.predicted
    ).mean() > naive.majority_class_fraction(predictions.label)
    assert len(parts) > 10
    assert (
        max(sum(len(entry.numbers) for entry in part.state) for part in parts) < 50_000
    )


@pytest.mark.parametrize("block_rows", [1000, 50])
def test_each_fit_reports_duration_and_convergence(examples, block_rows):
    logistic = CLASSIFIERS["logistic"].with_params(c=0.05)
    variants = [logistic.with_params(max_passes=2), logistic]
    candidates = [
        Candidate(i, SCALERS["log1p"], variant) for i, variant in enumerate(variants)
    ]
    with BlockedDatasets.of(examples, block_rows) as data:
        result = ModelSearch().run(data, candidates, nested=False)
        with pytest.warns(ConvergenceWarning):
            fit_and_predict(
                data, [Trial(candidates[0], ALL_SAMPLES, predicts_all=True)]
            )
    unconverged, converged = result.ranking.orderBy("candidate_no").collect()
    assert (unconverged.n_unconverged, converged.n_unconverged) == (5, 0)
    assert 0 < unconverged.mean_fit_seconds < converged.mean_fit_seconds
    assert result.fold_scores.select("fit_seconds").distinct().count() == 10


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    layers = rng.normal(size=(6, 5)), rng.normal(size=(3, 7))
    batch = rng.normal(size=(20, 4)), np.arange(20) % 3
    steps = [1e-7 * rng.normal(size=layer.shape) for layer in layers]
    loss, *gradients = network.loss_and_gradients(*layers, *batch)
    perturbed_loss, *_ = network.loss_and_gradients(*map(np.add, layers, steps), *batch)
    assert perturbed_loss - loss == pytest.approx(
        sum(map(np.vdot, gradients, steps)), rel=1e-4
    )


def test_unpersisting_blocks_does_not_change_predictions(matrix):
    trials = make_trials(multinomial_nb={})
    with BlockedDatasets.of(matrix.examples(), 50) as data:
        from_cache = collect_rows(fit_and_predict(data, trials))
        data.frame.unpersist(blocking=True)
        assert_same_rows(fit_and_predict(data, trials), from_cache)


def test_all_learner_types_handle_single_class_dataset(spark, tmp_path):
    data_dir = write_matrix(tmp_path, np.arange(1, 7).reshape(3, 2), ["only"] * 3)
    names = [
        "decision_tree",
        "extra_trees",
        "adaptive_boosting",
        "knn",
        "gaussian_nb",
        "logistic",
    ]
    with BlockedDatasets.of(read_filtered_matrix(spark, data_dir).examples()) as data:
        ranking = (
            ModelSearch()
            .run(data, build_candidates(["identity"], names), nested=False)
            .ranking
        )
    assert [(row.n_folds, row.mean_test_score) for row in ranking.collect()] == [
        (3, 1.0)
    ] * 6
