"""Tests for classifiers, using exact solutions where available and holdout accuracy otherwise."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from taxaforge.learning import linear
from taxaforge.learning.blocks import DatasetMetadata
from taxaforge.plans import classification
from tests import naive
from tests.naive import DenseMatrix
from tests.runs import parametrize_jobs
from tests.tables import MEDIUM_DATA_DIR, SMALL_DATA_DIR, write_matrix, read_report


def check_holdout(
    result: pd.DataFrame, matrix: DenseMatrix, score_col: str
) -> np.ndarray:
    """Check the holdout split and that each prediction is the argmax, then return the scores."""
    holdout_mask = naive.assign_folds(matrix.y, 5) == 0
    assert list(result.sample_id) == list(matrix.ids) and list(result.held_out) == list(
        holdout_mask
    )
    scores = np.array(list(result[score_col]))
    classes = np.unique(matrix.y[~holdout_mask])
    assert scores.shape[1] == len(classes)
    assert list(result.predicted) == list(classes[scores.argmax(axis=1)])
    return scores


def check_beats_majority_baseline(result: pd.DataFrame) -> None:
    holdout = result[result.held_out]
    assert (holdout.label == holdout.predicted).mean() > naive.majority_class_fraction(
        holdout.label
    ) + 0.1


@parametrize_jobs(
    classification.random_forest_classify,
    classification.bagged_trees_classify,
    classification.extra_trees_classify,
    classification.gradient_boosting_classify,
    classification.regularized_boosting_classify,
    classification.leafwise_boosting_classify,
    classification.adaptive_boosting_classify,
    classification.neural_net_classify,
)
def test_class_probabilities_sum_to_one_and_beat_baseline(odd_dir, run):
    result = run.by_sample
    probabilities = check_holdout(
        result, DenseMatrix.load(odd_dir).filtered(), result.columns[-1]
    )
    assert probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    check_beats_majority_baseline(result)


@parametrize_jobs(
    classification.bagged_trees_classify,
    classification.adaptive_boosting_classify,
    on=MEDIUM_DATA_DIR,
)
def test_multi_block_training_beats_baseline(run):
    check_holdout(
        run.by_sample,
        DenseMatrix.load(MEDIUM_DATA_DIR).filtered(),
        run.table.column_names[-1],
    )
    check_beats_majority_baseline(run.frame)


def check_leaves(result: pd.DataFrame) -> None:
    assert result.leaf_id.nunique() <= 256
    for _, leaf in result.groupby("leaf_id"):
        votes = Counter(sorted(leaf.label[~leaf.held_out]))
        ((label, n_votes),) = votes.most_common(1)
        assert set(leaf.predicted) == {label}
        np.testing.assert_allclose(leaf.confidence, n_votes / votes.total())


@parametrize_jobs(classification.decision_tree_classify)
def test_leaf_predicts_most_frequent_training_label(run):
    result = run.by_sample
    check_leaves(result)
    check_beats_majority_baseline(result)


@parametrize_jobs(classification.sgd_linear_classify)
def test_sgd_beats_baseline_for_every_loss(odd_dir, run):
    by_loss = run.by_sample.groupby("loss")
    assert len(by_loss) == 5
    for _, result in by_loss:
        check_holdout(result, DenseMatrix.load(odd_dir).filtered(), "margins")
        check_beats_majority_baseline(result)


@pytest.mark.parametrize("loss", linear.MARGIN_LOSSES)
def test_linear_fit_is_stable_with_highly_correlated_features(loss):
    rng = np.random.default_rng(8)
    targets = np.arange(120) % 3
    values = rng.normal(rng.normal(4 * np.eye(3)[targets]).repeat(60, axis=1)) / 100
    metadata = DatasetMetadata("test", 180, list("abc"), np.bincount(targets))
    state = linear.LINEAR_WITH_LOSS.fit_in_task(metadata, values, targets, loss=loss)
    assert np.abs(state["weights"]).max() < 100
    assert (
        linear.LINEAR_WITH_LOSS.score(state, values).argmax(axis=1) == targets
    ).mean() > 0.95


def check_matches_exact_solution(
    result: pd.DataFrame, matrix: DenseMatrix, exact_solver, tolerance: float
) -> None:
    x = np.log1p(matrix.x)
    train_mask = ~result.held_out.to_numpy()
    scores = check_holdout(result, matrix, result.columns[-1])
    np.testing.assert_allclose(
        scores, exact_solver(x[train_mask], matrix.y[train_mask], x), atol=tolerance
    )


@parametrize_jobs(classification.logistic_classify)
def test_logistic_regression_matches_exact_solution(run):
    matrix = DenseMatrix.load(run.data_dir).filtered()
    check_matches_exact_solution(
        run.by_sample, matrix, naive.logistic_probabilities, tolerance=0.005
    )


@parametrize_jobs(classification.linear_svm_classify)
def test_linear_svm_matches_exact_solution(run):
    matrix = DenseMatrix.load(run.data_dir).filtered()
    check_matches_exact_solution(
        run.by_sample, matrix, naive.svm_margins, tolerance=0.02
    )


def check_coefficients(result: pd.DataFrame, matrix: DenseMatrix) -> None:
    coefficients = result.pivot(
        index="feature_id", columns="label", values="coefficient"
    )
    np.testing.assert_allclose(
        coefficients,
        naive.fit_logistic_regression(np.log1p(matrix.x), matrix.y)[0],
        atol=0.025,
    )
    ranked = result.drop_duplicates("feature_id").sort_values("feature_rank")
    by_magnitude = (
        coefficients.abs().sum(axis=1).sort_values(ascending=False, kind="stable")
    )
    assert list(ranked.feature_id) == list(by_magnitude.index)
    assert list(ranked.in_top) == [rank < 20 for rank in range(len(ranked))]


@parametrize_jobs(classification.linear_coefficients, on=SMALL_DATA_DIR)
def test_coefficients_are_exact_and_written_by_class(run):
    matrix = DenseMatrix.load(SMALL_DATA_DIR).filtered()
    check_coefficients(run.frame, matrix)
    report = read_report(run.folder, "coefficients")
    assert list(report[0]) == ["", *np.unique(matrix.y)] and len(report) == len(
        matrix.features
    )


def test_binary_model_reports_coefficients_for_last_class_only(spark, tmp_path):
    values = np.random.default_rng(3).poisson([[2, 9, 4], [8, 3, 4]] * 20)
    data_dir = write_matrix(tmp_path, values, ["a", "b"] * 20)
    result = classification.linear_coefficients(spark, data_dir).toPandas()
    assert set(result.label) == {"b"}
    check_coefficients(result, DenseMatrix.load(data_dir))


def check_refit_scores(result: pd.DataFrame, matrix: DenseMatrix) -> None:
    x = np.log1p(matrix.x)
    folds = naive.assign_folds(matrix.y, 5)
    classes = np.unique(matrix.y)
    out_of_fold = np.zeros((len(x), len(classes)))
    for test_mask in (folds == fold for fold in range(5)):
        score_indices = np.ix_(test_mask, np.isin(classes, matrix.y[~test_mask]))
        out_of_fold[score_indices] = naive.logistic_probabilities(
            x[~test_mask], matrix.y[~test_mask], x[test_mask]
        )
    pivoted = result.pivot(index="sample_id", columns="class_name")
    refit = naive.logistic_probabilities(x, matrix.y, x)
    np.testing.assert_allclose(pivoted.refit_score, refit, atol=0.005)
    np.testing.assert_allclose(pivoted.out_of_fold_score, out_of_fold, atol=0.005)
    assert (pivoted.fold.T == folds).all(axis=None)


@parametrize_jobs(classification.refit_class_scores)
def test_out_of_fold_scores_use_models_trained_on_other_folds(odd_dir, run):
    check_refit_scores(run.frame, DenseMatrix.load(odd_dir).filtered())


def check_new_samples(result: pd.DataFrame, matrix: DenseMatrix) -> None:
    train = matrix.filtered()
    unlabelled = matrix.rows(np.equal(matrix.y, None))
    x_unlabelled = np.log1p(unlabelled.x[:, np.isin(matrix.features, train.features)])
    probabilities = naive.logistic_probabilities(
        np.log1p(train.x), train.y, x_unlabelled
    )
    class_names = ["_".join(label.split()) for label in np.unique(train.y)]
    predicted_probs = probabilities[
        np.arange(len(x_unlabelled)),
        list(map(class_names.index, result.predicted_label)),
    ]
    assert list(result.sample_id) == list(unlabelled.ids)
    np.testing.assert_allclose(
        result.probability, probabilities.max(axis=1), atol=0.005
    )
    np.testing.assert_allclose(result.probability, predicted_probs, atol=0.005)


@parametrize_jobs(classification.train_save_predict, on=SMALL_DATA_DIR)
def test_loaded_model_predicts_unlabelled_samples(run):
    check_new_samples(run.by_sample, DenseMatrix.load(SMALL_DATA_DIR))


def check_importances(result: pd.DataFrame, matrix: DenseMatrix) -> None:
    ranked = result.sort_values(["importance", "feature_id"], ascending=[False, True])
    assert list(ranked.importance_rank) == list(range(1, len(matrix.features) + 1))
    assert result.importance.sum() == pytest.approx(1)
    informative_indices = np.argsort(
        [naive.mutual_information(column > 0, matrix.y) for column in matrix.x.T]
    )[-5:]
    assert set(matrix.features[informative_indices]) <= set(
        result.feature_id[result.in_top]
    )


@parametrize_jobs(classification.forest_feature_importance, on=SMALL_DATA_DIR)
def test_forest_importance_identifies_informative_features(run):
    check_importances(run.frame, DenseMatrix.load(SMALL_DATA_DIR).filtered())


def check_approximate_neighbours(result: pd.DataFrame, matrix: DenseMatrix) -> None:
    holdout_mask = naive.assign_folds(matrix.y, 5) == 0
    train = matrix.rows(~holdout_mask)
    assert list(result.sample_id) == list(matrix.ids[holdout_mask])
    distances = naive.euclidean_distances(matrix.x[holdout_mask], train.x)
    neighbour_indices = train.ids.searchsorted(
        np.array(list(result.neighbour_ids), object)
    )
    neighbour_distances = np.take_along_axis(distances, neighbour_indices, axis=1)
    assert (np.diff(neighbour_distances) >= 0).all() and all(
        len(set(row)) == 5 for row in neighbour_indices
    )
    assert (neighbour_distances <= np.sort(distances)[:, 4:5]).mean() > 0.95
    majority_labels = [
        Counter(sorted(labels)).most_common()[0][0]
        for labels in train.y[neighbour_indices]
    ]
    assert list(result.predicted) == majority_labels


@parametrize_jobs(classification.knn_classify_approx, on=MEDIUM_DATA_DIR)
def test_approximate_knn_has_high_recall(run):
    check_approximate_neighbours(
        run.by_sample, DenseMatrix.load(MEDIUM_DATA_DIR).filtered()
    )
