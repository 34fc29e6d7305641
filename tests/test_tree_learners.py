"""Tests for fitted tree structure, simulating distributed scans with in-memory blocks."""

from functools import reduce

import numpy as np
import pytest

from taxaforge.learning import boosting
from taxaforge.learning.blocks import DatasetMetadata
from taxaforge.learning.classifiers import CLASSIFIERS
from taxaforge.learning.models import as_matrices
from taxaforge.learning.scans import train_locally
from taxaforge.learning.trees import RoutingTable, find_thresholds, concat_states
from tests import naive

RNG = np.random.default_rng(4)
Y = RNG.integers(0, 3, 1500)
X = RNG.poisson(3 + np.eye(3, 9)[Y] * 4) * (RNG.random((1500, 9)) < 0.7) * 1.0


def fit(
    name: str, x: np.ndarray = X, y: np.ndarray = Y, **params
) -> dict[str, np.ndarray]:
    classifier = CLASSIFIERS[name].with_params(**params)
    metadata = DatasetMetadata(
        "test", x.shape[1], list("abc")[: y.max() + 1], np.bincount(y)
    )
    if classifier.learner.has_parts:
        parts = classifier.learner.parts_in_task(
            metadata, x, y, np.arange(len(y)), **classifier.params
        )
        return as_matrices(concat_states(list(parts)))
    trainer = classifier.learner.train(metadata, **classifier.params)
    totals = None
    blocks = [(x[i::3], y[i::3], None) for i in range(3)]
    while True:
        try:
            request = trainer.send(totals)
        except StopIteration as stop:
            return as_matrices(stop.value)
        if request.update:
            blocks = [
                (features, targets, request.update(features, cache))
                for features, targets, cache in blocks
            ]
        totals = reduce(request.merge, (request.answer(*block) for block in blocks))


def leaves_by_tree(state: dict[str, np.ndarray]) -> np.ndarray:
    routes, roots = RoutingTable.of_state(state)
    return routes.leaves(roots, X)


def test_boosted_leaf_values_are_newton_steps_given_previous_stages():
    state = fit("regularized_boosting", n_stages=12)
    margins = np.zeros((len(X), 3))
    outputs = state["outputs"][0]
    for stage in leaves_by_tree(state).reshape(12, 3, -1):
        probs = naive.softmax(margins)
        for class_idx, (leaves, prob) in enumerate(zip(stage, probs.T)):
            leaf_ids = np.unique(leaves)
            gradient = np.bincount(leaves, prob - (Y == class_idx))[leaf_ids]
            hessian = np.bincount(leaves, 1.5 * prob * (1 - prob))[leaf_ids]
            assert len(leaf_ids) <= 2**4 and hessian.min() >= 3 - 1e-4
            np.testing.assert_allclose(
                outputs[leaf_ids], -0.1 * gradient / (hessian + 1), atol=1e-5
            )
        margins += outputs[stage].T


@pytest.mark.parametrize(("max_depth", "max_leaves"), [(3, None), (32, 12)])
def test_boosted_trees_grow_best_first_on_current_gradients(max_depth, max_leaves):
    state = fit(
        "leafwise_boosting", n_stages=4, max_depth=max_depth, max_leaves=max_leaves
    )
    splits = train_locally(find_thresholds(boosting.BoostingParams.n_bins), X, Y)
    split_masks = (X[:, splits.feature] > splits.threshold).T
    margins = np.zeros((len(X), 3))

    def grow_reference_tree(gradient: np.ndarray, hessian: np.ndarray) -> set[bytes]:
        def score_leaf(mask: np.ndarray) -> np.ndarray:
            score = (mask @ gradient) ** 2 / (mask @ hessian + 1e-3)
            return np.where(mask.sum(axis=-1) >= 20, score, -np.inf)

        def find_best_split(mask: np.ndarray, depth: int) -> tuple:
            gains = (
                score_leaf(mask & split_masks)
                + score_leaf(mask & ~split_masks)
                - score_leaf(mask)
            )
            return (
                gains.max() if depth < max_depth else 0,
                split_masks[gains.argmax()],
                mask,
                depth,
            )

        leaves = [find_best_split(np.ones(len(X), bool), 0)]
        while len(leaves) != max_leaves and leaves[-1][0] > 1e-6:
            _, is_right, mask, depth = leaves.pop()
            leaves += [
                find_best_split(mask & is_right, depth + 1),
                find_best_split(mask & ~is_right, depth + 1),
            ]
            leaves.sort(key=lambda leaf: leaf[0])
        return {leaf[2].tobytes() for leaf in leaves}

    for stage in leaves_by_tree(state).reshape(4, 3, -1):
        for class_idx, (leaves, prob) in enumerate(
            zip(stage, naive.softmax(margins).T)
        ):
            expected = grow_reference_tree(
                prob - (Y == class_idx), 1.5 * prob * (1 - prob)
            )
            assert {(leaves == leaf).tobytes() for leaf in set(leaves)} == expected
        margins += state["outputs"][0, stage].T


def test_decision_tree_supports_depth_above_30():
    # With classes that alternate along one feature, every split isolates a single sample.
    x = np.arange(100.0)[:, None]
    y = np.arange(100) % 2
    states = [fit("decision_tree", x, y, max_depth=depth) for depth in (32, 64, None)]
    assert [state["routes"].shape[1] // 2 for state in states] == [32, 64, 99]


def test_thresholds_isolate_minimum_and_bin_remaining_values_by_quantile():
    values = RNG.standard_cauchy(4000)
    x = np.column_stack([np.maximum(values, 0), values, np.full(4000, -3.3)])
    bins = train_locally(find_thresholds(11), x, None).bins(x)
    assert ((bins[:, 0] == 0) == (values <= 0)).all() and not bins[:, 2].any()
    np.testing.assert_allclose(np.bincount(bins[:, 1])[1:], [400] * 10, atol=4)


def test_leafwise_trees_reach_max_leaves_and_respect_min_leaf_samples():
    trees = leaves_by_tree(fit("leafwise_boosting", n_stages=5))
    sizes = [np.unique_counts(leaves).counts for leaves in trees]
    assert (
        len(sizes) == 15 and max(map(len, sizes)) == 31 and min(map(min, sizes)) >= 20
    )


def test_deferring_leaves_to_later_scans_does_not_change_scores(monkeypatch):
    score = CLASSIFIERS["gradient_boosting"].learner.score
    batched_state = fit("gradient_boosting", n_stages=3)
    monkeypatch.setattr(boosting, "NUMBERS_PER_REQUEST", 1)
    sequential_state = fit("gradient_boosting", n_stages=3)
    np.testing.assert_allclose(
        score(sequential_state, X), score(batched_state, X), atol=1e-5
    )


def test_extra_trees_respect_max_depth_and_store_leaf_class_proportions():
    state = fit("extra_trees", max_depth=4)
    trees = leaves_by_tree(state)
    assert len({tuple(np.unique_counts(leaves).counts) for leaves in trees}) == len(
        trees
    )
    for leaves in trees:
        assert len(set(leaves)) <= 2**4
        for leaf in set(leaves):
            class_proportions = np.eye(3)[Y[leaves == leaf]].mean(axis=0)
            np.testing.assert_allclose(state["outputs"][:, leaf], class_proportions)


def test_decision_tree_selects_best_split_at_every_node():
    def weighted_gini(targets: np.ndarray) -> float:
        return len(targets) - (np.bincount(targets) ** 2).sum() / len(targets)

    state = fit("decision_tree", max_depth=4)
    routes, roots = RoutingTable.of_state(state)
    stack = [(roots[0], X, Y, 0)]
    while stack:
        node, x, y, depth = stack.pop()
        np.testing.assert_allclose(state["outputs"][:, node], np.eye(3)[y].mean(axis=0))
        assert (routes.left[node] == node) == (depth == 4 or len(set(y)) == 1)
        if routes.left[node] != node:
            splits = [
                column > threshold
                for column in x.T
                for threshold in np.unique(column)[:-1]
            ]
            is_right = x[:, routes.feature[node]] > routes.threshold[node]
            *impurities, actual = [
                weighted_gini(y[mask]) + weighted_gini(y[~mask])
                for mask in [*splits, is_right]
            ]
            assert actual == pytest.approx(min(impurities))
            for child, mask in enumerate((~is_right, is_right), routes.left[node]):
                stack.append((child, x[mask], y[mask], depth + 1))


def test_stump_weights_are_derived_from_weighted_error():
    sample_weights = np.ones(len(Y))
    stumps = fit("adaptive_boosting", learning_rate=0.5)["stumps"]
    assert len(stumps) == 50
    for feature, threshold, left_class, right_class, stump_weight in stumps:
        is_misclassified = (
            np.where(X[:, int(feature)] > threshold, right_class, left_class) != Y
        )
        error = np.average(is_misclassified, weights=sample_weights)
        assert stump_weight == pytest.approx(0.5 * np.log(2 * (1 - error) / error))
        sample_weights *= np.exp(stump_weight * is_misclassified)


@pytest.mark.parametrize("telling", [True, False], ids=["perfect", "useless"])
def test_adaptive_boosting_stops_early_on_perfect_or_chance_level_stump(telling):
    y = np.arange(60) % 2
    assert len(fit("adaptive_boosting", y[:, None] * float(telling), y)["stumps"]) == 1
