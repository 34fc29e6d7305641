"""Tests for filtering, feature selection, class balancing and projections of a single matrix."""

import itertools
from collections import Counter

import numpy as np
import pytest
from taxaforge.operators.matrix import decode_labels, encode_labels
from taxaforge.plans.inputs import read_labelled_matrix
from tests import naive
from tests.naive import DenseMatrix
from tests.tables import assert_same_rows, collect_rows


def expected_mrmr_selection(matrix: DenseMatrix, n_selected: int | None) -> list[dict]:
    feature_ids = matrix.features
    return [
        {
            "pick_no": rank,
            "feature_id": feature_ids[column],
            "relevance": relevance,
            "score": score,
        }
        for rank, (column, relevance, score) in enumerate(
            naive.mrmr(matrix, n_selected), 1
        )
    ]


def expected_projection(matrix: DenseMatrix, centre: bool) -> list[dict]:
    x = matrix.x - centre * matrix.x.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(x, full_matrices=False)
    rows = []
    for component, (singular_value, axis) in enumerate(
        zip(singular_values[:10], axes), 1
    ):
        coordinates = x @ axis * np.sign(axis[np.abs(axis).argmax()])
        component_stats = {
            "component": component,
            "explained_ratio": coordinates.var() / x.var(axis=0).sum(),
        }
        component_stats |= {} if centre else {"singular_value": singular_value}
        for sample_id, coordinate in zip(matrix.ids, coordinates):
            rows.append(
                {"sample_id": sample_id, "coordinate": coordinate, **component_stats}
            )
    return rows


def check_synthetic_samples(rows: list[dict], matrix: DenseMatrix) -> None:
    class_counts = Counter(matrix.y)
    index_by_id = {sample_id: i for i, sample_id in enumerate(matrix.ids)}
    majority_count = max(class_counts.values())
    assert sorted((row["label"], row["synthetic_no"]) for row in rows) == [
        (label, i + 1)
        for label in sorted(class_counts)
        for i in range(majority_count - class_counts[label])
    ]
    n_true_neighbours = 0
    for row in rows:
        base = index_by_id[row["base_id"]]
        neighbour = index_by_id[row["neighbour_id"]]
        assert (
            matrix.y[base] == matrix.y[neighbour] == row["label"]
            and 0 <= row["gap"] < 1
        )
        assert (base == neighbour) == (class_counts[row["label"]] == 1)
        delta = matrix.x[neighbour] - matrix.x[base]
        np.testing.assert_allclose(
            row["abundances"], matrix.x[base] + row["gap"] * delta
        )
        same_class_distances = naive.euclidean_distances(
            matrix.x[[base]], matrix.x[matrix.y == row["label"]]
        )[0]
        n_true_neighbours += (
            np.linalg.norm(delta) <= np.sort(same_class_distances)[:6].max() + 1e-9
        )
    assert n_true_neighbours >= 0.95 * len(rows)
    assert np.mean([row["gap"] for row in rows]) == pytest.approx(0.5, abs=0.1)


def test_label_encoding_round_trips(spark, odd_dir):
    matrix = read_labelled_matrix(spark, odd_dir)
    decoded_df = decode_labels(encode_labels(matrix).drop("label"), matrix)
    assert_same_rows(
        decoded_df.select(*matrix.samples.columns), collect_rows(matrix.samples)
    )
