"""Tests for scalers not expressible in SQL, on long-format cells and model search blocks."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.candidates import Trial
from taxaforge.learning.classifiers import build_candidates
from taxaforge.learning.predictions import get_scaled_rows
from taxaforge.learning.scalers import SCALERS
from taxaforge.learning.splits import HOLDOUT_SPLIT
from taxaforge.plans import scaling
from taxaforge.plans.inputs import read_filtered_matrix
from tests import naive
from tests.naive import DenseMatrix
from tests.tables import write_matrix


def make_edge_case_matrix(n_samples: int) -> np.ndarray:
    """Generate sparse counts, continuous values, a constant and proportions needing a power < -8."""
    rng = np.random.default_rng(2)
    counts = rng.poisson(4, n_samples) * (rng.random(n_samples) < 0.4)
    proportions = rng.exponential(0.02, n_samples)
    continuous = rng.lognormal(size=n_samples)
    return np.column_stack([counts, continuous, np.full(n_samples, 0.1), proportions])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write more labelled samples than quantiles, plus unlabelled ones outside the fitted range."""
    values = np.vstack(
        [
            make_edge_case_matrix(1300),
            np.full(4, 1e-9),
            np.full(4, 1e3),
            np.full(4, 2.5),
        ]
    )
    return write_matrix(
        tmp_path_factory.mktemp("scaling"), values, list("ab") * 650 + [None] * 3
    )


def normal(level: float) -> float:
    return NormalDist().inv_cdf(np.clip(level, 1e-7, 1 - 1e-7))


def check_quantiles(result: pd.DataFrame, matrix: DenseMatrix) -> None:
    train_values = dict(zip(matrix.features, matrix.labelled().x.T))
    assert len(result) == np.count_nonzero(matrix.x[:, matrix.labelled().x.any(axis=0)])
    row_indices = matrix.ids.searchsorted(result.sample_id)
    values = matrix.x[row_indices, matrix.features.searchsorted(result.feature_id)]
    distinct = result.assign(value=values).drop(columns="sample_id").drop_duplicates()
    for feature, cells in distinct.groupby("feature_id"):
        quantiles = naive.landmarks(train_values[feature])
        levels = [naive.uniform_level(quantiles, value) for value in cells.value]
        np.testing.assert_allclose(cells.uniform, levels, atol=1e-9)
        np.testing.assert_allclose(cells.normal, list(map(normal, levels)), atol=1e-7)


def check_power_transform(
    result: pd.DataFrame, matrix: DenseMatrix, box_cox: bool
) -> None:
    assert len(result) == np.count_nonzero(matrix.x)
    for values, (_, cells) in zip(matrix.x.T, result.groupby("feature_id")):
        log_fn = np.log if box_cox else np.log1p
        (power,) = set(cells.power)
        train_values = values[values > 0] if box_cox else values
        assert power == pytest.approx(
            naive.max_likelihood_power(log_fn(train_values)), abs=5e-4
        )
        log_values = log_fn(cells.abundance.to_numpy())
        scaled = np.expm1(power * log_values) / power if power else log_values
        if box_cox:
            scaled = (scaled - scaled.mean()) / (scaled.std() if np.ptp(scaled) else 1)
        np.testing.assert_allclose(cells.scaled, scaled, atol=1e-9)


def check_landmarks(result: pd.DataFrame, matrix: DenseMatrix) -> None:
    feature_quantiles = result.pivot(
        index="feature_id", columns="landmark_no", values="landmark"
    ).to_numpy()
    assert feature_quantiles.shape == (len(matrix.features), 1000)
    ranks = np.linspace(0, len(matrix.ids), 1000)
    rank_tolerance = 0.001 * len(matrix.ids) + 1
    for quantiles, values in zip(feature_quantiles, np.sort(matrix.x.T)):
        assert (quantiles[0], quantiles[-1]) == (values[0], values[-1]) and (
            np.diff(quantiles) >= 0
        ).all()
        assert (values.searchsorted(quantiles) <= ranks + rank_tolerance).all()
        assert (
            values.searchsorted(quantiles, side="right") >= ranks - rank_tolerance
        ).all()


def test_quantile_transform_matches_reference(spark, data_dir, as_if_large):
    check_quantiles(
        scaling.scale_quantile(spark, data_dir).toPandas(), DenseMatrix.load(data_dir)
    )


def test_yeo_johnson_finds_max_likelihood_power(spark, data_dir):
    result = scaling.scale_yeo_johnson(spark, data_dir).toPandas()
    assert result.power.min() < -8
    check_power_transform(result, DenseMatrix.load(data_dir).filtered(), box_cox=False)


def test_box_cox_finds_max_likelihood_power_and_standardises(spark, data_dir):
    result = scaling.scale_box_cox(spark, data_dir).toPandas()
    check_power_transform(result, DenseMatrix.load(data_dir).filtered(), box_cox=True)


def test_approximate_quantiles_are_within_rank_error_bound(spark, data_dir):
    result = scaling.quantile_landmarks_approx(spark, data_dir).toPandas()
    check_landmarks(result, DenseMatrix.load(data_dir).filtered())


def test_search_scalers_are_fitted_on_training_samples_only(spark, tmp_path):
    x = make_edge_case_matrix(60)
    labels = np.array(list("abc") * 20)
    train = x[naive.assign_folds(labels, 5) > 0]
    trials = [
        Trial(candidate, HOLDOUT_SPLIT)
        for candidate in build_candidates(SCALERS, ["knn"])
    ]
    with BlockedDatasets.of(
        read_filtered_matrix(spark, write_matrix(tmp_path, x, labels)).examples(), 16
    ) as data:
        scaled_df = get_scaled_rows(
            data.fit_scalers(SCALERS.values(), [HOLDOUT_SPLIT]), trials
        )
        sorted_rows = (
            scaled_df.orderBy("candidate_no", "sample_id").select("values").collect()
        )
    actual = dict(zip(SCALERS, np.reshape(sorted_rows, (len(SCALERS), *x.shape))))

    def replace_zero_scale(scale: np.ndarray) -> np.ndarray:
        return np.where(scale > 1e-12, scale, 1)

    powers = np.array(
        [naive.max_likelihood_power(np.log1p(column)) for column in train.T]
    )
    quantiles = [naive.landmarks(column) for column in train.T]
    levels = np.array([list(map(naive.uniform_level, quantiles, row)) for row in x])
    expected = {
        "identity": x,
        "binarize": x > 0,
        "min_max": (x - train.min(axis=0)) / replace_zero_scale(np.ptp(train, axis=0)),
        "max_abs": x / train.max(axis=0),
        "standard": (x - train.mean(axis=0)) / replace_zero_scale(train.std(axis=0)),
        "robust": x
        / replace_zero_scale(np.ptp(np.percentile(train, [25, 75], axis=0), axis=0)),
        "yeo_johnson": ((1 + x) ** powers - 1) / powers,
        "quantile_normal": np.vectorize(normal)(levels),
        "quantile_uniform": levels,
        "unit_length": x / np.linalg.norm(x, axis=1, keepdims=True),
        "log1p": np.log1p(x),
    }
    for name, scaled in actual.items():
        # The Yeo-Johnson power search is only accurate to 2.5e-4.
        tolerance = 1e-3 if name == "yeo_johnson" else 1e-8
        np.testing.assert_allclose(scaled, expected[name], atol=tolerance, err_msg=name)
