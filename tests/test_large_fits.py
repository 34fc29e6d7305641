"""Tests for the data that multi-block fits collect to the driver, send to workers and shuffle."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from taxaforge.functions.arrow import to_lists
from taxaforge.learning import forests, network, scans
from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.candidates import Candidate, Trial
from taxaforge.learning.classifiers import CLASSIFIERS
from taxaforge.learning.scalers import SCALERS
from taxaforge.learning.splits import ALL_SAMPLES

N_ROWS = 4000


def random_examples(spark, n_rows: int, n_features: int):
    rng = np.random.default_rng(3)
    indices = np.arange(n_rows)
    columns = {
        "dataset": pa.repeat("d", n_rows),
        "sample_id": indices.astype(str),
        "label": np.array(["a", "b"])[indices % 2],
        "position": indices // 2,
        "values": to_lists(
            rng.integers(0, 200, (n_rows, n_features)) + indices[:, None] % 2 * 20.0
        ),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def data(spark):
    with BlockedDatasets.of(random_examples(spark, N_ROWS, 16)) as datasets:
        yield datasets


def make_trial(classifier_name: str, **params) -> Trial:
    candidate = Candidate(
        0, SCALERS["identity"], CLASSIFIERS[classifier_name].with_params(**params)
    )
    return Trial(candidate, ALL_SAMPLES, predicts_all=True)


def test_driver_collects_best_splits_without_histograms(data, monkeypatch):
    original_collect, result_sizes = RDD.collect, []

    def collect_spy(rdd):
        result_sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    forests.BAGGED_TREES.fit(data, [make_trial("bagged_trees", max_depth=2)])
    _thresholds_size, *level_sizes = result_sizes
    assert 0 < max(level_sizes) < 10_000


def test_vote_row_count_does_not_grow_with_forest_parts(data, monkeypatch):
    monkeypatch.setattr(forests, "CELLS_PER_PART", 5000)
    trials = [make_trial("extra_trees", n_trees=6, max_depth=16)]
    models = forests.EXTRA_TREES.fit(data, trials)
    votes = (
        models.by_part(data, trials, with_scores=True).select("scores.score").collect()
    )
    assert models.states.count() > 10 and len(votes) == 2 * N_ROWS
    assert np.sum(votes) == pytest.approx(6 * N_ROWS)


def test_worker_receives_partition_in_bounded_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    with BlockedDatasets.of(random_examples(spark, N_ROWS, 400)) as wide_data:
        batch_sizes = (
            wide_data.frame.coalesce(1)
            .mapInArrow(get_batch_sizes, "n_bytes long")
            .collect()
        )
    assert np.max(batch_sizes) < 6e6 < np.sum(batch_sizes) / 2


def test_shallow_forest_matches_single_block_fit_without_shuffling_rows(
    spark, data, monkeypatch
):
    monkeypatch.delattr(forests, "_route_rows")
    trials = [make_trial("random_forest", n_trees=5, max_depth=4)]
    with BlockedDatasets.of(random_examples(spark, N_ROWS, 16), N_ROWS) as single_block:
        predictions = [
            forests.RANDOM_FOREST.fit_predict(datasets, trials, True)
            for datasets in (single_block, data)
        ]
        expected, actual = (
            dict(df.select("sample_id", "scores").collect()) for df in predictions
        )
    assert len(actual) == N_ROWS and actual == expected


def test_large_scans_apply_each_update_once(spark, data, monkeypatch):
    monkeypatch.setattr(scans, "REPLAYED_ROWS", N_ROWS, raising=False)
    n_updated = spark.sparkContext.accumulator(0)

    def update(values, cache):
        n_updated.add(len(values))
        return (cache or 0) + values.sum()

    def train(_metadata):
        for _ in range(4):
            yield scans.ScanRequest(lambda *args: (args[2],), update=update)
        return (yield scans.ScanRequest(lambda *args: (args[2], args[0].sum())))

    (fit,) = scans.train_by_scans(data, [make_trial("gaussian_nb")], train, 1)
    assert fit.state[0] == 4 * fit.state[1] and n_updated.value == 4 * N_ROWS


def test_network_pass_keeps_one_hidden_activation_matrix_in_memory():
    args = (
        np.ones((100, 5)),
        np.ones((2, 101)),
        np.ones((N_ROWS, 4)),
        np.arange(N_ROWS) % 2,
    )
    tracemalloc.start()
    network.loss_and_gradients(*args)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * 100 * N_ROWS * 8
