"""Tests for KNN predictions when a sample's neighbour shortlist has too few training rows."""

import numpy as np
import pyarrow as pa

from taxaforge.functions.arrow import to_lists
from taxaforge.learning import knn
from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.candidates import Candidate, Trial
from taxaforge.learning.classifiers import CLASSIFIERS
from taxaforge.learning.scalers import SCALERS
from taxaforge.learning.splits import inner_splits
from taxaforge.operators.neighbours import nearest_neighbours


def test_requeries_only_samples_with_too_few_training_neighbours(spark, monkeypatch):
    indices, query_counts = np.arange(600), []
    values = np.random.default_rng(2).normal(size=(600, 3)) + 100 * (
        indices[:, None] < 30
    )
    columns = {
        "dataset": pa.repeat("d", 600),
        "sample_id": [f"{i:03}" for i in indices],
        "label": np.array(["", " é b "])[indices % 2],
        "position": indices // 2,
        "values": to_lists(values),
    }
    candidates = [
        Candidate(k, SCALERS["identity"], CLASSIFIERS["knn"].with_params(k=k))
        for k in (3, 5)
    ]
    trials = [
        Trial(candidate, split)
        for candidate in candidates
        for split in inner_splits(10)
    ]

    def nearest_neighbours_spy(queries, *args):
        query_counts.append(queries.count())
        return nearest_neighbours(queries, *args)

    def collect_predictions(block_rows: int) -> list:
        with BlockedDatasets.of(
            spark.createDataFrame(pa.table(columns)), block_rows
        ) as data:
            predictions_df = knn.KnnLearner().fit_predict(data, trials, True)
            return sorted(predictions_df.drop("fit_seconds").collect())

    monkeypatch.setattr(knn, "nearest_neighbours", nearest_neighbours_spy)
    assert collect_predictions(100) == collect_predictions(600)
    assert query_counts == [600, 30]
