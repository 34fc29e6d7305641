"""Tests for feature filtering when samples are not sorted by dataset."""

import pyarrow as pa

from taxaforge.operators import matrix


def test_interleaved_rows_are_filtered_once_per_dataset(monkeypatch):
    selected_features = {"a": [7, 3], "b": [5]}
    original_filter = matrix._cut_samples
    batch_sizes = []
    base_row = {"label": "x", "features": [3, 5, 7], "abundances": [1.0, 2.0, 3.0]}
    rows = [
        {
            "dataset": dataset,
            "sample_id": str(i),
            "kept": selected_features[dataset],
            **base_row,
        }
        for i, dataset in enumerate("ab" * 20)
    ]
    monkeypatch.setattr(
        matrix,
        "_cut_samples",
        lambda batch: batch_sizes.append(len(batch)) or original_filter(batch),
    )
    actual = pa.Table.from_batches(
        matrix._filter_batch_features([pa.RecordBatch.from_pylist(rows)])
    )
    assert (
        actual.sort_by("dataset")["abundances"].to_pylist()
        == [[3, 1]] * 20 + [[2]] * 20
    )
    assert batch_sizes == [20, 20]
