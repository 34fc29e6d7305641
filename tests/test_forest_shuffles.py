"""Tests for shuffle behaviour when reading a matrix and predicting with a deep forest."""

import numpy as np
import pyarrow as pa

from taxaforge.learning import forest_models
from taxaforge.learning.predictions import aggregate_votes, prediction_schema
from taxaforge.operators import matrix
from taxaforge.plans import inputs
from taxaforge.sources.tables import SCHEMAS
from tests.plans import get_node_input_columns, explain_plan, record_plans


def test_cells_are_packed_by_sample_before_shuffle(spark, monkeypatch, tmp_path):
    cells = [
        ("a", "y", 2.0),
        ("a", "x", 1.0),
        ("b", "x", -1.0),
        ("c", "y", 3.0),
        ("d", "z", 4.0),
    ]
    tables = {
        "matrix_cells": [(*cell, None) for cell in [*cells, ("c", "x", None)]],
        "sample_labels": [("a", "p"), ("b", "p"), ("c", "q"), ("d", None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows * 2, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    plans = record_plans(monkeypatch, "store", inputs, matrix)
    vectors_df = inputs.read_filtered_matrix(spark, str(tmp_path)).pack().vectors()
    assert dict(vectors_df.drop("dataset").collect()) == {"a": [1, 2], "c": [0, 3]}
    assert not [
        columns
        for columns in get_node_input_columns("Exchange", *plans)
        if "abundance#" in columns
    ]


def test_partial_votes_are_aggregated_in_one_shuffle(spark):
    base_row = ("d", 0, 0, 0, "s", "a", 0, True, 1.0, True, "a")
    partial_votes = [
        (*base_row, list(zip("abc", votes)))
        for votes in ([1.0, 0.0, 2.0], [0.0, 2.0, 0.0])
    ]
    aggregated_df = aggregate_votes(
        spark.createDataFrame(partial_votes, prediction_schema(True)), True
    )
    assert len(get_node_input_columns("Exchange", explain_plan(aggregated_df))) == 1
    actual = aggregated_df.select("fit_seconds", "predicted", "scores").collect()
    assert actual == [(2, "b", [("a", 0.2), ("b", 0.4), ("c", 0.4)])]


def test_sparse_bin_encoding_is_compact_and_round_trips():
    bins = np.zeros((6, 64), np.uint8)
    bins[[0, 1, 4], [63, 0, 9]] = 5, 6, 7
    encoded = pa.table(forest_models._encode_sparse(bins, np.array([0, 2, 4, 5])))
    assert encoded.nbytes < bins.nbytes / 4
    assert np.array_equal(
        forest_models._decode_sparse(encoded[1:], 4, np.uint8), bins[2:]
    )
