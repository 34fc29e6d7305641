"""Tests that building training examples does not broadcast per-sample DataFrames."""

from taxaforge.operators.matrix import LabelledMatrix
from taxaforge.operators.prevalence import filter_by_prevalence
from tests.plans import get_node_input_columns, explain_plan


def test_sample_position_join_does_not_broadcast(spark):
    rows = [("d", f"s{i}", "ab"[i % 2], ["x"], [i + 1.0]) for i in range(4)]
    packed_df = spark.createDataFrame(
        rows, ["dataset", "sample_id", "label", "features", "abundances"]
    )
    examples_df = filter_by_prevalence(LabelledMatrix.from_packed(packed_df)).examples()
    assert "sample_id#" not in "".join(
        get_node_input_columns("BroadcastExchange", explain_plan(examples_df))
    )
    actual = sorted(examples_df.select("sample_id", "position", "values").collect())
    assert actual == [(f"s{i}", i // 2, [i + 1]) for i in range(4)]
