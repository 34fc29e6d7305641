"""Test shuffle behaviour when packing examples into blocks."""

import re

from pyspark.sql import functions as F

from taxaforge.learning import blocks
from tests.plans import get_node_input_columns, record_plans


def test_values_are_shuffled_once_and_blocks_are_evenly_partitioned(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 8)
    rows = [("d", f"s{i}", "ab"[i % 2], i // 2, [float(i)]) for i in range(400)]
    examples_df = spark.createDataFrame(
        rows, ["dataset", "sample_id", "label", "position", "values"]
    )
    plans = record_plans(monkeypatch, "checkpoint", blocks)
    with blocks.BlockedDatasets.of(examples_df) as datasets:
        block_rows = datasets.frame.select(
            F.spark_partition_id(), "sample_ids", "values"
        ).collect()
    assert len({row[0] for row in block_rows}) == datasets.n_partitions
    sample_values = [pair for _, *columns in block_rows for pair in zip(*columns)]
    assert sorted(sample_values) == sorted((f"s{i}", i) for i in range(400))
    shuffle_inputs = get_node_input_columns("Exchange", *plans)
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search("values#|member#|buf#", columns)
            ]
        )
        == 1
    )
