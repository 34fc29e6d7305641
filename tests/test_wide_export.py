"""Tests for shuffle and sort behaviour in the dense matrix export."""

from taxaforge.plans import repository
from taxaforge.sources import sinks
from tests.test_large_tables import get_executed_plan, create_abundance_df


def test_export_shuffles_cells_once_and_scales_partitions_with_output_size(
    spark, monkeypatch, tmp_path
):
    abundance_df = create_abundance_df(
        spark, ("b", 7, 5.0), ("b", 7, 5.0), ("b", 3, 0.0), ("a", 12, 2.0)
    )
    measure = repository.checkpoint_and_measure
    writer = sinks._writer
    plans = []

    def capture_plan(func):
        return lambda df, *args, **kwargs: (
            plans.append(get_executed_plan(df)) or func(df, *args, **kwargs)
        )

    monkeypatch.setattr(repository, "read_table", lambda *_: abundance_df)
    monkeypatch.setattr(repository, "checkpoint_and_measure", capture_plan(measure))
    monkeypatch.setattr(sinks, "_writer", capture_plan(writer))
    monkeypatch.setattr(sinks, "SORTED_BYTES", 1)
    result_df = repository.abundance_wide_export(spark, "unused", tmp_path)
    assert dict(result_df.select("run_id", "abundances").collect()) == {
        "a": [0, 2],
        "b": [5, 0],
    }
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert (
        f", {max(48, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in plans[1]
    )
