"""Tests for shuffle, sort and memory behaviour of jobs on long tables and wide files."""

import numpy as np

from taxaforge.operators import abundance, joins, neighbours
from taxaforge.sources import named_files
from taxaforge.sources.tables import SCHEMAS


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_abundance_df(spark, *cells: tuple):
    rows = [
        (run, "amplicon", "genus", taxon, None, value) for run, taxon, value in cells
    ]
    return spark.createDataFrame(rows, SCHEMAS["run_abundance"])


def test_knn_queries_are_replicated_per_section_not_per_probed_cell(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(1500, 6))
    query_row_counts = []
    rows = [("g", f"{i:04}", vector.tolist(), "a") for i, vector in enumerate(vectors)]
    points_df = spark.createDataFrame(rows, ["group", "id", "values", "label"])

    def cogroup_spy(left, right, keys):
        query_row_counts.append(left.count())
        return joins.cogroup(left, right, keys)

    monkeypatch.setattr(neighbours, "cogroup", cogroup_spy)
    actual = neighbours.nearest_neighbours(
        points_df, points_df, 5, neighbours.APPROXIMATE
    ).collect()
    exact_neighbours = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort()[
        :, :5
    ]
    assert len(actual) == exact_neighbours.size and max(query_row_counts) <= 3 * len(
        rows
    )
    assert (
        np.mean(
            [int(row.neighbour_id) in exact_neighbours[int(row.id)] for row in actual]
        )
        > 0.96
    )


def test_file_writer_receives_long_lines_in_small_batches(spark, tmp_path):
    def write_batch_sizes(stream, batches):
        stream.write(" ".join(str(len(batch)) for batch in batches).encode())

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    lines_df = spark.range(10).selectExpr(
        "'sizes' AS file", "repeat(string(id), 1000000) AS text"
    )
    named_files.write_files(str(tmp_path), lines_df, write_batch_sizes)
    batch_sizes = list(map(int, (tmp_path / "sizes").read_text().split()))
    assert sum(batch_sizes) == 10 and max(batch_sizes) <= 4
