"""Tests for cohort matrices with one row per run."""

from taxaforge.operators import abundance
from taxaforge.operators.matrix import LabelledMatrix
from taxaforge.operators.prevalence import filter_by_prevalence
from tests.test_large_tables import get_executed_plan


def test_runs_with_no_retained_taxa_are_zero_filled_without_explode(spark):
    rows = [("d", run, "case", [taxon], [1.0]) for run, taxon in zip("abc", (3, 3, 9))]
    packed_df = spark.createDataFrame(
        rows, "dataset sample_id label features abundances".split()
    )
    matrix = LabelledMatrix.from_packed(packed_df)
    vectors_df = filter_by_prevalence(matrix, 0.5).vectors_of(matrix.samples)
    assert "Generate" not in get_executed_plan(vectors_df)
    assert dict(vectors_df.select("sample_id", "values").collect()) == {
        "a": [1],
        "b": [1],
        "c": [0],
    }
