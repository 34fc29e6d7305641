"""Tests that study file contents are shuffled once on read and once on write."""

from taxaforge.sources import matrix_files
from taxaforge.sources.named_files import as_text, write_files
from tests.plans import get_node_input_columns, explain_plan


def test_output_file_assignment_does_not_shuffle_values(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(matrix_files, "SAMPLES_PER_FILE", 2)
    sizes = {"long": 5, "short": 2}
    samples_df = spark.createDataFrame(
        [
            (name, f"s{i}", -i, [(0, i + 0.5)], 1)
            for name in sizes
            for i in range(sizes[name])
        ],
        "dataset string, sample_id string, place int, "
        "row array<struct<index: int, value: double>>, width int",
    )
    features = [(name, "x", 0) for name in [*sizes, "empty"]]
    features_df = spark.createDataFrame(
        features, ["dataset", "feature_id", "column_no"]
    )
    lines_df = matrix_files.sample_csv_lines("m", samples_df, features_df)
    assert "row#" not in "".join(
        get_node_input_columns("Exchange", explain_plan(lines_df))
    )
    write_files(str(tmp_path), lines_df, as_text)
    assert {
        str(path.relative_to(tmp_path)): path.read_text()
        for path in tmp_path.glob("*/*")
    } == {
        "long/m.csv": "#SampleID,x\ns4,4.5\ns3,3.5\n",
        "long/m.1.csv": "#SampleID,x\ns2,2.5\ns1,1.5\n",
        "long/m.2.csv": "#SampleID,x\ns0,0.5\n",
        "short/m.csv": "#SampleID,x\ns1,1.5\ns0,0.5\n",
    }
