"""Test that model search computes accuracy in the same pass as prediction."""

from taxaforge.learning import search
from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.classifiers import build_candidates


def test_accuracy_search_does_not_materialize_predictions(spark, monkeypatch):
    values_by_label = {"a": [0, 1, 2, 103], "b": [100, 101, 110, 111]}
    rows = [
        ("d", f"{label}{position}", label, position, [float(value)])
        for label in values_by_label
        for position, value in enumerate(values_by_label[label])
    ]
    examples_df = spark.createDataFrame(
        rows, ["dataset", "sample_id", "label", "position", "values"]
    )
    monkeypatch.delattr(search, "store")
    with BlockedDatasets.of(examples_df) as datasets:
        candidates = build_candidates(["identity"], ["gaussian_nb"])
        scores_df = (
            search.ModelSearch(inner_folds=2)
            .run(datasets, candidates, nested=False)
            .fold_scores
        )
    first_fold_df = scores_df.where("inner_fold = 0").select(
        "test_score", "train_score", "converged"
    )
    # Trained on 2 and 103, class a has such high variance that it is predicted for all four
    # held-out samples.
    assert first_fold_df.collect() == [(0.5, 1.0, True)]
