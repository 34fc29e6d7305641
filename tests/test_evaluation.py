"""Tests for evaluation report files and approximate ROC AUC."""

import numpy as np
import pytest

from taxaforge.plans import evaluation, evaluation_sql
from tests.runs import parametrize_jobs
from tests.tables import append_rows, assert_same_rows, timestamp_at, query, read_report

LABEL_PAIRS = [("a", "a")] * 2 + [("a", "A"), ("A", "A"), ("b, c", "a")]


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [
        (7, str(i), *pair, [("a", 1 / (i + 1))], timestamp_at(0))
        for i, pair in enumerate(LABEL_PAIRS)
    ]
    return append_rows(tmp_path / "data", scored_samples=rows)


def test_exports_square_confusion_matrix_and_rounded_and_long_form_reports(
    spark, data_dir, tmp_path
):
    evaluation.evaluation_reports_export(spark, data_dir, tmp_path)
    run_dir = tmp_path / (tmp_path / "CURRENT").read_text()
    expected_csv = ',A,a,"b, c"\nA,1,0,0\na,1,2,0\n"b, c",0,1,0\n'
    assert (run_dir / "reports/7/confusion_matrix.csv").read_text() == expected_csv
    report = {
        row["class_name"]: row
        for row in read_report(run_dir, "classification_report", "7")
    }
    assert (report["a"]["recall_score"], report["a"]["support"]) == ("0.67", "3")
    long_form = read_report(run_dir, "classification_report_long", "7")
    assert len(long_form) == 6 * 3 and "support" not in long_form[0]
    assert {row["auc"] for row in read_report(run_dir, "roc_class_curves", "7")} == {
        "1.0"
    }


@parametrize_jobs(evaluation.confusion_matrices)
def test_computes_class_statistics_from_confusion_matrix_csv(spark, run):
    expected = query(evaluation_sql.CLASS_STATISTICS, run.data_dir)
    paths_by_model = {
        int(path.parent.name): str(path) for path in run.folder.glob("reports/*/*.csv")
    }
    assert set(paths_by_model) == {row["model_id"] for row in expected}
    for model_id in (min(paths_by_model), max(paths_by_model)):
        statistics_df = evaluation.confusion_class_statistics(
            spark, "", paths_by_model[model_id], model_id
        )
        assert_same_rows(
            statistics_df, [row for row in expected if row["model_id"] == model_id]
        )


@pytest.fixture
def two_by_two(spark, tmp_path):
    """Write binary predictions with 50/50 true labels, 60/40 predicted labels and 70% accuracy."""
    pairs = ["yy"] * 20 + ["yn"] * 5 + ["ny"] * 10 + ["nn"] * 15
    rows = [(1, str(i), *pair, None, timestamp_at(0)) for i, pair in enumerate(pairs)]
    return append_rows(tmp_path, scored_samples=rows)


def test_agreement_statistics_match_hand_computed_values(spark, two_by_two):
    (row,) = evaluation.confusion_agreement_statistics(spark, two_by_two).collect()
    interval = (0.572977, 0.827023)
    kappas = (0.4, 0.129615, 0.195 / 0.495, 0.4, 0.205 / 0.505)
    assert row == pytest.approx(
        (1, 50, 15, 0.7, *interval, *kappas, 6**-0.5, 0.5), abs=1e-6
    )


def test_information_statistics_match_hand_computed_values(spark, two_by_two):
    (row,) = evaluation.confusion_information_statistics(spark, two_by_two).collect()
    entropies = (1, 0.970951, 1.846439, 0.124511, 0.124511, 1.029447, 0.029447)
    assert row == pytest.approx((1, 25 / 3, 6**-0.5, *entropies, 0.4, 0.25), abs=1e-6)


def test_macro_roc_curve_matches_hand_computed_values(spark, tmp_path):
    # The only positive sample ranks first for class a, second for b and last for c.
    scores = {"a": (0.9, 0.8, 0.5), "b": (0.2, 0.5, 0.4), "c": (0.1, 0.1, 0.3)}
    rows = [
        (1, label, label, None, list(zip("abc", values)), timestamp_at(0))
        for label, values in scores.items()
    ]
    curve_df = evaluation.roc_macro_curves(
        spark, append_rows(tmp_path, scored_samples=rows)
    )
    points = sorted(curve_df.select("point_no", "fpr", "tpr", "auc").collect())
    np.testing.assert_allclose(
        points, [(i, i / 2, (i + 1) / 3, 2 / 3) for i in range(3)]
    )


def test_top_candidates_match_hand_computed_values(spark, tmp_path):
    # Candidates 9 and 10 tie at rank 10. Candidate 12 scores highest but is missing a fold.
    means = [0.9 - i / 20 for i in range(10)] + [0.45, 0.2, 0.99]
    rows = [
        (
            1,
            "default",
            candidate_no,
            "log1p",
            "knn",
            "{}",
            fold,
            mean + (fold - 2) / 100,
            None,
            float(fold),
        )
        for candidate_no, mean in enumerate(means)
        for fold in range(4 if candidate_no == 12 else 5)
    ]
    top_candidates = sorted(
        evaluation.cv_top_candidates(
            spark, append_rows(tmp_path, fold_scores=rows)
        ).collect()
    )
    assert [row.test_rank for row in top_candidates] == [*range(1, 11), 10]
    assert top_candidates[0] == pytest.approx(
        (1, 0, "log1p_knn", 1, None, 0.9, 2**0.5 / 100, 2)
    )


def test_approximate_auc_handles_heavy_tails_and_many_ties(spark, tmp_path):
    rng = np.random.default_rng(5)
    is_a = rng.random(6000) < 0.1
    margins = rng.standard_cauchy(6000) ** 3 + is_a
    tied_scores = np.where(
        rng.random(6000) < 0.6, 0, rng.random(6000) * 1e-12 * (2 - is_a)
    )
    samples = [
        (
            1,
            str(i),
            "ba"[int(is_a[i])],
            [("a", margins[i]), ("b", tied_scores[i]), ("c", 0.0)],
        )
        for i in range(6000)
    ]
    rows = [(*row[:3], None, row[3], timestamp_at(0)) for row in samples]
    result = evaluation.roc_auc_approx(
        spark, append_rows(tmp_path, scored_samples=rows)
    )
    auc_by_class = {row.class_name: row for row in result.collect()}
    assert auc_by_class["c"][2:] == (0, 6000, None)
    for class_name, scores, is_positive in (
        ("a", margins, is_a),
        ("b", tied_scores, ~is_a),
    ):
        exact_auc = (
            np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1
        ) / 2
        assert auc_by_class[class_name].auc == pytest.approx(exact_auc, abs=0.0025)
        assert auc_by_class[class_name].n_positive == is_positive.sum()
