"""Jobs that evaluate the logged predictions and hyperparameter searches of earlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.folds import INNER_FOLDS
from taxaforge.operators import confusion, cv_results, roc
from taxaforge.operators.confusion import MODEL_KEY
from taxaforge.operators.joins import LookupTable
from taxaforge.plans import reports
from taxaforge.sources.sinks import open_job_output
from taxaforge.sources.tables import read_table
from taxaforge.sources.text_files import read_confusion_csv
from taxaforge.workspace import checkpoint, store

_SEARCH_KEY = ["search_id"]


def _read_predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and deduplicate the logged predictions, pruning columns before the shuffle."""
    predictions = read_table(spark, data_dir, "scored_samples")
    return predictions.select("model_id", "sample_id", "actual", *columns).distinct()


def _read_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.count_predictions(_read_predictions(spark, data_dir, "predicted"))


def _read_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.count_scores(
        roc.explode_scores(_read_predictions(spark, data_dir, "scores"))
    )


def confusion_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and write a dense confusion matrix for each model."""
    matrices = checkpoint(
        confusion.densify_confusion_matrices(
            checkpoint(_read_confusion_counts(spark, data_dir))
        )
    )
    with open_job_output(spark, out_dir, "confusion") as out:
        reports.write_confusion_matrices(out, matrices, *MODEL_KEY)
    return matrices


def classification_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report per-class and averaged precision, recall, F1 and support for each model."""
    report = checkpoint(
        confusion.classification_report(_read_confusion_counts(spark, data_dir))
    )
    with open_job_output(spark, out_dir, "reports") as out:
        out.write_all(*reports.build_classification_writes(out, report, *MODEL_KEY))
    return report


def confusion_class_statistics(
    spark: SparkSession, data_dir: str, csv_path: str | None = None, model_id: int = 0
) -> DataFrame:
    """Compute extended one-vs-rest statistics for each model and class.

    If ``csv_path`` is given, read one model's square confusion matrix from it instead of using
    the prediction log.
    """
    counts = (
        read_confusion_csv(spark, csv_path, model_id)
        if csv_path
        else _read_confusion_counts(spark, data_dir)
    )
    return confusion.compute_class_statistics(counts)


def confusion_agreement_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, its confidence interval and chance-corrected agreement."""
    return confusion.compute_agreement_statistics(
        _read_confusion_counts(spark, data_dir)
    )


def confusion_information_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute information-theoretic statistics of each model's predicted and actual classes."""
    return confusion.compute_information_statistics(
        checkpoint(_read_confusion_counts(spark, data_dir))
    )


def roc_class_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curves: one for a binary model, otherwise one per class."""
    return roc.class_curves(_read_score_counts(spark, data_dir))


def roc_micro_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the micro-averaged ROC curve of each model with three or more classes."""
    return roc.micro_curves(_read_score_counts(spark, data_dir))


def roc_macro_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the macro-averaged ROC curve of each model with three or more classes."""
    return roc.macro_curves(_read_score_counts(spark, data_dir))


def score_based_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, average precision and negative log loss, where defined."""
    return roc.compute_score_metrics(_read_score_counts(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each model and class to within 0.0025, without sorting."""
    class_scores = roc.explode_scores(_read_predictions(spark, data_dir, "scores"))
    return roc.approximate_roc_auc(store(class_scores))


def evaluation_reports_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all evaluation reports and return one summary row per model."""
    predictions = _read_predictions(spark, data_dir, "predicted", "scores")
    valid_predictions = checkpoint(predictions.dropna(subset=["actual", "predicted"]))
    confusion_counts = checkpoint(confusion.count_predictions(valid_predictions))
    score_counts = roc.count_scores(roc.explode_scores(valid_predictions))
    with open_job_output(spark, out_dir, "evaluation") as out:
        summary, *_ = out.write_all(
            lambda: out.write_table(
                "summary", _summarise_models(confusion_counts, score_counts)
            ),
            *reports.build_evaluation_writes(
                out, confusion_counts, score_counts, *MODEL_KEY
            ),
        )
    return summary


def _summarise_models(
    confusion_counts: DataFrame, score_counts: DataFrame
) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    by_model = confusion.count_class_outcomes(confusion_counts).groupBy(*MODEL_KEY)
    model_metrics = LookupTable(
        by_model.agg(
            F.sum(tp + fn).alias("n_samples"),
            F.count("*").cast("int").alias("n_classes"),
            (F.sum(tp) / F.sum(tp + fn)).alias("accuracy"),
            F.avg(2 * tp / (2 * tp + fp + fn)).alias("macro_f1"),
            F.max("class_name").alias("last_class"),
        ),
        MODEL_KEY,
    )
    pooled_counts = roc.pool_classes(
        model_metrics.onto(score_counts).where(roc.has_roc_curve())
    )
    aucs = roc.compute_ranking_metrics(pooled_counts, MODEL_KEY).select(
        *MODEL_KEY, F.col("roc_auc").alias("auc")
    )
    return model_metrics.frame.drop("last_class").join(aucs, list(MODEL_KEY), "left")


def cv_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged search's fold scores, rank its candidates and identify the best."""
    fold_scores = (
        read_table(spark, data_dir, "fold_scores").drop("search_mode").distinct()
    )
    return cv_results.summarise_candidates(fold_scores, _SEARCH_KEY, INNER_FOLDS)


def cv_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ranks, including ties, of each search run with default parameters."""
    fold_scores = read_table(spark, data_dir, "fold_scores").where(
        F.col("search_mode") == "default"
    )
    summary = cv_results.summarise_candidates(
        fold_scores.distinct(), _SEARCH_KEY, INNER_FOLDS
    )
    return cv_results.get_top_candidates(summary, _SEARCH_KEY)
