"""Compute confusion matrices and derived statistics for many models at once.

Predictions are aggregated once, into at most classes-squared rows per model. Everything else uses
those ``counts``, which have the model's ``keys`` columns, ``actual``, ``predicted`` and ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.functions.numeric import xlog2x

MODEL_KEY = ("model_id",)
REPORT_SCORES = ["precision_score", "recall_score", "f1_score"]
REPORT_DECIMALS = 2
# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def count_predictions(
    predictions: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Count predictions per model, ``actual`` and ``predicted`` class, ignoring missing classes."""
    valid_predictions = predictions.dropna(subset=["actual", "predicted"])
    return valid_predictions.groupBy(*keys, "actual", "predicted").agg(
        F.count("*").alias("n")
    )


def count_class_outcomes(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute one-vs-rest ``tp``, ``fp``, ``fn`` and ``tn`` for each ``class_name``."""
    is_actual = F.col("class_name") == F.col("actual")
    is_predicted = F.col("class_name") == F.col("predicted")

    def sum_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        counts.withColumn(
            "class_name", F.explode(F.array_distinct(F.array("actual", "predicted")))
        )
        .groupBy(*keys, "class_name")
        .agg(
            sum_if(is_actual & is_predicted).alias("tp"),
            sum_if(~is_actual).alias("fp"),
            sum_if(~is_predicted).alias("fn"),
        )
        .withColumn("tn", F.sum(tp + fn).over(Window.partitionBy(*keys)) - tp - fp - fn)
    )


def _outcomes_as_doubles() -> list[Column]:
    """Cast the outcome counts to double, since a product of four can overflow a 64-bit integer."""
    return [F.col(name).cast("double") for name in ("tp", "fp", "fn", "tn")]


def densify_confusion_matrices(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Fill the missing cells of ``counts`` with zero and add each cell's ``row_share``."""
    classes = F.array_union(F.collect_set("actual"), F.collect_set("predicted"))
    cells = (
        counts.groupBy(*keys)
        .agg(classes.alias("classes"))
        .withColumn("actual", F.explode("classes"))
        .select(*keys, "actual", F.explode("classes").alias("predicted"))
    )
    row_total = F.sum("n").over(Window.partitionBy(*keys, "actual"))
    dense_counts = cells.join(counts, cells.columns, "left").fillna(0, ["n"])
    return dense_counts.withColumn("row_share", F.try_divide("n", row_total))


def classification_report(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    ratios = [(tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)]
    scores = [F.coalesce(F.try_divide(*ratio), F.lit(0.0)) for ratio in ratios]
    support = tp + fn
    n = F.sum(support)

    def build_row(
        kind: str, class_name: Column, values: Sequence[Column], row_support: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("row_kind"),
            class_name.alias("class_name"),
            *[value.alias(name) for name, value in zip(REPORT_SCORES, values)],
            row_support.alias("support"),
        )

    class_rows = F.collect_list(
        build_row("class", F.col("class_name"), scores, support)
    )
    overall_rows = F.array(
        build_row("accuracy", F.lit(""), [F.sum(tp) / n] * len(scores), n),
        build_row("macro avg", F.lit(""), [F.avg(score) for score in scores], n),
        build_row(
            "weighted avg",
            F.lit(""),
            [F.sum(score * support) / n for score in scores],
            n,
        ),
    )
    return (
        count_class_outcomes(counts, keys)
        .groupBy(*keys)
        .agg(F.concat(class_rows, overall_rows).alias("rows"))
        .select(*keys, F.inline("rows"))
    )


def round_report(report: DataFrame) -> DataFrame:
    """Round the scores of a classification report to two decimals for display."""
    return report.withColumns(
        {name: F.round(name, REPORT_DECIMALS) for name in REPORT_SCORES}
    )


def unpivot_report(report: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Unpivot a classification report to one ``metric`` and ``score`` per row, dropping support."""
    return report.unpivot(
        [*keys, "row_kind", "class_name"], REPORT_SCORES, "metric", "score"
    )


def compute_class_statistics(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute per-class rates, F-scores and likelihood ratios. Undefined values are null."""
    tp, fp, fn, tn = _outcomes_as_doubles()
    n = tp + fp + fn + tn
    ratio = F.try_divide
    tpr, tnr = ratio(tp, tp + fn), ratio(tn, tn + fp)
    ppv, npv = ratio(tp, tp + fp), ratio(tn, tn + fn)
    fnr, fpr = ratio(fn, tp + fn), ratio(fp, tn + fp)
    plr, nlr = ratio(tpr, fpr), ratio(fnr, tnr)

    def f_score(beta: float) -> Column:
        return ratio((1 + beta**2) * tp, (1 + beta**2) * tp + beta**2 * fn + fp)

    return count_class_outcomes(counts, keys).withColumns(
        {
            "tpr": tpr,
            "tnr": tnr,
            "ppv": ppv,
            "npv": npv,
            "fnr": fnr,
            "fpr": fpr,
            "fdr": ratio(fp, tp + fp),
            "false_omission": ratio(fn, tn + fn),
            "accuracy": (tp + tn) / n,
            "prevalence": (tp + fn) / n,
            "random_accuracy": (tp + fn) * (tp + fp) / (n * n),
            "jaccard": ratio(tp, tp + fp + fn),
            "f_half": f_score(0.5),
            "f1": f_score(1),
            "f2": f_score(2),
            "mcc": ratio(
                tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
            ),
            "informedness": tpr + tnr - 1,
            "markedness": ppv + npv - 1,
            "g_measure": F.sqrt(ppv * tpr),
            "plr": plr,
            "nlr": nlr,
            "dor": ratio(plr, nlr),
        }
    )


def class_statistics_with_margins(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Extend ``compute_class_statistics`` with marginal totals and the error rate for reporting."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return compute_class_statistics(counts, keys).withColumns(
        {
            "n_actual": tp + fn,
            "n_not_actual": fp + tn,
            "n_predicted": tp + fp,
            "n_not_predicted": fn + tn,
            "n": tp + fp + fn + tn,
            "error_rate": 1 - F.col("accuracy"),
        }
    )


def compute_agreement_statistics(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute each model's accuracy, its confidence interval and chance-corrected agreement scores."""
    tp, fp, fn, tn = _outcomes_as_doubles()
    p_actual = (tp + fn) / (tp + fp + fn + tn)
    p_predicted = (tp + fp) / (tp + fp + fn + tn)
    p_pooled = (p_actual + p_predicted) / 2
    n = F.sum(F.col("tp") + F.col("fn"))
    n_classes = F.count("*")
    accuracy = F.sum(tp) / n
    standard_error = F.sqrt(accuracy * (1 - accuracy) / n)
    chance_agreement = F.sum(p_actual * p_predicted)
    variance_product = (1 - F.sum(p_actual * p_actual)) * (
        1 - F.sum(p_predicted * p_predicted)
    )

    def correct_for_chance(expected: Column) -> Column:
        return F.try_divide(accuracy - expected, 1 - expected)

    by_model = count_class_outcomes(counts, keys).groupBy(*keys)
    return by_model.agg(
        n.alias("n"),
        F.sum("fn").alias("n_errors"),
        accuracy.alias("accuracy"),
        (accuracy - Z_95 * standard_error).alias("ci_low"),
        (accuracy + Z_95 * standard_error).alias("ci_high"),
        correct_for_chance(chance_agreement).alias("kappa"),
        F.try_divide(standard_error, 1 - chance_agreement).alias("kappa_se"),
        correct_for_chance(F.sum(p_pooled * p_pooled)).alias("scott_pi"),
        correct_for_chance(1 / n_classes).alias("bennett_s"),
        correct_for_chance(
            F.try_divide(F.sum(p_pooled * (1 - p_pooled)), n_classes - 1)
        ).alias("gwet_ac1"),
        F.try_divide(accuracy - chance_agreement, F.sqrt(variance_product)).alias(
            "mcc"
        ),
        F.max(p_actual).alias("no_information_rate"),
    )


def compute_information_statistics(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute each model's association and information measures between actual and predicted classes."""

    def window_by(*columns: str) -> Window:
        return Window.partitionBy(*keys, *columns)

    observed, n = F.col("n"), F.col("total")
    cells = counts.repartition(*keys).withColumns(
        {
            "total": F.sum(observed).over(window_by()).cast("double"),
            "in_row": F.sum(observed).over(window_by("actual")),
            "in_column": F.sum(observed).over(window_by("predicted")),
            "tops_row": F.row_number().over(
                window_by("actual").orderBy(observed.desc())
            )
            == 1,
            "tops_column": F.row_number().over(
                window_by("predicted").orderBy(observed.desc())
            )
            == 1,
        }
    )
    # Empty cells have no rows. Each contributes its expected count; the last term is their sum.
    marginal_product = F.col("in_row").cast("double") * F.col("in_column")
    chi_squared = (
        F.sum((observed * n - marginal_product) ** 2 / (marginal_product * n))
        + (n * n - F.sum(marginal_product)) / n
    )
    joint_stats = cells.groupBy(*keys, "total").agg(
        F.greatest(chi_squared, F.lit(0.0)).alias("chi_squared"),
        F.abs(F.sum(xlog2x(observed / n))).alias("joint_entropy"),
        F.sum(F.when(F.col("tops_row"), observed)).alias("row_tops"),
        F.sum(F.when(F.col("tops_column"), observed)).alias("column_tops"),
    )

    tp, fp, fn, tn = _outcomes_as_doubles()
    p_actual = (tp + fn) / (tp + fp + fn + tn)
    p_predicted = (tp + fp) / (tp + fp + fn + tn)
    cross_entropy = F.when(
        F.min(p_predicted) > 0, F.abs(F.sum(p_actual * F.log2(p_predicted)))
    )
    marginal_stats = (
        count_class_outcomes(counts, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_classes"),
            F.abs(F.sum(xlog2x(p_actual))).alias("actual_entropy"),
            F.abs(F.sum(xlog2x(p_predicted))).alias("predicted_entropy"),
            cross_entropy.alias("cross_entropy"),
            F.max(tp + fn).alias("top_actual"),
            F.max(tp + fp).alias("top_predicted"),
        )
    )

    def goodman_kruskal_lambda(
        conditional_max_col: str, marginal_max_col: str
    ) -> Column:
        return F.try_divide(
            F.col(conditional_max_col) - F.col(marginal_max_col),
            n - F.col(marginal_max_col),
        )

    mutual_information = (
        F.col("actual_entropy") + F.col("predicted_entropy") - F.col("joint_entropy")
    )
    return joint_stats.join(marginal_stats, list(keys)).select(
        *keys,
        "chi_squared",
        F.sqrt(F.try_divide("chi_squared", n * (F.col("n_classes") - 1))).alias(
            "cramer_v"
        ),
        "actual_entropy",
        "predicted_entropy",
        "joint_entropy",
        mutual_information.alias("mutual_information"),
        F.try_divide(mutual_information, "actual_entropy").alias("rci"),
        "cross_entropy",
        (F.col("cross_entropy") - F.col("actual_entropy")).alias("kl_divergence"),
        goodman_kruskal_lambda("column_tops", "top_actual").alias("lambda_a"),
        goodman_kruskal_lambda("row_tops", "top_predicted").alias("lambda_b"),
    )


def overall_statistics(counts: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Join the agreement and information statistics, and add phi squared and Hamming loss."""
    stats = compute_agreement_statistics(counts, keys).join(
        compute_information_statistics(counts, keys), list(keys)
    )
    per_sample_metrics = {"phi_squared": "chi_squared", "hamming_loss": "n_errors"}
    return stats.withColumns(
        {
            name: F.col(total_col) / F.col("n")
            for name, total_col in per_sample_metrics.items()
        }
    )
