"""ROC curves and score-based metrics, computed for many models at once.

Equal scores are aggregated before sorting, and curves are accumulated per range partition, so a
model with a very large prediction log is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrays import count_at_most
from taxaforge.functions.numeric import quantile_levels
from taxaforge.operators.confusion import MODEL_KEY
from taxaforge.operators.joins import LookupTable
from taxaforge.operators.ordering import OrderedGroups
from taxaforge.workspace import checkpoint

MIN_PROBABILITY = 1e-15
# Each bucket holds at most 1/256 + 2/2000 of the negatives, so the AUC error is below 0.0025.
AUC_BUCKETS = 256
AUC_SKETCH_ACCURACY = 2000

_EXACT_SUM_TYPE = "decimal(27, 15)"


def explode_scores(
    predictions: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Explode labelled samples into one row per score: ``class_name``, ``score``, ``is_actual``."""
    return (
        predictions.where(F.col("actual").isNotNull())
        .select(*keys, "actual", F.inline("scores"))
        .where(F.col("score").isNotNull())
        .withColumn("is_actual", F.col("class_name") == F.col("actual"))
        .drop("actual")
    )


def count_scores(scores: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct score of each class."""
    return checkpoint(
        scores.groupBy(*keys, "class_name", "score").agg(
            F.count_if("is_actual").alias("positives"),
            F.count_if(~F.col("is_actual")).alias("negatives"),
        )
    )


def _add_class_metadata(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    class_metadata = counts.groupBy(*keys).agg(
        F.count_distinct("class_name").alias("n_classes"),
        F.max("class_name").alias("last_class"),
    )
    return LookupTable(class_metadata, keys).onto(counts)


def has_roc_curve() -> Column:
    """Return whether a class gets a ROC curve.

    For binary models only the class that sorts last does, since the other curve would mirror it.
    """
    return (F.col("n_classes") != 2) | (F.col("class_name") == F.col("last_class"))


def pool_classes(counts: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Sum the score counts across all classes of each model."""
    return counts.groupBy(*keys, "score").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def _cumulative_threshold_counts(
    counts: DataFrame, curve_keys: Sequence[str]
) -> OrderedGroups:
    """Compute true and false positives, ``tp`` and ``fp``, using each score as the threshold."""
    descending = counts.select(
        *curve_keys, (-F.col("score")).alias("depth"), "positives", "negatives"
    )
    return OrderedGroups.of(descending, curve_keys, "depth").scan(
        {"tp": F.col("positives"), "fp": F.col("negatives")},
        following=["positives", "negatives"],
    )


def _concordant_pairs() -> Column:
    """Count correctly ranked positive-negative pairs for a score's negatives; ties count half."""
    return F.col("negatives") * (F.col("tp") - F.col("positives") / 2)


def _compute_roc_points(counts: DataFrame, curve_keys: Sequence[str]) -> DataFrame:
    """Return the corner points and AUC of each curve that has both positives and negatives."""
    is_same_step = (F.col("positives") == F.col("next_positives")) & (
        F.col("negatives") == F.col("next_negatives")
    )
    is_first = F.col("tp") + F.col("fp") == F.col("positives") + F.col("negatives")
    is_corner = is_first | ~is_same_step.eqNullSafe(True)
    thresholds = _cumulative_threshold_counts(counts, curve_keys).scan(
        {"point_no": is_corner.cast("int"), "pairs": _concordant_pairs()}
    )

    def make_point(point_no: Column, fpr: Column, tpr: Column) -> Column:
        return F.struct(
            point_no.cast("bigint").alias("point_no"),
            fpr.alias("fpr"),
            tpr.alias("tpr"),
        )

    n_positives = F.col("tp_total")
    n_negatives = F.col("fp_total")
    point = make_point(
        F.col("point_no"),
        F.try_divide("fp", n_negatives),
        F.try_divide("tp", n_positives),
    )
    origin = make_point(F.lit(0), F.lit(0.0), F.lit(0.0))
    return thresholds.rows.where(
        is_corner & (n_positives > 0) & (n_negatives > 0)
    ).select(
        *curve_keys,
        F.inline(F.when(is_first, F.array(origin, point)).otherwise(F.array(point))),
        (F.col("pairs_total") / n_positives / n_negatives).alias("auc"),
    )


def class_curves(counts: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Return a one-vs-rest ROC curve per class, or a single curve for a binary model."""
    return _compute_roc_points(
        _add_class_metadata(counts, keys).where(has_roc_curve()), [*keys, "class_name"]
    )


def _filter_multiclass(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _add_class_metadata(counts, keys).where(F.col("n_classes") > 2)


def micro_curves(counts: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Return the micro-averaged ROC curve of each model with three or more classes."""
    return _compute_roc_points(
        pool_classes(_filter_multiclass(counts, keys), keys), keys
    )


def macro_curves(counts: DataFrame, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Return the macro-averaged ROC curve of each model with three or more classes.

    A sum of piecewise linear curves is piecewise linear. Each segment adds its slope and
    intercept at its start and subtracts them at its end, so one running sum evaluates all class
    curves at every corner point. The sum uses decimals so that these terms cancel exactly.
    """
    curve_keys = [*keys, "class_name"]
    points = _compute_roc_points(_filter_multiclass(counts, keys), curve_keys).drop(
        "auc"
    )
    segments = (
        OrderedGroups.of(checkpoint(points), curve_keys, "point_no")
        .scan({}, ["fpr", "tpr"])
        .rows
    )
    x, y, next_x, next_y = map(F.col, ("fpr", "tpr", "next_fpr", "next_tpr"))
    slope = F.coalesce(F.try_divide(next_y - y, next_x - x), F.lit(0.0))

    def make_delta(fpr: Column, sign: int) -> Column:
        return F.struct(
            fpr.alias("fpr"),
            (sign * slope).cast(_EXACT_SUM_TYPE).alias("slope_change"),
            (sign * (y - slope * x)).cast(_EXACT_SUM_TYPE).alias("intercept_change"),
            F.lit(sign).alias("n_curves_change"),
        )

    sum_cols = ("slope", "intercept", "n_curves")
    deltas = (
        segments.where(~next_x.eqNullSafe(x))
        .select(*keys, F.inline(F.array(make_delta(x, 1), make_delta(next_x, -1))))
        .where(x.isNotNull())
        .groupBy(*keys, "fpr")
        .agg(*[F.sum(f"{name}_change").alias(f"{name}_change") for name in sum_cols])
    )
    coefficients = OrderedGroups.of(deltas, keys, "fpr").scan(
        {name: F.col(f"{name}_change") for name in sum_cols}
    )
    tpr_sum = F.col("slope").cast("double") * x + F.col("intercept").cast("double")
    mean_curves = coefficients.with_column(
        "tpr", F.least(tpr_sum / F.col("n_curves"), F.lit(1.0))
    )
    trapezoid_area = (next_x - x) * (y + next_y) / 2
    numbered = mean_curves.scan({}, ["fpr", "tpr"]).scan(
        {"count": F.lit(1), "area": trapezoid_area}
    )
    return numbered.rows.select(
        *keys,
        (F.col("count") - 1).alias("point_no"),
        x,
        y,
        F.col("area_total").alias("auc"),
    )


def compute_ranking_metrics(counts: DataFrame, curve_keys: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` and ``average_precision`` per curve; null if either class is absent."""
    n_positives = F.sum("positives")
    n_negatives = F.sum("negatives")
    precision_sum = F.sum(
        F.col("positives") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    )
    has_both_classes = (n_positives > 0) & (n_negatives > 0)
    by_curve = _cumulative_threshold_counts(counts, curve_keys).rows.groupBy(
        *curve_keys
    )
    return by_curve.agg(
        n_positives.alias("n_positive"),
        n_negatives.alias("n_negative"),
        F.when(
            has_both_classes, F.sum(_concordant_pairs()) / n_positives / n_negatives
        ).alias("roc_auc"),
        F.when(has_both_classes, precision_sum / n_positives).alias(
            "average_precision"
        ),
    )


def compute_score_metrics(
    counts: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute binary ROC AUC and average precision, and negative log loss for probabilities."""
    binary_counts = _add_class_metadata(counts, keys).where(
        (F.col("n_classes") == 2) & has_roc_curve()
    )
    log_score = F.log(F.greatest("score", F.lit(MIN_PROBABILITY)))
    are_probabilities = (F.min("score") >= 0) & (F.max("score") <= 1)
    mean_log_score = F.try_divide(
        F.sum(F.col("positives") * log_score), F.sum("positives")
    )
    return (
        counts.groupBy(*keys)
        .agg(F.when(are_probabilities, mean_log_score).alias("neg_log_loss"))
        .join(compute_ranking_metrics(binary_counts, keys), list(keys), "left")
        .select(*keys, "roc_auc", "average_precision", "neg_log_loss")
    )


def approximate_roc_auc(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Approximate each class's ROC AUC from a few hundred buckets, without sorting the scores.

    Bucket edges are approximate quantiles of the negatives, and scores equal to an edge get their
    own bucket. Only pairs within the same bucket have an unknown order, and they count as ties.
    """
    curve_keys = [*keys, "class_name"]
    negative_score = F.when(~F.col("is_actual"), F.col("score"))
    quantiles = F.percentile_approx(
        negative_score, quantile_levels(AUC_BUCKETS), AUC_SKETCH_ACCURACY
    )
    edges = scores.groupBy(*curve_keys).agg(F.array_distinct(quantiles).alias("edges"))
    n_reached = F.col("n_reached")
    on_edge = F.get("edges", n_reached - 1).eqNullSafe(F.col("score"))
    bucketed = (
        LookupTable(edges, curve_keys)
        .onto(scores)
        .withColumn(
            "n_reached", count_at_most(F.col("edges"), F.col("score"), AUC_BUCKETS + 1)
        )
        .withColumn("score", 2 * n_reached - on_edge.cast("int"))
    )
    return compute_ranking_metrics(count_scores(bucketed, keys), curve_keys).select(
        *curve_keys, "n_positive", "n_negative", F.col("roc_auc").alias("auc")
    )
