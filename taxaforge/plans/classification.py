"""Jobs that train one classifier on the stored matrix.

The ``*_classify`` jobs filter by prevalence, hold out the first 20% of each class by sample id,
train on the rest and predict on both splits. Score arrays are ordered by sorted training label.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.arrays import collect_sorted
from taxaforge.functions.folds import INNER_FOLDS, assign_fold
from taxaforge.functions.text import display_name
from taxaforge.learning import bayes, forests
from taxaforge.learning.blocks import BlockedDatasets
from taxaforge.learning.candidates import Candidate, Classifier, Trial
from taxaforge.learning.classifiers import CLASSIFIERS, NEIGHBOUR_COUNTS
from taxaforge.learning.predictions import get_class_score
from taxaforge.learning.scalers import SCALERS
from taxaforge.learning.search import fit_and_predict
from taxaforge.learning.splits import ALL_SAMPLES, HOLDOUT_SPLIT, inner_splits
from taxaforge.learning.trained import TrainedModels
from taxaforge.operators.linear_scoring import LinearModels
from taxaforge.operators.matrix import (
    LabelledMatrix,
    SelectedMatrix,
    unlabelled_samples,
)
from taxaforge.operators.neighbours import (
    APPROXIMATE,
    EXACT,
    nearest_neighbours,
    majority_vote,
)
from taxaforge.operators.prevalence import filter_by_prevalence
from taxaforge.plans import reports
from taxaforge.plans.inputs import (
    to_source_schema,
    read_cells_with_labels,
    read_filtered_matrix,
)
from taxaforge.sources.sinks import open_job_output
from taxaforge.sources.tables import read_table
from taxaforge.workspace import checkpoint

_OUTCOME_COLUMNS = ["label", "held_out", "predicted"]
_LOG1P_LOGISTIC_CANDIDATE = Candidate(0, SCALERS["log1p"], CLASSIFIERS["logistic"])


def _make_holdout_trial(
    candidate_no: int, scaler_name: str, classifier: Classifier
) -> Trial:
    candidate = Candidate(candidate_no, SCALERS[scaler_name], classifier)
    return Trial(candidate, HOLDOUT_SPLIT, predicts_all=True)


def predict_with_holdout(
    matrix: SelectedMatrix, scaler_name: str, variants: Mapping[str, Classifier]
) -> DataFrame:
    """Train each variant on 80% of the samples, then predict and score every sample."""
    trials = [
        _make_holdout_trial(i, scaler_name, variant)
        for i, variant in enumerate(variants.values())
    ]
    with BlockedDatasets.of(matrix.examples()) as data:
        scaled = data.fit_scalers([SCALERS[scaler_name]], [HOLDOUT_SPLIT])
        predictions = fit_and_predict(scaled, trials)
    return predictions.withColumn(
        "variant", F.get(F.lit(list(variants)), "candidate_no")
    )


def _classify(
    spark: SparkSession,
    data_dir: str,
    scaler_name: str,
    classifier_name: str,
    scores: str = "probabilities",
    **params,
) -> DataFrame:
    variants = {classifier_name: CLASSIFIERS[classifier_name].with_params(**params)}
    predictions = predict_with_holdout(
        read_filtered_matrix(spark, data_dir), scaler_name, variants
    )
    return predictions.select(
        "sample_id", *_OUTCOME_COLUMNS, F.col("scores.score").alias(scores)
    )


def decision_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with a Gini tree of depth 8, including each sample's leaf id and confidence."""
    trials = [
        _make_holdout_trial(
            0, "identity", CLASSIFIERS["decision_tree"].with_params(max_depth=8)
        )
    ]
    with BlockedDatasets.of(read_filtered_matrix(spark, data_dir).examples()) as data:
        tree = forests.DECISION_TREE.fit(data, trials)
        predictions = tree.predict(data, trials, with_scores=True)
        leaf_ids = tree.leaf_ids(data, trials)
    return predictions.join(leaf_ids, "sample_id").select(
        "sample_id",
        *_OUTCOME_COLUMNS,
        "leaf_id",
        F.array_max("scores.score").alias("confidence"),
    )


def bagged_trees_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with ten deep trees, each fitted on a bootstrap sample of the training set."""
    return _classify(spark, data_dir, "identity", "bagged_trees")


def random_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with a random forest of 500 trees of depth 8."""
    return _classify(spark, data_dir, "identity", "random_forest", max_depth=8)


def extra_trees_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with extra trees of depth 16, splitting on the best of a few random thresholds."""
    return _classify(spark, data_dir, "identity", "extra_trees", max_depth=16)


def gradient_boosting_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with 100 stages of gradient-boosted trees of depth 3."""
    return _classify(spark, data_dir, "identity", "gradient_boosting")


def regularized_boosting_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with 100 stages of regularised boosted trees (depth 4, minimum leaf weight 3)."""
    return _classify(spark, data_dir, "identity", "regularized_boosting")


def leafwise_boosting_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with 100 stages of boosted trees grown leaf-wise by highest gain, to 31 leaves."""
    return _classify(spark, data_dir, "identity", "leafwise_boosting")


def adaptive_boosting_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with up to 50 AdaBoost stumps, upweighting misclassified samples each round."""
    return _classify(
        spark, data_dir, "identity", "adaptive_boosting", "votes", learning_rate=0.5
    )


def logistic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with elastic-net multinomial logistic regression on log counts."""
    return _classify(spark, data_dir, "log1p", "logistic")


def linear_svm_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with a one-vs-rest linear SVM (squared hinge loss) on log counts."""
    return _classify(spark, data_dir, "log1p", "linear_svm", scores="margins")


def neural_net_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with a neural network (one hidden layer of 100 units) on log counts."""
    return _classify(spark, data_dir, "log1p", "neural_net")


def sgd_linear_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with elastic-net linear models on log counts, training five losses together."""
    variants = {
        variant.params["loss"]: variant
        for variant in CLASSIFIERS["sgd_linear"].variants()
    }
    predictions = predict_with_holdout(
        read_filtered_matrix(spark, data_dir), "log1p", variants
    )
    margins = F.col("scores.score").alias("margins")
    return predictions.select(
        "sample_id", F.col("variant").alias("loss"), *_OUTCOME_COLUMNS, margins
    )


def _run_naive_bayes(spark: SparkSession, data_dir: str, **learners) -> DataFrame:
    variants = {name: Classifier(name, learner) for name, learner in learners.items()}
    predictions = predict_with_holdout(
        read_filtered_matrix(spark, data_dir), "identity", variants
    )
    log_score = F.array_max("scores.score").alias("log_score")
    return predictions.select("sample_id", "variant", *_OUTCOME_COLUMNS, log_score)


def gaussian_nb_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with Gaussian naive Bayes, including the predicted class's joint log probability."""
    return _run_naive_bayes(spark, data_dir, gaussian=bayes.GAUSSIAN).drop("variant")


def discrete_nb_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with Bernoulli (feature presence) and multinomial (feature counts) naive Bayes."""
    return _run_naive_bayes(
        spark, data_dir, bernoulli=bayes.BERNOULLI, multinomial=bayes.MULTINOMIAL
    )


def _find_holdout_neighbours(
    spark: SparkSession, data_dir: str, k: int, recall: float
) -> DataFrame:
    fold = assign_fold(
        F.col("position"), F.col("class_size"), HOLDOUT_SPLIT.inner.count
    )
    examples = (
        read_filtered_matrix(spark, data_dir)
        .examples()
        .withColumn("held_out", fold == 0)
    )
    rows = checkpoint(
        examples.withColumnsRenamed({"dataset": "group", "sample_id": "id"})
    )
    queries = rows.where("held_out")
    neighbours = nearest_neighbours(queries, rows.where("NOT held_out"), k, recall)
    return neighbours.join(queries.select("id", "label"), "id").withColumnRenamed(
        "id", "sample_id"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify held-out samples by exact k-NN majority vote, for k = 5, 10, 15 and 20."""
    neighbours = (
        _find_holdout_neighbours(spark, data_dir, max(NEIGHBOUR_COUNTS), EXACT)
        .withColumn("k", F.explode(F.lit(list(NEIGHBOUR_COUNTS))))
        .where(F.col("neighbour_no") <= F.col("k"))
    )
    return majority_vote(neighbours, ["sample_id", "k", "label"]).drop("votes")


def knn_classify_approx(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = APPROXIMATE
) -> DataFrame:
    """Classify held-out samples by approximate k-NN, searching a small subset of the matrix."""
    neighbours = checkpoint(_find_holdout_neighbours(spark, data_dir, k, recall))
    sample_keys = ["sample_id", "label"]
    neighbour_ids = collect_sorted("neighbour_id", "neighbour_no").alias(
        "neighbour_ids"
    )
    predictions = majority_vote(neighbours, sample_keys).select(
        *sample_keys, "predicted"
    )
    return (
        neighbours.groupBy(*sample_keys)
        .agg(neighbour_ids)
        .join(predictions, sample_keys)
    )


def train_on_all_samples(matrix: SelectedMatrix, candidate: Candidate) -> TrainedModels:
    """Fit a candidate on all samples of a matrix."""
    with BlockedDatasets.of(matrix.examples()) as data:
        return TrainedModels.fit(data, matrix.features.frame, candidate)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by their normalised impurity decrease in a random forest."""
    classifier = CLASSIFIERS["random_forest"].with_params(max_depth=8)
    candidate = Candidate(0, SCALERS["identity"], classifier)
    importances = checkpoint(
        train_on_all_samples(
            read_filtered_matrix(spark, data_dir), candidate
        ).importances()
    )
    with open_job_output(spark, out_dir, "importance") as out:
        reports.write_importances(
            out, importances.withColumnRenamed("feature", "feature_id")
        )
    return to_source_schema(importances)


def linear_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report a logistic model's coefficients, ranking features by total coefficient magnitude."""
    model = train_on_all_samples(
        read_filtered_matrix(spark, data_dir), _LOG1P_LOGISTIC_CANDIDATE
    )
    coefficients = checkpoint(model.coefficients())
    with open_job_output(spark, out_dir, "coefficients") as out:
        reports.write_coefficients(out, reports.named_by_feature(coefficients))
    return to_source_schema(coefficients)


def refit_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's refit and out-of-fold class probabilities.

    Refit scores are optimistic because the model was trained on the sample; the gap to the
    out-of-fold scores measures that bias.
    """
    trials = [
        Trial(_LOG1P_LOGISTIC_CANDIDATE, split) for split in inner_splits(INNER_FOLDS)
    ]
    trials.append(Trial(_LOG1P_LOGISTIC_CANDIDATE, ALL_SAMPLES, predicts_all=True))
    with BlockedDatasets.of(read_filtered_matrix(spark, data_dir).examples()) as data:
        predictions = fit_and_predict(data, trials)
    refit_scores = predictions.where("NOT held_out").select(
        "sample_id", F.inline("scores")
    )
    return refit_scores.join(predictions.where("held_out"), "sample_id").select(
        "sample_id",
        "class_name",
        (F.col("class_name") == F.col("label")).alias("is_actual"),
        F.col("inner_fold").alias("fold"),
        F.col("score").alias("refit_score"),
        get_class_score(F.col("class_name")).alias("out_of_fold_score"),
    )


def train_save_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidate: Candidate = _LOG1P_LOGISTIC_CANDIDATE,
) -> DataFrame:
    """Train on the labelled samples, save and reload the model, and predict the unlabelled ones."""
    cells = read_cells_with_labels(spark, data_dir)
    model = train_on_all_samples(
        filter_by_prevalence(LabelledMatrix.from_aligned(cells)), candidate
    )
    with open_job_output(spark, out_dir, "trained") as out:
        model_dir = out.subfolder("model")
        model.save(model_dir)
    unlabelled_cells = cells.where(F.col("label").isNull())
    return (
        TrainedModels.load(model_dir)
        .predict(unlabelled_samples(cells), unlabelled_cells)
        .select(
            "sample_id",
            display_name("predicted").alias("predicted_label"),
            F.array_max("scores.score").alias("probability"),
        )
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for every sample in the matrix with each saved linear model."""
    models = LinearModels(read_table(spark, data_dir, "saved_models"))
    profiles = models.profiles(read_table(spark, data_dir, "matrix_cells"))
    return models.score(profiles.drop("measured_at"))
