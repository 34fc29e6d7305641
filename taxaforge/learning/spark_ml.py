"""Adapters for using Spark ML classifiers as learners in the model search."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxaforge.learning.blocks import BlockedDatasets, DatasetMetadata
from taxaforge.learning.candidates import Trial
from taxaforge.learning.models import CANDIDATE_KEY, WEIGHT_SCHEMA, Learner, Models
from taxaforge.learning.predictions import (
    build_class_scores,
    prediction_schema,
    get_scaled_rows,
)
from taxaforge.sources.sinks import OutputFolder
from taxaforge.workspace import checkpoint, create_literal_df, run_concurrently

MAX_CONCURRENT_FITS = 5
SEED = 0

_INDEX_SCHEMA = (
    "model_no int, dataset string, candidate_no int, outer_fold int, inner_fold int, "
    "class_names array<string>"
)


class _FittedModel(NamedTuple):
    dataset: str
    trial_key: tuple[int, int, int]
    class_names: list[str]
    model: Transformer
    seconds: float | None = None


def _build_feature_vectors(
    data: BlockedDatasets, dataset: str, trial: Trial
) -> DataFrame:
    scaled_df = get_scaled_rows(data.where(F.col("dataset") == dataset), [trial])
    return scaled_df.withColumn("features", array_to_vector("values"))


@dataclass(frozen=True)
class SparkModels(Models):
    """Fitted Spark ML models."""

    spark: SparkSession
    fits: Sequence[_FittedModel]

    def predict(
        self, data: BlockedDatasets, trials: Sequence[Trial], with_scores: bool
    ) -> DataFrame:
        schema = prediction_schema(with_scores)
        trials_by_key = {trial.key: trial for trial in trials}

        def apply_model(fit: _FittedModel) -> DataFrame:
            scored_df = _transform(data, fit, trials_by_key[fit.trial_key])
            return checkpoint(scored_df.to(StructType.fromDDL(schema)))

        # Apply each model in a separate job, so that no task has to hold all the models.
        jobs = [
            partial(apply_model, fit)
            for fit in self.fits
            if fit.trial_key in trials_by_key
        ]
        if not jobs:
            return create_literal_df(self.spark, [], schema)
        return reduce(
            DataFrame.union, run_concurrently(self.spark, jobs, MAX_CONCURRENT_FITS)
        )

    def save(self, folder: OutputFolder, choices: DataFrame) -> None:
        rows = [
            (model_no, fit.dataset, *fit.trial_key, fit.class_names)
            for model_no, fit in enumerate(self.fits)
        ]
        index_df = create_literal_df(self.spark, rows, _INDEX_SCHEMA).join(
            choices, CANDIDATE_KEY, "left_semi"
        )
        for row in folder.write_table("index", index_df).toLocalIterator():
            pipeline_model = PipelineModel([self.fits[row.model_no].model])
            pipeline_model.save(
                folder.of_dataset(row.dataset).path(f"model-{row.model_no}")
            )

    def weights(self) -> DataFrame:
        rows = [
            (fit.dataset, fit.trial_key[0], None, column_no, float(importance))
            for fit in self.fits
            if hasattr(type(fit.model), "featureImportances")
            for column_no, importance in enumerate(
                fit.model.featureImportances.toArray()
            )
        ]
        return create_literal_df(self.spark, rows, WEIGHT_SCHEMA)


def _transform(data: BlockedDatasets, fit: _FittedModel, trial: Trial) -> DataFrame:
    features_df = _build_feature_vectors(data, fit.dataset, trial).where(
        F.col("held_out") | F.lit(trial.predicts_all)
    )
    scored_df = fit.model.transform(features_df.withColumnRenamed("label", "own_label"))
    scores = vector_to_array(
        "probability" if "probability" in scored_df.columns else "rawPrediction"
    )
    class_names = F.lit(fit.class_names)
    predicted = F.get(class_names, F.col("prediction").cast("int")).alias("predicted")
    # Spark ML does not report whether a fit converged.
    fit_metadata = {"fit_seconds": F.lit(fit.seconds), "converged": F.lit(None)}
    labelled_df = scored_df.withColumnRenamed("own_label", "label").withColumns(
        fit_metadata
    )
    return labelled_df.select("*", predicted, build_class_scores(class_names, scores))


@dataclass(frozen=True)
class SparkLearner(Learner):
    """Fits the Spark ML classifiers returned by ``build(shape, **params)``, a few at a time.

    Each classifier must use Spark's default column names.
    """

    build: Callable[..., Estimator]

    candidates_at_once = 1

    def fit(self, data: BlockedDatasets, trials: Sequence[Trial]) -> SparkModels:
        # Spark ML computes a full set of statistics per partition. If the data needs no more
        # partitions than there are cores, divide that partition count among the concurrent fits.
        n_partitions = data.n_partitions
        if n_partitions <= data.spark.sparkContext.defaultParallelism:
            n_partitions = math.ceil(
                n_partitions / min(len(trials), MAX_CONCURRENT_FITS)
            )

        def fit_model(shape: DatasetMetadata, trial: Trial) -> _FittedModel:
            label_index = (
                F.array_position(F.lit(shape.class_names), F.col("label")) - 1.0
            )
            # Declare the number of classes so that Spark ML skips the scan to count them.
            label_metadata = {
                "ml_attr": {"type": "nominal", "num_vals": max(shape.n_classes, 2)}
            }
            train_df = (
                _build_feature_vectors(data, shape.dataset, trial)
                .where(~F.col("held_out"))
                .select(label_index.alias("label", metadata=label_metadata), "features")
                .coalesce(n_partitions)
                .persist()
            )
            start_time = time.perf_counter()
            try:
                model = self.build(shape, **trial.params).fit(train_df)
            finally:
                train_df.unpersist()
            seconds = time.perf_counter() - start_time
            return _FittedModel(
                shape.dataset, trial.key, shape.class_names, model, seconds
            )

        pairs = [
            (shape, trial)
            for shape in data.shapes()
            for trial in trials
            if shape.trains(trial)
        ]
        jobs = [
            partial(fit_model, shape.within(trial.split), trial)
            for shape, trial in pairs
        ]
        return SparkModels(
            data.spark, run_concurrently(data.spark, jobs, MAX_CONCURRENT_FITS)
        )

    def load(self, folder: OutputFolder) -> SparkModels:
        fits = [
            _FittedModel(
                row.dataset,
                (row.candidate_no, row.outer_fold, row.inner_fold),
                row.class_names,
                PipelineModel.load(folder.path(f"model-{row.model_no}")).stages[0],
            )
            for row in folder.read_table("index").toLocalIterator()
        ]
        return SparkModels(folder.spark, fits)


def _build_mlp(shape: DatasetMetadata, hidden_units: int, solver: str) -> Estimator:
    layers = [shape.width, hidden_units, max(shape.n_classes, 2)]
    return MultilayerPerceptronClassifier(
        layers=layers, solver=solver, maxIter=60, seed=SEED
    )


NEURAL_NET = SparkLearner(_build_mlp)
