"""Score samples with pretrained linear models stored in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.operators.joins import LookupTable
from taxaforge.operators.scaling import ELEMENTWISE_TRANSFORMS

_TERM_KEY = ["is_intercept", "feature_id"]


class LinearModels:
    """A ``saved_models`` table flattened to one row per model, weight vector and term.

    The intercept is treated as the weight of a constant term present in every sample, so a single
    join on the term scores all samples against all models, including all-zero samples.
    """

    def __init__(self, saved_models: DataFrame):
        unsupported = (
            saved_models.where(~F.col("scaler").isin(*ELEMENTWISE_TRANSFORMS))
            .select("scaler")
            .first()
        )
        if unsupported:
            raise ValueError(
                f"saved models cannot use the scaler {unsupported.scaler!r}"
            )
        weight_vectors = saved_models.select(
            "*", F.posexplode("weights").alias("list_no", "list_weights")
        )
        intercept = F.struct(F.lit(True), F.lit(""), F.get("intercepts", "list_no"))
        feature_terms = F.zip_with(
            "feature_ids",
            "list_weights",
            lambda name, weight: F.struct(F.lit(False), name, weight),
        )
        term_type = "struct<is_intercept: boolean, feature_id: string, weight: double>"
        terms = F.array_append(
            feature_terms.cast(f"array<{term_type}>"), intercept.cast(term_type)
        )
        weights = weight_vectors.select(
            "model_name", "scaler", "list_no", F.inline(terms)
        )
        self.weights = LookupTable(weights, _TERM_KEY)
        self.classes = LookupTable(
            saved_models.select(
                "model_name", "class_names", F.size("weights").alias("n_lists")
            ),
            ["model_name"],
        )
        used_features = saved_models.select(
            F.explode("feature_ids").alias("feature_id")
        ).distinct()
        self.features = LookupTable(
            used_features.withColumn("is_used", F.lit(True)), ["feature_id"]
        )

    def profiles(self, cells: DataFrame) -> DataFrame:
        """Collect each sample's distinct positive ``cells`` and its latest ``measured_at``.

        Only features used by a model are kept, so a profile's size is bounded by the models.
        Duplicate rows do not change it, which also makes it suitable as streaming state.
        """
        is_scored = F.col("is_used") & (F.col("abundance") > 0)
        return (
            self.features.onto(cells, "left")
            .groupBy("sample_id")
            .agg(
                F.collect_set(
                    F.when(is_scored, F.struct("feature_id", "abundance"))
                ).alias("cells"),
                F.max("measured_at").alias("measured_at"),
            )
        )

    def score(self, profiles: DataFrame) -> DataFrame:
        """Return each model's ``predicted`` class and ``margin`` for every profile."""
        sample_cols = [name for name in profiles.columns if name != "cells"]
        terms = profiles.select(
            *sample_cols, F.explode(F.array_append("cells", None)).alias("cell")
        )
        terms = terms.select(
            *sample_cols,
            F.col("cell").isNull().alias("is_intercept"),
            F.coalesce("cell.feature_id", F.lit("")).alias("feature_id"),
            "cell.abundance",
        )
        term_value = F.when(F.col("is_intercept"), 1.0)
        for name, transform in ELEMENTWISE_TRANSFORMS.items():
            term_value = term_value.when(
                F.col("scaler") == name, transform(F.col("abundance"))
            )
        max_margins = (
            self.weights.onto(terms)
            .groupBy("model_name", *sample_cols, "list_no")
            .agg(F.sum(term_value * F.col("weight")).alias("margin"))
            .groupBy("model_name", *sample_cols)
            .agg(
                F.max("margin").alias("margin"),
                F.max_by("list_no", F.struct("margin", -F.col("list_no"))).alias(
                    "list_no"
                ),
            )
        )
        binary_class_idx = (F.col("margin") > 0).cast("int")
        class_idx = F.when(F.col("n_lists") == 1, binary_class_idx).otherwise(
            F.col("list_no")
        )
        return self.classes.onto(max_margins).select(
            "model_name",
            *sample_cols,
            F.get("class_names", class_idx).alias("predicted"),
            "margin",
        )
