"""Dimensionality reduction of a single matrix's samples with PCA and truncated SVD."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrays import collect_sparse_row
from taxaforge.operators.joins import LookupTable
from taxaforge.operators.ordering import number_rows
from taxaforge.operators.singular_vectors import compute_top_singular_vectors, project
from taxaforge.workspace import (
    checkpoint,
    checkpoint_and_measure,
    create_literal_df,
    store,
)

N_COMPONENTS = 10

_PCA_SCHEMA = (
    "sample_id string, component int, coordinate double, explained_ratio double"
)
_SVD_SCHEMA = (
    "sample_id string, component int, coordinate double, singular_value double, "
    "explained_ratio double"
)


def _materialise_samples(samples: DataFrame) -> tuple[DataFrame, int]:
    rows, metrics = checkpoint_and_measure(samples, n_samples=F.count("*"))
    return rows, metrics["n_samples"]


def _compute_axis_signs(axes: np.ndarray) -> np.ndarray:
    """Return the sign that makes each axis's largest loading positive; ties use the first."""
    magnitudes = np.abs(axes)
    largest_idx = np.argmax(magnitudes >= magnitudes.max(axis=0) - 1e-12, axis=0)
    return np.sign(axes[largest_idx, np.arange(axes.shape[1])])


def _lookup_by_component(values: np.ndarray) -> Column:
    return F.element_at(F.lit(values.tolist()), F.col("component"))


def _explode_coordinates(projected: DataFrame) -> DataFrame:
    exploded = projected.select(
        "sample_id", F.posexplode("coordinates").alias("place", "coordinate")
    )
    return exploded.select(
        "sample_id", (F.col("place") + 1).alias("component"), "coordinate"
    )


def compute_pca(vectors: DataFrame, n_components: int = N_COMPONENTS) -> DataFrame:
    """Project centred samples onto the principal axes, with their explained variance ratios."""
    vector = array_to_vector("values").alias("vector")
    rows, n_samples = _materialise_samples(vectors.select("sample_id", vector))
    if n_samples < 2:
        zeros = rows.select(
            "sample_id", F.lit(1), F.lit(0.0), F.lit(None).cast("double")
        )
        return create_literal_df(rows.sparkSession, [], _PCA_SCHEMA).union(zeros)
    means = rows.agg(Summarizer.mean(F.col("vector"))).first()[0].toArray()
    k = min(n_components, n_samples, len(means))
    model = PCA(k=k, inputCol="vector", outputCol="projected").fit(rows)
    axes = model.pc.toArray()
    # Spark projects the samples without centring them, so subtract the projected mean.
    centred = F.col("coordinate") - _lookup_by_component(means @ axes)
    explained_ratio = F.nanvl(
        _lookup_by_component(model.explainedVariance.toArray()), F.lit(None)
    )
    projected = model.transform(rows).withColumn(
        "coordinates", vector_to_array("projected")
    )
    return _explode_coordinates(projected).withColumns(
        {
            "coordinate": centred * _lookup_by_component(_compute_axis_signs(axes)),
            "explained_ratio": explained_ratio,
        }
    )


def compute_truncated_svd(
    cells: DataFrame, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Project samples onto the top right singular vectors of ``cells``, which must be distinct.

    The matrix is neither centred nor densified, and may have any number of features.
    """
    spark = cells.sparkSession
    cells = store(cells)
    is_positive = F.col("abundance") > 0
    moments = (
        cells.where(is_positive)
        .groupBy("feature_id")
        .agg(
            F.sum("abundance").alias("total"),
            F.sum(F.col("abundance") ** 2).alias("squares"),
        )
    )
    features = LookupTable(
        number_rows(moments, [], "feature_id", "column_no", "width"), ["feature_id"]
    )
    if not features.n_rows:
        return create_literal_df(spark, [], _SVD_SCHEMA)
    sparse_row = F.filter(
        collect_sparse_row("column_no", "abundance"), lambda cell: cell["value"] > 0
    )
    by_sample = features.onto(cells, "left").groupBy("sample_id")
    rows, n_samples = _materialise_samples(by_sample.agg(sparse_row.alias("row")))

    k = min(n_components, n_samples, features.n_rows)
    singular_values, axes = compute_top_singular_vectors(rows, features.n_rows, k)
    coordinates = _explode_coordinates(
        checkpoint(project(rows, axes).toDF("sample_id", "coordinates"))
    )
    variance = F.col("squares") / n_samples - (F.col("total") / n_samples) ** 2
    total_variance = features.frame.agg(F.sum(variance)).first()[0]
    explained_ratio = F.try_divide(F.var_pop("coordinate"), F.lit(total_variance))
    component_stats = coordinates.groupBy("component").agg(
        _lookup_by_component(singular_values).alias("singular_value"),
        explained_ratio.alias("explained_ratio"),
    )
    joined = LookupTable(component_stats, ["component"]).onto(coordinates)
    return joined.select(*coordinates.columns, "singular_value", "explained_ratio")
