"""Jobs that scale the stored matrix.

Scalers are fitted on labelled samples only, so new samples never affect the fitted parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.folds import INNER_FOLDS
from taxaforge.operators import power, scaling
from taxaforge.operators.distribution import ValueCounts, approximate_quantiles
from taxaforge.operators.folds import training_value_counts
from taxaforge.operators.joins import LookupTable
from taxaforge.operators.matrix import FEATURE, LabelledMatrix, deduplicate_cells
from taxaforge.plans.inputs import (
    to_source_schema,
    read_cells_with_labels,
    read_filtered_matrix,
)
from taxaforge.sources.tables import read_table

_CELL_KEYS = ["sample_id", "feature_id"]


def _load_cells_and_value_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ValueCounts]:
    """Return the positive cells of all samples and the value counts of the labelled samples."""
    aligned = read_cells_with_labels(spark, data_dir)
    counts = ValueCounts.of(LabelledMatrix.from_aligned(aligned))
    return aligned.where(F.col("abundance") > 0), counts


def _join_fitted_params(cells: DataFrame, params: DataFrame) -> DataFrame:
    return to_source_schema(LookupTable(params, FEATURE).onto(cells))


def scale_elementwise(
    spark: SparkSession, data_dir: str, transform: scaling.ColumnTransform = F.sqrt
) -> DataFrame:
    """Apply identity, binarize, log1p and a custom ``transform`` to every stored cell."""
    transforms = {
        "unscaled": scaling.ELEMENTWISE_TRANSFORMS["identity"],
        "binarized": scaling.ELEMENTWISE_TRANSFORMS["binarize"],
        "logged": scaling.ELEMENTWISE_TRANSFORMS["log1p"],
        "custom": transform,
    }
    cells = deduplicate_cells(read_table(spark, data_dir, "matrix_cells"))
    return scaling.apply_transforms(cells, transforms).drop("abundance")


def scale_unit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every sample to unit L2 norm."""
    positive_cells = read_table(spark, data_dir, "matrix_cells").where(
        F.col("abundance") > 0
    )
    return scaling.l2_normalise(deduplicate_cells(positive_cells), ["sample_id"]).drop(
        "abundance"
    )


def scale_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max and max-abs scaling; ``zero_min_max`` is the scaled implicit zero."""
    cells, counts = _load_cells_and_value_counts(spark, data_dir)
    magnitudes = scaling.fit_max_abs(counts).select(
        *FEATURE, F.col("divisor").alias("magnitude")
    )
    return _join_fitted_params(
        cells, scaling.fit_min_max(counts).join(magnitudes, FEATURE)
    ).select(
        *_CELL_KEYS,
        scaling.rescale(F.col("abundance")).alias("min_max"),
        scaling.rescale(F.lit(0.0)).alias("zero_min_max"),
        (F.col("abundance") / F.col("magnitude")).alias("max_abs"),
    )


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every feature; ``zero_scaled`` is the scaled implicit zero."""
    cells, counts = _load_cells_and_value_counts(spark, data_dir)
    return _join_fitted_params(cells, scaling.fit_standard(counts)).select(
        *_CELL_KEYS,
        scaling.rescale(F.col("abundance")).alias("scaled"),
        scaling.rescale(F.lit(0.0)).alias("zero_scaled"),
    )


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide every feature by its interquartile range (IQR), unless the IQR is zero."""
    cells, counts = _load_cells_and_value_counts(spark, data_dir)
    scaled = scaling.rescale(F.col("abundance")).alias("scaled")
    return _join_fitted_params(cells, scaling.fit_robust(counts)).select(
        *_CELL_KEYS, "iqr", scaled
    )


def scale_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every feature to uniform and normal distributions using its exact quantiles."""
    cells, counts = _load_cells_and_value_counts(spark, data_dir)
    transformed = scaling.apply_quantiles(cells, scaling.fit_quantiles(counts), FEATURE)
    return to_source_schema(transformed).select(*_CELL_KEYS, "uniform", "normal")


def scale_yeo_johnson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a maximum-likelihood Yeo-Johnson transform to each prevalent feature."""
    matrix = read_filtered_matrix(spark, data_dir)
    params = power.fit_yeo_johnson(ValueCounts.of(matrix))
    scaled = power.yeo_johnson(F.col("abundance")).alias("scaled")
    return _join_fitted_params(matrix.cells, params).select(
        *_CELL_KEYS, "abundance", "power", scaled
    )


def scale_box_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a Box-Cox transform to each prevalent feature's positive values, then standardise."""
    matrix = read_filtered_matrix(spark, data_dir)
    params = power.fit_box_cox(ValueCounts.of(matrix))
    scaled = power.box_cox(F.col("abundance")).alias("scaled")
    return _join_fitted_params(matrix.cells, params).select(
        *_CELL_KEYS, "abundance", "power", scaled
    )


def fold_scaler_statistics(
    spark: SparkSession, data_dir: str, n_folds: int = INNER_FOLDS
) -> DataFrame:
    """Compute statistics for every prevalent feature in each cross-validation training set."""
    matrix = read_filtered_matrix(spark, data_dir)
    counts = training_value_counts(matrix, n_folds)
    fold_col = F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")
    statistics = (
        matrix.features.frame.select(*FEATURE, fold_col)
        .join(counts.moments(), counts.keys, "left")
        .join(counts.quartiles(), counts.keys, "left")
    )
    return to_source_schema(statistics).select(
        "fold",
        "feature_id",
        F.coalesce("n_values", F.lit(0)).alias("n_train"),
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
        "q25",
        "q75",
    )


def quantile_landmarks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1,000 quantiles of each prevalent feature with a relative rank error of 0.001."""
    return to_source_schema(
        approximate_quantiles(
            read_filtered_matrix(spark, data_dir), scaling.N_QUANTILES
        )
    )
