"""Scalers for sparse long-format data, fitted from value counts and applied with a join."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrays import count_at_most
from taxaforge.functions.numeric import normal_quantile
from taxaforge.operators.distribution import ValueCounts
from taxaforge.operators.joins import LookupTable

ColumnTransform = Callable[[Column], Column]

ELEMENTWISE_TRANSFORMS: dict[str, ColumnTransform] = {
    "identity": lambda value: value,
    "binarize": lambda value: (value > 0).cast("double"),
    "log1p": F.log1p,
}

N_QUANTILES = 1000
# Clip quantile levels this far from 0 and 1, where the normal quantile is infinite.
QUANTILE_LEVEL_MARGIN = 1e-7


def apply_transforms(
    cells: DataFrame, transforms: Mapping[str, ColumnTransform]
) -> DataFrame:
    """Add one column per transform of ``abundance``.

    Implicit zeros are not materialised, so each transform must map 0 to 0.
    """
    return cells.withColumns(
        {name: transform(F.col("abundance")) for name, transform in transforms.items()}
    )


def l2_normalise(cells: DataFrame, sample_keys: Sequence[str]) -> DataFrame:
    """Add a ``scaled`` column: each positive abundance divided by the L2 norm of its sample."""
    norms = cells.groupBy(*sample_keys).agg(
        F.sqrt(F.sum(F.col("abundance") ** 2)).alias("length")
    )
    scaled = F.try_divide("abundance", "length")
    return (
        cells.join(norms, list(sample_keys)).withColumn("scaled", scaled).drop("length")
    )


def _select_affine_params(
    stats: DataFrame, keys: Sequence[str], offset: Column, scale: Column
) -> DataFrame:
    # Divide by 1 when the scale is zero, so constant and very sparse features stay finite.
    divisor = F.when(scale > 0, scale).otherwise(1.0)
    return stats.select(*keys, offset.alias("offset"), divisor.alias("divisor"))


def fit_min_max(counts: ValueCounts) -> DataFrame:
    """Return the ``offset`` and ``divisor`` that scale each feature to the range [0, 1]."""
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    return _select_affine_params(
        counts.ranges(), counts.keys, min_value, max_value - min_value
    )


def fit_max_abs(counts: ValueCounts) -> DataFrame:
    """Return the ``offset`` and ``divisor`` that scale each feature's max absolute value to 1."""
    max_abs = F.greatest(F.abs("min_value"), F.abs("max_value"))
    return _select_affine_params(counts.ranges(), counts.keys, F.lit(0.0), max_abs)


def fit_standard(counts: ValueCounts) -> DataFrame:
    """Return each feature's ``offset`` and ``divisor`` for mean 0 and population variance 1."""
    return _select_affine_params(
        counts.moments(), counts.keys, F.col("mean_value"), F.col("std_value")
    )


def fit_robust(counts: ValueCounts) -> DataFrame:
    """Return each feature's ``iqr``, ``offset`` and ``divisor`` for uncentred IQR scaling."""
    quartiles = counts.quartiles().withColumn("iqr", F.col("q75") - F.col("q25"))
    return _select_affine_params(
        quartiles, [*counts.keys, "iqr"], F.lit(0.0), F.col("iqr")
    )


def rescale(value: Column) -> Column:
    """Scale ``value`` using the ``offset`` and ``divisor`` columns joined to its row."""
    return (value - F.col("offset")) / F.col("divisor")


def fit_quantiles(counts: ValueCounts) -> DataFrame:
    """Return each feature's distinct quantile values as an ascending ``landmarks`` array.

    ``low_levels`` and ``high_levels`` hold the range of quantile levels that each value covers.
    """
    quantiles = F.sort_array(
        F.collect_list(F.struct("low_level", "high_level", "landmark"))
    )
    return (
        counts.landmarks(N_QUANTILES, at_most_one_per_sample=True)
        .groupBy(*counts.keys)
        .agg(
            quantiles["landmark"].alias("landmarks"),
            quantiles["low_level"].alias("low_levels"),
            quantiles["high_level"].alias("high_levels"),
        )
    )


def apply_quantiles(
    cells: DataFrame, quantiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each cell's ``uniform`` level and ``normal`` quantile, dropping unfitted features.

    The quantile lookup runs once per distinct value rather than once per cell.
    """
    value = F.col("abundance")
    lower_idx = F.col("n_reached") - 1
    lower = F.get("landmarks", lower_idx)
    upper = F.get("landmarks", lower_idx + 1)
    start_level = F.get("high_levels", lower_idx)
    end_level = F.get("low_levels", lower_idx + 1)
    level = (
        F.when(value <= F.get("landmarks", 0), 0.0)
        .when(upper.isNull(), 1.0)
        .when(value == lower, (F.get("low_levels", lower_idx) + start_level) / 2)
        .otherwise(
            start_level + (end_level - start_level) * (value - lower) / (upper - lower)
        )
    )
    clipped = F.greatest(
        F.lit(QUANTILE_LEVEL_MARGIN),
        F.least("uniform", F.lit(1 - QUANTILE_LEVEL_MARGIN)),
    )
    levels = (
        LookupTable(quantiles, keys)
        .onto(cells.select(*keys, "abundance").distinct())
        .withColumn("n_reached", count_at_most(F.col("landmarks"), value, N_QUANTILES))
        .select(*keys, "abundance", level.alias("uniform"))
        .withColumn("normal", normal_quantile(clipped))
    )
    return LookupTable(levels, [*keys, "abundance"]).onto(cells)
