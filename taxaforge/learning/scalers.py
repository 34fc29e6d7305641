"""Feature scalers for the model search.

They are fitted with the same Spark aggregations as the scalers for long-format data. They are
applied to blocks inside the training tasks, so no scaled copy is stored per scaler and fold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.numeric import normal_quantiles
from taxaforge.learning.candidates import IDENTITY, Scaler, ScalerStatistics
from taxaforge.operators import scaling
from taxaforge.operators.distribution import ValueCounts
from taxaforge.operators.power import fit_yeo_johnson

Parameters = Sequence[np.ndarray]


def _binarize(values: np.ndarray) -> np.ndarray:
    return (values > 0).astype(float)


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(values, axis=1, keepdims=True)
    return values / np.where(norms > 0, norms, 1)


def _apply_affine(values: np.ndarray, parameters: Parameters) -> np.ndarray:
    offsets, divisors = np.array(parameters).T
    return (values - offsets) / divisors


def _affine_scaler(name: str, fit: Callable[[ValueCounts], DataFrame]) -> Scaler:
    def fit_parameters(counts: ValueCounts) -> DataFrame:
        return fit(counts).withColumn("parameters", F.array("offset", "divisor"))

    return Scaler(name, _apply_affine, ScalerStatistics(name, fit_parameters))


def _fit_powers(counts: ValueCounts) -> DataFrame:
    return fit_yeo_johnson(counts).withColumn("parameters", F.array("power"))


def _yeo_johnson(values: np.ndarray, parameters: Parameters) -> np.ndarray:
    powers = np.concatenate(parameters)
    log_values = np.log1p(values)
    return np.divide(
        np.expm1(powers * log_values), powers, out=log_values, where=powers != 0
    )


def _fit_quantiles(counts: ValueCounts) -> DataFrame:
    parameters = F.concat("landmarks", "low_levels", "high_levels")
    return scaling.fit_quantiles(counts).withColumn("parameters", parameters)


def _quantile_transform(
    convert: Callable[[np.ndarray], np.ndarray],
    values: np.ndarray,
    parameters: Parameters,
) -> np.ndarray:
    """Apply ``convert`` to each value's quantile level. Zeros map to level 0 without a lookup."""
    tables = [fitted.reshape(3, -1) for fitted in parameters]
    landmarks, low, high = np.hstack(tables)
    ends = np.cumsum([table.shape[1] for table in tables])
    starts = np.append(0, ends[:-1])
    columns, rows = np.divmod(
        np.flatnonzero((values > landmarks[starts]).T), len(values)
    )
    entries = values[rows, columns]
    by_feature = np.split(entries, columns.searchsorted(range(1, len(starts))))
    ranks = [
        table[0].searchsorted(column, "right")
        for table, column in zip(tables, by_feature)
    ]
    bins = starts[columns] + np.concatenate(ranks) - 1

    gaps = np.roll(landmarks, -1) - landmarks
    slopes = np.divide(
        np.roll(low, -1) - high, gaps, out=np.zeros(len(gaps)), where=gaps > 0
    )
    offsets = entries - landmarks[bins]
    levels = np.where(
        offsets == 0, ((low + high) / 2)[bins], high[bins] + offsets * slopes[bins]
    )
    levels[bins == ends[columns] - 1] = 1.0
    scaled = np.full(values.shape, convert(np.zeros(1)))
    scaled[rows, columns] = convert(levels)
    return scaled


def _to_normal(levels: np.ndarray) -> np.ndarray:
    return normal_quantiles(
        np.clip(
            levels, scaling.QUANTILE_LEVEL_MARGIN, 1 - scaling.QUANTILE_LEVEL_MARGIN
        )
    )


_QUANTILES = ScalerStatistics("quantiles", _fit_quantiles)

SCALERS = {
    scaler.name: scaler
    for scaler in (
        IDENTITY,
        Scaler("binarize", _binarize),
        _affine_scaler("min_max", scaling.fit_min_max),
        _affine_scaler("max_abs", scaling.fit_max_abs),
        _affine_scaler("standard", scaling.fit_standard),
        _affine_scaler("robust", scaling.fit_robust),
        Scaler(
            "yeo_johnson", _yeo_johnson, ScalerStatistics("yeo_johnson", _fit_powers)
        ),
        Scaler("quantile_normal", partial(_quantile_transform, _to_normal), _QUANTILES),
        Scaler(
            "quantile_uniform", partial(_quantile_transform, np.asarray), _QUANTILES
        ),
        Scaler("unit_length", _l2_normalize),
        Scaler("log1p", np.log1p),
    )
}
