"""Yeo-Johnson and Box-Cox transforms, with each feature's power fitted by maximum likelihood.

For non-negative values both have the form (exp(p z) - 1) / p, where z is ln(1 + x) for
Yeo-Johnson and ln(x) for Box-Cox, so they share one grid search.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.operators.distribution import ValueCounts
from taxaforge.operators.joins import LookupTable

GRID_RADIUS = 32
INITIAL_STEP = 0.25
FINAL_STEP = 5e-4
# A power between -8 and 8 converges in three passes. This limit is only reached when the
# likelihood is flat to machine precision.
MAX_PASSES = 16


def box_cox_from_log(log_value: Column, power: Column) -> Column:
    """Return (exp(power * log_value) - 1) / power, or its limit at power 0."""
    return F.when(power == 0, log_value).otherwise(F.expm1(power * log_value) / power)


def _reference_log(power: Column) -> Column:
    """Return the log offset that keeps every exponent non-positive, to avoid overflow."""
    return F.when(power > 0, F.col("max_log")).otherwise(F.col("min_log"))


def _shifted_box_cox(log_value: Column) -> Column:
    return box_cox_from_log(log_value - _reference_log(F.col("power")), F.col("power"))


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("n") * value) / F.sum("n")


def _fit_powers(log_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return each feature's ``power``, ``min_log`` and ``max_log`` from counts ``n`` per ``log``.

    The log-likelihood is concave in the power. Each pass evaluates a grid for all features at once,
    then refines it around each feature's best point, or widens it if that point is on the edge.
    """
    bound_cols = ["min_log", "max_log"]
    grid_point = F.col("grid_point")
    step = F.col("step")
    grid_points = F.sequence(F.lit(-GRID_RADIUS), F.lit(GRID_RADIUS))
    has_variance = F.min("log") < F.max("log")
    state = log_counts.groupBy(*keys).agg(
        F.min("log").alias("min_log"),
        F.max("log").alias("max_log"),
        F.when(has_variance, 0.0).otherwise(1.0).alias("power"),
        F.lit(INITIAL_STEP).alias("step"),
        (~has_variance).alias("settled"),
    )
    for _ in range(MAX_PASSES):
        state_lookup = LookupTable(state, keys, n_settled=F.count_if("settled"))
        if state_lookup.measured["n_settled"] == state_lookup.n_rows:
            break
        scaled = F.col("scaled")
        variance = _weighted_mean(scaled * scaled) - _weighted_mean(scaled) ** 2
        mean_log = _weighted_mean(F.col("log") - _reference_log(F.col("power")))
        grid = (
            state_lookup.onto(log_counts)
            .where(~F.col("settled"))
            .withColumn("grid_point", F.explode(grid_points))
            .withColumn("power", F.col("power") + grid_point * step)
            .withColumn("scaled", _shifted_box_cox(F.col("log")))
            .groupBy(*keys, *bound_cols, "step", "grid_point", "power")
            .agg((F.col("power") * mean_log - F.log(variance) / 2).alias("likelihood"))
        )
        on_edge = F.abs(F.max_by(grid_point, "likelihood")) == GRID_RADIUS
        updated = grid.groupBy(*keys, *bound_cols, "step").agg(
            F.max_by("power", "likelihood").alias("power"),
            F.when(on_edge & (step >= INITIAL_STEP), GRID_RADIUS * step)
            .otherwise(step / GRID_RADIUS)
            .alias("next_step"),
        )
        state = state_lookup.frame.where("settled").union(
            updated.select(*keys, *bound_cols, "power", "next_step", step < FINAL_STEP)
        )
    else:
        n_unconverged = state_lookup.n_rows - state_lookup.measured["n_settled"]
        warnings.warn(
            f"the powers of {n_unconverged} features had not settled", RuntimeWarning, 2
        )
    return state_lookup.frame.select(*keys, *bound_cols, "power")


def fit_yeo_johnson(counts: ValueCounts) -> DataFrame:
    """Fit each feature's ``power`` on all its values, including zeros; constant features get 1."""
    log_counts = counts.frame.withColumn("log", F.log1p("value"))
    return _fit_powers(log_counts, counts.keys).select(*counts.keys, "power")


def yeo_johnson(value: Column) -> Column:
    """Transform a non-negative ``value`` using the fitted ``power`` joined to its row."""
    return box_cox_from_log(F.log1p(value), F.col("power"))


def fit_box_cox(counts: ValueCounts) -> DataFrame:
    """Fit each feature's ``power`` and standardisation parameters on its positive values."""
    log_counts = counts.frame.where(F.col("value") > 0).withColumn(
        "log", F.log("value")
    )
    powers = LookupTable(_fit_powers(log_counts, counts.keys), counts.keys)
    scaled = _shifted_box_cox(F.col("log"))
    mean = _weighted_mean(scaled)
    return (
        powers.onto(log_counts)
        .groupBy(*powers.frame.columns)
        .agg(
            mean.alias("centre"),
            F.sqrt(_weighted_mean(scaled**2) - mean**2).alias("spread"),
        )
    )


def box_cox(value: Column) -> Column:
    """Transform and standardise a positive ``value`` using the parameters joined to its row."""
    centred = _shifted_box_cox(F.log(value)) - F.col("centre")
    return F.when(F.col("spread") > 0, centred / F.col("spread")).otherwise(0.0)
