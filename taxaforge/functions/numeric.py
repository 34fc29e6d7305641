"""Numeric column expressions that have no Spark built-in."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Scores closer than this count as ties, because floating-point sums depend on summation order.
TIE_TOLERANCE = 1e-9

# Coefficients of Acklam's rational approximation to the normal quantile (relative error below
# 1.2e-9), highest power first.
_CENTRAL_NUMERATOR = (
    -3.969683028665376e01,
    2.209460984245205e02,
    -2.759285104469687e02,
    1.383577518672690e02,
    -3.066479806614716e01,
    2.506628277459239e00,
)
_CENTRAL_DENOMINATOR = (
    -5.447609879822406e01,
    1.615858368580409e02,
    -1.556989798598866e02,
    6.680131188771972e01,
    -1.328068155288572e01,
    1.0,
)
_TAIL_NUMERATOR = (
    -7.784894002430293e-03,
    -3.223964580411365e-01,
    -2.400758277161838e00,
    -2.549732539343734e00,
    4.374664141464968e00,
    2.938163982698783e00,
)
_TAIL_DENOMINATOR = (
    7.784695709041462e-03,
    3.224671290700398e-01,
    2.445134137142996e00,
    3.754408661907416e00,
    1.0,
)
_TAIL_PROBABILITY = 0.02425


def xlog2x(value: Column) -> Column:
    """Return the entropy term ``value * log2(value)``, defined as 0 at 0."""
    return F.when(value > 0, value * F.log2(value)).otherwise(0.0)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding down."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding up."""
    return floor_div(dividend + divisor - 1, divisor)


def explode_range(count: Column) -> Column:
    """Generate one row per integer in ``[0, count)``. ``count`` must be positive."""
    return F.explode(F.sequence(F.lit(0), count - 1))


def quantile_levels(n_steps: int) -> Column:
    """Return the array literal [0, 1/n_steps, ..., 1].

    It is parsed as one SQL expression to avoid building it element by element.
    """
    return F.expr(
        f"array({', '.join(f'{step / n_steps}D' for step in range(n_steps + 1))})"
    )


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a zero-based bucket id, independent of partitioning and row order."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def rank_descending(score: Column, keys: Sequence[str]) -> Column:
    """Rank scores in descending order within each bounded-size group.

    The rank is 1 plus the number of scores that are higher by at least ``TIE_TOLERANCE``. A null
    score gets a null rank.
    """
    window = Window.partitionBy(*keys).orderBy(-score / TIE_TOLERANCE)
    n_higher = F.count(score).over(window.rangeBetween(Window.unboundedPreceding, -1))
    return F.when(score.isNotNull(), n_higher + 1).cast("int")


def _evaluate_polynomial(coefficients: Sequence[float], x):
    total = coefficients[0]
    for coefficient in coefficients[1:]:
        total = total * x + coefficient
    return total


def _central_quantile(offset):
    square = offset * offset
    ratio = _evaluate_polynomial(_CENTRAL_NUMERATOR, square) / _evaluate_polynomial(
        _CENTRAL_DENOMINATOR, square
    )
    return offset * ratio


def _upper_tail_quantile(root):
    return -_evaluate_polynomial(_TAIL_NUMERATOR, root) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, root
    )


def normal_quantile(level: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for a ``level`` in (0, 1)."""
    tail_prob = F.least(level, 1 - level)
    tail_value = F.signum(level - 0.5) * _upper_tail_quantile(
        F.sqrt(-2 * F.log(tail_prob))
    )
    return F.when(tail_prob < _TAIL_PROBABILITY, tail_value).otherwise(
        _central_quantile(level - 0.5)
    )


def normal_quantiles(levels: np.ndarray) -> np.ndarray:
    """Compute ``normal_quantile`` on a NumPy array, for use inside tasks."""
    tail_probs = np.minimum(levels, 1 - levels)
    tail_values = np.sign(levels - 0.5) * _upper_tail_quantile(
        np.sqrt(-2 * np.log(tail_probs))
    )
    return np.where(
        tail_probs < _TAIL_PROBABILITY, tail_values, _central_quantile(levels - 0.5)
    )
