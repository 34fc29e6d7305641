"""Unshuffled stratified k-fold assignment, based on a sample's position within its class.

A class of n samples is split into k consecutive folds of n div k samples, and the first n mod k
folds get one extra sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxaforge.functions.numeric import floor_div

OUTER_FOLDS = 10
INNER_FOLDS = 5


def fold_start(fold: Column, class_size: Column, n_folds: int) -> Column:
    """Return the position of the first sample in a fold."""
    return fold * floor_div(class_size, n_folds) + F.least(fold, class_size % n_folds)


def assign_fold(position: Column, class_size: Column, n_folds: int) -> Column:
    """Return the fold index of the sample at ``position``. Both are zero-based."""
    base_size = floor_div(class_size, n_folds)
    remainder = class_size % n_folds
    return (
        F.when(
            position < remainder * (base_size + 1), floor_div(position, base_size + 1)
        )
        .otherwise(floor_div(position - remainder, F.greatest(base_size, F.lit(1))))
        .cast("int")
    )


def assign_inner_fold(
    position: Column, class_size: Column, outer_fold: Column, n_outer: int, n_inner: int
) -> Column:
    """Return the inner fold index with ``outer_fold`` held out, or null for held-out samples."""
    start = fold_start(outer_fold, class_size, n_outer)
    end = fold_start(outer_fold + 1, class_size, n_outer)
    reindexed = F.when(position < start, position).when(
        position >= end, position - (end - start)
    )
    return assign_fold(reindexed, class_size - (end - start), n_inner)
