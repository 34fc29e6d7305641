"""Aggregate per-fold cross-validation scores and rank the candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.operators.joins import LookupTable
from taxaforge.operators.ordering import rank_rows
from taxaforge.workspace import checkpoint

CANDIDATE_KEY = ["candidate_no", "scaler", "classifier", "params"]
TOP_RANKS = 10


def summarise_candidates(
    fold_scores: DataFrame,
    search_keys: Sequence[str],
    min_folds: int = 1,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Return each candidate's score means, standard deviations, ``test_rank`` and ``is_best`` flag.

    Only candidates with a test score in at least ``min_folds`` folds are ranked. Within each
    ``search_keys`` group, ties share a rank and the best candidate is the one at rank 1 with the
    lowest ``candidate_no``. ``further`` holds additional aggregate expressions.
    """
    summary = fold_scores.groupBy(*search_keys, *CANDIDATE_KEY).agg(
        F.count("test_score").cast("int").alias("n_folds"),
        F.avg("test_score").alias("mean_test_score"),
        F.stddev_pop("test_score").alias("std_test_score"),
        F.avg("train_score").alias("mean_train_score"),
        F.stddev_pop("train_score").alias("std_train_score"),
        F.avg("fit_seconds").alias("mean_fit_seconds"),
        *further,
    )
    eligible_score = F.when(F.col("n_folds") >= min_folds, F.col("mean_test_score"))
    ranked = rank_rows(
        checkpoint(summary.withColumn("entry", eligible_score)),
        search_keys,
        "entry",
        "test_rank",
    )
    best_candidates = (
        ranked.where("test_rank = 1")
        .groupBy(*search_keys)
        .agg(F.min("candidate_no").alias("won"))
    )
    is_best = F.col("candidate_no").eqNullSafe(F.col("won")).alias("is_best")
    with_best = LookupTable(best_candidates, search_keys).onto(ranked, "left")
    return with_best.select(*summary.columns, "test_rank", is_best)


def get_top_candidates(
    summary: DataFrame, search_keys: Sequence[str], max_rank: int = TOP_RANKS
) -> DataFrame:
    """Return the candidates ranked ``max_rank`` or better, including ties."""
    return summary.where(F.col("test_rank") <= max_rank).select(
        *search_keys,
        "candidate_no",
        F.concat_ws("_", "scaler", "classifier").alias("candidate_label"),
        "test_rank",
        "mean_train_score",
        "mean_test_score",
        "std_test_score",
        "mean_fit_seconds",
    )
