import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxaforge.llm.corpus import read_corpus_table
from taxaforge.llm.isolation_forest import IsolationForest, average_path_length
from taxaforge.llm.quality import BASE_STATISTICS, calibrate_threshold, classify_quality
from tests.llm.texts import (
    create_documents_df,
    random_text,
    table,
    collect_sorted_tuples,
    sort_rows,
    windows,
    with_edge_case_rows,
    split_words,
)
from tests.tables import MEDIUM_DATA_DIR

LABELS_SCHEMA = "doc_id long, quality int"


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := windows(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    repeated_phrase = random_text(5, 1)
    rows = with_edge_case_rows(
        [
            f"{repeated_phrase} {random_text(40, 2)} {repeated_phrase}",
            f"{repeated_phrase} {random_text(39, 2)} {repeated_phrase}",
            "a " * 12,
            "<b>#1 & 50%</b> | *$*\nsame\n \nsame\nsame \n \nsame",
            " ".join(["x" * 40 + "a", "x" * 40 + "b"] * 2 + ["x" * 40 + "c"] * 6),
            random_text(9, 3),
            random_text(10, 3),
            random_text(200_000, 4, 15) + " " + random_text(30, 4),
        ]
    )
    classified_df = classify_quality(
        create_documents_df(spark, rows), table(spark, [], LABELS_SCHEMA)
    )
    expected = [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows]
    assert collect_sorted_tuples(
        classified_df, "doc_id", *BASE_STATISTICS, "base_failed"
    ) == sort_rows(expected)
    assert classified_df.where("kept = base_failed").isEmpty()


def test_isolation_forest_classifies_held_out_and_out_of_distribution_documents(spark):
    labels_df = read_corpus_table(spark, MEDIUM_DATA_DIR, "labels").drop("toxic")
    # Synthetic low-quality document unlike any in the labelled data.
    outlier_df = create_documents_df(
        spark, [(-1, " ".join(str(n * 7919) for n in range(200)))]
    )
    docs_df = read_corpus_table(spark, MEDIUM_DATA_DIR, "documents").unionByName(
        outlier_df, True
    )
    edge_case_labels_df = table(
        spark, [(None, 0), (4, None), (-1, 0), (-1, 1)], LABELS_SCHEMA
    )
    classified_df = classify_quality(
        docs_df,
        labels_df.where("doc_id % 2 = 0").unionByName(edge_case_labels_df, True),
    )
    held_out_df = classified_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").where(
        "NOT base_failed"
    )
    retention_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.99 and retention_by_label[0] <= 0.05
    assert collect_sorted_tuples(
        classified_df.where("doc_id = -1"), "base_failed", "kept"
    ) == [(False, False)]


def test_threshold_is_one_quarter_into_the_minimum_error_interval(spark):
    rows = [
        (True, 0.4),
        (True, 0.5),
        (True, 0.95),
        (False, 0.7),
        (False, 0.7),
        (False, 0.8),
    ]
    examples_df = table(spark, rows, "is_good boolean, anomaly_score double")
    assert calibrate_threshold(examples_df) == pytest.approx(0.55, abs=0.002)
    assert calibrate_threshold(examples_df.where("is_good")) == 1


def test_outliers_score_higher_even_on_a_constant_training_feature():
    training_data = np.column_stack(
        [np.random.default_rng(0).normal(size=500), np.zeros(500)]
    )
    forest = IsolationForest.grow(
        training_data, n_trees=50, rows_per_tree=128, margin=0.01, seed=0
    )
    inlier_score, tail_score, outlier_score, novelty_score = forest.scores(
        np.array([[0, 0], [2.5, 0], [30, 0], [0, 1.0]])
    )
    assert inlier_score < 0.5 and inlier_score < tail_score < min(
        outlier_score, novelty_score
    )
    assert average_path_length(256) == pytest.approx(10.24, abs=0.01)


def test_empty_table(spark):
    assert classify_quality(
        create_documents_df(spark, []), table(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
