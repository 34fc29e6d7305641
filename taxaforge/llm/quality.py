"""Document quality filtering: two fixed rules, then an isolation forest over the rule statistics.

The forest is trained only on good documents, so it also rejects kinds of low-quality text that are
absent from the labels. Both classes are used together only to calibrate the score threshold.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrow import to_matrix
from taxaforge.functions.hashing import mix
from taxaforge.llm.corpus import (
    DOC_KEY,
    Columns,
    bounded_sample,
    select_keyed_texts,
    map_texts,
)
from taxaforge.llm.isolation_forest import IsolationForest
from taxaforge.llm.words import WHITE_SPACE, TokenizedTexts, range_coverage_mask
from taxaforge.workspace import store

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
STATISTICS = [
    *BASE_STATISTICS,
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_letter_words",
]

_REPEAT_WINDOW = 5
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_marks": string.punctuation.encode(),
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_IS_LETTER = bytes(byte > 0x7F or chr(byte).isalpha() for byte in range(256))
# The forest treats ratios that differ by less than this as equivalent.
_RATIO_MARGIN = 0.01
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Fixed rule thresholds and isolation forest hyperparameters.

    The forest is trained on at most ``max_training_rows`` good documents, sampled by a hash of
    their ids. Statistics and threshold calibration are not subject to this limit.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    n_trees: int = 100
    rows_per_tree: int = 256
    max_training_rows: int = 8192
    seed: int = 0


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the counts listed in ``STATISTICS`` for each row.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    return map_texts(select_keyed_texts(docs), _compute_text_statistics, schema)


def classify_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rule statistics plus ``base_failed``, ``kept``, ``anomaly_score`` and ``threshold``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). A document is kept if it
    passes the fixed rules and scores below the threshold that minimizes misclassifications on the
    labelled documents. Calibration requires both classes among the labelled documents that pass
    the fixed rules; otherwise only the fixed rules apply.

    Text is never truncated; null and empty texts have no words and fail. Each row is classified by
    its text, so ids may be duplicated or null. Null and conflicting labels are ignored, and
    duplicate labels count once. Other columns are ignored, and empty input produces an empty
    result.
    """
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    doc_stats = store(
        compute_rule_statistics(docs)
        .withColumn("base_failed", (n_words < rules.min_words) | too_repetitive)
        .join(_resolve_labels(labels), "doc_id", "left")
    )
    is_example = F.col("is_good").isNotNull() & ~F.col("base_failed")
    forest = _fit_isolation_forest(
        doc_stats.where(is_example & F.col("is_good")), rules
    )
    scored = store(_add_anomaly_scores(doc_stats, forest))
    threshold = calibrate_threshold(scored.where(is_example))
    return scored.select(
        "doc_id",
        *BASE_STATISTICS,
        "base_failed",
        (~F.col("base_failed") & (F.col("anomaly_score") < threshold)).alias("kept"),
        "anomaly_score",
        F.lit(threshold).alias("threshold"),
        *STATISTICS[len(BASE_STATISTICS) :],
        "text_hash",
    )


def calibrate_threshold(examples: DataFrame) -> float:
    """Return the ``anomaly_score`` threshold that minimizes errors against ``is_good``.

    Thresholds are searched in steps of 0.001, and scores at or above the threshold are rejected.
    Ties are resolved by taking the lower quartile, which leaves a margin above the good documents
    while still rejecting bad ones that are less anomalous than the labelled examples. If only one
    class is present, nothing is rejected.
    """
    score_bin = F.floor(F.col("anomaly_score") * _SCORE_STEPS)
    histogram = np.zeros((2, _SCORE_STEPS + 2))
    for is_good, bin_index, count in (
        examples.groupBy("is_good", score_bin).count().collect()
    ):
        histogram[int(is_good), bin_index + 1] = count
    bad_below, good_below = histogram.cumsum(axis=1)
    if not (bad_below[-1] and good_below[-1]):
        return 1.0
    errors = bad_below + good_below[-1] - good_below
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 4]) / _SCORE_STEPS


def _compute_text_statistics(texts: list[bytes]) -> Columns:
    words = TokenizedTexts(texts)
    ngram_starts, ngram_hashes = words.windows(_REPEAT_WINDOW)
    ngram_hashes = mix(ngram_hashes, words.text_of[ngram_starts])
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = ngram_starts[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    in_repeat = range_coverage_mask(
        repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words.starts)
    )
    is_letter = np.frombuffer(words.data.translate(_IS_LETTER), bool)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": [
            len(t.translate(None, WHITE_SPACE + _CONTINUATION_BYTES)) for t in texts
        ],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.count_per_text(in_repeat),
        "n_letter_words": words.count_per_text(
            np.logical_or.reduceat(is_letter, words.starts)
        ),
        **{
            name: [len(text) - len(text.translate(None, chars)) for text in texts]
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def _resolve_labels(labels: DataFrame) -> DataFrame:
    is_good = F.col("quality").cast("int") > 0
    resolved = labels.groupBy("doc_id").agg(
        F.when(F.min(is_good) == F.max(is_good), F.min(is_good)).alias("is_good")
    )
    return resolved.dropna()


def _ratio_features() -> Column:
    """Build a feature vector of the statistics normalized by text size.

    The ratios are smoothed by adding the equivalent of one plain paragraph, so that short
    documents are not scored as outliers because of their length alone.
    """
    chars = F.col("word_chars") + 150
    words = F.col("n_words") + 30
    lines = F.col("n_lines") + 5
    return F.array(
        *[F.col(name) / chars for name in _CHARACTER_CLASSES],
        F.col("n_symbols") / words,
        (F.col("n_words") - F.col("n_letter_words")) / words,
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / lines,
        words / chars,
    ).alias("shares")


def _fit_isolation_forest(good_docs: DataFrame, rules: QualityRules) -> IsolationForest:
    sample = bounded_sample(
        good_docs, rules.max_training_rows, *DOC_KEY, F.lit(rules.seed)
    )
    features = np.array(
        sorted(row.shares for row in sample.select(_ratio_features()).collect())
    )
    return IsolationForest.grow(
        features, rules.n_trees, rules.rows_per_tree, _RATIO_MARGIN, rules.seed
    )


def _add_anomaly_scores(doc_stats: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.scores(to_matrix(batch["shares"]))
            yield batch.drop_columns("shares").append_column(
                "anomaly_score", pa.array(scores)
            )

    schema = doc_stats.withColumn("anomaly_score", F.lit(None).cast("double")).schema
    return doc_stats.select("*", _ratio_features()).mapInArrow(score_batches, schema)
