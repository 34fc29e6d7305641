"""Cross-document line deduplication using only built-in DataFrame functions.

The sort operates on line hashes and produces per-document bitmaps, so the text itself is not
needed again until the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.llm.corpus import (
    DOC_KEY,
    attach,
    ascii_lower,
    key_columns,
    text_or_empty,
    bind_once,
)
from taxaforge.llm.words import WHITE_SPACE
from taxaforge.workspace import checkpoint, store

# Use two 64-bit hashes because a single one can collide on a large corpus.
_LINE_KEY = ["hash_high", "hash_low"]
# Detect frequent lines by sampling, as for range bounds. This affects load balancing, not results.
_FREQUENT_LINE_SAMPLE_RATE = 1 / 32
_MIN_SAMPLED_OCCURRENCES = 8
# Any line outside the top 10,000 accounts for less than 1/10,000 of all occurrences.
_MAX_FREQUENT_LINES = 10_000


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a bitmap of lines to keep for each document that has lines to remove.

    Texts are split on line feeds. Each line is normalized by trimming whitespace and lowercasing
    ASCII letters. A normalized line of at least ``min_chars`` code points that occurs in at least
    ``min_documents`` documents is kept only in the document with the largest id.

    Returns ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep``, a run-length encoded bitmap with
    the ``start`` and ``length`` of each run of kept lines.

    Null or empty text is treated as one empty line, and text is never truncated. Rows with the
    same id count as one document. Rows with a null id are neither counted nor deduplicated. Other
    columns are ignored, and empty input produces an empty result.
    """
    occurrences = store(_extract_line_occurrences(docs, min_chars))
    duplicates = _find_duplicate_occurrences(occurrences, min_documents)
    dropped_positions = duplicates.groupBy(*DOC_KEY, "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("dropped")
    )
    return dropped_positions.select(
        *DOC_KEY,
        F.size("dropped").cast("long").alias("n_dropped"),
        _kept_line_ranges(F.col("dropped"), F.col("n_lines")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's text to the lines selected by its bitmap.

    Returns ``n_lines``, ``n_dropped`` and ``document``, a struct of all input columns with the
    updated ``text``. Rows without a bitmap keep their original text, including nulls.
    """
    keyed_docs = docs.select(*key_columns(), F.struct("*").alias("document"))
    lines = F.split(text_or_empty("document.text"), "\n")

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    text = F.when(F.isnull("keep"), F.col("document.text")).otherwise(
        bind_once(lines, join_kept_lines)
    )
    return attach(keyed_docs, bitmaps, "left").select(
        F.col("document").withField("text", text).alias("document"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash and position of each normalized line of at least ``min_chars`` characters."""
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select(*key_columns(), F.split(text_or_empty(), "\n").alias("lines"))
        .withColumn("n_lines", F.size("lines"))
        .select(*DOC_KEY, "n_lines", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE.decode())))
    )
    meets_min_length = F.length(F.substring("line", 1, min_chars)) >= min_chars
    return (
        lines.where(meets_min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            F.xxhash64("line").alias("hash_high"),
            F.xxhash64(F.lit(1), "line").alias("hash_low"),
            *DOC_KEY,
            "n_lines",
            "position",
        )
    )


def _find_frequent_lines(occurrences: DataFrame) -> DataFrame:
    """Return the exact document count and largest id for lines that would skew a partition."""
    hot_keys = (
        occurrences.sample(_FREQUENT_LINE_SAMPLE_RATE, seed=0)
        .groupBy(*_LINE_KEY)
        .count()
        .where(F.col("count") >= _MIN_SAMPLED_OCCURRENCES)
        .orderBy(F.desc("count"))
        .limit(_MAX_FREQUENT_LINES)
    )
    return checkpoint(
        occurrences.join(F.broadcast(hot_keys), _LINE_KEY, "left_semi")
        .groupBy(*_LINE_KEY)
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return occurrences of shared lines, excluding those in the document with the largest id.

    A single range shuffle co-locates each line's occurrences, sorted by document and position, and
    the windows reuse that ordering. Frequent lines are also partitioned by document to avoid skew.
    """
    partition_cols = [*_LINE_KEY, "slice"]
    sort_cols = [F.desc("doc_id"), "position"]
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_line_stats = (
        occurrences.join(
            F.broadcast(_find_frequent_lines(occurrences)), _LINE_KEY, "left"
        )
        .withColumn("slice", F.when(F.col("keeper").isNotNull(), F.col("doc_id")))
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .withColumn(
            "is_new", ~F.lag("doc_id").over(ordered_window).eqNullSafe(F.col("doc_id"))
        )
        .withColumns(
            {
                "keeper": F.coalesce("keeper", F.first("doc_id").over(full_window)),
                "n_documents": F.coalesce(
                    "n_documents", F.count_if("is_new").over(full_window)
                ),
            }
        )
    )
    is_shared = F.col("n_documents") >= min_documents
    return with_line_stats.where(is_shared & (F.col("doc_id") != F.col("keeper")))


def _kept_line_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    """Return the line ranges before, between and after the sorted ``dropped_positions``."""
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
