"""Substring deduplication across documents using a compacted de Bruijn graph.

Every window of ``k`` words is an edge of a de Bruijn graph, from its first ``k - 1`` words to its
last, and a document is a walk through that graph. One row per edge would be several times the size
of the corpus, so the graph is compacted in two steps, as in genome assemblers (Chikhi, Limasset
and Medvedev, 2016):

1. Consecutive edges with the same minimizer (the smallest hash among their short n-grams) are
   grouped into one path. Equal edges have equal minimizers, so a minimizer found in only one
   document has no repeated edge, and one whose paths are all identical has no branch. Paths are
   split into single edges only where they differ.
2. Every repeated path or edge is assigned the position of its first occurrence. A join on their
   end nodes then merges them into spans for as long as the walk keeps following the same source.

Finally, each merged span is verified by re-reading its words and comparing them with its source.
"""

from __future__ import annotations

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.functions.hashing import mix
from taxaforge.functions.numeric import ceil_div, hash_bucket
from taxaforge.llm.corpus import (
    DOC_KEY,
    TEXT_INDEX,
    Columns,
    attach,
    join_summaries,
    select_keyed_texts,
    map_each_text,
    map_texts,
    materialize,
)
from taxaforge.llm.words import TokenizedTexts, ranges, reduce_sliding_windows
from taxaforge.operators.joins import HotKeys, LookupTable

# To limit skew, a heavily referenced text is salted into rows of about this many spans each.
SPANS_PER_ROW = 4096

_PATH_SCHEMA = "minimizer long, path long, start int, n_edges int"
_PATH = ["minimizer", "path"]
_SOURCE_KEY = ["source_id", "source_hash"]


def find_repeated_spans(docs: DataFrame, k: int = 50) -> DataFrame:
    """Find spans of at least ``k`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, ``text_hash``, the span's ``start`` and ``length`` in words, and the
    ``source_id`` and ``source_start`` of the earlier copy. Spans may overlap, and together they
    cover exactly the windows of ``k`` words that also occur in an earlier document. Words are
    split on ASCII whitespace and compared without normalization.

    Texts are never truncated; null and empty texts and those under ``k`` words have no spans. Rows
    that share an id count as one document, so they are never each other's source. A row with a null
    id neither has nor is a source. Other columns are ignored, and empty input gives empty output.
    """
    return _search_spans(select_keyed_texts(docs), k).spans


def remove_repeated_spans(docs: DataFrame, k: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for every row.

    The output text contains the words outside all spans from ``find_repeated_spans``, joined by
    single spaces; it is empty for a null text. Duplicate input rows are preserved.
    """
    spans, candidate_texts, other_texts = _search_spans(select_keyed_texts(docs), k)
    cuts = F.sort_array(F.collect_set(F.array("start", "length"))).alias("cuts")
    texts_with_cuts = candidate_texts.join(
        spans.groupBy(*DOC_KEY).agg(cuts), DOC_KEY, "left"
    )
    all_texts = texts_with_cuts.unionByName(other_texts, allowMissingColumns=True).drop(
        "text_hash"
    )
    return map_each_text(
        all_texts,
        _remove_spans_from_text,
        "n_words long, n_removed long, text string",
        ["cuts"],
    )


class _SpanSearchResult(NamedTuple):
    """Repeated spans, texts with a shared minimizer (``involved``) and the remaining texts."""

    spans: DataFrame
    involved: DataFrame
    others: DataFrame


def _search_spans(texts: DataFrame, k: int) -> _SpanSearchResult:
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    paths = materialize(
        map_texts(texts_with_id, partial(_extract_paths, k), _PATH_SCHEMA)
    )
    shared_paths = materialize(
        join_summaries(paths, _find_shared_minimizers(paths), ["minimizer"])
    )
    # Materialize the candidates once, so that later steps that re-read words shuffle only these texts.
    candidate_keys = LookupTable(
        shared_paths.select(*DOC_KEY).distinct(), DOC_KEY
    ).hinted
    candidate_texts = materialize(texts.join(candidate_keys, DOC_KEY, "left_semi"))

    paths_with_source = materialize(
        join_summaries(
            shared_paths, _find_first_occurrences(shared_paths), _PATH, "left"
        ).drop(*_PATH)
    )
    is_repeat = (F.col("source_id") < F.col("doc_id")).eqNullSafe(True)
    branching_starts = (
        paths_with_source.where(F.col("branches") & ~is_repeat)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("start").alias("starts"))
    )
    split_paths = map_texts(
        candidate_texts.join(branching_starts, DOC_KEY),
        partial(_split_paths_into_edges, k),
        _PATH_SCHEMA,
        ["starts"],
    )
    edges = materialize(split_paths)
    edges_with_source = join_summaries(
        edges, _find_first_occurrences(edges), _PATH
    ).drop(*_PATH)
    repeats = materialize(
        paths_with_source.drop("branches")
        .unionByName(edges_with_source)
        .where(is_repeat)
    )
    spans = _verify_spans(
        candidate_texts, materialize(_merge_paths_into_spans(repeats, k))
    )
    return _SpanSearchResult(
        spans, candidate_texts, texts.join(candidate_keys, DOC_KEY, "left_anti")
    )


class _MinimizerPaths:
    """The ordered edges of a batch of texts, split into paths wherever the minimizer changes."""

    def __init__(self, texts: list[bytes], k: int):
        words = TokenizedTexts(texts)
        window_starts, self.edges = words.windows(k)
        # An n-gram of a third of a window is long enough to be rare, and gives paths of about k / 3 edges.
        ngram_size = max(k // 3, 1)
        self.minimizers = reduce_sliding_windows(
            reduce_sliding_windows(words.hashes, ngram_size, mix),
            k - ngram_size + 1,
            np.minimum,
        )[window_starts]
        self.texts = words.text_of[window_starts]
        self.starts = window_starts - words.bounds[self.texts]
        minimizer_changed = self.minimizers != np.roll(self.minimizers, 1)
        self.heads = np.flatnonzero(minimizer_changed | (self.starts == 0))
        self.lengths = np.diff(self.heads, append=len(window_starts))

    def rows(
        self, first_edges: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
    ) -> Columns:
        return {
            TEXT_INDEX: self.texts[first_edges],
            "minimizer": self.minimizers[first_edges].view(np.int64),
            "path": hashes.view(np.int64),
            "start": self.starts[first_edges],
            "n_edges": lengths,
        }


def _extract_paths(k: int, texts: list[bytes]) -> Columns:
    paths = _MinimizerPaths(texts, k)
    edge_offsets = ranges(np.zeros_like(paths.heads), paths.lengths)
    hashes = np.add.reduceat(mix(paths.edges, edge_offsets), paths.heads)
    return paths.rows(paths.heads, hashes, paths.lengths)


def _split_paths_into_edges(
    k: int, texts: list[bytes], starts: list[list[int]]
) -> Columns:
    """Split the paths that begin at the word offsets ``starts`` into single-edge paths."""
    paths = _MinimizerPaths(texts, k)
    search_keys = [
        (text_index << 32) + start
        for text_index, text_starts in enumerate(starts)
        for start in text_starts
    ]
    path_indices = np.searchsorted(
        (paths.texts[paths.heads] << 32) + paths.starts[paths.heads], search_keys
    )
    edge_indices = ranges(paths.heads[path_indices], paths.lengths[path_indices])
    return paths.rows(
        edge_indices, paths.edges[edge_indices], np.ones_like(edge_indices)
    )


def _find_shared_minimizers(paths: DataFrame) -> DataFrame:
    """Find minimizers that occur in multiple documents, flagging those where the graph branches."""
    summary = paths.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.min("path") < F.max("path")).alias("branches"),
        F.count("*").alias("count"),
    )
    return materialize(summary.where("is_shared").drop("is_shared"))


def _find_first_occurrences(paths: DataFrame) -> DataFrame:
    """Return the first occurrence and ``count`` of each path found in multiple documents."""
    location = F.struct(
        F.col("doc_id").alias("source_id"),
        F.col("text_hash").alias("source_hash"),
        F.col("start").alias("source_start"),
    )
    summary = paths.groupBy(*_PATH).agg(
        F.min(location).alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("count"),
    )
    return materialize(
        summary.where(F.col("first.source_id") < F.col("last")).select(
            *_PATH, "first.*", "count"
        )
    )


def _merge_paths_into_spans(repeats: DataFrame, k: int) -> DataFrame:
    """Merge adjacent repeated paths into maximal spans that follow a single source.

    A node where one path ends and another starts, at the same position in the same source, is
    interior to a span. The remaining nodes alternate between span starts and span ends.
    """
    alignment_key = [*DOC_KEY, *_SOURCE_KEY, "shift"]
    with_shift = repeats.withColumn("shift", F.col("source_start") - F.col("start"))

    def select_nodes(position, flag_name: str) -> DataFrame:
        return with_shift.select(
            *alignment_key, position.alias("node"), F.lit(True).alias(flag_name)
        ).distinct()

    start_nodes = select_nodes(F.col("start"), "leaves")
    end_nodes = select_nodes(F.col("start") + F.col("n_edges"), "arrives")
    boundaries = start_nodes.join(end_nodes, [*alignment_key, "node"], "full").where(
        F.isnull("leaves") | F.isnull("arrives")
    )
    next_boundary = F.lead("node").over(
        Window.partitionBy(*alignment_key).orderBy("node")
    )
    return (
        boundaries.withColumn("length", next_boundary - F.col("node") + k - 1)
        .where("leaves")
        .withColumns(
            {"start": F.col("node"), "source_start": F.col("node") + F.col("shift")}
        )
        .select(*DOC_KEY, "start", "length", *_SOURCE_KEY, "source_start")
    )


def _verify_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep the spans whose words have the same SHA-256 digest in the document and in its source."""
    span_key = [*DOC_KEY, "start", "length"]
    source_span_key = [*_SOURCE_KEY, "source_start", "length"]
    span_counts = materialize(
        spans.select(*span_key)
        .union(spans.select(*source_span_key))
        .groupBy(*span_key)
        .count()
    )
    bucket_counts = span_counts.groupBy(*DOC_KEY).agg(
        ceil_div(F.count("*"), SPANS_PER_ROW).alias("n_rows")
    )
    salt = hash_bucket(F.coalesce("n_rows", F.lit(1)), "start", "length")
    span_batches = (
        attach(span_counts, bucket_counts.where(F.col("n_rows") > 1), "left")
        .groupBy(*DOC_KEY, salt.alias("row"))
        .agg(F.collect_list(F.array("start", "length")).alias("places"))
        .drop("row")
    )
    schema = "start int, length int, digest binary"
    digests = materialize(
        map_texts(
            texts.join(span_batches, DOC_KEY), _hash_spans, schema, ["places"]
        ).distinct()
    )
    hot_source_keys = HotKeys(
        span_counts.toDF(*source_span_key, "count"), source_span_key
    )
    return (
        hot_source_keys.join(
            spans.join(digests, span_key),
            digests.toDF(*source_span_key, "source_digest"),
        )
        .where(F.col("digest") == F.col("source_digest"))
        .select(*span_key, "source_id", "source_start")
    )


def _hash_spans(texts: list[bytes], places: list[list[list[int]]]) -> Columns:
    rows = [
        (
            text_index,
            start,
            length,
            hashlib.sha256(b" ".join(words[start : start + length])).digest(),
        )
        for text_index, words in enumerate(map(bytes.split, texts))
        for start, length in places[text_index]
    ]
    return dict(zip([TEXT_INDEX, "start", "length", "digest"], zip(*rows)))


def _remove_spans_from_text(
    text: bytes, cuts: list[list[int]] | None
) -> tuple[int, int, str]:
    words = text.split()
    remaining_words, cursor = [], 0
    for start, length in cuts or ():
        remaining_words += words[cursor:start]
        cursor = max(cursor, start + length)
    remaining_words += words[cursor:]
    return (
        len(words),
        len(words) - len(remaining_words),
        b" ".join(remaining_words).decode(errors="replace"),
    )
