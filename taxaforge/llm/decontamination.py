"""Benchmark decontamination: find benchmark n-grams in training documents with Aho-Corasick."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.numeric import hash_bucket
from taxaforge.llm.corpus import ascii_lower, map_each_text, text_or_empty, bind_once
from taxaforge.llm.words import ALPHANUMERIC_TABLE
from taxaforge.workspace import store

# An automaton uses up to about 60 bytes of memory per pattern byte, in every Python worker.
MAX_PATTERN_BYTES = 4_000_000

# Matches runs of ASCII digits, ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    carry: Column | str = "doc_id",
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Find spans where a document shares ``ngram_size`` consecutive words with a benchmark item.

    ``fields`` are the benchmark's text columns, such as question and answer. A field shorter than
    ``ngram_size`` words is treated as a single n-gram. Matching ignores punctuation and ASCII case.

    Returns one row per input row with the pass-through column ``carry``; ``n_words``; the merged
    ``spans``, as end-exclusive word and code point offsets into the original text; the sorted
    ``item_ids`` as strings; ``n_hit``, the number of words inside spans; and ``contaminated``.

    If the total n-gram size exceeds ``max_pattern_bytes``, the n-grams are hash-partitioned into
    several automata that are broadcast and applied sequentially. This does not affect the result.

    Texts are never truncated. Null or empty texts in either input have no words. Document rows are
    processed independently, so ids may be duplicated or null. Items are deduplicated by id; an item
    with a null id still produces spans but is omitted from ``item_ids``. Other columns are ignored.
    Empty ``docs`` yield an empty result, and an empty benchmark flags no documents.
    """
    ngrams_df = _extract_ngrams(benchmark, fields, ngram_size)
    n_bytes = ngrams_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
    ).first()[0]
    n_automata = max(math.ceil((n_bytes or 0) / max_pattern_bytes), 1)

    def scan_bucket(state_df: DataFrame, bucket: int) -> DataFrame:
        automaton = _build_automaton(
            ngrams_df.where(hash_bucket(n_automata, "window", "item_id") == bucket)
        )
        automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)
        return map_each_text(
            state_df,
            partial(_scan_text, automaton_bc),
            _MATCHES_SCHEMA,
            ["spans", "item_ids"],
        )

    state_df = docs.select(
        carry,
        text_or_empty(),
        F.array().cast(_SPANS_TYPE).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    for bucket in range(1, n_automata):
        scanned_df = scan_bucket(
            state_df.withColumn("next_text", F.col("text")), bucket
        )
        state_df = store(
            scanned_df.drop("n_words").withColumnRenamed("next_text", "text")
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return (
        scan_bucket(state_df, 0)
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def _extract_ngrams(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return the distinct normalised word n-grams of each benchmark item."""

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, ngram_size), " ")
        )

    texts_df = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(text_or_empty, fields))).alias("text"),
    )
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    ngrams_df = texts_df.select(
        "item_id", F.explode(bind_once(words, build_ngrams)).alias("window")
    )
    return ngrams_df.where(F.col("window") != "").distinct()


def _build_automaton(ngrams_df: DataFrame) -> ahocorasick.Automaton | None:
    """Build an automaton from the n-grams, padded with spaces so that only whole words match."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, ngram in ngrams_df.collect():
        item_ids_by_ngram[ngram].add(item_id)
    if not item_ids_by_ngram:
        return None
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            f" {ngram} ", (ngram.count(" ") + 1, tuple(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: Broadcast, text: bytes, spans: list[dict], item_ids: list[str]
) -> tuple[int, list, list[str]]:
    """Scan one text and merge its matches into the spans and item ids from earlier passes."""
    words = text.translate(ALPHANUMERIC_TABLE).split()
    normalised = f" {b' '.join(words).decode(errors='replace')} "
    word_ranges = [(span["first_word"], span["end_word"]) for span in spans]
    matched_ids = set(item_ids)
    position = end_word = 0
    for match_end, (n_words, ngram_item_ids) in (
        automaton.value.iter(normalised) if automaton.value else ()
    ):
        end_word += normalised.count(" ", position, match_end)
        position = match_end
        word_ranges.append((end_word - n_words, end_word))
        matched_ids.update(ngram_item_ids)
    return (
        len(words),
        _to_original_spans(text, word_ranges) if word_ranges else [],
        sorted(matched_ids),
    )


def _to_original_spans(
    text: bytes, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and add their code point offsets in ``text``."""
    merged: list[list[int]] = []
    for start, end in sorted(word_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    offsets = [
        word.span()
        for word in re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    ]
    return [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in merged
    ]
