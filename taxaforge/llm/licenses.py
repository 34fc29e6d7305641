"""Detect licences using the Dice coefficient between word bigrams of passages and templates.

A licence is usually a small part of a document, so whole-document similarity would miss it.
Templates are instead compared with candidate passages: runs of bigrams that occur in any template.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.llm.corpus import DOC_KEY, Columns, attach, select_keyed_texts, map_texts
from taxaforge.llm.license_templates import TEMPLATES, LicenseTemplate
from taxaforge.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from taxaforge.operators.joins import LookupTable
from taxaforge.workspace import create_literal_df, store

# Maximum consecutive out-of-vocabulary bigrams in a passage, e.g. a name filled into a template.
_MAX_GAP = 8
_BIGRAM_FILTER_BITS = np.uint64(20)
_SPELLING_REPLACEMENTS = {b"icenc": b"icens", b"ICENC": b"ICENS"}
_PASSAGES_SCHEMA = (
    "passages array<struct<start: long, end: long, bigrams: array<long>>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 75,
) -> DataFrame:
    """Return ``doc_id``, all ``matches``, and the best match's ``license`` and ``dice`` per row.

    Each match has ``start`` and ``end`` code point offsets, a ``license``, and a ``dice``
    coefficient of at least ``min_percent / 100``. Matching ignores case, punctuation, comment
    markers and line breaks. When matches overlap, the one with the most shared bigrams is kept.
    Ties are broken by the higher coefficient, then by the licence name that sorts last.

    Texts are never truncated. Texts without a match, including null or empty ones, get an empty
    ``matches`` array and a null licence. Rows are processed independently, so ids may be duplicated
    or null. Other columns are ignored, and empty input yields an empty result.
    """
    template_bigrams = _build_bigram_sets([template.text for template in templates])
    vocabulary = np.unique(np.concatenate(template_bigrams))
    min_size = candidate_size_range(min(map(len, template_bigrams)), min_percent).start
    find_passages = partial(_extract_passages, vocabulary, min_size)
    scanned_df = store(
        map_texts(select_keyed_texts(docs), find_passages, _PASSAGES_SCHEMA)
    )
    scanned_df = scanned_df.withColumn("key", F.struct(*DOC_KEY))
    passages_df = scanned_df.select("key", F.inline("passages")).withColumn(
        "size", F.size("bigrams")
    )

    size_lookup, template_lookup = _build_template_lookups(
        docs.sparkSession, templates, template_bigrams, min_percent
    )
    candidates_df = template_lookup.onto(size_lookup.onto(passages_df)).withColumns(
        {
            "n_shared": F.size(F.array_intersect("bigrams", "wording")),
            "n_both": F.col("size") + F.size("wording"),
        }
    )
    meets_threshold = 200 * F.col("n_shared") >= min_percent * F.col("n_both")
    has_marker = F.size(F.array_except("marker", "bigrams")) == 0
    dice = (2 * F.col("n_shared") / F.col("n_both")).alias("dice")
    matches_df = (
        candidates_df.where(meets_threshold & has_marker)
        .groupBy("key", "start", "end")
        .agg(
            F.max(F.struct("n_shared", dice, "license", "start", "end")).alias("match")
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "match")))["match"].alias(
                "matches"
            )
        )
        .withColumn("matches", _resolve_overlaps(F.col("matches")))
    )
    best_match = F.array_max("matches")
    matches = F.transform("matches", lambda match: match.dropFields("n_shared"))
    return attach(
        scanned_df.select("key", "doc_id"), matches_df, "left", ["key"]
    ).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.coalesce(matches, F.array()).alias("matches"),
    )


def candidate_size_range(n_bigrams: int, min_percent: int) -> range:
    """Return the set sizes that can meet the Dice threshold against a set of size ``n_bigrams``.

    The coefficient is at most ``2 * small / (small + large)``, reached when the smaller set is a
    subset of the larger.
    """
    complement = 200 - min_percent
    return range(
        -(-n_bigrams * min_percent // complement),
        n_bigrams * complement // min_percent + 1,
    )


def _build_template_lookups(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    template_bigrams: list[np.ndarray],
    min_percent: int,
) -> tuple[LookupTable, LookupTable]:
    """Build lookup tables of candidate templates by passage size and template data by id."""
    marker_bigrams = _build_bigram_sets([template.marker for template in templates])
    size_rows = [
        (size, template_id)
        for template_id, bigrams in enumerate(template_bigrams)
        for size in candidate_size_range(len(bigrams), min_percent)
    ]
    template_rows = [
        (
            template_id,
            template.license,
            template_bigrams[template_id].tolist(),
            marker_bigrams[template_id].tolist(),
        )
        for template_id, template in enumerate(templates)
    ]
    schema = "template int, license string, wording array<long>, marker array<long>"
    return (
        LookupTable(
            create_literal_df(spark, size_rows, "size int, template int"), ["size"]
        ),
        LookupTable(create_literal_df(spark, template_rows, schema), ["template"]),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps from left to right, keeping the higher-ranked match of each pair."""

    def merge_match(acc: Column, match: Column) -> Column:
        last = F.element_at(acc, -1)
        replaced = F.array_append(
            F.slice(acc, 1, F.size(acc) - 1), F.greatest(last, match)
        )
        return F.when(match["start"] < last["end"], replaced).otherwise(
            F.array_append(acc, match)
        )

    return F.aggregate(matches, F.slice(matches, 1, 1), merge_match)


def _tokenize_normalised(texts: Sequence[bytes]) -> TokenizedTexts:
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        texts = [text.replace(variant, canonical) for text in texts]
    return TokenizedTexts(texts, ALPHANUMERIC_TABLE)


def _build_bigram_sets(texts: Sequence[str]) -> list[np.ndarray]:
    return [
        np.unique(_tokenize_normalised([text.encode()]).windows(2)[1].view(np.int64))
        for text in texts
    ]


def _extract_passages(
    vocabulary: np.ndarray, shortest: int, texts: list[bytes]
) -> Columns:
    """Extract runs of template bigrams three ways: with short gaps, contiguous, and single-line."""
    words = _tokenize_normalised(texts)
    first_words, bigrams = words.windows(2)
    prefilter = np.zeros(2**_BIGRAM_FILTER_BITS, bool)
    prefilter[vocabulary.view(np.uint64) >> 64 - _BIGRAM_FILTER_BITS] = True
    candidates = np.flatnonzero(prefilter[bigrams >> 64 - _BIGRAM_FILTER_BITS])
    bigrams = bigrams.view(np.int64)
    hits = candidates[np.isin(bigrams[candidates], vocabulary)]
    text_indices = words.text_of[first_words[hits]]

    passages: list[list[tuple]] = [[] for _ in texts]
    for index in np.unique(text_indices):
        text_hits = hits[text_indices == index]
        text = np.frombuffer(texts[index], np.uint8)
        first_bytes = words.starts[first_words[text_hits]] - words.offsets[index]
        last_bytes = words.ends[first_words[text_hits] + 1] - words.offsets[index] - 1
        line_no = np.cumsum(text == ord("\n"))
        code_point = np.cumsum(text & 0xC0 != 0x80)
        all_idx, same_line_idx = np.arange(len(text_hits)), np.flatnonzero(
            line_no[first_bytes] == line_no[last_bytes]
        )
        runs = {
            (run[0], run[-1])
            for hit_idx, max_gap in (
                (all_idx, _MAX_GAP),
                (all_idx, 0),
                (same_line_idx, 0),
            )
            for run in np.split(
                hit_idx, np.flatnonzero(np.diff(text_hits[hit_idx]) > max_gap + 1) + 1
            )
            if len(run) and text_hits[run[-1]] - text_hits[run[0]] + 1 >= shortest
        }
        for first, last in sorted(runs):
            unique_bigrams = np.unique(bigrams[text_hits[first] : text_hits[last] + 1])
            passages[index].append(
                (
                    code_point[first_bytes[first]] - 1,
                    code_point[last_bytes[last]],
                    unique_bigrams,
                )
            )
    return {"passages": passages}
