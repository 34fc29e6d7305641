"""Trigram index for finding the texts a regular expression may match (based on Cox, 2012).

Trigrams are extracted from UTF-8 bytes with ASCII letters lowercased, so one index supports both
case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from functools import partial
from re import _parser as regex_syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.llm.corpus import Columns, map_texts
from taxaforge.workspace import create_literal_df

# A query in disjunctive normal form: a text matches if it contains all trigrams of any one term.
TrigramQuery = frozenset[frozenset[int]]

_MAX_TERMS = 64
_MAX_CLASS_SIZE = 6
# Placeholder for the unknown parts of a pattern expansion. This byte never occurs in valid UTF-8.
_WILDCARD = b"\xff"


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build the query a text must satisfy to match ``pattern`` in ASCII mode; None if unconstrained."""
    terms = {
        _extract_trigrams(expansion)
        for expansion in _expand_sequence(regex_syntax.parse(pattern, re.ASCII))
    }
    if frozenset() in terms:
        return None
    return frozenset(term for term in terms if not any(other < term for other in terms))


def build_index(texts: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build posting lists ``(trigram, row_keys)`` from texts ``(row_key, text)``.

    Each list covers one batch of texts, so a frequent trigram has many short lists rather than
    one long one. If ``trigrams`` is given, only those are indexed.
    """
    build_postings = partial(
        _build_posting_lists,
        None if trigrams is None else np.array(sorted(trigrams), int),
    )
    schema = "trigram int, row_keys array<long>"
    return map_texts(
        texts.select("row_key", "text"), build_postings, schema, ["row_key"]
    )


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``row_key`` that satisfies any of the ``queries``, with the matching ``names``.

    A term's posting lists are intersected by counting how many of its trigrams each text contains.
    """
    rows = [
        (name, term_index, len(term), trigram)
        for name, query in queries.items()
        for term_index, term in enumerate(query)
        for trigram in term
    ]
    terms = create_literal_df(
        index.sparkSession, rows, "name string, term int, size int, trigram int"
    )
    return (
        index.join(F.broadcast(terms), "trigram")
        .withColumn("row_key", F.explode("row_keys"))
        .groupBy("row_key", "name", "term", "size")
        .agg(F.count_distinct("trigram").alias("n_found"))
        .where(F.col("n_found") == F.col("size"))
        .groupBy("row_key")
        .agg(F.collect_set("name").alias("names"))
    )


def _expand_sequence(nodes: Iterable[tuple]) -> set[bytes]:
    """Expand a sequence of regex nodes into the alternative byte strings it can match.

    Substituting a wildcard never excludes a match, so it is used to cap the number of expansions.
    """
    expansions = {b""}
    for opcode, argument in nodes:
        suffixes = _expand_node(opcode.name, argument)
        if len(expansions) * len(suffixes) > _MAX_TERMS:
            suffixes = {_WILDCARD}
        expansions = {prefix + suffix for prefix in expansions for suffix in suffixes}
    return expansions


def _expand_node(opcode: str, argument) -> set[bytes]:
    match opcode, argument:
        case "LITERAL", code_point:
            return {chr(code_point).encode(errors="replace").lower()}
        case "IN", members if len(members) <= _MAX_CLASS_SIZE:
            if all(member.name == "LITERAL" for member, _ in members):
                return set().union(*(_expand_sequence([member]) for member in members))
        case "BRANCH", (_, alternatives):
            return set().union(*map(_expand_sequence, alternatives))
        case "SUBPATTERN", (_, added_flags, _, body) if not added_flags & re.UNICODE:
            return _expand_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT", (0, 1, body):
            return _expand_sequence(body) | {b""}
        case "MAX_REPEAT" | "MIN_REPEAT", (min_count, max_count, body) if min_count:
            suffix = b"" if min_count == max_count <= 3 else _WILDCARD
            return {
                expansion + suffix
                for expansion in _expand_sequence(list(body) * min(min_count, 3))
            }
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return {_WILDCARD}


def _extract_trigrams(expansion: bytes) -> frozenset[int]:
    trigrams = (expansion[start : start + 3] for start in range(len(expansion) - 2))
    return frozenset(
        int.from_bytes(trigram, "little")
        for trigram in trigrams
        if _WILDCARD not in trigram
    )


def _build_posting_lists(
    wanted: np.ndarray | None, texts: list[bytes], row_keys: list[int]
) -> Columns:
    data = _WILDCARD.join([*texts, b"\0\0\0"]).lower()
    trigrams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)) & 0xFFFFFF
    if wanted is None:
        positions = np.arange(len(trigrams))
    else:
        is_wanted = np.zeros(2**24, bool)
        is_wanted[wanted] = True
        positions = np.flatnonzero(is_wanted[trigrams])
    text_indices = np.searchsorted(
        np.cumsum([len(text) + 1 for text in texts]), positions, "right"
    )
    postings = np.unique((trigrams[positions].astype(np.int64) << 32) + text_indices)
    distinct_trigrams, list_starts = np.unique(postings >> 32, return_index=True)
    offsets = np.append(list_starts, len(postings)).astype(np.int32)
    keys = np.array(row_keys, np.int64)[postings & 0xFFFFFFFF]
    return {
        "trigram": distinct_trigrams,
        "row_keys": pa.ListArray.from_arrays(offsets, keys),
    }
