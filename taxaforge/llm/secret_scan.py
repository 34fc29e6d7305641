"""Secret scanning with regular expressions, using a trigram index to prefilter documents."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.llm.corpus import DOC_KEY, attach, select_keyed_texts, map_each_text
from taxaforge.llm.trigram_index import (
    build_index,
    find_candidates,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """An ASCII-mode regex that reports matches whose ``group`` is at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----[A-Za-z0-9+/=\s]*",
    ),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)


def index_documents(
    docs: DataFrame, rules: Sequence[SecretRule] | None = None
) -> DataFrame:
    """Build a trigram index of ``docs``, limited to the trigrams ``rules`` need if provided."""
    terms = [
        term for rule in rules or () for term in build_trigram_query(rule.pattern) or ()
    ]
    return build_index(
        _add_row_keys(docs), None if rules is None else set().union(*terms)
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and matching ``spans``, with ``kind``, ``start`` and ``end``.

    A span covers the full match, with offsets in code points and an exclusive end. Each rule
    reports its leftmost non-overlapping matches. Spans are sorted by start, then by rule order.

    Each rule runs only on the candidate documents returned by the index, or on all documents if
    it has no required trigram. Pass a persisted ``index_documents`` result as ``index`` to try new
    rules without reindexing.

    Text is never truncated; null and empty texts have no spans. Rows are scanned independently, so
    ids may be duplicated or null. Other columns are ignored, and empty input produces an empty
    result.
    """
    queries = {
        rule.pattern: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    query_names = {pattern: str(i) for i, pattern in enumerate(queries)}
    candidates = find_candidates(
        index_documents(docs, rules) if index is None else index,
        {query_names[pattern]: query for pattern, query in queries.items()},
    )
    checks = [
        (rule, re.compile(rule.pattern, re.ASCII), query_names.get(rule.pattern))
        for rule in rules
    ]
    docs_with_hits = attach(_add_row_keys(docs), candidates, "left", ["row_key"]).drop(
        "row_key"
    )
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_each_text(
        docs_with_hits, partial(_find_matching_spans, checks), schema, ["names"]
    )


def _add_row_keys(docs: DataFrame) -> DataFrame:
    """Add a hashed ``row_key``. Collisions are harmless, since they only add extra candidates."""
    return select_keyed_texts(docs).select(
        F.xxhash64(*DOC_KEY).alias("row_key"), "doc_id", "text"
    )


def _find_matching_spans(
    checks: Sequence[tuple[SecretRule, re.Pattern, str | None]],
    text: bytes,
    names: list[str] | None,
) -> tuple[list]:
    decoded = text.decode(errors="replace")
    spans = [
        (rule.kind, *match.span())
        for rule, pattern, query_name in checks
        if query_name is None or query_name in (names or ())
        for match in pattern.finditer(decoded)
        if len(match[rule.group] or "") >= rule.min_chars
    ]
    return (sorted(spans, key=lambda span: span[1]),)
