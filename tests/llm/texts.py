"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.workspace import create_literal_df

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash key row document count kept keep lines line position start length spans group "
    "n_words n_dropped label first bucket offset sequence_id shares sha1 names a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Ünï çödé 😀 ΣΑΣ İ\x00x \x1c y z",
]


def random_text(n_words: int, seed: int, words_per_line: int = 0) -> str:
    """Generate random words; different seeds produce effectively non-overlapping texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdluéß", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    step = words_per_line or n_words
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each conflicting name."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts and add edge-case texts, a duplicate row, a reused ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[1], (2, random_text(70, seed=-1)), (None, texts[0])]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
