import re

import pytest

from taxaforge.llm.decontamination import MAX_PATTERN_BYTES, find_benchmark_passages
from tests.llm.texts import (
    create_documents_df,
    fold,
    random_text,
    table,
    collect_sorted_tuples,
    sort_rows,
    windows,
    with_edge_case_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_WORDS = random_text(25, 1).split()


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def expected_contamination(text, items):
    words = normalized_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        if ngram_size := min(len(normalized_words(item_text)), 10):
            item_ngrams = set(windows(normalized_words(item_text), ngram_size))
            match_starts = [
                i
                for i, ngram in enumerate(windows(words, ngram_size))
                if ngram in item_ngrams
            ]
            matched_positions.update(
                start + offset for start in match_starts for offset in range(ngram_size)
            )
            matched_item_ids.update(
                [str(item_id)] if match_starts and item_id is not None else []
            )
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("max_pattern_bytes", [MAX_PATTERN_BYTES, 700])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_pattern_bytes):
    items = [
        (2, " ".join(QUESTION_WORDS)),
        (10, " ".join(QUESTION_WORDS[5:17])),
        (3, "Two words"),
        (3, "Two words"),
        (4, None),
        (5, "?!"),
        (6, "ÉCOLE 42"),
        (None, "nameless item"),
    ]
    rows = with_edge_case_rows(
        [
            " ".join(QUESTION_WORDS),
            f"{random_text(9, 2)} {', '.join(QUESTION_WORDS[5:15])}!",
            " ".join(QUESTION_WORDS[:9] + ["other"] + QUESTION_WORDS[16:]),
            "TWO_words, two\nwords two",
            "network two wordsmiths école 42",
            "École 42: a nameless item",
            f"{random_text(150_000, 3)} {' '.join(QUESTION_WORDS[-10:])}",
        ]
    )
    result_df = find_benchmark_passages(
        create_documents_df(spark, rows),
        table(spark, items, ITEMS_SCHEMA),
        max_pattern_bytes=max_pattern_bytes,
    )
    expected = sort_rows(
        (doc_id, *expected_contamination(text, items)) for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "😀 Ähm...  WHICH   river,\nis longest? Perhaps: the—no, The (Nile)."
    schema = "item_id string, question string, answer string"
    items_df = table(spark, [("q1", "Which river is longest?", "The Nile")], schema)
    result_df = find_benchmark_passages(
        create_documents_df(spark, [(1, text)]), items_df, ["question", "answer"]
    )
    passages = [text[span.start : span.end] for span in result_df.first().spans]
    assert passages == ["WHICH   river,\nis longest", "The (Nile"]


def test_empty_tables(spark):
    assert find_benchmark_passages(
        create_documents_df(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    result_df = find_benchmark_passages(
        create_documents_df(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result_df, "n_words", "contaminated") == [(2, False)]
