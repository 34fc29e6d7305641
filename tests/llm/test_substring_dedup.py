import random

from taxaforge.llm import substring_dedup
from taxaforge.llm.corpus import select_keyed_texts
from taxaforge.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from taxaforge.operators import joins
from taxaforge.workspace import create_literal_df
from tests.llm.texts import (
    create_documents_df,
    random_text,
    collect_sorted_tuples,
    sort_rows,
    windows,
    with_edge_case_rows,
    split_words,
)


def reference_substring_dedup(rows, k):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in windows(split_words(text), k):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = enumerate(windows(words, k) if doc_id is not None else [])
        removed_positions = {
            start + offset
            for start, ngram in ngrams
            if first_doc_by_ngram[ngram] < doc_id
            for offset in range(k)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def assert_matches_brute_force(spark, rows, k):
    deduplicated_df = remove_repeated_spans(create_documents_df(spark, rows), k)
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    ) == sort_rows(reference_substring_dedup(rows, k))


def test_handles_threshold_length_spans_duplicates_and_long_texts(spark):
    source_words = random_text(300, 1).split()
    long_text = random_text(160_000, 2, 12)
    texts = [
        " ".join(source_words),
        "\n".join(source_words),
        f"{random_text(20, 3)} {' '.join(source_words[100:149])} {random_text(20, 4)}",
        f"{random_text(20, 5)} {' '.join(source_words[100:150])} {random_text(20, 6)}",
        " ".join(source_words[:70] + ["changed"] + source_words[71:]),
        " ".join(source_words).upper(),
        f"{random_text(60, 7)} {random_text(60, 7)}",
        "ha " * 60,
        "ha " * 500,
        long_text,
        f"{random_text(5, 8)} {long_text[-3000:]}",
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 50)


def test_handles_branching_cyclic_graph_with_salting_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(substring_dedup, "SPANS_PER_ROW", 5)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    assert_matches_brute_force(spark, with_edge_case_rows(texts + texts[:1] * 30), 11)


def test_spans_are_merged_and_reference_their_source(spark):
    passage = random_text(400, 1)
    docs_df = create_documents_df(
        spark,
        [
            (7, f"{random_text(30, 2)} {passage}"),
            (9, f"{random_text(5, 3)} {passage} end"),
        ],
    )
    spans = collect_sorted_tuples(
        find_repeated_spans(docs_df),
        "doc_id",
        "start",
        "length",
        "source_id",
        "source_start",
    )
    assert spans == [(9, 5, 400, 7, 30)]


def test_verification_rejects_span_with_mismatched_source_text(spark):
    texts_df = select_keyed_texts(
        create_documents_df(spark, [(1, "a b c d"), (2, "b c d e")])
    )
    hashes = dict(collect_sorted_tuples(texts_df, "doc_id", "text_hash"))
    schema = (
        "doc_id long, text_hash long, start int, length int, source_id long, source_hash long, "
        "source_start int"
    )
    candidate_spans = [(2, hashes[2], start, 3, 1, hashes[1], 1) for start in (0, 1)]
    verified_df = substring_dedup._verify_spans(
        texts_df, create_literal_df(spark, candidate_spans, schema)
    )
    assert collect_sorted_tuples(verified_df, "start") == [(0,)]


def test_handles_empty_table_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [], 50)
    assert_matches_brute_force(spark, [(1, None), (2, "too short")], 50)
