import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taxaforge.llm import tokens
from taxaforge.llm.configuration_lp import best_fit_decreasing, plan_bins
from taxaforge.llm.packing import assemble_sequences, pack_pieces
from taxaforge.llm.tokens import CachingEncoder, tokenize_into_pieces
from taxaforge.workspace import create_literal_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    sort_rows,
    with_edge_case_rows,
)


def get_tokenizer_path(name=tokens.DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_preserves_token_ids_and_fills_sequences_contiguously(spark):
    texts = [random_text(seed * 7 % 150 + 1, seed) for seed in range(120)]
    rows = with_edge_case_rows(
        [*texts, *[texts[3]] * 60, "a " * 255, "a " * 256, random_text(50_000, 1)]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, rows), max_tokens=256),
        max_tokens=256,
    )
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [
            (doc_id, start // 256, start, token_ids[start : start + 256])
            for start in range(0, len(token_ids), 256)
        ]
    actual = [
        (p.doc_id, p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist())
        for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        assert 4 * piece.length == len(piece.ids) and piece.offset + piece.length <= 256
        sequences[piece.sequence_id] += piece.ids
    assert len(sequences) <= sum(piece.length for piece in pieces) / 256 * 1.02
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 20)
    encoder = CachingEncoder(get_tokenizer_path(name))
    assert encoder.is_wordwise == (name == tokens.DEFAULT_TOKENIZER)
    edge_cases = [
        *EDGE_CASE_TEXTS[1:],
        " ",
        "~",
        "a~",
        "'s",
        "e",
        "́",
        "<|endoftext|>",
        " ",
    ]

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(edge_cases) | st.text(max_size=4)), min_size=1
        )
    )
    def assert_matches_tokenizer(fragment_lists):
        texts = ["".join(fragments) for fragments in fragment_lists]
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [token_ids.tolist() for token_ids in encoder.encode(texts)] == expected

    assert_matches_tokenizer()


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**9]), min_size=1, max_size=40))
def test_bin_plan_preserves_piece_counts(counts):
    plan = plan_bins(np.array([0, *counts]))
    packed_counts = Counter()
    for configuration, n_bins in plan.items():
        assert 0 < sum(configuration) <= len(counts) and n_bins > 0
        for length in configuration:
            packed_counts[length] += n_bins
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_linear_program_uses_fewer_bins_than_best_fit_decreasing():
    counts = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101)
    assert sum(best_fit_decreasing(counts, Counter()).values()) == 1100
    assert sum(plan_bins(counts).values()) <= 902


def test_accepts_empty_table_and_rejects_oversized_pieces(spark):
    assert pack_pieces(tokenize_into_pieces(create_documents_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            create_literal_df(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )
