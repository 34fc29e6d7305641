import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxaforge.functions.arrow import to_matrix
from taxaforge.llm import near_dedup
from taxaforge.llm.components import connected_components
from taxaforge.llm.minhash import MinHash
from taxaforge.llm.near_dedup import find_near_duplicate_groups
from taxaforge.operators import joins
from taxaforge.workspace import create_literal_df
from tests.llm.texts import (
    create_documents_df,
    fold,
    random_text,
    collect_sorted_tuples,
    sort_rows,
    windows,
    with_edge_case_rows,
    split_words,
)


def shingles(text):
    words = split_words(fold(text))
    return set(windows(words, min(len(words), 5))) if words else set()


def reference_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def assert_matches_brute_force(spark, rows):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = itertools.combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    )
    labels = reference_connected_components(
        [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)]
    )
    expected = [
        (i, len(shingle_set), labels.get(i, i), labels.get(i, i) == i)
        for i, shingle_set in doc_shingles
    ]
    groups_df = find_near_duplicate_groups(create_documents_df(spark, rows))
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == sort_rows(expected)


def replace_random_words(words, n_edits, rng):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def test_handles_threshold_boundary_transitive_matches_and_extreme_lengths(spark):
    boundary_words = random_text(44, 1).split()
    chain_words = random_text(400, 2).split()
    long_text = random_text(150_000, 3)
    texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:34]),
        " ".join(boundary_words[11:]),
        *[
            " ".join(chain_words[start : start + 100])
            for start in random.Random(0).sample(range(0, 300, 10), 30)
        ],
        "Few Words",
        "few\twords",
        "words few",
        "",
        long_text,
        long_text[:-5000],
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts))


def test_skewed_groups_near_threshold_with_salting_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 4000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(near_dedup, "SETS_PER_SALT", 10)
    rng = random.Random(1)
    words = random_text(120, 4).split()
    variants = [
        replace_random_words(words, rng.choice([2, 2, 3, 3, 4]), rng)
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, with_edge_case_rows(variants + [random_text(50, 5)] * 100)
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_minhash_estimate_is_unbiased_and_consistent_between_spark_and_numpy(
    spark, bits
):
    minhash = MinHash(bits=bits)
    word_lists = [random_text(154, seed).split() for seed in range(200)]
    left_signatures, right_signatures = (
        to_matrix(
            minhash.sketches(
                [" ".join(words[word_slice]).encode() for words in word_lists]
            )["signature"]
        )
        for word_slice in (slice(104), slice(50, None))
    )
    n_differing = minhash.count_differing_rows(left_signatures, right_signatures)
    assert left_signatures.shape == (200, 2 * bits)
    assert np.mean(minhash.estimate(n_differing)) == pytest.approx(1 / 3, abs=0.02)
    pairs_df = create_literal_df(
        spark,
        zip(left_signatures.tolist(), right_signatures.tolist()),
        "a array<long>, b array<long>",
    )
    counts_df = pairs_df.select(minhash.count_differing(F.col("a"), F.col("b")))
    assert [n for (n,) in counts_df.collect()] == n_differing.tolist()


def test_connected_components_on_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(-50, 150), 200)
    edges = [
        sorted(edge) for i, edge in enumerate(itertools.pairwise(nodes)) if i != 120
    ]
    labels_df = connected_components(
        create_literal_df(spark, edges, "low long, high long")
    )
    expected = [
        (node, label)
        for node, label in reference_connected_components(edges).items()
        if node != label
    ]
    assert collect_sorted_tuples(labels_df, "node", "label") == sort_rows(expected)
