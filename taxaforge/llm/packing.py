"""Bin packing of token pieces into as few training sequences as possible.

The packing plan is computed from the length histogram alone. It defines numbered slots for each
length, which pieces of that length fill in order, so pieces never need to be matched pairwise.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.functions.numeric import floor_div, hash_bucket
from taxaforge.llm.configuration_lp import Configuration, plan_bins
from taxaforge.workspace import create_literal_df, store

_SLOTS_SCHEMA = (
    "length long, runs array<struct<first_slot: long, first_sequence: long, per_sequence: long, "
    "offset: long>>"
)


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``max_tokens``, as
    produced by ``tokenize_into_pieces``; any other length raises ``ValueError``. Extra columns are
    passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Every
    row gets its own slot, including duplicates and rows with a null id. Pieces of equal length are
    assigned in a deterministic order. Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    stored_pieces = store(pieces.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(stored_pieces, max_tokens)
    # Safe to broadcast: both tables have one row per length, with at most a few configurations each.
    group_count_rows = [
        (length, math.isqrt(count)) for length, count in enumerate(histogram) if count
    ]
    group_counts = F.broadcast(
        create_literal_df(spark, group_count_rows, "length long, n_groups long")
    )
    slots = F.broadcast(
        create_literal_df(
            spark, _build_slot_runs(plan_bins(histogram)).items(), _SLOTS_SCHEMA
        )
    )

    grouped_pieces = (
        stored_pieces.select("length", F.struct("*").alias("row"))
        .join(group_counts, "length")
        .withColumn("group", hash_bucket(F.col("n_groups"), "row.doc_id", "row.piece"))
    )
    started_runs = F.filter("runs", lambda run: run["first_slot"] <= F.col("slot"))
    assigned = (
        _assign_slot_numbers(grouped_pieces)
        .join(slots, "length")
        .withColumn("run", F.element_at(started_runs, -1))
    )
    index_in_run = F.col("slot") - F.col("run.first_slot")
    per_sequence = F.col("run.per_sequence")
    return assigned.select(
        "row.*",
        (F.col("run.first_sequence") + floor_div(index_in_run, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("run.offset") + index_in_run % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_into_pieces`` rows into per-sequence ``ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _compute_length_histogram(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    histogram = np.zeros(max_tokens + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {max_tokens}"
            )
        histogram[length] = count
    return histogram


def _build_slot_runs(
    plan: Counter[Configuration],
) -> dict[int, list[tuple[int, int, int, int]]]:
    """Map each length to its slot runs, one per configuration, in ``_SLOTS_SCHEMA`` layout."""
    runs = defaultdict(list)
    n_slots = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            runs[length].append((n_slots[length], first_sequence, per_sequence, offset))
            n_slots[length] += n_sequences * per_sequence
            offset += length * per_sequence
        first_sequence += n_sequences
    return runs


def _assign_slot_numbers(grouped_pieces: DataFrame) -> DataFrame:
    """Assign consecutive zero-based slot numbers within each length, ordered by group.

    A length with n pieces has about sqrt(n) groups of about sqrt(n) pieces each, which keeps the
    partitions of both windows small.
    """
    group_cols = ["length", "group"]
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_offsets = (
        grouped_pieces.groupBy(*group_cols)
        .count()
        .select(*group_cols, (running_total - F.col("count")).alias("first"))
    )
    index_in_group = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy("row")) - 1
    )
    return grouped_pieces.join(group_offsets, group_cols).withColumn(
        "slot", F.col("first") + index_in_group
    )
