"""Distributed prediction for forests stored as trunks (top levels) and branches (subtrees).

Trunks are small, so they are joined to every block. Branch size grows with the training data, so
branches stay partitioned, and a shuffle sends each one only the samples its trunk routes to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.learning.blocks import BLOCKS_PER_SALT, Block, BlockedDatasets
from taxaforge.learning.candidates import TRIAL_KEY, Trial
from taxaforge.learning.models import ArrayModels, State, read_state, iter_stored_models
from taxaforge.learning.predictions import (
    TrialOutcome,
    to_prediction_batches,
    prediction_schema,
    rows_to_predict,
)
from taxaforge.learning.trees import SplitThresholds, RoutingTable, find_run_starts
from taxaforge.operators.joins import LookupTable, cogroup

NO_BRANCH = -1

_TREES_PER_BATCH = 16
_FIT_KEY = ["dataset", *TRIAL_KEY]
_BLOCK_KEY_SCHEMA = (
    "dataset string, candidate_no int, outer_fold int, inner_fold int, block_no bigint"
)
_BRANCH_INPUT_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, branch_no bigint, rows binary, entries binary, masks binary, cells binary"
_VOTES_SCHEMA = f"{_BLOCK_KEY_SCHEMA}, rows binary, masks binary, cells binary"


def summed_outputs(
    state: State, values: np.ndarray, outputs: str = "outputs"
) -> np.ndarray:
    """Sum the leaf outputs over all trees for each sample and class."""
    routes, roots = RoutingTable.of_state(state)
    leaves = routes.leaves(roots, values)
    return np.column_stack(
        [output[leaves].sum(axis=0) for output in _get_class_outputs(state, outputs)]
    )


@dataclass(frozen=True)
class ForestModels(ArrayModels):
    """Fitted forests in which each stored row holds complete trees, trunks or branches."""

    def by_part(
        self,
        data: BlockedDatasets,
        trials: Sequence[Trial],
        with_scores: bool,
        outputs: str = "outputs",
    ) -> DataFrame:
        is_branch = F.col("branch_no").isNotNull()
        if "branch_no" not in self.states.columns:
            is_branch = F.lit(False)
        trunks = self.states.where(~is_branch)
        branches = self.states.where(is_branch)
        score_fn = partial(summed_outputs, outputs=outputs)
        trunk_predictions = ArrayModels(trunks, score_fn).by_part(
            data, trials, with_scores
        )
        if branches.isEmpty():
            return trunk_predictions

        trials_by_key = {trial.key: trial for trial in trials}
        routed = data.scan_with(
            trunks.select(*_FIT_KEY, "state"),
            partial(_route_to_branches, trials_by_key),
            _BRANCH_INPUT_SCHEMA,
        )
        cogrouped = cogroup(
            routed,
            branches.select(*_FIT_KEY, "branch_no", "state"),
            [*_FIT_KEY, "branch_no"],
        )
        votes = cogrouped.applyInArrow(
            lambda inputs, branch: _predict_branch(outputs, inputs, branch),
            _VOTES_SCHEMA,
        )

        fits = branches.groupBy(*_FIT_KEY, "class_names").agg(
            F.sum("fit_seconds").alias("seconds")
        )
        fit_lookup = LookupTable(
            fits.withColumnRenamed("class_names", "trained_classes"), ["dataset"]
        )
        empty_features = {"values": F.array().cast("array<double>"), "width": F.lit(0)}
        block_metadata = data.frame.drop("scalings").withColumns(empty_features)
        block_metadata = fit_lookup.onto(block_metadata, rows_per_salt=BLOCKS_PER_SALT)
        branch_predictions = cogroup(
            block_metadata, votes, [*_FIT_KEY, "block_no"]
        ).applyInArrow(
            lambda block, block_votes: _aggregate_votes(
                trials_by_key, with_scores, block, block_votes
            ),
            prediction_schema(with_scores),
        )
        return trunk_predictions.unionByName(branch_predictions)

    def leaf_ids(self, data: BlockedDatasets, trials: Sequence[Trial]) -> DataFrame:
        """Return the ``leaf_id`` of each ``sample_id``. Assumes a single-tree model."""
        part_predictions = self.by_part(
            data, trials, with_scores=True, outputs="node_ids"
        )
        leaf_id = F.max(F.array_max("scores.score")).cast("bigint").alias("leaf_id")
        return part_predictions.groupBy("sample_id").agg(leaf_id)


def _get_class_outputs(state: State, outputs: str) -> np.ndarray:
    return np.broadcast_to(state[outputs], state["outputs"].shape)


def _route_to_branches(
    trials: Mapping[tuple, Trial], block: Block, trunks: pa.StructArray
) -> Iterator[pa.RecordBatch]:
    """Yield the block's rows routed to each branch part, with their entry nodes and bins."""
    for trial, state, _ in iter_stored_models(trials, trunks):
        rows = rows_to_predict(block, trial)
        if "branches" not in state or not len(rows):
            continue
        values = block.scaled(trial.scaler, trial.split)[rows]
        cut_starts = state["cut_starts"][0]
        features = np.arange(len(cut_starts) - 1).repeat(
            np.diff(cut_starts).astype(int)
        )
        bins = SplitThresholds(features, state["cuts"][0], cut_starts.astype(int)).bins(
            values
        )
        (routes, roots), (parts, entry_nodes) = RoutingTable.of_state(state), state[
            "branches"
        ].astype(int)
        for start in range(0, len(roots), _TREES_PER_BATCH):
            leaves = routes.leaves(
                roots[start : start + _TREES_PER_BATCH], values
            ).ravel()
            routed = np.flatnonzero(parts[leaves] != NO_BRANCH)
            routed = routed[np.argsort(parts[leaves[routed]], stable=True)]
            leaves = leaves[routed]
            row_indices = routed % len(rows)
            run_starts = find_run_starts(parts[leaves])
            keys = np.array(trial.key, "int32")[:, None].repeat(len(run_starts), axis=1)
            yield pa.record_batch(
                {
                    "dataset": pa.repeat(block.dataset, len(run_starts)),
                    **dict(zip(TRIAL_KEY, keys)),
                    "block_no": pa.repeat(block.row["block_no"], len(run_starts)),
                    "branch_no": parts[leaves[run_starts]],
                    "rows": _pack_rows(
                        rows[row_indices].astype(_row_index_dtype(block)), run_starts
                    ),
                    "entries": _pack_rows(
                        entry_nodes[leaves].astype(np.int32), run_starts
                    ),
                    **_encode_sparse(bins[row_indices], run_starts),
                }
            )


def _predict_branch(outputs: str, inputs: pa.Table, branch: pa.Table) -> pa.Table:
    if not len(inputs) or not len(branch):
        return pa.table({})
    state = read_state(branch["state"][0])
    entry_nodes = _unpack_column(inputs["entries"], np.int32)
    bins = _decode_sparse(inputs, len(entry_nodes), np.uint8)
    leaves = RoutingTable.of_state(state)[0].descend(
        entry_nodes.astype(int), np.arange(len(bins)), bins
    )
    sizes = pc.binary_length(inputs["entries"]).to_numpy() // entry_nodes.itemsize
    votes = _encode_sparse(
        _get_class_outputs(state, outputs).T[leaves], sizes.cumsum() - sizes
    )
    return pa.table(
        {name: inputs[name] for name in (*_FIT_KEY, "block_no", "rows")} | votes
    )


def _aggregate_votes(
    trials: Mapping[tuple, Trial],
    with_scores: bool,
    block_metadata: pa.Table,
    votes: pa.Table,
) -> pa.Table:
    if not len(votes):
        return pa.table({})
    row = {name: block_metadata[name][0] for name in block_metadata.column_names}
    block = Block(row, None)
    trial = trials[tuple(row[name].as_py() for name in TRIAL_KEY)]
    vote_rows = _unpack_column(votes["rows"], _row_index_dtype(block))
    rows = rows_to_predict(block, trial)
    class_names = row["trained_classes"].as_py()
    class_votes = _decode_sparse(votes, len(vote_rows), np.float64).T[
        : len(class_names)
    ]
    scores = np.column_stack(
        [
            np.bincount(vote_rows, weights, len(block.codes))[rows]
            for weights in class_votes
        ]
    )
    outcome = TrialOutcome(trial, rows, class_names, scores, row["seconds"].as_py())
    return pa.Table.from_batches(to_prediction_batches(block, [outcome], with_scores))


def _row_index_dtype(block: Block) -> type:
    return np.min_scalar_type(len(block.codes)).type


def _encode_sparse(rows: np.ndarray, run_starts: np.ndarray) -> dict[str, pa.Array]:
    """Pack ``rows`` as a bitmask plus the nonzero values, since most bins and votes are zero."""
    is_nonzero = rows != 0
    sizes = is_nonzero.sum(axis=1)
    return {
        "masks": _pack_rows(np.packbits(is_nonzero, axis=1), run_starts),
        "cells": _pack_rows(rows[is_nonzero], (sizes.cumsum() - sizes)[run_starts]),
    }


def _decode_sparse(encoded: pa.Table, n_rows: int, dtype: type) -> np.ndarray:
    """Decode the output of ``_encode_sparse``, zero-padded to a multiple of eight columns."""
    is_nonzero = np.unpackbits(_unpack_column(encoded["masks"], np.uint8)).view(bool)
    rows = np.zeros(len(is_nonzero), dtype)
    rows[is_nonzero] = _unpack_column(encoded["cells"], dtype)
    return rows.reshape(n_rows, -1)


def _pack_rows(rows: np.ndarray, run_starts: np.ndarray) -> pa.Array:
    """Split ``rows`` at ``run_starts`` and serialize each run as one binary value."""
    offsets = np.append(run_starts, len(rows)) * rows[:1].nbytes
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(rows.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
