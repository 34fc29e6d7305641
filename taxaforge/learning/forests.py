"""Decision trees, bagged trees, random forests and extra trees, of any depth.

The top levels of each tree (the trunk) are grown by scanning all blocks. Once a node is small
enough, its rows are shuffled to one task, which grows the remaining subtree (a branch) locally, as
in PLANET (Panda et al., 2009). Both phases use the same ``GiniSplitter``, so the trees do not
depend on where the trunk ends.

Branches make up most of a deep forest and are never collected in one place. A model is stored as
parts of bounded size, one per row. At prediction time, the trunks route each sample to one branch
per tree and Spark sums the votes, so the cost is proportional to samples times trees.
"""

from __future__ import annotations

import itertools
import math
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from taxaforge.learning.blocks import (
    BLOCKS_PER_PAGE,
    BLOCKS_WANTED,
    Block,
    BlockedDatasets,
    DatasetMetadata,
)
from taxaforge.learning.candidates import Trial
from taxaforge.learning.forest_models import NO_BRANCH, ForestModels, summed_outputs
from taxaforge.learning.gini import N_BINS, GiniSplitter
from taxaforge.learning.models import (
    STATE_SCHEMA,
    ArrayLearner,
    FitResult,
    State,
    state_table,
)
from taxaforge.learning.scans import (
    KeyedScanRequest,
    Aggregates,
    TrainingLoop,
    train_by_scans,
    train_locally,
)
from taxaforge.learning.trees import (
    SplitThresholds,
    Forest,
    find_thresholds,
    merge_counts,
    find_run_starts,
)
from taxaforge.workspace import checkpoint_and_union

# A branch is capped at BRANCH_FACTOR * sqrt(training rows) rows and 2 * CELLS_PER_PART cells.
# This keeps the trunk small and bounds the memory needed to grow a branch.
BRANCH_FACTOR = 32
# Up to this depth, grow by scans only: a few histograms cost less than copying the rows per tree.
SCANNED_DEPTH = 8
# Target part size, measured as row copies times features sampled per node.
CELLS_PER_PART = 2**19
CELLS_PER_TRUNK_NODE = 16
FITS_AT_ONCE = 16
LEAVES_PER_SCAN = 2**14
CELLS_PER_COUNT = 2**21

_ARRAYS = {"nodes": np.int32, "rows": np.int32, "bins": np.uint8, "targets": np.int32}
_BRANCH_ROWS = (
    "fit_no long, part long, nodes binary, rows binary, bins binary, targets binary"
)


class _Trunk(NamedTuple):
    """A forest whose open leaves are pending branches, with each node's part or ``NO_BRANCH``."""

    rule: GiniSplitter
    forest: Forest
    parts: np.ndarray


@dataclass(frozen=True)
class GiniForest(ArrayLearner):
    """Gini tree ensemble with parameters ``n_trees``, ``max_depth`` (may be None) and ``seed``."""

    resample: bool
    sample_features: bool
    random_cuts: bool = False

    score = staticmethod(summed_outputs)
    has_parts = True

    def models(self, states: DataFrame) -> ForestModels:
        return ForestModels(states, self.score, self.has_parts)

    def parts_in_task(
        self,
        shape: DatasetMetadata,
        values: np.ndarray,
        targets: np.ndarray,
        keys: np.ndarray,
        **params,
    ) -> Iterator[State]:
        rule, forest = train_locally(self._plant(shape, **params), values, targets)
        bins = rule.cuts.bins(values)
        for part, _ in _iter_tree_batches(rule, forest, len(bins)):
            rule.complete(part, *rule.members(part, bins, keys), bins, targets)
            yield rule.state(part)

    def fit_by_scans(self, data: BlockedDatasets, trials: Sequence[Trial]) -> DataFrame:
        trunks = train_by_scans(data, trials, self._grow_trunk, FITS_AT_ONCE)
        state_dfs = (
            _grow_branches(data, batch)
            for batch in itertools.batched(trunks, FITS_AT_ONCE)
        )
        return checkpoint_and_union(data.spark, state_dfs, STATE_SCHEMA)

    def _plant(
        self,
        shape: DatasetMetadata,
        n_trees: int = 1,
        max_depth: int | None = None,
        seed: int = 0,
    ) -> TrainingLoop:
        cuts = yield from find_thresholds(N_BINS)
        n_draws = math.isqrt(shape.width) if self.sample_features else shape.width
        depth_limit = math.inf if max_depth is None else max_depth
        rule = GiniSplitter(
            cuts,
            shape.class_sizes,
            n_draws,
            depth_limit,
            self.resample,
            self.random_cuts,
        )
        return rule, Forest(shape.width, shape.n_classes, np.arange(n_trees), seed)

    def _grow_trunk(self, shape: DatasetMetadata, **params) -> TrainingLoop:
        rule, forest = yield from self._plant(shape, **params)
        max_branch_rows = min(
            BRANCH_FACTOR * math.sqrt(shape.n_samples),
            2 * CELLS_PER_PART / rule.n_draws,
        )
        if rule.max_depth <= SCANNED_DEPTH and shape.n_samples > max_branch_rows:
            max_branch_rows = 0
        while True:
            n_rows = np.where(
                forest.depth > 0, forest.sums.sum(axis=1), shape.n_samples
            )
            is_large = forest.is_open & (n_rows > max_branch_rows)
            large_leaves = np.flatnonzero(is_large)
            examined = large_leaves[
                np.argsort(forest.tree[large_leaves], stable=True)[:LEAVES_PER_SCAN]
            ]
            if not len(examined):
                return _Trunk(
                    rule, forest, _assign_parts(forest, n_rows * rule.n_draws)
                )
            subforest, node_indices = forest.of_trees(forest.tree[examined])
            subforest.is_open = np.isin(node_indices, examined)
            tree_batches, batch_nodes = zip(
                *_iter_tree_batches(
                    rule, subforest, shape.n_samples // BLOCKS_WANTED + 1
                )
            )
            splits_by_batch = yield KeyedScanRequest(
                partial(_count_tree_batches, rule, tree_batches),
                _merge_packed_counts,
                partial(_choose_splits, rule, tree_batches),
            )
            best_splits = [
                (node_indices[batch_nodes[i][splits[0]]], *splits[1:])
                for i, splits in sorted(splits_by_batch.items())
            ]
            rule.split(forest, examined, tuple(map(np.hstack, zip(*best_splits))))


def _iter_tree_batches(
    rule: GiniSplitter, forest: Forest, n_rows: int
) -> Iterator[tuple[Forest, np.ndarray]]:
    trees = forest.tree[forest.roots]
    batch_size = max(CELLS_PER_PART // (n_rows * rule.n_draws), 1)
    return (
        forest.of_trees(trees[start : start + batch_size])
        for start in range(0, len(trees), batch_size)
    )


def _iter_node_rows(
    rule: GiniSplitter, forest: Forest, bins: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for tree_batch, node_indices in _iter_tree_batches(rule, forest, len(bins)):
        nodes, rows = rule.members(tree_batch, bins, keys)
        yield node_indices[nodes], rows


def _bin_blocks(
    cuts: SplitThresholds, blocks: Iterable[Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Return the blocks' concatenated bins, targets and keys, or ``[]`` if there are no rows."""
    binned = [(cuts.bins(values), *rest) for values, *rest in blocks if len(values)]
    return [np.concatenate(arrays) for arrays in zip(*binned)]


def _count_tree_batches(
    rule: GiniSplitter,
    portions: Sequence[Forest],
    blocks: Iterable[Sequence[np.ndarray]],
) -> Iterator[tuple[int, Aggregates]]:
    if binned := _bin_blocks(rule.cuts, blocks):
        bins, targets, keys = binned
        for batch_no, tree_batch in enumerate(portions):
            members = np.array(rule.members(tree_batch, bins, keys))
            if n_chunks := math.ceil(members.shape[1] * rule.n_draws / CELLS_PER_COUNT):
                chunks = np.array_split(members, n_chunks, axis=1)
                counts = (
                    rule.count(tree_batch, *chunk, bins, targets)
                    for chunk in chunks
                    if chunk.size
                )
                yield batch_no, _pack_counts(*reduce(merge_counts, counts))


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> Aggregates:
    """Delta-encode the sorted keys and downcast deltas and counts to the smallest dtypes."""
    deltas = np.diff(keys, prepend=0)
    return tuple(
        array.astype(np.min_scalar_type(array.max())) for array in (deltas, counts)
    )


def _merge_packed_counts(left: Aggregates, right: Aggregates) -> Aggregates:
    unpacked = [
        (deltas.cumsum(dtype=int), counts.astype(int))
        for deltas, counts in (left, right)
    ]
    return _pack_counts(*merge_counts(*unpacked))


def _choose_splits(
    rule: GiniSplitter, portions: Sequence[Forest], number: int, packed: Aggregates
) -> tuple[np.ndarray, ...]:
    return rule.choose(portions[number], (packed[0].cumsum(dtype=int), packed[1]))


def _assign_parts(forest: Forest, n_cells: np.ndarray) -> np.ndarray:
    """Assign open leaves, in tree order, to parts of roughly ``CELLS_PER_PART`` cells."""
    leaves = np.flatnonzero(forest.is_open)
    parts = np.full(len(n_cells), NO_BRANCH)
    order = leaves[np.argsort(forest.tree[leaves], stable=True)]
    offsets = n_cells[order].cumsum() - n_cells[order]
    parts[order] = np.unique_inverse(offsets // CELLS_PER_PART).inverse_indices
    return parts


def _grow_branches(data: BlockedDatasets, fits: Sequence[FitResult]) -> DataFrame:
    """Grow the branches of the finished trunks and return the model state rows for both."""
    broadcast_fits = data.spark.sparkContext.broadcast(fits)
    n_parts = sum(int(fit.state.parts.max()) + 1 for fit in fits)
    n_tasks = max(
        min(n_parts, 2 * data.spark.sparkContext.defaultParallelism), n_parts // 16
    )

    def serialize_trunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit_no in (
            number for batch in batches for number in batch["id"].to_pylist()
        ):
            for part in _split_trunk(broadcast_fits.value[fit_no]):
                yield from state_table([part]).to_batches()

    def grow_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return state_table(
            [_grow_part(broadcast_fits.value[key[0].as_py()], key[1].as_py(), group)]
        )

    trunks = data.spark.range(len(fits), numPartitions=len(fits)).mapInArrow(
        serialize_trunks, STATE_SCHEMA
    )
    if not n_parts:
        return trunks
    routed = data.scan(partial(_route_rows, broadcast_fits), _BRANCH_ROWS)
    by_part = routed.repartition(n_tasks, "fit_no", "part").groupBy("fit_no", "part")
    return trunks.union(by_part.applyInArrow(grow_group, STATE_SCHEMA))


def _split_trunk(fit: FitResult) -> Iterator[FitResult]:
    """Yield the trunks in batches of trees. Open leaves reference their branch and output zero."""
    rule, forest, parts = fit.state
    order = np.argsort(parts, stable=True)
    entry_nodes = np.empty_like(parts)
    entry_nodes[order] = np.arange(len(parts)) - parts[order].searchsorted(parts[order])
    groups = np.bincount(forest.tree).cumsum() * CELLS_PER_TRUNK_NODE // CELLS_PER_PART
    for group in np.unique(groups):
        trees, nodes = forest.of_trees(np.flatnonzero(groups == group))
        state = rule.state(trees)
        if trees.is_open.any():
            state["outputs"][:, trees.is_open] = state["node_ids"][trees.is_open] = 0
            state["branches"] = np.vstack([parts[nodes], entry_nodes[nodes]])
            state["cuts"], state["cut_starts"] = rule.cuts.threshold, rule.cuts.starts
        yield fit._replace(state=state, seconds=fit.seconds * len(nodes) / len(parts))


def _route_rows(fits: Broadcast, blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    """Route each page's training rows to branch parts, deduplicating rows shared across trees."""
    for page in itertools.batched(blocks, BLOCKS_PER_PAGE):
        for fit_no, (shape, trial, (rule, forest, parts), _) in enumerate(fits.value):
            dataset_blocks = [block for block in page if block.dataset == shape.dataset]
            if not dataset_blocks or not forest.is_open.any():
                continue
            # Emit placeholders: a part with empty bootstrap samples has no rows but must be stored.
            if any(
                ((block.codes == 0) & (block.positions == 0)).any()
                for block in dataset_blocks
            ):
                for part in np.unique(parts[forest.is_open & (forest.depth == 0)]):
                    yield _to_part_batch(fit_no, part, *np.empty((4, 0)))
            training_data = (
                (
                    *block.training(trial.scaler, trial.split),
                    block.row_keys(trial.split),
                )
                for block in dataset_blocks
            )
            if binned := _bin_blocks(rule.cuts, training_data):
                yield from _partition_rows(fit_no, _Trunk(rule, forest, parts), *binned)


def _partition_rows(
    fit_no: int, trunk: _Trunk, bins: np.ndarray, targets: np.ndarray, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for nodes, rows in _iter_node_rows(trunk.rule, trunk.forest, bins, keys):
        order = np.argsort(trunk.parts[nodes], stable=True)
        parts = trunk.parts[nodes[order]]
        run_starts = find_run_starts(parts)
        for part, indices in zip(parts[run_starts], np.split(order, run_starts[1:])):
            unique_rows, inverse = np.unique_inverse(rows[indices])
            yield _to_part_batch(
                fit_no,
                part,
                nodes[indices],
                inverse,
                bins[unique_rows],
                targets[unique_rows],
            )


def _to_part_batch(fit_no: int, part: int, *arrays: np.ndarray) -> pa.RecordBatch:
    packed = [
        [array.astype(dtype).tobytes()]
        for array, dtype in zip(arrays, _ARRAYS.values())
    ]
    return pa.record_batch([[fit_no], [part], *packed], ["fit_no", "part", *_ARRAYS])


def _grow_part(fit: FitResult, part: int, group: pa.Table) -> FitResult:
    """Grow one part's branches. Its first nodes are the roots, and thresholds are bin indices."""
    start_time, (rule, trunk, parts) = time.thread_time(), fit.state
    nodes, rows, bins, targets = (
        [np.frombuffer(blob.as_buffer(), dtype) for blob in group[name]]
        for name, dtype in _ARRAYS.items()
    )
    offsets = np.cumsum([0, *map(len, targets)])
    branch_roots = np.flatnonzero(parts == part)
    forest = trunk.of_nodes(branch_roots)
    rule.complete(
        forest,
        branch_roots.searchsorted(np.concatenate(nodes)),
        np.concatenate([indices + offset for indices, offset in zip(rows, offsets)]),
        np.concatenate(bins).reshape(-1, forest.width),
        np.concatenate(targets),
    )
    state = rule.state(forest) | {
        "routes": np.vstack(forest.routes),
        "branch_no": np.int64(part),
    }
    state["roots"] = np.arange(len(branch_roots))
    return fit._replace(state=state, seconds=time.thread_time() - start_time)


DECISION_TREE = GiniForest(resample=False, sample_features=False)
BAGGED_TREES = GiniForest(resample=True, sample_features=False)
RANDOM_FOREST = GiniForest(resample=True, sample_features=True)
EXTRA_TREES = GiniForest(resample=False, sample_features=True, random_cuts=True)
