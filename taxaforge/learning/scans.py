"""Shared scans over the data blocks for training many models at once.

Each fit is a generator. It yields a ``ScanRequest`` for aggregates over its training rows, such as
a gradient or histograms, receives them, and finally returns its result. Spark merges the aggregates
with a tree reduce, so only model-sized results are ever collected on one node.
"""

from __future__ import annotations

import itertools
import math
import pickle
import time
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from taxaforge.functions.arrow import to_lists, to_matrix
from taxaforge.learning.blocks import BlockedDatasets, DatasetMetadata
from taxaforge.learning.candidates import IDENTITY, Scaler, Trial
from taxaforge.learning.models import FitResult
from taxaforge.learning.splits import Split

Aggregates = tuple
MergeFn = Callable[[Aggregates, Aggregates], Aggregates]
UpdateFn = Callable[[np.ndarray, Any], Any]

FAN_IN = 16
UPDATES_PER_CHECKPOINT = 12
# Each scan replays all updates since the row caches were last persisted. Above this many rows,
# persisting them again is cheaper.
REPLAYED_ROWS = 2**17


def add_totals(left: Aggregates, right: Aggregates) -> Aggregates:
    return tuple(map(np.add, left, right))


class ScanRequest(NamedTuple):
    """A request to compute ``measure(values, targets)`` in the next scan, merged over all blocks.

    A fit that caches per-row state, such as running margins, refreshes it with ``update(values,
    cache)``. From then on ``measure`` receives the cache as its third argument. With ``wants_keys``
    it receives the row keys instead. Set ``only_compares`` if the fit only compares values with
    thresholds; the values may then be passed in a narrower dtype than float64.
    """

    measure: Callable[..., Aggregates]
    merge: MergeFn = add_totals
    update: UpdateFn | None = None
    wants_keys: bool = False
    only_compares: bool = False

    def answer(
        self, values: np.ndarray, targets: np.ndarray, cache: Any = None
    ) -> Aggregates:
        """Compute the aggregates for the given training rows."""
        return self.measure(values, targets, *([] if cache is None else [cache]))


class KeyedScanRequest(NamedTuple):
    """A request for aggregates that are too large to collect on one node.

    ``measure`` receives the values, targets and row keys of a partition's blocks, and yields
    ``(key, aggregates)`` pairs. A shuffle merges them by key, and ``finish(key, aggregates)``
    finalizes them on the executors. The fit receives only the finalized results, by key.
    """

    measure: Callable[
        [Iterator[Sequence[np.ndarray]]], Iterable[tuple[int, Aggregates]]
    ]
    merge: MergeFn
    finish: Callable[[int, Aggregates], Any]

    update = None
    wants_keys = True
    only_compares = False


TrainingLoop = Generator[ScanRequest | KeyedScanRequest, Aggregates, Any]


def train_locally(
    training_loop: TrainingLoop, values: np.ndarray, targets: np.ndarray
) -> Any:
    """Run a training loop whose rows are all in one block, and return its result."""
    aggregates = cache = None
    while True:
        try:
            request = training_loop.send(aggregates)
        except StopIteration as stop:
            return stop.value
        cache = request.update(values, cache) if request.update else cache
        aggregates = request.answer(values, targets, cache)


class _ScanTask(NamedTuple):
    scaler: Scaler
    split: Split
    request: ScanRequest | KeyedScanRequest
    updates: Sequence[UpdateFn]


# Scan tasks by dataset and fit ID, and their results by fit ID: (CPU seconds, aggregates).
_ScanTasks = Mapping[str, Mapping[int, _ScanTask]]
_ScanResults = dict[int, tuple[float, Aggregates]]


@dataclass
class _RunningFit:
    shape: DatasetMetadata
    trial: Trial
    training: TrainingLoop
    seconds: float = 0.0
    updates: list[UpdateFn] = field(default_factory=list)
    n_unsaved: int = 0

    @cached_property
    def n_samples(self) -> int:
        return self.shape.n_samples

    def advance(
        self, task_seconds: float = 0.0, aggregates: Aggregates | None = None
    ) -> _ScanTask:
        start_time = time.thread_time()
        try:
            request = self.training.send(aggregates)
        finally:
            self.seconds += task_seconds + time.thread_time() - start_time
        if request.update:
            self.updates.append(request.update)
            self.n_unsaved += 1
        return _ScanTask(
            self.trial.scaler, self.trial.split, request, tuple(self.updates)
        )


def train_by_scans(
    data: BlockedDatasets,
    trials: Sequence[Trial],
    train: Callable[..., TrainingLoop],
    max_active_fits: int,
) -> Iterator[FitResult]:
    """Run ``train(shape, **params)`` for every dataset and trial, yielding fits as they finish.

    Each fit's reported time is the CPU time of its own steps, summed over all tasks.
    """
    pairs = (
        (shape, trial)
        for shape in data.shapes()
        for trial in trials
        if shape.trains(trial)
    )
    split_pairs = ((shape.within(trial.split), trial) for shape, trial in pairs)
    pending = enumerate(
        _RunningFit(shape, trial, train(shape, **trial.params))
        for shape, trial in split_pairs
    )
    active: dict[int, _RunningFit] = {}
    results: _ScanResults = {}
    pickled_rdd = data.anonymous.mapInArrow(
        _pickle_rows, "dataset string, block binary"
    ).rdd
    blocks = pickled_rdd.map(lambda row: (*row, {})).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        while True:
            active.update(itertools.islice(pending, max_active_fits - len(active)))
            if not active:
                return
            scan_tasks = defaultdict(dict)
            for fit_id, fit in list(active.items()):
                try:
                    scan_tasks[fit.shape.dataset][fit_id] = fit.advance(
                        *results.get(fit_id, ())
                    )
                except StopIteration as stop:
                    del active[fit_id]
                    yield FitResult(fit.shape, fit.trial, stop.value, fit.seconds)
            stale_blocks, fits = None, list(active.values())
            needs_checkpoint = any(
                fit.n_unsaved >= UPDATES_PER_CHECKPOINT for fit in fits
            )
            n_replayed = sum(len(fit.updates) * fit.n_samples for fit in fits)
            if needs_checkpoint or n_replayed >= max(
                sum(fit.n_samples for fit in fits), REPLAYED_ROWS
            ):
                stale_blocks, blocks = blocks, _update_caches(
                    blocks, data.reader(), scan_tasks
                )
                scan_tasks = {
                    dataset: {
                        fit_id: task._replace(updates=())
                        for fit_id, task in tasks.items()
                    }
                    for dataset, tasks in scan_tasks.items()
                }
                for fit in fits:
                    fit.updates, fit.n_unsaved = [], (
                        0 if needs_checkpoint else fit.n_unsaved
                    )
                if needs_checkpoint:
                    blocks.checkpoint()
            try:
                results = _run_scan(blocks, data.reader(), scan_tasks)
            finally:
                if stale_blocks is not None:
                    stale_blocks.unpersist()
    finally:
        blocks.unpersist()


def _pickle_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.take([i]) for i in range(len(batch))):
            values = to_lists(_downcast(to_matrix(row["values"])))
            row = row.set_column(row.schema.get_field_index("values"), "values", values)
            yield pa.record_batch(
                {"dataset": row["dataset"], "block": [pickle.dumps(row)]}
            )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest lossless dtype, since every scan reads them."""
    with np.errstate(invalid="ignore", over="ignore"):
        casts = (values.astype(dtype) for dtype in (np.uint8, np.uint16, np.float32))
        return next((cast for cast in casts if np.array_equal(cast, values)), values)


def _iter_block_fits(
    read: Callable, orders: _ScanTasks, stored: tuple
) -> Iterator[tuple]:
    """Yield the ID, request, values, targets and row cache of each fit that trains on a block."""
    dataset, pickled_block, caches = stored
    if dataset not in orders:
        return
    (block,) = read(pickle.loads(pickled_block))
    for fit_id, (scaler, split, request, updates) in orders[dataset].items():
        if request.only_compares and scaler == IDENTITY:
            values, targets = block.training_as_stored(split)
        else:
            values, targets = block.training(scaler, split)
        if len(targets):
            cache = block.row_keys(split) if request.wants_keys else caches.get(fit_id)
            for update in updates:
                cache = update(values, cache)
            yield fit_id, request, values, targets, cache


def _aggregate_block(read: Callable, orders: _ScanTasks, stored: tuple) -> _ScanResults:
    results, start_time = {}, time.thread_time()
    for fit_id, request, *inputs in _iter_block_fits(read, orders, stored):
        aggregates = request.answer(*inputs)
        end_time = time.thread_time()
        results[fit_id], start_time = (end_time - start_time, aggregates), end_time
    return results


def _merge_results(
    merges: Mapping[int, MergeFn], left: _ScanResults, right: _ScanResults
) -> _ScanResults:
    for fit_id, (seconds, aggregates) in right.items():
        if fit_id in left:
            seconds = seconds + left[fit_id][0]
            aggregates = merges[fit_id](left[fit_id][1], aggregates)
        left[fit_id] = seconds, aggregates
    return left


def _run_scan(blocks: RDD, read: Callable, orders: _ScanTasks) -> _ScanResults:
    """Run one scan. Like Spark's iterative learners, use an RDD to avoid per-scan query planning."""
    results = {}
    for request_type, scan in (
        (ScanRequest, _scan_with_tree_reduce),
        (KeyedScanRequest, _scan_by_key),
    ):
        matching_tasks = {
            dataset: {
                fit_id: task
                for fit_id, task in tasks.items()
                if isinstance(task.request, request_type)
            }
            for dataset, tasks in orders.items()
        }
        if any(matching_tasks.values()):
            results |= scan(blocks, read, matching_tasks)
    return results


def _scan_by_key(blocks: RDD, read: Callable, orders: _ScanTasks) -> _ScanResults:
    requests = {
        fit_id: task.request
        for tasks in orders.values()
        for fit_id, task in tasks.items()
    }
    merges = {fit_id: request.merge for fit_id, request in requests.items()}

    def aggregate_partition(
        partition: Iterable[tuple],
    ) -> Iterator[tuple[tuple[int, int], _ScanResults]]:
        for dataset, (*dataset_blocks,) in itertools.groupby(partition, itemgetter(0)):
            for fit_id, task in orders.get(dataset, {}).items():
                single_task, start_time = {dataset: {fit_id: task}}, time.thread_time()
                inputs = (
                    entry[2:]
                    for block in dataset_blocks
                    for entry in _iter_block_fits(read, single_task, block)
                )
                for key, aggregates in task.request.measure(inputs):
                    yield (fit_id, key), {
                        fit_id: (time.thread_time() - start_time, aggregates)
                    }
                    start_time = time.thread_time()

    def finalize(record: tuple[tuple[int, int], _ScanResults]) -> tuple:
        (fit_id, key), start_time = record[0], time.thread_time()
        seconds, aggregates = record[1][fit_id]
        result = requests[fit_id].finish(key, aggregates)
        return fit_id, key, result, seconds + time.thread_time() - start_time

    partials_rdd = blocks.mapPartitions(aggregate_partition)
    merged_rdd = partials_rdd.reduceByKey(
        partial(_merge_results, merges), blocks.getNumPartitions()
    )
    cpu_seconds = defaultdict(float)
    results = defaultdict(dict)
    for fit_id, key, result, seconds in merged_rdd.map(finalize).collect():
        cpu_seconds[fit_id] += seconds
        results[fit_id][key] = result
    return {fit_id: (cpu_seconds[fit_id], results[fit_id]) for fit_id in requests}


def _scan_with_tree_reduce(
    blocks: RDD, read: Callable, orders: _ScanTasks
) -> _ScanResults:
    merges = {
        fit_id: task.request.merge
        for tasks in orders.values()
        for fit_id, task in tasks.items()
    }
    depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), FAN_IN))
    return blocks.map(partial(_aggregate_block, read, orders)).treeReduce(
        partial(_merge_results, merges), depth
    )


def _update_caches(blocks: RDD, read: Callable, orders: _ScanTasks) -> RDD:
    def apply_updates(stored: tuple) -> tuple:
        return *stored[:2], {
            fit_id: cache
            for fit_id, *_, cache in _iter_block_fits(read, orders, stored)
        }

    return blocks.map(apply_updates).persist(StorageLevel.MEMORY_AND_DISK)
