"""Training examples packed into cached blocks so that many model fits can share one scan.

A search fits hundreds of models on overlapping subsets of the same rows. Fitting them separately
would scan the data hundreds of times per iteration. Instead, a task loads a block of rows once and
reuses it for every fold, scaler and hyperparameter setting.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial, reduce
from itertools import chain
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.arrays import collect_sorted
from taxaforge.functions.hashing import mix
from taxaforge.functions.numeric import ceil_div, explode_range, hash_bucket
from taxaforge.learning.candidates import Scaler, ScalerStatistics, Trial
from taxaforge.learning.splits import SPLIT_KEY, Split
from taxaforge.operators.distribution import ValueCounts
from taxaforge.operators.joins import LookupTable, cogroup, estimate_value_bytes
from taxaforge.workspace import checkpoint, prepare_workers, run_concurrently

T = TypeVar("T")

MIN_BLOCK_ROWS = 512
MAX_BLOCK_ROWS = 4096
MAX_BLOCK_CELLS = 2**20
BLOCKS_WANTED = 8
PARTITION_CELLS = 2**24
BLOCKS_PER_SALT = 32
BLOCKS_PER_PAGE = 16
BUNDLE_BYTES = 8 * 2**20
PIECES_PER_CORE = 2
ROWS_PER_HAND = 256
DATASETS_PER_TASK = 16

_IDENTITIES = ["sample_ids", "labels"]
_COUNTS = "dataset string, outer_fold int, inner_fold int, column_no int, value double, n long"


class DatasetMetadata(NamedTuple):
    """Metadata about a training set that is available before any samples are read.

    If set, ``entered`` restricts the dataset to the listed (candidate, outer fold) pairs.
    """

    dataset: str
    width: int
    class_names: list[str]
    class_sizes: np.ndarray
    entered: list[list[int]] | None = None

    @property
    def n_classes(self) -> int:
        return len(self.class_names)

    @property
    def n_samples(self) -> int:
        return int(self.class_sizes.sum())

    def within(self, split: Split) -> DatasetMetadata:
        """Return the metadata of a split's training set, omitting classes with no samples in it."""
        sizes = split.training_sizes(self.class_sizes)
        names = [name for name, size in zip(self.class_names, sizes) if size]
        return self._replace(class_names=names, class_sizes=sizes[sizes > 0])

    def enters(self, trial: Trial) -> bool:
        return self.entered is None or list(trial.key[:2]) in self.entered

    def trains(self, trial: Trial) -> bool:
        """Return whether the dataset is included in ``trial`` and has training samples for it."""
        return self.enters(trial) and trial.split.training_sizes(self.class_sizes).any()


class Block:
    """Executor-side view of a bounded-size random subset of one dataset's examples."""

    def __init__(self, row: dict[str, pa.Scalar], scalings: pa.StructArray | None):
        self.dataset = row["dataset"].as_py()
        self.shape = DatasetMetadata(
            self.dataset,
            row["width"].as_py(),
            row["class_names"].as_py(),
            row["class_sizes"].values.to_numpy(),
            row["entered"].as_py(),
        )
        self.codes = row["codes"].values.to_numpy()
        self.positions = row["positions"].values.to_numpy()
        self._stored = (
            row["values"].values.to_numpy().reshape(len(self.codes), self.shape.width)
        )
        self.row = row
        self._scalings = scalings
        self._masks: dict[Split, tuple[np.ndarray, np.ndarray]] = {}
        self._last_scaled: tuple[object, np.ndarray] = (None, self._stored)
        self._last_training: tuple[object, tuple] = (None, ())

    @cached_property
    def values(self) -> np.ndarray:
        return self._stored.astype(float, copy=False)

    def masks(self, split: Split) -> tuple[np.ndarray, np.ndarray]:
        """Return the train and test row masks for ``split``."""
        if split not in self._masks:
            row_class_sizes = np.append(self.shape.class_sizes, 0)[self.codes]
            self._masks[split] = split.masks(self.positions, row_class_sizes)
        return self._masks[split]

    def scaled(self, scaler: Scaler, split: Split) -> np.ndarray:
        """Transform all rows with ``scaler`` as fitted on ``split``. The last result is cached."""
        cache_key = (scaler.name, split if scaler.statistics else None)
        if self._last_scaled[0] != cache_key:
            scaler_args = (
                [self._parameters(scaler.statistics, split)]
                if scaler.statistics
                else []
            )
            self._last_scaled = (cache_key, scaler.apply(self.values, *scaler_args))
        return self._last_scaled[1]

    def targets(self, split: Split) -> np.ndarray:
        """Return each training row's class index among the classes that ``split`` trains on."""
        has_samples = split.training_sizes(self.shape.class_sizes) > 0
        return (np.cumsum(has_samples) - 1)[self.codes[self.masks(split)[0]]]

    def training(self, scaler: Scaler, split: Split) -> tuple[np.ndarray, np.ndarray]:
        """Return a split's scaled training rows and ``targets``. The last result is cached."""
        if self._last_training[0] != (scaler.name, split):
            training_data = self.scaled(scaler, split)[
                self.masks(split)[0]
            ], self.targets(split)
            self._last_training = ((scaler.name, split), training_data)
        return self._last_training[1]

    def training_as_stored(self, split: Split) -> tuple[np.ndarray, np.ndarray]:
        """Like ``training``, but unscaled and in the stored dtype, which may be narrower."""
        return self._stored.compress(self.masks(split)[0], axis=0), self.targets(split)

    def row_keys(self, split: Split) -> np.ndarray:
        """Return a hash for each training row that is independent of its block assignment."""
        return mix(self.codes + 1, self.positions)[self.masks(split)[0]]

    @cached_property
    def _scaling_nos(self) -> dict[tuple, int]:
        keys = zip(
            *(
                self._scalings.field(name).to_pylist()
                for name in ("statistics", *SPLIT_KEY)
            )
        )
        return {key: index for index, key in enumerate(keys)}

    def _parameters(
        self, statistics: ScalerStatistics, split: Split
    ) -> list[np.ndarray]:
        feature_params = self._scalings.field("parameters")[
            self._scaling_nos[statistics.name, *split.key]
        ].values
        end_offsets = feature_params.value_lengths().to_numpy().cumsum()
        return np.split(feature_params.flatten().to_numpy(), end_offsets[:-1])


def row_id() -> Column:
    """Return a unique string key per example that sorts by sample id, synthetic samples last."""
    synthetic_id = F.format_string("1%019d%s", "position", "label")
    return F.coalesce(F.concat(F.lit("0"), "sample_id"), synthetic_id)


@dataclass(frozen=True)
class BlockedDatasets:
    """The blocks of one or more datasets, plus their scaler statistics once fitted.

    ``datasets`` has one row per dataset with its feature count, classes and block count. A dataset
    is small if it fits in a single block, and large otherwise.
    """

    frame: DataFrame
    datasets: DataFrame
    n_partitions: int
    n_small: int
    n_large: int
    scalings: DataFrame | None = None
    _shared_scalings: Broadcast | None = None

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    @staticmethod
    @contextmanager
    def of(
        examples: DataFrame, small_rows: int | None = None
    ) -> Iterator[BlockedDatasets]:
        """Pack ``examples`` into blocks and cache them for the duration of a ``with`` statement.

        Required columns are ``dataset``, ``sample_id``, ``label``, ``position`` (within the class)
        and ``values``. A dataset of up to ``small_rows`` rows stays in one block. Pass
        ``MAX_BLOCK_ROWS`` when there are enough datasets to saturate the cores. This setting does
        not affect the fitted models.
        """
        spark = examples.sparkSession
        prepare_workers(spark)
        rows = checkpoint(examples)
        datasets = LookupTable(
            _describe_datasets(rows, small_rows or MIN_BLOCK_ROWS),
            ["dataset"],
            n_small=F.count_if(F.col("n_blocks") == 1),
            n_blocks=F.sum("n_blocks"),
            n_cells=F.sum(F.col("n_rows") * F.col("width")),
        )
        metrics = datasets.measured
        parallelism = min(
            metrics["n_blocks"] or 1, spark.sparkContext.defaultParallelism
        )
        n_waves = math.ceil((metrics["n_cells"] or 1) / PARTITION_CELLS / parallelism)
        n_partitions = parallelism * n_waves
        n_large = datasets.n_rows - metrics["n_small"]
        frame = checkpoint(_pack_blocks(rows, datasets, n_partitions)).persist()
        try:
            yield BlockedDatasets(
                frame, datasets.frame, n_partitions, metrics["n_small"], n_large
            )
        finally:
            frame.unpersist()

    def shapes(self) -> Iterator[DatasetMetadata]:
        """Yield each dataset's metadata, fetching one partition at a time to the driver."""
        for row in self.datasets.select(*DatasetMetadata._fields).toLocalIterator():
            yield DatasetMetadata(*row)._replace(
                class_sizes=np.array(row.class_sizes, dtype="int64")
            )

    def where(self, condition: Column) -> BlockedDatasets:
        """Filter the datasets by a condition on ``dataset`` or ``n_blocks``."""
        frame = self.frame.where(condition)
        datasets = self.datasets.where(condition)
        return replace(self, frame=frame, datasets=datasets)

    def only(self, selection_df: DataFrame) -> BlockedDatasets:
        """Keep only the datasets listed in the ``dataset`` column of ``selection_df``."""
        lookup = LookupTable(selection_df.select("dataset"), ["dataset"])
        datasets = lookup.onto(self.datasets, "left_semi")
        return replace(self.attach(lookup, "left_semi"), datasets=datasets)

    def entering(self, entries: DataFrame) -> BlockedDatasets:
        """Restrict to the ``(dataset, candidate_no, outer_fold)`` combinations in ``entries``."""
        entered = F.collect_list(F.array("candidate_no", "outer_fold")).alias("entered")
        lookup = LookupTable(entries.groupBy("dataset").agg(entered), ["dataset"])
        blocks = replace(self, frame=self.frame.drop("entered")).attach(lookup)
        return replace(blocks, datasets=lookup.onto(self.datasets.drop("entered")))

    @property
    def small(self) -> BlockedDatasets:
        return replace(self.where(F.col("n_blocks") == 1), n_large=0)

    @property
    def large(self) -> BlockedDatasets:
        return replace(self.where(F.col("n_blocks") > 1), n_small=0)

    def by_size(
        self,
        if_small: Callable[[BlockedDatasets], DataFrame],
        if_large: Callable[[BlockedDatasets], DataFrame],
    ) -> DataFrame:
        """Union the results of ``if_small`` on small datasets and ``if_large`` on large ones."""
        results = [if_large(self.large)] if self.n_large else []
        if self.n_small or not results:
            results.append(if_small(self.small))
        return reduce(DataFrame.unionByName, results)

    def deal(
        self,
        jobs: Sequence[T],
        process: Callable[[Block, Sequence[T]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Run all ``jobs`` on every small dataset.

        If a block has many rows, or there are too few datasets to use all cores, the block is
        replicated and its jobs are distributed round-robin across the replicas.
        """
        target_total = PIECES_PER_CORE * self.spark.sparkContext.defaultParallelism
        target_replicas = F.greatest(
            F.col("n_rows") / ROWS_PER_HAND, F.lit(target_total / max(self.n_small, 1))
        )
        n_replicas = F.least(F.ceil(target_replicas), F.lit(len(jobs)))
        replica_id = explode_range(n_replicas)
        replicas_df = self.frame.select(
            "*", n_replicas.alias("n_hands"), replica_id.alias("hand_no")
        )

        def process_replicas(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                start = block.row["hand_no"].as_py()
                step = block.row["n_hands"].as_py()
                yield from process(block, jobs[start::step])

        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            self.n_small // DATASETS_PER_TASK,
        )
        repartitioned = replace(
            self, frame=_repartition_round_robin(replicas_df, "hand_no", n_tasks)
        )
        return repartitioned.scan(process_replicas, schema, with_identities=True)

    @cached_property
    def fingerprint(self) -> int:
        """Content hash of all examples, used to match persisted results to their input data."""
        block_hash = F.xxhash64(
            "dataset", "class_names", "codes", "positions", "values"
        )
        return self.frame.agg(F.bit_xor(block_hash)).first()[0] or 0

    def reader(self) -> Callable[[pa.RecordBatch], Iterator[Block]]:
        """Return a function that tasks use to convert a record batch of ``frame`` to blocks."""
        return partial(_read_blocks, self._shared_scalings)

    def scan(
        self,
        process: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
        schema: str,
        with_identities: bool = False,
    ) -> DataFrame:
        """Run ``process`` over each partition's blocks.

        Sample ids and labels are read only if ``with_identities`` is set.
        """
        read_blocks = self.reader()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from process(
                block for batch in batches for block in read_blocks(batch)
            )

        source_df = self.frame if with_identities else self.anonymous
        return source_df.mapInArrow(process_partition, schema)

    def scan_with(
        self,
        rows: DataFrame,
        process: Callable[[Block, pa.StructArray], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Run ``process`` on each block with all ``rows`` of its dataset, in bounded-size bundles.

        The bundles are broadcast if they are few and small. Otherwise each bundle is cogrouped
        with one page (a bounded group of blocks) at a time.
        """
        row_bytes = estimate_value_bytes(F.struct("*"), rows.schema)
        n_bundles = ceil_div(F.sum(row_bytes), BUNDLE_BYTES).alias("n_bundles")
        bundle_counts = LookupTable(rows.groupBy("dataset").agg(n_bundles), ["dataset"])
        bundles = LookupTable(
            bundle_counts.onto(rows, rows_per_salt=BLOCKS_PER_SALT)
            .groupBy(
                "dataset",
                hash_bucket(F.col("n_bundles"), *rows.columns).alias("bundle"),
            )
            .agg(F.collect_list(F.struct(*rows.columns)).alias("rows")),
            ["dataset"],
        )
        read_blocks = self.reader()

        def process_broadcast(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                yield from process(block, block.row["rows"].values)

        def process_cogroup(page: pa.Table, bundle: pa.Table) -> pa.Table:
            blocks = [
                block for batch in page.to_batches() for block in read_blocks(batch)
            ]
            results = [
                process(block, row_list.values)
                for row_list in bundle["rows"]
                for block in blocks
            ]
            batches = list(chain.from_iterable(results))
            return pa.Table.from_batches(batches) if batches else pa.table({})

        if bundles.is_small:
            return self.attach(bundles).scan(
                process_broadcast, schema, with_identities=True
            )
        n_pages = ceil_div(F.col("n_blocks"), BLOCKS_PER_PAGE)
        pages_df = self.attach(bundle_counts).frame.withColumn(
            "page", F.col("block_no") % n_pages
        )
        bundles_df = bundles.frame.join(
            self.datasets.select("dataset", "n_blocks"), "dataset"
        )
        return cogroup(
            pages_df.withColumn("bundle", explode_range(F.col("n_bundles"))),
            bundles_df.withColumn("page", explode_range(n_pages)),
            ["dataset", "page", "bundle"],
        ).applyInArrow(process_cogroup, schema)

    @cached_property
    def anonymous(self) -> DataFrame:
        """``frame`` without the sample id and label columns."""
        return self.frame.drop(*_IDENTITIES)

    def fit_scalers(
        self, scalers: Iterable[Scaler], splits: Sequence[Split]
    ) -> BlockedDatasets:
        """Fit ``scalers`` on each split's training rows and attach the statistics to the blocks."""
        required_stats = {scaler.statistics for scaler in scalers if scaler.statistics}
        if not required_stats:
            return self
        keys = ["dataset", *SPLIT_KEY, "column_no"]
        block_counts_df = self.scan(partial(_count_values, splits), _COUNTS)
        counts = ValueCounts(
            block_counts_df.groupBy(*keys, "value").agg(F.sum("n").alias("n")), keys
        )

        def fit(statistics: ScalerStatistics) -> DataFrame:
            by_split = statistics.fit(counts).groupBy("dataset", *SPLIT_KEY)
            params_df = by_split.agg(
                collect_sorted("parameters", "column_no").alias("parameters")
            )
            return checkpoint(
                params_df.withColumn("statistics", F.lit(statistics.name))
            )

        fitted_dfs = run_concurrently(
            self.spark, [partial(fit, statistics) for statistics in required_stats]
        )
        return self.with_scalings(reduce(DataFrame.unionByName, fitted_dfs))

    def with_scalings(self, scalings: DataFrame | None) -> BlockedDatasets:
        """Attach fitted scaler statistics, by broadcast if small or else by joining to each block."""
        if scalings is None:
            return self
        per_dataset_df = scalings.groupBy("dataset").agg(
            F.collect_list(F.struct("statistics", *SPLIT_KEY, "parameters")).alias(
                "scalings"
            ),
            F.sum(F.size(F.flatten("parameters"))).alias("n_parameters"),
        )
        lookup = LookupTable(per_dataset_df, ["dataset"])
        if not lookup.is_small:
            return replace(self.attach(lookup, "left"), scalings=scalings)
        table = lookup.frame.toArrow()
        index_by_dataset = {
            dataset: index for index, dataset in enumerate(table["dataset"].to_pylist())
        }
        shared_scalings = self.spark.sparkContext.broadcast(
            (index_by_dataset, table["scalings"])
        )
        return replace(self, scalings=scalings, _shared_scalings=shared_scalings)

    def attach(self, lookup: LookupTable, how: str = "inner") -> BlockedDatasets:
        """Join a per-dataset lookup table to the blocks. Tasks read its columns via ``Block.row``."""
        return replace(self, frame=lookup.onto(self.frame, how, BLOCKS_PER_SALT))


def _describe_datasets(rows: DataFrame, small_rows: int) -> DataFrame:
    class_stats_df = rows.groupBy("dataset", "label").agg(
        F.count("*").alias("n"), F.max(F.size("values")).alias("width")
    )
    label_count = F.when(F.col("label").isNotNull(), F.struct("label", "n"))
    classes = F.sort_array(F.collect_list(label_count))
    n_rows, width = F.sum("n"), F.max("width")
    multi_block_rows = F.greatest(
        n_rows / BLOCKS_WANTED, F.lit(min(small_rows, MIN_BLOCK_ROWS))
    )
    target_rows = F.when(n_rows <= small_rows, n_rows).otherwise(multi_block_rows)
    block_rows = F.least(
        target_rows, F.lit(MAX_BLOCK_ROWS), MAX_BLOCK_CELLS / (width + 1)
    )
    return class_stats_df.groupBy("dataset").agg(
        width.alias("width"),
        classes["label"].alias("class_names"),
        classes["n"].alias("class_sizes"),
        n_rows.alias("n_rows"),
        F.ceil(n_rows / block_rows).alias("n_blocks"),
        F.lit(None).cast("array<array<int>>").alias("entered"),
    )


def _pack_blocks(
    rows: DataFrame, datasets: LookupTable, n_partitions: int
) -> DataFrame:
    code = F.coalesce(F.array_position("class_names", F.col("label")) - 1, F.lit(-1))
    member = F.struct(
        row_id(), "sample_id", "label", code.alias("code"), "position", "values"
    )
    assigned_df = datasets.onto(rows).select(
        "dataset",
        hash_bucket(F.col("n_blocks"), row_id()).alias("block_no"),
        member.alias("member"),
    )
    # Shuffle rows directly to their block's final partition and aggregate them only there.
    blocks = (
        assigned_df.withColumn(
            "turn", _round_robin_partition_id("block_no", n_partitions)
        )
        .repartitionById(n_partitions, "turn")
        .groupBy("turn", "dataset", "block_no")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )
    packed_df = (
        datasets.onto(blocks, rows_per_salt=BLOCKS_PER_SALT)
        .withColumns(
            {
                "sample_ids": F.col("members.sample_id"),
                "labels": F.col("members.label"),
                "codes": F.col("members.code"),
                "positions": F.col("members.position"),
                "values": F.flatten("members.values"),
            }
        )
        .drop("turn", "members")
    )
    if not datasets.is_small:
        packed_df = _repartition_round_robin(packed_df, "block_no", n_partitions)
    return packed_df.sortWithinPartitions("dataset", "block_no")


def _round_robin_partition_id(index_col: str, n_partitions: int) -> Column:
    return F.pmod(F.hash("dataset") + F.col(index_col), F.lit(n_partitions)).cast("int")


def _repartition_round_robin(
    blocks: DataFrame, index_col: str, n_partitions: int
) -> DataFrame:
    """Repartition each dataset's blocks round-robin to avoid the skew of hash partitioning."""
    return blocks.repartitionById(
        n_partitions, _round_robin_partition_id(index_col, n_partitions)
    )


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Workers run GC after every task, which takes longer than a short scan itself. Nearly all of
    that time is spent traversing objects from imported modules.
    """
    gc.freeze()


def _read_blocks(
    shared_scalings: Broadcast | None, batch: pa.RecordBatch
) -> Iterator[Block]:
    _freeze_gc()
    for row_values in zip(*batch.columns):
        row = dict(zip(batch.schema.names, row_values))
        scalings = row.get("scalings")
        if shared_scalings is not None:
            index_by_dataset, dataset_scalings = shared_scalings.value
            index = index_by_dataset.get(row["dataset"].as_py())
            scalings = None if index is None else dataset_scalings[index]
        yield Block(row, None if scalings is None else scalings.values)


def _count_values(
    splits: Sequence[Split], blocks: Iterator[Block]
) -> Iterator[pa.RecordBatch]:
    """Count the training rows for each (feature, value) pair, per block and split."""
    for block in blocks:
        values, value_indices = np.unique(block.values, return_inverse=True)
        pairs, pair_indices = np.unique(
            value_indices * block.shape.width + np.arange(block.shape.width),
            return_inverse=True,
        )
        for split in splits:
            counts = np.bincount(pair_indices[block.masks(split)[0]].ravel())
            nonzero = np.flatnonzero(counts)
            value_index, column_index = np.divmod(pairs[nonzero], block.shape.width)
            yield pa.record_batch(
                {
                    "dataset": pa.repeat(block.dataset, len(nonzero)),
                    **{
                        name: np.full(len(nonzero), fold, "int32")
                        for name, fold in zip(SPLIT_KEY, split.key)
                    },
                    "column_no": column_index.astype("int32"),
                    "value": values[value_index],
                    "n": counts[nonzero],
                }
            )
