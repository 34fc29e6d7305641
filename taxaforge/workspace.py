"""Utilities for shared storage, checkpointing and executor setup.

Lineage is truncated with reliable checkpoints and tables under ``spark.checkpoint.dir``, so
losing an executor only triggers recomputation from that data instead of failing the job.
"""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

TASKS_PER_CORE = 4
OBSERVATION_TIMEOUT_SECONDS = 2
MAX_ARROW_BATCH_BYTES = 3 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SETUP_LOCK = threading.RLock()
_APPLICATIONS_WITH_PACKAGE: set[str] = set()
_CHECKPOINTS: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    If that setting is missing, fall back to a temporary folder (local mode only).
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or get_local_fallback_folder(sc.master))
        return sc.getCheckpointDir()


def get_local_fallback_folder(master: str) -> str:
    """Create a temporary folder, or raise ``ValueError`` if ``master`` is not local."""
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="taxaforge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, truncating its lineage.

    A DataFrame produced by this function is returned unchanged.
    """
    if frame in _CHECKPOINTS:
        return frame
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    _CHECKPOINTS.add(checkpointed_df)
    return checkpointed_df


def checkpoint_and_measure(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``frame`` and compute ``aggregates`` over all rows in the same job."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed_df = checkpoint(frame.observe(observation, *agg_exprs))
    # Observations rely on listener events, which may be dropped under load. Fall back to agg().
    metrics: dict = {}
    metrics_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return checkpointed_df, metrics or checkpointed_df.agg(*agg_exprs).first().asDict()


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet. Intended for results with one row per cell or record.

    This has slightly more startup overhead than ``checkpoint``, but the data is much smaller and
    downstream steps benefit from column pruning.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint_and_union(
    spark: SparkSession, frames: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union ``frames``, checkpointing each one before consuming the next from the iterable."""
    checkpointed_dfs = [checkpoint(frame) for frame in frames]
    return (
        reduce(DataFrame.union, checkpointed_dfs)
        if checkpointed_dfs
        else create_literal_df(spark, [], schema)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark reads without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path on any supported storage."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI so PyArrow on any executor resolves ``path`` as Spark does."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a:", "s3:", 1)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.applicationId in _APPLICATIONS_WITH_PACKAGE:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        file_system, hadoop_path = resolve_hadoop_path(spark, zip_path)
        stream = file_system.create(hadoop_path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(zip_path)
        _APPLICATIONS_WITH_PACKAGE.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size if no limit is configured.

    Spark's default batch size assumes narrow rows; wide rows need a lower limit.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_ARROW_BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a compute-intensive step.

    Adaptive query execution coalesces partitions by byte size, which would leave too few tasks.
    """
    spark = frame.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(
        max(n_cores, min(shuffle_partitions, TASKS_PER_CORE * n_cores)), *keys
    )
