"""Versioned output folders.

Each job run writes to its own folder, starting at ``run-00001``, and adds a success marker when
it completes. The latest successful run is the job's output, and the ``CURRENT`` file points
external readers to it. A rerun therefore replaces the output atomically, and a failed run leaves
the previous output in place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from taxaforge.functions.numeric import ceil_div, hash_bucket
from taxaforge.operators.joins import LookupTable, estimate_value_bytes
from taxaforge.sources.named_files import (
    as_parquet,
    as_text,
    encode_folder_name,
    folder_name_of,
    write_files,
)
from taxaforge.workspace import (
    checkpoint,
    resolve_hadoop_path,
    new_scratch_path,
    path_exists,
    run_concurrently,
)

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILE_BYTES = 256 * 2**20
SORTED_BYTES = 32 * 2**20
CURRENT = "CURRENT"
_FINISHED = "_SUCCESS"


@dataclass(frozen=True)
class OutputFolder:
    """Writes named tables, CSV files and text files under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(cls, spark: SparkSession, root: str | None, job: str) -> OutputFolder:
        """Return the folder at ``root``, defaulting to a new folder in the shared workspace."""
        return cls(spark, str(root) if root else new_scratch_path(spark, job))

    @property
    def name(self) -> str:
        return self.root.rpartition("/")[2]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name))

    def sibling(self, name: str) -> OutputFolder:
        """Return a sibling of this run's folder, for data that persists across runs."""
        return OutputFolder(self.spark, f"{self.root.rpartition('/')[0]}/{name}")

    @contextmanager
    def new_run(self) -> Iterator[OutputFolder]:
        """Yield the next run's folder and commit it if the ``with`` block succeeds."""
        run_number = max(self._run_numbers(), default=0) + 1
        while not self._run(run_number)._mark("_STARTED"):
            run_number += 1
        yield self._run(run_number)
        self._run(run_number)._mark(_FINISHED)
        self.write_note(CURRENT, self._run(run_number).name)

    def latest_run(self) -> OutputFolder | None:
        """Return the folder of the latest successful run, if any."""
        runs = map(self._run, sorted(self._run_numbers(), reverse=True))
        return next(
            (run for run in runs if path_exists(self.spark, run.path(_FINISHED))), None
        )

    def _run(self, run_number: int) -> OutputFolder:
        return self.subfolder(f"run-{run_number:05d}")

    def _run_numbers(self) -> list[int]:
        file_system, root = resolve_hadoop_path(self.spark, self.root)
        entries = file_system.listStatus(root) if file_system.exists(root) else []
        matches = (
            re.fullmatch(r"run-(\d+)", entry.getPath().getName()) for entry in entries
        )
        return [int(match[1]) for match in matches if match]

    def _mark(self, name: str) -> bool:
        file_system, marker = resolve_hadoop_path(self.spark, self.path(name))
        return file_system.createNewFile(marker)

    def write_all(self, *writes: Callable[[], object]) -> list:
        """Run independent writes concurrently and return their results."""
        return run_concurrently(self.spark, writes)

    def write_table(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, partitioned by non-null string columns, and read it back."""
        _writer(frame, partition_by).parquet(self.path(name))
        stored = self.spark.read.schema(frame.schema).parquet(self.path(name))
        # Partition paths do not distinguish empty strings from nulls.
        restored = stored.fillna("", list(partition_by)) if partition_by else stored
        return restored.select(*frame.columns)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def reuse_or_write(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table from an earlier successful attempt, or ``build`` and write it."""
        stage = self.subfolder(name)
        if completed_run := stage.latest_run():
            return completed_run.read_table("table")
        with stage.new_run() as attempt:
            return attempt.write_table("table", build())

    def write_csv(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        separator: str = ",",
        header: bool = True,
    ) -> None:
        """Write delimited text, preserving quotes, line breaks and surrounding whitespace."""
        writer = _writer(frame, partition_by).options(**CSV_OPTIONS)
        writer.csv(self.path(name), sep=separator, header=header)

    def write_lines(
        self, name: str, lines: DataFrame, partition_by: Sequence[str], n_bytes: int = 0
    ) -> None:
        """Write one file per partition, with its ``text`` values sorted by ``line_order``.

        Each file is written by a single task, so callers must shard unbounded output. Pass the
        estimated total size as ``n_bytes`` to get enough tasks for each to sort in memory.
        """
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism, n_bytes // SORTED_BYTES
        )
        sorted_lines = (
            lines.repartition(n_tasks, *partition_by)
            .sortWithinPartitions(*partition_by, "line_order")
            .select(*partition_by, "text")
        )
        _writer(sorted_lines, partition_by).option("maxRecordsPerFile", 0).text(
            self.path(name)
        )

    def write_named_files(self, name: str, lines: DataFrame) -> None:
        """Like ``write_lines``, but write each line to the relative path in its ``file`` column.

        If there is a ``header`` column, its value is written at the top of each file.
        """
        write_files(self.path(name), lines, as_text)

    def write_note(self, name: str, text: str) -> None:
        """Write a short text file."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.path(name))
        with closing(file_system.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.path(name))
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def of_dataset(self, dataset: str) -> OutputFolder:
        """Return the output folder for ``dataset``."""
        return self


@dataclass(frozen=True)
class DatasetOutputFolders(OutputFolder):
    """Partitions a table's rows by dataset into ``<root>/<dataset>/<inside>`` folders."""

    inside: str

    def subfolder(self, name: str) -> DatasetOutputFolders:
        return replace(self, inside=f"{self.inside}/{name}")

    def of_dataset(self, dataset: str) -> OutputFolder:
        return OutputFolder(
            self.spark, self.path(f"{folder_name_of(dataset)}/{self.inside}")
        )

    def write_table(
        self, name: str, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write each dataset as Parquet, choosing the file count from its estimated size."""
        df = checkpoint(frame)
        n_files = ceil_div(
            F.sum(estimate_value_bytes(F.struct("*"), df.schema)), FILE_BYTES
        )
        file_counts = LookupTable(
            df.groupBy("dataset").agg(n_files.alias("n_files")), ["dataset"]
        )
        bucket = hash_bucket(F.col("n_files"), *df.columns)
        file_path = F.format_string(
            f"%s/{self.inside}/{name}/%d.parquet", encode_folder_name("dataset"), bucket
        )
        write_files(
            self.root,
            file_counts.onto(df).select(*df.columns, file_path.alias("file")),
            as_parquet,
        )
        return df


def open_job_output(
    spark: SparkSession, root: str | None, job: str
) -> AbstractContextManager[OutputFolder]:
    """Start a new run under ``root``, defaulting to a new folder in the shared workspace."""
    return OutputFolder.for_job(spark, root, job).new_run()


def to_text_lines(
    frame: DataFrame,
    keys: Sequence[Column | str],
    text: Column,
    sort_key: Column | None = None,
) -> DataFrame:
    """Build rows for ``write_lines``. Lines without a ``sort_key``, such as headers, sort first."""
    line_order = (F.lit(None) if sort_key is None else sort_key).cast("string")
    return frame.select(*keys, line_order.alias("line_order"), text.alias("text"))


def _writer(frame: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    return frame.write.partitionBy(*partition_by) if partition_by else frame.write
