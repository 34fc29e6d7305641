"""Write files from the executors directly to paths derived from the data.

A retried task overwrites the same files, and a run's folder is only valid once it is marked
complete, so no rename step is needed to commit the output.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.workspace import to_qualified_uri, prepare_workers

ContentWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]

_MAX_NAME_LENGTH = 200


def encode_folder_name(value: Column | str) -> Column:
    """Percent-encode each value as a unique folder name, or hash it if empty or too long."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    name = F.url_encode(text)
    # A leading dot or underscore would hide the folder, and an asterisk would be read as a glob.
    for pattern, replacement in {
        r"\+": "%20",
        r"\*": "%2A",
        r"^\.": "%2E",
        "^_": "%5F",
    }.items():
        name = F.regexp_replace(name, pattern, replacement)
    return F.when(F.length(name).between(1, _MAX_NAME_LENGTH), name).otherwise(
        F.md5(text)
    )


def folder_name_of(value: str) -> str:
    """Encode a single Python string the same way as ``encode_folder_name``."""
    name = quote(value, safe="").replace("~", "%7E")
    name = {".": "%2E", "_": "%5F"}.get(name[:1], name[:1]) + name[1:]
    return (
        name
        if 1 <= len(name) <= _MAX_NAME_LENGTH
        else hashlib.md5(value.encode()).hexdigest()
    )


def write_files(root: str, df: DataFrame, content: ContentWriter) -> None:
    """Write rows to their ``file`` path under ``root``, sorted by ``line_order`` if present.

    Each file is streamed by a single task, so callers must shard unbounded output.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    sort_cols = [name for name in ("file", "line_order") if name in df.columns]
    sorted_df = (
        df.repartition("file").sortWithinPartitions(*sort_cols).drop("line_order")
    )
    write_partition = partial(_write_partition, to_qualified_uri(spark, root), content)
    sorted_df.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def as_text(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    """Write one line per ``text`` value, preceded by the ``header`` if that column exists."""
    for batch_index, batch in enumerate(batches):
        header = (
            batch["header"][:1].to_pylist() if "header" in batch.schema.names else []
        )
        lines = (
            header * (batch_index == 0)
            + batch["text"].to_numpy(zero_copy_only=False).tolist()
        )
        stream.write("".join(f"{line}\n" for line in lines).encode())


def as_parquet(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    """Write all columns to a Parquet file."""
    first_batch = next(batches)
    with pq.ParquetWriter(stream, first_batch.schema) as writer:
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)


def _write_partition(
    uri: str, content: ContentWriter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for file, file_batches in itertools.groupby(
        _split_batches_by_file(batches), itemgetter(0)
    ):
        if ".." in file.split("/"):
            raise ValueError(f"{file!r} would lie outside the output folder")
        file_system.create_dir(f"{root}/{file}".rpartition("/")[0])
        with file_system.open_output_stream(
            f"{root}/{file}", compression=None
        ) as stream:
            content(stream, map(itemgetter(1), file_batches))
    return iter(())


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        file_runs, data = pc.run_end_encode(batch["file"]), batch.drop_columns("file")
        bounds = itertools.pairwise([0, *file_runs.run_ends.to_pylist()])
        yield from zip(
            file_runs.values.to_pylist(), (data[start:end] for start, end in bounds)
        )
