"""Corpus table schemas, and the conventions and helpers shared by all text operators.

Operators select only the columns they need, so extra input columns never cause name collisions.
Null text is treated as an empty string. Rows are keyed by id and text hash, so a result computed
for one text is never applied to a different text with the same id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taxaforge.functions.numeric import hash_uniform
from taxaforge.operators.joins import HotKeys, LookupTable
from taxaforge.workspace import prepare_workers, store

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
DOC_KEY = ["doc_id", "text_hash"]
# Tasks process texts in chunks of about this size so that their arrays stay in the CPU cache.
CHUNK_BYTES = 2**20
# Optional key in a ``map_texts`` function's result that maps each output row to its input text.
TEXT_INDEX = "text_index"
_ROWS_PER_BATCH = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` with nulls replaced by empty strings, aliased as ``text``."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text of each row."""
    return docs.select(*key_columns(), text_or_empty())


def attach(
    texts: DataFrame, results: DataFrame, how: str, on: Sequence[str] = DOC_KEY
) -> DataFrame:
    """Join per-document ``results`` onto ``texts``.

    If ``results`` is small enough, it is broadcast to avoid shuffling the texts.
    """
    return texts.join(LookupTable(results, on).hinted, list(on), how)


def join_summaries(
    df: DataFrame, summaries: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to the materialized summary of its group, handling skewed keys.

    ``summaries`` must have a ``count`` column with each group's row count, which determines how
    many tasks the group is spread across.
    """
    return HotKeys(summaries, on).join(df, summaries.drop("count"), how)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the document key, preserving all columns."""
    keyed_docs = docs.select(
        F.struct(*key_columns()).alias("key"), F.struct("*").alias("row")
    )
    rejected_keys = rejected.select(F.struct(*DOC_KEY).alias("key"))
    return attach(keyed_docs, rejected_keys, "left_anti", ["key"]).select("row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Call ``store`` with eager shuffle file cleanup, since the stored table replaces those files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, based on a hash of ``keys``.

    Rows are pre-filtered because a plain limit would fetch ``max_rows`` rows from every partition.
    """
    sample_key = hash_uniform(*keys)
    return (
        df.where(sample_key * df.count() < 2 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses the much faster built-in ``lower``."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, letters.upper(), letters)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    arg_cols: Sequence[str] = (),
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` in chunks, replacing ``text`` and ``arg_cols`` with the ``schema`` columns.

    ``func`` receives a list of texts as UTF-8 bytes, followed by one list per column in
    ``arg_cols``, and returns the new columns by name. It must return one row per text unless the
    result includes ``TEXT_INDEX``.
    """
    prepare_workers(df.sparkSession)
    passthrough_schema = df.drop("text", *arg_cols).schema
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches, portion_bytes):
            result = func(*[chunk[name].to_pylist() for name in ("text", *arg_cols)])
            columns = chunk.select(passthrough_schema.names).columns
            if TEXT_INDEX in result:
                text_indices = pa.array(result[TEXT_INDEX], pa.int64())
                columns = [column.take(text_indices) for column in columns]
            columns += [
                pa.array(result[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(
                columns, passthrough_schema.names + result_schema.names
            )

    binary_df = df.withColumn("text", text_or_empty().cast("binary"))
    return binary_df.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )


def map_each_text(
    df: DataFrame, func: Callable[..., tuple], schema: str, arg_cols: Sequence[str] = ()
) -> DataFrame:
    """Row-wise variant of ``map_texts``: ``func`` takes one text and returns one row as a tuple."""
    names = StructType.fromDDL(schema).names

    def process_chunk(*columns: list) -> Columns:
        return dict(zip(names, zip(*map(func, *columns))))

    return map_texts(df, process_chunk, schema, arg_cols)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit the rows it yields in small batches."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = chain.from_iterable(map(func, *batch.to_pydict().values()))
            for rows in batched(output_rows, _ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // n_bytes
        )
        boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, so their memory pools would otherwise stay at peak size.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
