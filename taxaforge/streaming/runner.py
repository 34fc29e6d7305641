"""Helpers for writing streaming queries to tables.

Each job processes all available input and then stops. Rerunning it with the same output folder
resumes from its checkpoint. Upserts are idempotent, so replaying a micro-batch after a failure
is safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxaforge.sources.sinks import OutputFolder
from taxaforge.sources.upsert_table import UpsertTable

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_available_batches(
    stream_df: DataFrame,
    output_folder: OutputFolder,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all available input, calling ``write_batch`` on each batch's new and updated rows.

    Unless the session sets a state store provider, use RocksDB to keep state on disk and off the heap.
    """
    conf = output_folder.spark.conf
    if conf.get(_STATE_STORE_PROVIDER_CONF, None) is None:
        conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
        conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", output_folder.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    output_folder: OutputFolder,
    table_name: str,
    key_columns: Sequence[str],
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``finish`` to each batch of a streaming aggregation, upsert it and return the table."""
    schema = f"{finish(stream_df).schema.toNullable().toDDL()}, batch_id bigint"
    table = UpsertTable(
        output_folder.spark,
        output_folder.path(table_name),
        schema,
        key_columns,
        ["batch_id"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            finish(batch_df).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    process_available_batches(stream_df, output_folder, upsert_batch)
    return table.read().drop("batch_id")
