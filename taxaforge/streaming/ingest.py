"""Streaming ingestion of raw responses into the abundance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxaforge.operators import abundance
from taxaforge.sources import payloads
from taxaforge.sources.sinks import OutputFolder
from taxaforge.sources.tables import read_table_stream
from taxaforge.streaming.runner import process_available_batches


def stream_payload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each run's latest valid response, quarantine invalid ones, and return the cells.

    The target table deduplicates responses by fetch time, so the stream is stateless and never
    drops late data.
    """
    output = OutputFolder.for_job(spark, out_dir, "payload-stream")
    fetches = abundance.open_fetch_table(spark, output.path("fetches"))
    quarantine = payloads.quarantine_table(spark, output.path("quarantine"))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            fetches.upsert(
                abundance.get_latest_fetches(payloads.valid_fetches(batch_df))
            )
            quarantine.upsert(payloads.invalid_fetches(batch_df))
        finally:
            batch_df.unpersist()

    process_available_batches(
        payloads.parse_payloads(read_table_stream(spark, data_dir, "run_payloads")),
        output,
        upsert_batch,
    )
    return abundance.extract_fetched_cells(fetches.read())
