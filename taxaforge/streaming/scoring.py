"""Streaming inference on samples as their matrix cells arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxaforge.operators.linear_scoring import LinearModels
from taxaforge.sources.sinks import OutputFolder
from taxaforge.sources.tables import read_table, read_table_stream
from taxaforge.streaming.runner import upsert_stream


def stream_score_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain one prediction per saved model and sample, updating it when late cells arrive.

    The streaming state holds each sample's cells for the features used by the models. Each
    micro-batch scores only the samples it updates.
    """
    output_folder = OutputFolder.for_job(spark, out_dir, "scoring-stream")
    models = LinearModels(read_table(spark, data_dir, "saved_models"))
    profiles_df = models.profiles(read_table_stream(spark, data_dir, "matrix_cells"))
    key_columns = ["model_name", "sample_id"]
    predictions_df = upsert_stream(
        profiles_df, output_folder, "predictions", key_columns, finish=models.score
    )
    return predictions_df.select(*key_columns, "predicted", "margin", "measured_at")
