"""Streaming count aggregations over cells and predictions.

Duplicates can arrive arbitrarily late, and late rows must not be dropped. These streams therefore
set no watermark and keep every key they have seen in a disk-backed state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.operators.confusion import count_predictions
from taxaforge.operators.matrix import clean_labels
from taxaforge.operators.prevalence import DEFAULT_PREVALENCE
from taxaforge.sources.sinks import OutputFolder
from taxaforge.sources.tables import read_table, read_table_stream
from taxaforge.streaming.runner import upsert_stream
from taxaforge.workspace import checkpoint

_SECONDS_PER_DAY = 86_400


def stream_prevalence_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = DEFAULT_PREVALENCE,
) -> DataFrame:
    """Track each feature's maximum within-class prevalence and whether it exceeds ``threshold``.

    The stream maintains counts rather than proportions, because one new sample changes the
    prevalence of every feature in its class.
    """
    output = OutputFolder.for_job(spark, out_dir, "prevalence-stream")
    labels = checkpoint(clean_labels(read_table(spark, data_dir, "sample_labels")))
    # Every row also emits a null sentinel feature for its sample, whose count is the class size.
    sentinel = F.lit(None).cast("string")
    feature_ids = F.when(F.col("abundance") > 0, F.array("feature_id", sentinel))
    presence = (
        read_table_stream(spark, data_dir, "matrix_cells")
        .select("sample_id", F.explode_outer(feature_ids).alias("feature_id"))
        .dropDuplicates()
        .join(labels, "sample_id")
    )
    keys = ["feature_id", "label"]
    counts = upsert_stream(presence.groupBy(*keys).count(), output, "counts", keys)

    is_class_size = F.col("feature_id").isNull()
    class_sizes = counts.where(is_class_size).select(
        "label", F.col("count").alias("class_size")
    )
    prevalence = F.col("count") / F.col("class_size")
    return (
        counts.where(~is_class_size)
        .join(class_sizes, "label")
        .groupBy("feature_id")
        .agg(
            F.sum("count").alias("n_present"),
            F.max(prevalence).alias("max_prevalence"),
            F.min_by("label", F.struct(-prevalence, "label")).alias("top_label"),
            (F.max(prevalence) > threshold).alias("kept"),
        )
    )


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each model's confusion counts per UTC day; late rows count towards their event date."""
    output = OutputFolder.for_job(spark, out_dir, "confusion-stream")
    # Derive the day from epoch seconds so it is independent of the session time zone.
    epoch_day = F.floor(F.unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    predictions = (
        read_table_stream(spark, data_dir, "scored_samples")
        .withColumn("scored_on", F.date_from_unix_date(epoch_day))
        .select("model_id", "sample_id", "scored_on", "actual", "predicted")
        .dropna()
        .dropDuplicates(["model_id", "sample_id"])
    )
    counts = count_predictions(predictions, ["model_id", "scored_on"])
    return upsert_stream(
        counts, output, "counts", ["model_id", "scored_on", "actual", "predicted"]
    )
