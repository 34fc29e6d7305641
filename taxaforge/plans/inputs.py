"""Input readers shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaforge.operators.matrix import (
    ONLY_DATASET,
    LabelledMatrix,
    SelectedMatrix,
    align_labels,
    pack_labelled_samples,
    clean_labels,
)
from taxaforge.operators.prevalence import DEFAULT_PREVALENCE, filter_by_prevalence
from taxaforge.sources.tables import read_table
from taxaforge.workspace import store


def read_cells_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated matrix cells with their labels (null if unlabelled)."""
    cells = read_table(spark, data_dir, "matrix_cells")
    return store(align_labels(cells, read_table(spark, data_dir, "sample_labels")))


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read samples and their nullable labels, scanning only the matrix's ``sample_id`` column."""
    sample_ids = (
        read_table(spark, data_dir, "matrix_cells").select("sample_id").distinct()
    )
    labels = clean_labels(read_table(spark, data_dir, "sample_labels"))
    return store(
        sample_ids.join(labels, "sample_id", "left").withColumn(
            "dataset", F.lit(ONLY_DATASET)
        )
    )


def read_labelled_matrix(spark: SparkSession, data_dir: str) -> LabelledMatrix:
    """Read the labelled samples of the stored matrix, including all-zero features."""
    cells = read_table(spark, data_dir, "matrix_cells")
    aligned = align_labels(cells, read_table(spark, data_dir, "sample_labels"))
    return LabelledMatrix.from_aligned(store(aligned.where(F.col("label").isNotNull())))


def read_filtered_matrix(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_PREVALENCE
) -> SelectedMatrix:
    """Read the labelled samples of the stored matrix and apply the prevalence filter.

    Cells are shuffled once, by sample, and then stay packed in one row per sample.
    """
    cells = read_table(spark, data_dir, "matrix_cells")
    samples = store(
        pack_labelled_samples(cells, read_table(spark, data_dir, "sample_labels"))
    )
    return filter_by_prevalence(LabelledMatrix.from_packed(samples), threshold)


def to_source_schema(frame: DataFrame) -> DataFrame:
    """Drop ``dataset`` and rename ``feature`` to ``feature_id`` to match the source schema."""
    return frame.drop("dataset").withColumnRenamed("feature", "feature_id")
