"""Schemas and readers for the stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "phenotypes": "disease string, term string, note string",
    "taxon_nodes": "taxon_id bigint, parent_id bigint, taxon_rank string, taxon_name string",
    "run_metadata": (
        "run_id string, seq_type string, project_id string, country string, sex string, "
        "host_age double, bmi double, recent_antibiotics string, disease string"
    ),
    "run_abundance": (
        "run_id string, seq_type string, tax_rank string, taxon_id bigint, "
        "scientific_name string, relative_abundance double"
    ),
    "run_payloads": (
        "fetch_id bigint, run_id string, seq_type string, fetched_at timestamp, body string"
    ),
    "matrix_cells": "sample_id string, feature_id string, abundance double, measured_at timestamp",
    "sample_labels": "sample_id string, label string",
    "saved_models": (
        "model_name string, scaler string, class_names array<string>, feature_ids array<string>, "
        "intercepts array<double>, weights array<array<double>>"
    ),
    "study_files": (
        "study string, file_role string, file_name string, line_no bigint, line_text string"
    ),
    "feature_taxonomy": "study string, feature_id string, lineage string",
    "scored_samples": (
        "model_id bigint, sample_id string, actual string, predicted string, "
        "scores array<struct<class_name: string, score: double>>, scored_at timestamp"
    ),
    "fold_scores": (
        "search_id bigint, search_mode string, candidate_no int, scaler string, "
        "classifier string, params string, fold int, test_score double, train_score double, "
        "fit_seconds double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream, including files added to its folder later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The braces make the path a glob; the file stream source requires a plain path to be a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
