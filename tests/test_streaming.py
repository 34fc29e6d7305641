"""Tests that streams reach the same final state regardless of row order, batching, and restarts."""

import random

import pytest
from pyspark.sql import functions as F

from taxaforge.plans import repository_sql
from taxaforge.sources.upsert_table import UpsertTable
from taxaforge.streaming import final_state_sql, ingest, monitors, scoring
from tests import odd_rows
from tests.tables import append_rows, assert_same_rows, query

STREAMING_CASES = [
    (ingest.stream_payload_ingest, "run_payloads", repository_sql.FETCHED_ABUNDANCES),
    (scoring.stream_score_samples, "matrix_cells", final_state_sql.CURRENT_PREDICTIONS),
    (
        monitors.stream_prevalence_monitor,
        "matrix_cells",
        final_state_sql.PEAK_PREVALENCE,
    ),
    (
        monitors.stream_daily_confusion,
        "scored_samples",
        final_state_sql.DAILY_CONFUSION,
    ),
]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAMING_CASES,
    ids=[case[0].__name__ for case in STREAMING_CASES],
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, tmp_path, job, table, sql
):
    rows = list(getattr(odd_rows, table.upper()))
    random.Random(6).shuffle(rows)
    input_path = tmp_path / "data"
    output_path = tmp_path / "out"
    append_rows(
        input_path,
        sample_labels=odd_rows.SAMPLE_LABELS,
        saved_models=odd_rows.SAVED_MODELS,
    )
    job(spark, append_rows(input_path, **{table: rows[: len(rows) // 2]}), output_path)

    # Delete the commit log entries to simulate a crash right after the batch was written.
    for commit_file in (output_path / "checkpoint/commits").iterdir():
        commit_file.unlink()
    data_dir = append_rows(input_path, **{table: rows[len(rows) // 3 :]})
    assert_same_rows(job(spark, data_dir, output_path), query(sql, data_dir))


def test_upsert_table_scan_size_does_not_grow_with_history(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id long, version int", ["id"], ["version"]
    )
    table.upsert(spark.range(200).withColumn("version", F.lit(0)))
    initial_files = set(table.read().inputFiles())
    for version in (3, 1, 9, 9, 4, 2, 8, 5):
        table.upsert(spark.range(1).withColumn("version", F.lit(version)))
    current_df = table.read()
    assert sorted(current_df.collect()) == [(0, 9), *[(i, 0) for i in range(1, 200)]]
    assert spark.read.parquet(*current_df.inputFiles()).count() == 200
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in set(current_df.inputFiles()) - initial_files
            }
        )
        == 1
    )


def test_daily_confusion_uses_utc_regardless_of_session_time_zone(spark, tmp_path):
    data_dir = append_rows(tmp_path, scored_samples=odd_rows.SCORED_SAMPLES)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        counts_df = monitors.stream_daily_confusion(spark, data_dir, tmp_path / "out")
        assert (
            "RocksDBStateStoreProvider"
            in (tmp_path / "out/checkpoint/offsets/0").read_text()
        )
        assert_same_rows(counts_df, query(final_state_sql.DAILY_CONFUSION, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
