"""Report writers shared by multiple jobs.

Reports are written as one plain CSV file per model, study or cohort, at
``reports/<name>/<report>.csv``. The ``build_*_writes`` functions return deferred write tasks so
that a job can run them concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrays import collect_sorted
from taxaforge.functions.delimited import join_fields
from taxaforge.functions.numeric import floor_div
from taxaforge.operators import confusion, roc
from taxaforge.operators.matrix import SAMPLE, SelectedMatrix, unlabelled_samples
from taxaforge.operators.training_set import Narrowed
from taxaforge.sources.matrix_files import sample_csv_lines, shard_file_path
from taxaforge.sources.named_files import encode_folder_name
from taxaforge.sources.sinks import CSV_OPTIONS, OutputFolder

WriteTask = Callable[[], object]
ColumnRenamer = Callable[[DataFrame], DataFrame]

REPORTS_DIR = "reports"
POINTS_PER_FILE = 1_000_000


def named_by_feature(frame: DataFrame) -> DataFrame:
    """Add ``feature_id`` by casting ``feature`` to a string (the default ``ColumnRenamer``)."""
    return frame.withColumn("feature_id", F.col("feature").cast("string"))


def write_report(
    out: OutputFolder, name: str, rows: DataFrame, key: str, *order: Column | str
) -> None:
    """Write one CSV file per ``key``, sorted by ``order`` (all columns by default).

    Very long curves are sharded across multiple files by ``point_no``.
    """
    columns = rows.drop(key).columns
    shard = (
        floor_div(F.col("point_no"), POINTS_PER_FILE)
        if "point_no" in columns
        else F.lit(0)
    )
    lines = rows.select(
        shard_file_path(encode_folder_name(key), name, shard),
        F.struct(*(order or columns)).alias("line_order"),
        F.lit(",".join(columns)).alias("header"),
        F.to_csv(F.struct(*columns), CSV_OPTIONS).alias("text"),
    )
    out.write_named_files(REPORTS_DIR, lines)


def write_pivot_tables(
    out: OutputFolder,
    name: str,
    cells: DataFrame,
    key: str,
    pivot_cols: Sequence[str],
    *extra_keys: str,
) -> None:
    """Pivot ``cells`` into one CSV table per ``key``, with sorted rows and columns.

    ``cells`` must be dense. ``pivot_cols`` names the row, column and value columns, in that order.
    ``extra_keys`` are additional grouping columns that distinguish rows with the same name.
    """
    row_col, pivot_col, value_col = pivot_cols
    rows = cells.groupBy(key, row_col, *extra_keys).agg(
        collect_sorted(join_fields(",", pivot_col), pivot_col).alias("headings"),
        collect_sorted(join_fields(",", value_col), pivot_col).alias("fields"),
    )
    lines = rows.select(
        shard_file_path(encode_folder_name(key), name, F.lit(0)),
        F.struct(row_col, *extra_keys).alias("line_order"),
        F.concat_ws(",", F.lit(""), "headings").alias("header"),
        F.concat_ws(",", join_fields(",", row_col), "fields").alias("text"),
    )
    out.write_named_files(REPORTS_DIR, lines)


def write_unlabelled_samples(out: OutputFolder, aligned: DataFrame) -> None:
    """Write the IDs of samples excluded from training because they have no label."""
    out.write_csv("unlabelled_samples", unlabelled_samples(aligned).select("sample_id"))


def write_matrix(
    out: OutputFolder, name: str, matrix: SelectedMatrix, naming: ColumnRenamer
) -> DataFrame:
    """Write a matrix as sparse, labelled cells; ``column_no`` gives the feature order."""
    return out.write_table(name, naming(matrix.cells.drop("width")))


def write_wide_matrix(
    out: OutputFolder,
    name: str,
    matrix: SelectedMatrix,
    naming: ColumnRenamer = named_by_feature,
    places: DataFrame | None = None,
) -> None:
    """Write each dataset's matrix as a wide CSV file that can be uploaded as a study.

    Samples are sorted by the ``place`` column of ``places`` if given, otherwise by ID.
    """
    rows = matrix.sparse_rows()
    rows = (
        rows.withColumn("place", F.col("sample_id"))
        if places is None
        else rows.join(places, SAMPLE)
    )
    out.write_named_files(
        REPORTS_DIR, sample_csv_lines(name, rows, naming(matrix.features.frame))
    )


def build_feature_reduction_writes(
    out: OutputFolder, reduction: Narrowed, naming: ColumnRenamer
) -> list[WriteTask]:
    """Return write tasks for the filtered matrix and any feature selection report and matrix."""
    writes = [
        partial(write_wide_matrix, out, "filtered_matrix", reduction.filtered, naming)
    ]
    if reduction.picks is not None:
        writes += build_selection_writes(
            out, reduction.picks, reduction.selected, naming
        )
    return writes


def build_selection_writes(
    out: OutputFolder,
    selected_features: DataFrame,
    selected_matrix: SelectedMatrix,
    naming: ColumnRenamer,
) -> list[WriteTask]:
    """Return write tasks for the feature selection report and the selected matrix.

    The report is sorted by descending relevance; the matrix columns are in selection order.
    """
    order = -F.col("relevance"), "pick_no"
    return [
        partial(
            write_report,
            out,
            "selection_report",
            naming(selected_features),
            "dataset",
            *order,
        ),
        partial(write_wide_matrix, out, "selected_matrix", selected_matrix, naming),
    ]


def build_classification_writes(
    out: OutputFolder, report: DataFrame, key: str
) -> list[WriteTask]:
    """Return write tasks for a classification report, with per-class rows first.

    The wide format is rounded to two decimals; the long format is unrounded.
    """
    order = F.col("row_kind") != "class", "row_kind", "class_name"
    rounded = confusion.round_report(report)
    unpivoted = confusion.unpivot_report(report, [key])
    return [
        partial(write_report, out, "classification_report", rounded, key, *order),
        partial(
            write_report,
            out,
            "classification_report_long",
            unpivoted,
            key,
            *order,
            "metric",
        ),
    ]


def write_confusion_matrices(out: OutputFolder, matrices: DataFrame, key: str) -> None:
    """Write dense confusion matrices as square tables with the true classes as rows."""
    write_pivot_tables(
        out, "confusion_matrix", matrices, key, ["actual", "predicted", "n"]
    )


def build_evaluation_writes(
    out: OutputFolder, confusion_counts: DataFrame, score_counts: DataFrame, key: str
) -> list[WriteTask]:
    """Return write tasks for classification reports, confusion matrices, statistics and ROC curves."""

    def make_task(
        name: str, transform: Callable[..., DataFrame], df: DataFrame
    ) -> WriteTask:
        return lambda: write_report(out, name, transform(df, [key]), key)

    return [
        make_task("roc_macro_curves", roc.macro_curves, score_counts),
        make_task("roc_class_curves", roc.class_curves, score_counts),
        make_task("roc_micro_curves", roc.micro_curves, score_counts),
        make_task(
            "class_statistics",
            confusion.class_statistics_with_margins,
            confusion_counts,
        ),
        make_task("overall_statistics", confusion.overall_statistics, confusion_counts),
        partial(
            write_confusion_matrices,
            out,
            confusion.densify_confusion_matrices(confusion_counts, [key]),
            key,
        ),
        *build_classification_writes(
            out, confusion.classification_report(confusion_counts, [key]), key
        ),
    ]


def write_importances(out: OutputFolder, importances: DataFrame) -> None:
    """Write each dataset's feature importances in descending order."""
    write_report(out, "feature_importance", importances, "dataset", "importance_rank")


def write_coefficients(out: OutputFolder, coefficients: DataFrame) -> None:
    """Write each dataset's coefficients with features as rows and classes as columns."""
    pivot_cols = ["feature_id", "label", "coefficient"]
    write_pivot_tables(
        out, "coefficients", coefficients, "dataset", pivot_cols, "feature"
    )
