"""Sparse sample-by-feature matrices in long format.

Every DataFrame has a ``dataset`` column, so the same job can process a single large matrix,
thousands of studies or the training folds of a cross-validation. Datasets are independent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxaforge.functions.arrays import (
    collect_sorted,
    to_dense_array,
    collect_sparse_row,
)
from taxaforge.functions.text import display_name
from taxaforge.operators.joins import LookupTable
from taxaforge.operators.ordering import number_rows
from taxaforge.workspace import prepare_workers, store

SAMPLE = ["dataset", "sample_id"]
CLASS = ["dataset", "label"]
FEATURE = ["dataset", "feature"]
CELL_COLUMNS = [*SAMPLE, "label", "feature", "abundance"]

ONLY_DATASET = "matrix"
SAMPLES_PER_SALT = 50_000

_SPARSE_ROW = "array<struct<index: int, value: double>>"


def cell_value() -> Column:
    """Return ``abundance`` with null and negative values replaced by 0."""
    return F.when(F.col("abundance") > 0, F.col("abundance")).otherwise(0.0)


def deduplicate_cells(raw_cells: DataFrame) -> DataFrame:
    """Return the distinct ``sample_id``, ``feature_id``, ``abundance`` rows, including zeros."""
    return raw_cells.select(
        "sample_id", "feature_id", cell_value().alias("abundance")
    ).distinct()


def clean_labels(labels: DataFrame) -> DataFrame:
    """Drop null labels and deduplicate the remaining sample-label pairs."""
    return (
        labels.where(F.col("label").isNotNull()).select("sample_id", "label").distinct()
    )


def align_labels(raw_cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join a single matrix's distinct cells to their labels; missing labels are null."""
    return (
        deduplicate_cells(raw_cells)
        .join(clean_labels(labels), "sample_id", "left")
        .withColumns({"dataset": F.lit(ONLY_DATASET), "feature": F.col("feature_id")})
        .select(*CELL_COLUMNS)
    )


def pack_labelled_samples(raw_cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Collect a single matrix's distinct positive cells into arrays, one row per labelled sample."""
    positive_cell = F.when(F.col("abundance") > 0, F.struct("feature_id", "abundance"))
    rows = raw_cells.groupBy("sample_id").agg(
        F.collect_set(positive_cell).alias("cells")
    )
    return rows.join(clean_labels(labels).hint("shuffle_hash"), "sample_id").select(
        F.lit(ONLY_DATASET).alias("dataset"),
        "sample_id",
        "label",
        F.col("cells.feature_id").alias("features"),
        F.col("cells.abundance").alias("abundances"),
    )


def unlabelled_samples(aligned: DataFrame) -> DataFrame:
    """Return the samples with a null label in the output of ``align_labels``."""
    return aligned.where(F.col("label").isNull()).select(*SAMPLE, "label").distinct()


@dataclass(frozen=True)
class LabelledMatrix:
    """Labelled ``samples`` and their positive ``cells``. A sample without cells is all zero.

    ``mentions`` optionally lists the source's features, including those that are never positive.
    ``packed`` optionally holds one row per sample with its cells as arrays, which lets many steps
    avoid shuffling the cells.
    """

    samples: DataFrame
    cells: DataFrame
    mentions: DataFrame | None = field(default=None, kw_only=True)
    packed: DataFrame | None = field(default=None, kw_only=True)

    @staticmethod
    def from_packed(
        packed: DataFrame, mentions: DataFrame | None = None
    ) -> LabelledMatrix:
        """Build a matrix from each labelled sample's ``features`` and positive ``abundances``."""
        cells = _explode_arrays(
            packed, features="feature", abundances="abundance"
        ).select(*CELL_COLUMNS)
        samples = packed.select(*SAMPLE, "label")
        return LabelledMatrix(samples, cells, mentions=mentions, packed=packed)

    @staticmethod
    def from_aligned(aligned: DataFrame) -> LabelledMatrix:
        """Build a matrix from the labelled rows in the output of ``align_labels``."""
        labelled = aligned.where(F.col("label").isNotNull())
        samples = labelled.select(*SAMPLE, "label").distinct()
        return LabelledMatrix(
            samples, labelled.where(F.col("abundance") > 0), mentions=labelled
        )

    def listed_features(self) -> DataFrame:
        """Return the distinct features of each dataset."""
        return (
            (self.cells if self.mentions is None else self.mentions)
            .select(*FEATURE)
            .distinct()
        )

    def sizes(self, stage: str) -> DataFrame:
        """Return each dataset's ``n_samples`` and ``n_features``, tagged with ``stage``."""
        n_samples = self.samples.groupBy("dataset").agg(F.count("*").alias("n_samples"))
        n_features = (
            self.listed_features()
            .groupBy("dataset")
            .agg(F.count("*").alias("n_features"))
        )
        return n_samples.join(n_features, "dataset").select(
            F.lit(stage).alias("stage"), "*"
        )

    def class_sizes(self) -> DataFrame:
        """Return each label's ``class_size``, including all-zero samples."""
        return self.samples.groupBy(*CLASS).agg(F.count("*").alias("class_size"))

    @cached_property
    def classes(self) -> LookupTable:
        """Each label's ``class_size`` and ``label_code``, and the dataset's ``n_samples``."""
        window = Window.partitionBy("dataset")
        class_stats = self.class_sizes().select(
            "*",
            (F.row_number().over(window.orderBy("label")) - 1).alias("label_code"),
            F.sum("class_size").over(window).alias("n_samples"),
            F.count("*").over(window).alias("n_classes"),
            (
                F.min("class_size").over(window) == F.max("class_size").over(window)
            ).alias("balanced"),
        )
        return LookupTable(class_stats, CLASS)

    def keep_features(
        self, kept: DataFrame, order_by: str = "feature"
    ) -> SelectedMatrix:
        """Select the ``kept`` features, indexed in ``order_by`` order, and drop all-zero samples."""
        window = Window.partitionBy("dataset")
        indexed_features = kept.select(
            *FEATURE,
            (F.row_number().over(window.orderBy(order_by)) - 1).alias("column_no"),
            F.count("*").over(window).cast("int").alias("width"),
        )
        features = LookupTable(indexed_features, FEATURE)
        if self.packed is None:
            cells = features.onto(self.cells.select(*CELL_COLUMNS))
            return SelectedMatrix(
                cells.select(*SAMPLE, "label").distinct(), cells, features
            )
        return _matrix_from_packed_rows(
            _filter_packed_features(self.packed, features.frame), features
        )


@dataclass(frozen=True)
class SelectedMatrix(LabelledMatrix):
    """A matrix narrow enough for dense rows. Features and cells have ``column_no``, ``width``."""

    features: LookupTable

    def pack(self) -> SelectedMatrix:
        """Materialise the matrix with one row per sample, for callers that read it repeatedly."""
        if self.packed is not None:
            return self
        row = collect_sparse_row("column_no", "abundance").alias("row")
        rows = self.cells.groupBy("sample_id", *CLASS, "width").agg(row)
        packed = _attach_selected_features(rows, self.features.frame).select(
            *SAMPLE,
            "label",
            F.transform("row.index", lambda idx: F.get("kept", idx)).alias("features"),
            F.col("row.value").alias("abundances"),
            F.col("row.index").alias("column_nos"),
            "width",
        )
        return _matrix_from_packed_rows(packed, self.features)

    def sparse_rows(self) -> DataFrame:
        """Return each sample's sparse ``row`` and its dense length, ``width``."""
        if self.packed is not None:
            row = F.arrays_zip("column_nos", "abundances").cast(_SPARSE_ROW)
            return self.packed.select(*SAMPLE, row.alias("row"), "width")
        row = collect_sparse_row("column_no", "abundance").alias("row")
        return self.cells.groupBy(*SAMPLE).agg(row, F.max("width").alias("width"))

    def vectors(self) -> DataFrame:
        """Return each sample's dense feature vector as ``values``."""
        values = to_dense_array(F.col("row"), F.col("width"))
        return self.sparse_rows().select(*SAMPLE, values.alias("values"))

    def vectors_of(self, samples: DataFrame) -> DataFrame:
        """Add dense ``values`` to ``samples``, zero-filled for those dropped from the matrix."""
        return _attach_dense_values(
            self.features, samples, self.sparse_rows().drop("width")
        )

    def examples(self) -> DataFrame:
        """Return ``vectors`` with labels and the within-class positions used to assign folds.

        Positions are computed from the ids alone, and rows are densified only after the join. Both
        sides scale with the sample count, so neither is broadcast, regardless of its file size.
        """
        matrix = self.pack()
        positions = add_class_positions(matrix.samples).hint("shuffle_hash")
        rows = positions.join(matrix.sparse_rows(), SAMPLE)
        values = to_dense_array(F.col("row"), F.col("width"))
        return rows.withColumn("values", values).drop("row", "width")


def _matrix_from_packed_rows(rows: DataFrame, features: LookupTable) -> SelectedMatrix:
    packed = store(rows)
    cells = _explode_arrays(
        packed, features="feature", abundances="abundance", column_nos="column_no"
    )
    cells = cells.select(
        *FEATURE, "sample_id", "label", "abundance", "column_no", "width"
    )
    return SelectedMatrix(
        packed.select(*SAMPLE, "label"), cells, features, packed=packed
    )


def _explode_arrays(packed: DataFrame, **aliases: str) -> DataFrame:
    """Zip and explode array columns; ``aliases`` maps each array to its output column name."""
    elements = F.inline(F.arrays_zip(*aliases)).alias(*aliases.values())
    return packed.select(*packed.drop(*aliases).columns, elements)


def _filter_packed_features(packed: DataFrame, features: DataFrame) -> DataFrame:
    """Filter each sample's cells to the indexed ``features`` in column order; drop empty samples."""
    prepare_workers(packed.sparkSession)
    rows = packed.select(*SAMPLE, "label", "features", "abundances")
    schema = f"{rows.schema.toNullable().toDDL()}, column_nos array<int>, width int"
    return _attach_selected_features(rows, features).mapInArrow(
        _filter_batch_features, schema
    )


def _attach_selected_features(samples: DataFrame, features: DataFrame) -> DataFrame:
    """Add a ``kept`` array holding the dataset's indexed ``features`` in column order."""
    feature_lists = features.groupBy("dataset").agg(
        collect_sorted("feature", "column_no").alias("kept")
    )
    return LookupTable(feature_lists, ["dataset"]).onto(
        samples, rows_per_salt=SAMPLES_PER_SALT
    )


def _filter_batch_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (raw_batch.sort_by("dataset") for raw_batch in batches):
        run_ends = pc.run_end_encode(batch["dataset"]).run_ends.to_pylist()
        if filtered_batches := [
            _cut_samples(batch[start:end]) for start, end in pairwise([0, *run_ends])
        ]:
            yield from pa.Table.from_batches(
                filtered_batches
            ).combine_chunks().to_batches()


def _cut_samples(samples: pa.RecordBatch) -> pa.RecordBatch:
    cells = {name: samples[name].flatten() for name in ("features", "abundances")}
    selected_features = samples["kept"][0].values
    cells["column_nos"] = pc.index_in(
        cells["features"], selected_features, skip_nulls=True
    ).fill_null(-1)
    col_idx = cells["column_nos"].to_numpy()
    row_idx = np.arange(len(samples)).repeat(
        samples["features"].value_lengths().to_numpy()
    )
    match_idx = np.flatnonzero(col_idx >= 0)
    match_idx = match_idx[
        np.argsort(
            row_idx[match_idx] * len(selected_features) + col_idx[match_idx],
            stable=True,
        )
    ]
    nonempty_rows, lengths = np.unique(row_idx[match_idx], return_counts=True)
    offsets = np.append(0, lengths.cumsum()).astype("int32")
    return pa.record_batch(
        {name: samples[name].take(nonempty_rows) for name in (*SAMPLE, "label")}
        | {
            name: pa.ListArray.from_arrays(offsets, values.take(match_idx))
            for name, values in cells.items()
        }
        | {"width": np.full(len(nonempty_rows), len(selected_features), "int32")}
    )


def add_class_positions(samples: DataFrame) -> DataFrame:
    """Add each sample's zero-based ``position`` in its class, ordered by id, and ``class_size``."""
    return number_rows(samples, CLASS, "sample_id", "position", "class_size")


def assemble_dense_vectors(
    features: LookupTable, samples: DataFrame, cells: DataFrame
) -> DataFrame:
    """Add dense ``values`` over the indexed ``features`` to ``samples``, keeping all-zero ones."""
    rows = (
        features.onto(cells.select(*SAMPLE, "feature", "abundance"))
        .groupBy(*SAMPLE)
        .agg(collect_sparse_row("column_no", "abundance").alias("row"))
    )
    return _attach_dense_values(features, samples, rows)


def _attach_dense_values(
    features: LookupTable, samples: DataFrame, rows: DataFrame
) -> DataFrame:
    widths = LookupTable(
        features.frame.select("dataset", "width").distinct(), ["dataset"]
    )
    values = to_dense_array(F.col("row"), F.coalesce("width", F.lit(0)))
    with_rows = widths.onto(samples.join(rows, SAMPLE, "left"), "left")
    return with_rows.select(*samples.columns, values.alias("values"))


def encode_labels(matrix: LabelledMatrix) -> DataFrame:
    """Return each sample's label code, display name, one-hot ``indicators`` and class size."""
    codes = F.sequence(F.lit(0), F.col("n_classes") - 1)
    one_hot = F.transform(codes, lambda code: (code == F.col("label_code")).cast("int"))
    return matrix.classes.onto(matrix.samples).select(
        *SAMPLE,
        "label",
        "label_code",
        display_name("label").alias("display_name"),
        one_hot.alias("indicators"),
        "class_size",
        "balanced",
    )


def decode_labels(encoded: DataFrame, matrix: LabelledMatrix) -> DataFrame:
    """Add each row's ``label`` by joining on ``dataset`` and ``label_code``."""
    label_mapping = matrix.classes.frame.select("dataset", "label_code", "label")
    return LookupTable(label_mapping, ["dataset", "label_code"]).onto(encoded, "left")
