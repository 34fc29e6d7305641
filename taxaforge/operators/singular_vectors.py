"""Compute the top right singular vectors of an arbitrarily large sparse matrix (block Lanczos).

The matrix is a DataFrame of ``sample_id`` and sparse ``row``. A block of vectors is a DataFrame of
``column_no`` and ``values``, with one array element per vector. The solver works on the R factor of
that block, which preserves norms and inner products but whose size does not depend on the number
of matrix columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.arrow import to_lists, to_matrix
from taxaforge.functions.numeric import hash_uniform
from taxaforge.operators.joins import LookupTable
from taxaforge.workspace import checkpoint, ship_package

N_OVERSAMPLES = 14
MAX_PASSES = 40
# The Krylov basis is restarted before it exceeds this many blocks of vectors.
MAX_BASIS_BLOCKS = 6
TOLERANCE = 2e-5
# Each QR task factorises about this many rows per vector.
FAN_IN = 64

_DIRECTIONS_SCHEMA = "column_no long, values array<double>"
_LINEAR_DEPENDENCE_TOLERANCE = 1e-6


def compute_top_singular_vectors(
    rows: DataFrame, n_columns: int, k: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the ``k`` largest singular values and their right singular vectors.

    Signs are chosen so that each vector's largest-magnitude entry is positive. Each of the
    ``n_columns`` columns must occur in at least one row. The matrix stays sparse and its Gram
    matrix is never materialised; each pass multiplies it implicitly by a block of vectors.
    """
    ship_package(rows.sparkSession)
    block_size = min(n_columns, k + N_OVERSAMPLES)
    initial_block = F.array(
        *[hash_uniform("id", F.lit(i)) - 0.5 for i in range(block_size)]
    )
    # ``values`` holds the retained basis, its images under the Gram matrix, and the new vectors.
    vectors = (
        rows.sparkSession.range(n_columns)
        .select("id", initial_block)
        .toDF("column_no", "values")
    )
    n_retained, n_new = 0, block_size
    for _ in range(MAX_PASSES):
        vectors = checkpoint(_extend_krylov_basis(rows, vectors, n_new))
        segment_sizes = [n_retained, n_retained, n_new, n_new]
        r_factor = _compute_r_factor(vectors, n_columns, sum(segment_sizes))
        # From here on, each vector is represented by its weights over those in ``vectors``.
        is_image = np.repeat([False, True, False, True], segment_sizes)
        basis, images = (
            np.eye(sum(segment_sizes))[:, mask] for mask in (~is_image, is_image)
        )
        ortho_weights = _compute_orthonormal_weights(
            r_factor @ basis, _LINEAR_DEPENDENCE_TOLERANCE
        )
        eigenvalues, rotation = np.linalg.eigh(
            (r_factor @ basis @ ortho_weights).T @ (r_factor @ images @ ortho_weights)
        )
        top_indices = np.argsort(-eigenvalues)[: (MAX_BASIS_BLOCKS - 1) * block_size]
        eigenvalues = np.maximum(eigenvalues[top_indices], 0)
        rotation = ortho_weights @ rotation[:, top_indices]
        basis = basis @ rotation
        images = images @ rotation

        residuals = (images - basis * eigenvalues)[:, :block_size]
        noise_floor = 1e-12 * eigenvalues[0]
        residual_norms = np.linalg.norm(r_factor @ residuals[:, :k], axis=0)
        if (residual_norms <= TOLERANCE * eigenvalues[:k] + noise_floor).all():
            signs = _compute_direction_signs(_combine_directions(vectors, basis[:, :k]))
            return np.sqrt(eigenvalues[:k]), _combine_directions(
                vectors, basis[:, :k] * signs
            )
        new_block = residuals @ _compute_orthonormal_weights(
            r_factor @ residuals, noise_floor / 2
        )
        vectors = _combine_directions(vectors, np.hstack([basis, images, new_block]))
        n_retained = basis.shape[1]
        n_new = new_block.shape[1]
    raise ArithmeticError(f"the singular vectors did not settle in {MAX_PASSES} scans")


def project(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Project each row onto ``vectors``, returning ``sample_id`` and the projected ``values``."""
    lookup = LookupTable(vectors, ["column_no"])
    if not lookup.is_small:
        return _sum_weighted_vectors(lookup.onto(_explode_cells(rows)), "sample_id")
    dense = _collect_matrix(lookup)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_lists(
                _sparse_dense_matmul(*_batch_to_coo(batch), dense, len(batch))
            )
            yield pa.record_batch({"sample_id": batch["sample_id"], "values": values})

    return rows.mapInArrow(project_batches, "sample_id string, values array<double>")


def _extend_krylov_basis(rows: DataFrame, vectors: DataFrame, n_new: int) -> DataFrame:
    new_block = vectors.withColumn("values", F.slice("values", -n_new, n_new))
    joined = vectors.join(
        _multiply_by_gram(rows, new_block).toDF("column_no", "images"), "column_no"
    )
    return joined.select("column_no", F.concat("values", "images").alias("values"))


def _multiply_by_gram(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute ``A.T @ (A @ vectors)``, without shuffling the rows if ``vectors`` is small."""
    lookup = LookupTable(vectors, ["column_no"])
    if not lookup.is_small:
        projected = _sum_weighted_vectors(
            lookup.onto(_explode_cells(rows)), "sample_id"
        )
        return _sum_weighted_vectors(
            _explode_cells(rows.join(projected, "sample_id")), "column_no"
        )
    dense = _collect_matrix(lookup)

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dense.shape)
        seen = np.zeros(len(dense), bool)
        for batch in batches:
            row_indices, column_indices, values = _batch_to_coo(batch)
            projected = _sparse_dense_matmul(
                row_indices, column_indices, values, dense, len(batch)
            )
            total += _sparse_dense_matmul(
                column_indices, row_indices, values, projected, len(total)
            )
            seen[column_indices] = True
        yield pa.record_batch(
            {"column_no": np.flatnonzero(seen), "values": to_lists(total[seen])}
        )

    partial_products = rows.select("row").mapInArrow(
        compute_partial_product, _DIRECTIONS_SCHEMA
    )
    return partial_products.groupBy("column_no").agg(_sum_vectors(F.col("values")))


def _explode_cells(rows: DataFrame) -> DataFrame:
    """Explode sparse rows into ``column_no`` and ``value``; an empty row yields a single zero."""
    cells = rows.select("*", F.inline_outer("row").alias("column_no", "value"))
    return cells.drop("row").fillna(0, ["column_no", "value"])


def _sum_vectors(values: Column) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(values))).alias("values")


def _sum_weighted_vectors(cells: DataFrame, key: str) -> DataFrame:
    terms = cells.select(
        key, F.transform("values", lambda x: x * F.col("value")).alias("term")
    )
    return terms.groupBy(key).agg(_sum_vectors(F.col("term")))


def _collect_matrix(lookup: LookupTable) -> np.ndarray:
    return to_matrix(lookup.frame.toArrow().sort_by("column_no")["values"])


def _batch_to_coo(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of sparse rows to COO format: row indices, column indices and values."""
    column_indices, values = batch["row"].flatten().flatten()
    row_indices = np.arange(len(batch)).repeat(batch["row"].value_lengths().to_numpy())
    return row_indices, column_indices.to_numpy(), values.to_numpy()


def _sparse_dense_matmul(
    row_indices: np.ndarray,
    column_indices: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(row_indices, values * vector[column_indices], n_rows)
            for vector in dense.T
        ]
    )


def _combine_directions(vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return one linear combination of ``vectors`` per column of ``weights``."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = to_lists(to_matrix(batch["values"]) @ weights)
            yield pa.record_batch({"column_no": batch["column_no"], "values": values})

    return vectors.mapInArrow(multiply_batches, _DIRECTIONS_SCHEMA)


def _compute_r_factor(vectors: DataFrame, n_rows: int, n_vectors: int) -> np.ndarray:
    """Compute the R factor with a tall-and-skinny QR decomposition (TSQR).

    Each task factorises its partition, and the stacked R factors are then factorised in turn.
    """

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.empty((0, n_vectors))
        for batch in filter(len, batches):
            r_factor = np.linalg.qr(
                np.vstack([r_factor, to_matrix(batch["values"])]), mode="r"
            )
        yield pa.record_batch({"values": to_lists(r_factor)})

    stacked = vectors.select("values")
    while (n_tasks := math.ceil(n_rows / (FAN_IN * n_vectors))) > 1:
        stacked = stacked.repartition(n_tasks).mapInArrow(
            factorise_partition, "values array<double>"
        )
        n_rows = n_tasks * n_vectors
    return np.linalg.qr(to_matrix(stacked.toArrow()["values"]), mode="r")


def _compute_orthonormal_weights(matrix: np.ndarray, cutoff: float) -> np.ndarray:
    """Return weights that orthonormalise the columns, dropping singular values <= ``cutoff``."""
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    return vt[singular_values > cutoff].T / singular_values[singular_values > cutoff]


def _compute_direction_signs(vectors: DataFrame) -> np.ndarray:
    """Return the sign of each vector's largest-magnitude entry, breaking ties by lowest index."""
    entries = vectors.select(
        "column_no", F.posexplode("values").alias("place", "value")
    )
    sort_key = F.struct(F.round(F.abs("value"), 10), -F.col("column_no"))
    largest_entries = entries.groupBy("place").agg(F.max_by("value", sort_key))
    return np.sign([value for _, value in sorted(largest_entries.collect())])
