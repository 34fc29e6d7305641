"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    flat = np.asarray(pc.list_flatten(lists))
    return flat.reshape(len(lists), len(flat) // max(len(lists), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype="int32") * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
