"""Conversions between Arrow columns of equal-length arrays and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to a matrix with one row per array. The column must be non-empty and have no null arrays."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
