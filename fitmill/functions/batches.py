"""Helpers for processing Arrow batches with NumPy on executors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def stack_columns(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given scalar columns into a 2-D array."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point (row) to each center (column).

    Summing the squared differences directly preserves exact ties.
    """
    distances = np.zeros((len(centers), len(points)))
    for point_coords, center_coords in zip(
        np.ascontiguousarray(points.T), centers.T, strict=True
    ):
        diffs = point_coords - center_coords[:, None]
        distances += np.square(diffs, out=diffs)
    return distances.T
