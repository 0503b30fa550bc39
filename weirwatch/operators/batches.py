"""Vectorized conversion between Arrow list columns and NumPy matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a vector column to a matrix of doubles. Raises ``ValueError`` on nulls or a width mismatch."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten()
    if vectors.null_count or values.null_count:
        raise ValueError(
            "a model cannot take null vectors or values; clean the input first"
        )
    widths = np.diff(vectors.offsets.to_numpy())
    if (widths != width).any():
        raise ValueError(
            f"the model takes {width} values per row, but got {widths[widths != width][0]}"
        )
    return values.to_numpy().astype(np.float64, copy=False).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def find_run_starts(*columns: pa.Array) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0. Nulls compare equal."""
    is_run_start = np.zeros(len(columns[0]), bool)
    for column in columns:
        is_run_start |= (
            np.diff(
                column.dictionary_encode(null_encoding="encode").indices.to_numpy(),
                prepend=-1,
            )
            != 0
        )
    return np.flatnonzero(is_run_start)
