"""Helpers for converting batches of fixed-length vectors between Arrow and NumPy inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def pack_rows(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Serialise ``values`` to an Arrow binary array, with one entry per row or per segment of ``lengths`` rows."""
    ends = np.arange(1, len(values) + 1) if lengths is None else np.cumsum(lengths)
    offsets = (np.append(0, ends) * values[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(ends),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """Deserialise a column produced by :func:`pack_rows` into one flat array."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    column = packed.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end] if end > start else b"", dtype)


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray | pa.Array],
    vectors: Column | str,
    return_type: str,
) -> Column:
    """Apply a NumPy function to batches of vectors. ``func`` must return one scalar or one list per vector."""

    def apply(batch: pa.Array) -> pa.Array:
        result = func(to_matrix(batch))
        if isinstance(result, pa.Array):
            return result
        if result.ndim == 1:
            return pa.array(result)
        return to_lists(result.ravel(), np.full(len(result), result.shape[1]))

    return arrow_udf(apply, return_type)(vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    aug_left = np.column_stack(
        [-2 * left, np.square(left).sum(axis=1), np.ones(len(left))]
    )
    aug_right = np.column_stack(
        [right, np.ones(len(right)), np.square(right).sum(axis=1)]
    )
    result = aug_left @ aug_right.T
    return np.abs(result, out=result)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def log_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Compute the log loss of ``sigmoid(margin)`` against a 0/1 label without overflow."""
    return np.maximum(margin, 0) - label * margin + np.log1p(np.exp(-np.abs(margin)))
