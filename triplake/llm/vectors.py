"""Helpers for tables of vectors: which rows can be compared, and their matrix form."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

#: SQL test for a vector that has a direction: not null, all parts finite, not all zero.
HAS_DIRECTION = (
    "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    " and exists(embedding, x -> x <> 0)"
)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a double matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest part first keeps the squares finite."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


@functools.lru_cache(4)
def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(20).standard_normal((width, width)))[0]
