"""Vectors of whole numbers: made from floating-point ones by a stated rule, and multiplied exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_vector(column: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` for each component; null for vectors that are null or hold a null or non-finite component."""
    vector = F.col(column).cast("array<double>") if isinstance(column, str) else column.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x)))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of a list column as rows; all must have ``dimensions`` components."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, both whole numbers.

    Floating point is faster and exact while every sum fits its 53 bits; beyond, 64-bit integers are used.
    """
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T
