"""Helpers for passing numeric columns to NumPy in Arrow batches."""

import functools
import math
import operator
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope.runtime import ship_package


def to_vector(cols: Sequence[str]) -> Column:
    """Combine ``cols`` into a single array of doubles."""
    return F.array(*cols).cast("array<double>")


def is_complete(cols: Sequence[str]) -> Column:
    """Check whether all of ``cols`` are finite. A null input makes the result null unless another check fails."""
    return functools.reduce(
        operator.and_, [F.abs(col_name) < math.inf for col_name in cols]
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a :func:`to_vector` column to a matrix with one row per vector. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def sample_distinct_vectors(
    df: DataFrame, cols: Sequence[str], sample_size: int, approx_distinct: int
) -> np.ndarray:
    """Sample up to ``sample_size`` of the roughly ``approx_distinct`` distinct rows by hash, as a matrix."""
    row_hash = F.xxhash64(*cols)
    max_hash = min(int((2 * sample_size / approx_distinct - 0.5) * 2**64), 2**63 - 1)
    sample_df = (
        df.select(*cols)
        .filter(row_hash <= max_hash)
        .distinct()
        .orderBy(row_hash)
        .limit(sample_size)
    )
    return np.column_stack(
        [column.to_numpy() for column in sample_df.toArrow().columns]
    ).astype(float)


def apply_to_vectors(
    func: Callable[[np.ndarray], np.ndarray],
    cols: Sequence[str],
    return_type: str = "double",
) -> Column:
    """Apply ``func`` as an Arrow UDF to a matrix built from ``cols``.

    Only rows whose values are all finite are passed to ``func``; the other rows get null.
    ``return_type`` is ``double`` or ``long``.
    """
    ship_package(SparkSession.active())
    dim = len(cols)
    dtype = {"double": np.float64, "long": np.int64}[return_type]

    def apply_batch(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, dim)
        finite_mask = np.isfinite(matrix).all(axis=1)
        result = np.zeros(len(matrix), dtype)
        if finite_mask.any():
            result[finite_mask] = func(matrix[finite_mask])
        return pa.array(result, mask=~finite_mask)

    return F.arrow_udf(apply_batch, return_type)(to_vector(cols))
