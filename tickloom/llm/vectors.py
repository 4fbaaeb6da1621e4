"""Vector validation and conversion between Arrow list arrays and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, forall, size


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite values."""
    return (size(vector) > 0) & forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )


def infer_dimension(df: DataFrame, vector: Column, *aggregates: Column) -> Row | None:
    """Return the most common dimension (``width``) of valid vectors, with its count (``rows``) and ``aggregates``.

    Ties resolve to the larger dimension.
    """
    by_dimension = df.filter(is_valid_vector(vector)).groupBy(
        size(vector).alias("width")
    )
    return (
        by_dimension.agg(count("*").alias("rows"), *aggregates)
        .orderBy(desc("rows"), desc("width"))
        .first()
    )


def to_valid_matrix(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the valid vectors of length ``dimension``, and those vectors as a float64 matrix."""
    indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(-1).to_numpy() == (dimension or -2)
    )
    values = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(float).reshape(len(indices), dimension)
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def matrix_to_vectors(
    matrix: np.ndarray, indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Return ``num_rows`` vectors, with the rows of ``matrix`` at the ascending ``indices`` and nulls elsewhere."""
    is_valid = np.zeros(num_rows, bool)
    is_valid[indices] = True
    offsets = np.append(0, np.cumsum(is_valid) * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~is_valid))
