"""Embedding column validation and executor-side conversion between Arrow and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_validation_error(vector_col: str, dimension: int) -> Column:
    """Return an error code for a null, wrong-dimension, non-finite or zero vector, or null if it is valid."""
    # ``array_contains`` is false only if the array contains neither the value nor a null.
    return F.expr(
        f"""
        CASE WHEN {vector_col} IS NULL THEN 'no_vector'
             WHEN size({vector_col}) != {dimension} THEN 'wrong_dimension'
             WHEN array_contains({vector_col}, float('-inf')) IS NOT FALSE THEN 'not_finite'
             WHEN NOT array_max({vector_col}) < float('inf') THEN 'not_finite'
             WHEN {vector_col}[0] = 0 AND array_min({vector_col}) = 0 AND array_max({vector_col}) = 0 THEN 'zero_vector' END"""
    )


def is_usable(vector_col: str, dimension: int) -> Column:
    """Check whether the vector has exactly ``dimension`` finite values, not all zero."""
    return vector_validation_error(vector_col, dimension).isNull()


def from_bytes(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize equal-length Arrow binary values into matrix rows."""
    flat_values = np.frombuffer(b"".join(values.to_pylist()), dtype)
    return flat_values.reshape(len(values), len(flat_values) // max(len(values), 1))


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize matrix rows to an Arrow binary array."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors of equal dimension (Arrow lists or :func:`pack_vector` output) to matrix rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not pa.types.is_nested(vectors.type):
        return from_bytes(vectors, np.float32).astype(dtype)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, pa.array(matrix.ravel())
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row of ``matrix``, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to L2-normalized float64 rows, whose dot products are cosine similarities."""
    return normalize_rows(to_matrix(vectors))


def pack_vector(vector: Column | str) -> Column:
    """Serialize a valid vector as float32 bytes.

    Spark transfers arrays to Parquet or Python element by element, but copies binary values in bulk. Packing is
    therefore worthwhile for vectors that are read repeatedly.
    """

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return to_bytes(to_matrix(vectors, np.float32))

    return pack(vector)


def unpack_vector(vector: Column | str) -> Column:
    """Deserialize :func:`pack_vector` output into a float array."""

    @F.arrow_udf("array<float>")
    def unpack(vectors: pa.Array) -> pa.Array:
        return to_lists(to_matrix(vectors, np.float32))

    return unpack(vector)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute the cosine similarity of two valid vectors of equal dimension."""

    @F.arrow_udf("double")
    def row_cosines(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("ij,ij->i", directions(left_vectors), directions(right_vectors))
        )

    return row_cosines(left, right)
