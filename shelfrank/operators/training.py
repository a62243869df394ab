"""Shared model training utilities: initial vector sampling and distributed matrix aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.matrices import scatter_add_rows, row_slices
from shelfrank.functions.vectors import directions, to_lists, to_matrix

_MATRIX_ROWS = "row_no bigint, numbers array<double>"
_ROWS_PER_CALL = 2048


def uniform_hash(column: str) -> Column:
    """Hash ``column`` to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(column) / 2.0**64 + 0.5


def sample_unit_vectors(vectors: DataFrame, n_samples: int) -> np.ndarray:
    """Sample and normalize up to ``n_samples`` distinct ``embedding`` values to initialize training.

    Identical vectors share a hash, so heavily duplicated vectors don't dominate the sample.
    """
    hashed = vectors.select("embedding", uniform_hash("embedding").alias("lot"))
    n_distinct = hashed.agg(F.approx_count_distinct("lot")).first()[0]
    sample = (
        hashed.filter(F.col("lot") * n_distinct < 2 * n_samples + 64)
        .dropDuplicates(["lot"])
        .orderBy("lot")
        .limit(n_samples)
    )
    return directions(sample.toArrow()["embedding"]).astype(np.float32)


def _nonzero_row_batches(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    for chunk in row_slices(len(nonzero_rows), matrix.shape[1]):
        rows = nonzero_rows[chunk]
        yield pa.record_batch({"row_no": rows, "numbers": to_lists(matrix[rows])})


def _sum_row_group(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        to_matrix(batch["numbers"]).sum(axis=0, keepdims=True) for batch in batches
    )
    yield pa.record_batch({"row_no": [key[0].as_py()], "numbers": to_lists(total)})


def _sum_batches(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    totals = np.zeros(shape)
    for batch in batches:
        scatter_add_rows(
            totals, batch["row_no"].to_numpy(), to_matrix(batch["numbers"])
        )
    return totals


def aggregate_matrix(
    df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialized matrix by calling ``accumulate(matrix, batch)`` on every batch.

    Each task computes a partial matrix. The partials are shuffled and summed by row index, so no worker holds
    multiple matrices and the driver collects only one, regardless of the number of tasks.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CALL):
                accumulate(totals, batch.slice(start, _ROWS_PER_CALL))
        return _nonzero_row_batches(totals)

    summed = (
        df.mapInArrow(aggregate_partition, _MATRIX_ROWS)
        .groupBy("row_no")
        .applyInArrow(_sum_row_group, _MATRIX_ROWS)
    )
    return _sum_batches(summed.toArrow().to_batches(), shape)
