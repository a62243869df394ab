"""Executor-side matrix operations, chunked to bound memory usage."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.schema import SCORE_DECIMALS

# Approximate limit on the scores a task holds at once, small enough to fit in the CPU cache.
MAX_SCORES_PER_CHUNK = 1 << 18


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with its non-zero entries sorted by ``row``."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split a score matrix into chunks of at most :data:`MAX_SCORES_PER_CHUNK` values."""
    step = max(1, MAX_SCORES_PER_CHUNK // max(n_columns, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def group_indices_by_value(
    values: pa.Array | pa.ChunkedArray | np.ndarray,
) -> dict[object, np.ndarray]:
    """Map each distinct value to its row indices, in ascending order."""
    distinct = pc.unique(values)
    codes = pc.index_in(values, distinct).to_numpy()
    index_groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    return dict(zip(distinct.to_pylist(), index_groups[:-1], strict=True))


def scatter_add_rows(
    totals: np.ndarray, target_indices: np.ndarray, rows: np.ndarray
) -> None:
    """Add each ``rows[i]`` to ``totals[target_indices[i]]`` in place."""
    for target_index, row_indices in group_indices_by_value(target_indices).items():
        totals[target_index] += rows[row_indices].sum(axis=0, dtype=totals.dtype)


def sparse_matmul(
    left: SparseMatrix, right: SparseMatrix, n_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``left @ right`` as chunks of (row indices, dense rows), skipping rows with no matching entries."""
    # Each left entry matches a contiguous range of right entries.
    starts = np.searchsorted(right.row, left.column)
    match_counts = np.searchsorted(right.row, left.column, side="right") - starts
    matched_indices = np.flatnonzero(match_counts)

    # A row's cost is its number of products plus the output width. Chunk by cumulative cost without splitting rows.
    _, row_by_entry = np.unique(left.row[matched_indices], return_inverse=True)
    chunk_by_row = (
        np.cumsum(np.bincount(row_by_entry, match_counts[matched_indices]) + n_columns)
        // MAX_SCORES_PER_CHUNK
    )
    for chunk in group_indices_by_value(chunk_by_row[row_by_entry]).values():
        left_indices = matched_indices[chunk]
        rows, local_rows = np.unique(left.row[left_indices], return_inverse=True)
        counts = match_counts[left_indices]
        right_indices = np.arange(counts.sum()) + np.repeat(
            starts[left_indices] - np.cumsum(counts) + counts, counts
        )
        flat_indices = (
            np.repeat(local_rows * n_columns, counts) + right.column[right_indices]
        )
        products = (
            np.repeat(left.value[left_indices], counts) * right.value[right_indices]
        )
        yield rows, np.bincount(flat_indices, products, len(rows) * n_columns).reshape(
            len(rows), n_columns
        )


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores to the integer values used for ranking."""
    scaled = scores * 10.0**SCORE_DECIMALS
    return np.rint(scaled, out=scaled)


def top_k_columns(scores: np.ndarray, id_order: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices by rounded score. As in hit ranking, ties go to the lower ``id_order``."""
    n_columns = scores.shape[1]
    sort_keys = quantize_scores(scores)
    sort_keys *= n_columns
    # Rank ids within these columns only, so the tie-breaker is always smaller than one score increment.
    sort_keys -= id_order.argsort().argsort()
    top_k_start = max(n_columns - k, 0)
    return np.argpartition(sort_keys, top_k_start, axis=1)[:, top_k_start:]
