"""Select the index cells to probe for each query."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.centroids import iter_centroid_scores, quantize_vectors
from shelfrank.functions.matrices import row_slices, group_indices_by_value
from shelfrank.functions.vectors import directions, to_lists, to_matrix, normalize_rows
from shelfrank.operators.cells import CellPartitioner

_EXTENTS_SCHEMA = "cell int, low array<float>, high array<float>"


def _compute_cell_extents(
    cell_ids: pa.Array, low: np.ndarray, high: np.ndarray
) -> pa.RecordBatch:
    rows_by_cell = group_indices_by_value(cell_ids)
    return pa.record_batch(
        {
            "cell": pa.array(list(rows_by_cell), pa.int32()),
            "low": to_lists(
                np.float32([low[rows].min(axis=0) for rows in rows_by_cell.values()])
            ),
            "high": to_lists(
                np.float32([high[rows].max(axis=0) for rows in rows_by_cell.values()])
            ),
        }
    )


def merge_extents(extents: DataFrame) -> DataFrame:
    """Merge ``extents`` into a single bounding box per ``cell``."""

    def merge(group: pa.Table) -> pa.Table:
        return pa.table(
            _compute_cell_extents(
                group["cell"],
                to_matrix(group["low"], np.float32),
                to_matrix(group["high"], np.float32),
            )
        )

    return extents.groupBy("cell").applyInArrow(merge, _EXTENTS_SCHEMA)


def cell_extents(records: DataFrame) -> DataFrame:
    """Compute the per-dimension ``low`` and ``high`` bounds of the normalized embeddings in each ``cell``."""

    def compute_partial_extents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = directions(batch["embedding"])
            yield _compute_cell_extents(batch["cell"], unit_vectors, unit_vectors)

    return merge_extents(
        records.select("cell", "embedding")
        .sortWithinPartitions("cell")
        .mapInArrow(compute_partial_extents, _EXTENTS_SCHEMA)
    )


@dataclass(frozen=True)
class Router:
    """Routes queries to non-empty cells.

    Attributes:
        numbers: IDs of the non-empty cells.
        sizes: Record count of each cell.
        centres: Centroid of each cell.
        reach: Squared per-dimension distances from each centroid to its cell's upper bounds, followed by those to
            its lower bounds. ``None`` if extents are unavailable.
    """

    numbers: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    reach: np.ndarray | None = None

    @classmethod
    def of(
        cls, partitioner: CellPartitioner, sizes: np.ndarray, extents: pa.Table | None
    ) -> Router:
        """Build a router from cell ``sizes``. If given, ``extents`` must have one row per non-empty cell."""
        cell_ids = np.flatnonzero(sizes).astype(np.int32)
        centroids = partitioner.centroids[cell_ids]
        anchors = partitioner.anchors[cell_ids]
        if extents is None or not len(cell_ids):
            return cls(
                cell_ids,
                sizes[cell_ids],
                np.where(
                    centroids.any(axis=1)[:, None], normalize_rows(centroids), anchors
                ),
            )
        extents = extents.sort_by("cell")
        extents = extents.take(np.searchsorted(extents["cell"], cell_ids))
        high, low = (to_matrix(extents[bound], np.float32) for bound in ("high", "low"))
        return cls(
            cell_ids,
            sizes[cell_ids],
            centroids,
            quantize_vectors(np.hstack([high - centroids, centroids - low])) ** 2,
        )

    def promise(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Score every cell for each unit vector, in consecutive chunks of bounded size.

        The base score is centroid similarity. A sparse query's few nonzero dimensions carry little weight in a
        centroid, so when ``reach`` is available, the cell's extent along those dimensions is added to estimate its
        maximum cosine similarity.
        """
        if self.reach is None:
            return iter_centroid_scores(vectors, self.centres)
        queries = quantize_vectors(vectors)
        centroids = quantize_vectors(self.centres)
        squared_components = (
            np.hstack(
                [np.maximum(queries, 0), np.minimum(queries, 0)], dtype=np.float64
            )
            ** 2
        )
        chunks = row_slices(len(queries), len(centroids))
        return (
            queries[rows] @ centroids.T
            + np.sqrt(squared_components[rows] @ self.reach.T)
            for rows in chunks
        )

    def visits(self, vectors: np.ndarray, n_probes: int, k: int) -> pa.ListArray:
        """Return the top ``n_probes`` cells for each unit vector, adding more as needed to cover ``k`` records."""
        # All cells are non-empty, so ``k`` cells always contain at least ``k`` records.
        top_indices = np.vstack(
            [
                _top_k_indices(scores, max(n_probes, k))
                for scores in self.promise(vectors)
            ]
        )
        n_preceding_records = (
            np.cumsum(self.sizes[top_indices], axis=1) - self.sizes[top_indices]
        )
        probe_mask = (np.arange(top_indices.shape[1]) < n_probes) | (
            n_preceding_records < k
        )
        offsets = np.concatenate([[0], np.cumsum(probe_mask.sum(axis=1))]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.array(self.numbers[top_indices[probe_mask]])
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices by descending score, without a full sort."""
    top_indices = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_indices,
        np.argsort(-np.take_along_axis(scores, top_indices, axis=1), kind="stable"),
        axis=1,
    )
