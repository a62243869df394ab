"""Partition vectors into cells with spherical k-means (Dhillon and Modha 2001).

The number of cells is roughly the square root of the number of vectors. Each training iteration is one
pass that compares every vector with every centroid. Only the centroids are collected and broadcast.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.centroids import (
    nearest_centre,
    quantize_vectors,
    cluster_centroids,
)
from shelfrank.functions.matrices import scatter_add_rows
from shelfrank.functions.vectors import (
    directions,
    pack_vector,
    to_lists,
    to_matrix,
    normalize_rows,
)
from shelfrank.operators.training import sample_unit_vectors, aggregate_matrix
from shelfrank.workspace import cached

# Training fails if the centroids would exceed this broadcast limit. At 384 dimensions that takes 122 billion vectors.
MAX_CENTROID_BYTES = 512 << 20

# Each task emits a matrix with one row per cell, so it should read many vectors per cell to amortize that cost.
_VECTORS_PER_CELL_AND_TASK = 64


def _nearest_cell(spark: SparkSession, anchors: np.ndarray) -> Column:
    """Return the index of the anchor nearest to ``embedding``."""
    broadcast_anchors = spark.sparkContext.broadcast(anchors)

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(nearest_centre(directions(vectors), broadcast_anchors.value))

    return assign_cell("embedding")


@dataclass(frozen=True)
class CellPartitioner:
    """A partitioning of the vector space into cells. Nearby cells usually have adjacent ids.

    Attributes:
        anchors: The cluster centres used for assignment. A vector belongs to the cell of its nearest anchor.
        centroids: The mean of each cell's L2-normalized training vectors.
    """

    anchors: np.ndarray
    centroids: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> CellPartitioner:
        """Load a partitioner from the output of :meth:`to_table`."""
        rows = table.toArrow().sort_by("cell")
        return cls(
            to_matrix(rows["anchor"], np.float32),
            to_matrix(rows["centroid"], np.float32),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one ``(cell, anchor, centroid)`` row per cell."""
        cell_ids = np.arange(len(self.anchors), dtype=np.int32)
        columns = {
            "cell": cell_ids,
            "anchor": to_lists(self.anchors),
            "centroid": to_lists(self.centroids),
        }
        return spark.createDataFrame(pa.table(columns))

    def assign(self, records: DataFrame) -> DataFrame:
        """Pack each record's usable ``embedding`` and add its ``cell``."""
        cell = _nearest_cell(records.sparkSession, self.anchors)
        return records.withColumns(
            {"embedding": pack_vector("embedding"), "cell": cell}
        )

    def with_similarity(self, records: DataFrame) -> DataFrame:
        """Add the cosine similarity between each assigned record and its cell's centroid."""
        broadcast_centroids = records.sparkSession.sparkContext.broadcast(
            normalize_rows(self.centroids)
        )

        @F.arrow_udf("double")
        def compute_similarity(vectors: pa.Array, cell_ids: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum(
                    "ij,ij->i",
                    directions(vectors),
                    broadcast_centroids.value[cell_ids.to_numpy()],
                )
            )

        return records.withColumn("similarity", compute_similarity("embedding", "cell"))


def _compute_centroids(
    assigned: DataFrame, n_cells: int, dimension: int, n_tasks: int
) -> tuple[np.ndarray, float]:
    """Return each cell's centroid and the fraction of vectors whose ``cell`` differs from ``earlier``."""

    def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        unit_vectors = directions(batch["embedding"])
        cell_ids = batch["cell"].to_numpy()
        scatter_add_rows(
            totals,
            cell_ids,
            np.column_stack(
                [
                    unit_vectors,
                    np.ones(len(unit_vectors)),
                    cell_ids != batch["earlier"].to_numpy(),
                ]
            ),
        )

    totals = aggregate_matrix(
        assigned.coalesce(n_tasks), (n_cells, dimension + 2), accumulate_batch
    )
    sums, (sizes, n_reassigned) = totals[:, :dimension], totals[:, dimension:].T
    return (sums / np.maximum(sizes, 1)[:, None]).astype(
        np.float32
    ), n_reassigned.sum() / sizes.sum()


def _init_centroids(vectors: DataFrame, n_vectors: int, dimension: int) -> np.ndarray:
    n_cells = math.isqrt(n_vectors - 1) + 1
    if n_cells * dimension * 4 > MAX_CENTROID_BYTES:
        raise ValueError(
            f"{n_vectors} vectors need more centroids than can be broadcast; divide them among namespaces"
        )
    seeds = sample_unit_vectors(vectors, n_cells)
    seeds = seeds[np.unique(quantize_vectors(seeds), axis=0, return_index=True)[1]]
    return seeds[np.argsort(cluster_centroids(seeds), kind="stable")]


def train_cells(
    records: DataFrame, dimension: int, unsettled: float = 0.08, max_steps: int = 50
) -> CellPartitioner:
    """Cluster the usable ``embedding`` values of ``records`` into cells.

    Args:
        unsettled: Convergence tolerance. Training stops once at most this fraction of vectors is reassigned.
        max_steps: Maximum number of iterations. A ``RuntimeError`` is raised if training hasn't converged by then.
    """
    spark = records.sparkSession
    with ExitStack() as cache_stack:
        vectors = records.select(
            pack_vector("embedding").alias("embedding"), F.lit(-1).alias("cell")
        )
        n_vectors = cache_stack.enter_context(cached(vectors)).count()
        if n_vectors == 0:
            return CellPartitioner(
                np.eye(1, dimension, dtype=np.float32),
                np.zeros((1, dimension), np.float32),
            )

        anchors, partitioner = _init_centroids(vectors, n_vectors, dimension), None
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            n_vectors // (_VECTORS_PER_CELL_AND_TASK * len(anchors)),
        )
        for _ in range(max_steps + 1):
            # Carry the previous cell forward so that counting reassignments needs no second assignment pass.
            assigned = vectors.withColumns(
                {"earlier": F.col("cell"), "cell": _nearest_cell(spark, anchors)}
            )
            centroids, reassigned_fraction = _compute_centroids(
                cache_stack.enter_context(cached(assigned)),
                len(anchors),
                dimension,
                n_tasks,
            )
            # This iteration measured the convergence of the previous partitioner, so return that one.
            if partitioner is not None and reassigned_fraction <= unsettled:
                return partitioner
            vectors.unpersist()
            vectors, partitioner = assigned, CellPartitioner(anchors, centroids)
            anchors = np.where(
                centroids.any(axis=1)[:, None], normalize_rows(centroids), anchors
            )
    raise RuntimeError(
        f"{reassigned_fraction:.0%} of the vectors still change their cell after {max_steps} steps"
    )
