"""Product quantization (Jégou et al. 2011): encode a normalized vector as one byte per eight dimensions.

Each 8-dimensional subspace has its own 256 centroids, and a code stores the index of the nearest centroid in each
subspace. All subspaces are trained together with k-means, using one pass over the vectors per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.centroids import nearest_centre
from shelfrank.functions.vectors import (
    directions,
    from_bytes,
    pack_vector,
    to_bytes,
    to_lists,
    to_matrix,
)
from shelfrank.operators.training import sample_unit_vectors, aggregate_matrix
from shelfrank.workspace import cached

SUBVECTOR_DIM = 8
CENTROIDS_PER_SUBSPACE = 256


def _split_subvectors(unit_vectors: np.ndarray) -> np.ndarray:
    """Split vectors into subvectors, returning an array of shape (n_subspaces, n_vectors, SUBVECTOR_DIM)."""
    return np.ascontiguousarray(
        unit_vectors.reshape(len(unit_vectors), -1, SUBVECTOR_DIM).transpose(1, 0, 2)
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, moving each centroid to the mean of its assigned subvectors."""

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for total, subvectors, subspace_centroids in zip(
            totals,
            _split_subvectors(directions(batch["embedding"])),
            centroids,
            strict=True,
        ):
            assignments = nearest_centre(subvectors, subspace_centroids)
            summands = [*subvectors.T, np.ones(len(subvectors))]
            total += np.column_stack(
                [
                    np.bincount(assignments, values, CENTROIDS_PER_SUBSPACE)
                    for values in summands
                ]
            ).ravel()

    totals = aggregate_matrix(
        vectors,
        (len(centroids), CENTROIDS_PER_SUBSPACE * (SUBVECTOR_DIM + 1)),
        accumulate,
    )
    sums, counts = np.split(
        totals.reshape(len(centroids), CENTROIDS_PER_SUBSPACE, SUBVECTOR_DIM + 1),
        [SUBVECTOR_DIM],
        axis=2,
    )
    return np.where(counts > 0, sums / np.maximum(counts, 1), centroids).astype(
        np.float32
    )


@dataclass(frozen=True)
class Codebook:
    """A trained product quantization codebook.

    Attributes:
        patterns: Centroids of shape (n_subspaces, n_centroids, SUBVECTOR_DIM): 98,304 values at 384 dimensions.
    """

    patterns: np.ndarray

    @classmethod
    def learn(
        cls, records: DataFrame, dimension: int, n_iterations: int = 5
    ) -> Codebook:
        """Train a codebook on the valid ``embedding`` values of ``records``."""
        if dimension % SUBVECTOR_DIM:
            raise ValueError(
                f"the dimension must be a multiple of {SUBVECTOR_DIM}, not {dimension}"
            )
        with cached(
            records.select(pack_vector("embedding").alias("embedding"))
        ) as vectors:
            centroids = _split_subvectors(
                np.resize(
                    sample_unit_vectors(vectors, CENTROIDS_PER_SUBSPACE),
                    (CENTROIDS_PER_SUBSPACE, dimension),
                )
            )
            for _ in range(n_iterations):
                centroids = _update_centroids(vectors, centroids)
        return cls(centroids)

    @classmethod
    def from_table(cls, df: DataFrame) -> Codebook:
        """Load a codebook from the output of :meth:`to_table`."""
        table = df.toArrow().sort_by("run")
        return cls(
            to_matrix(table["patterns"], np.float32).reshape(
                table.num_rows, CENTROIDS_PER_SUBSPACE, SUBVECTOR_DIM
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the codebook as one ``(run, patterns)`` row per subspace."""
        rows = self.patterns.reshape(
            len(self.patterns), CENTROIDS_PER_SUBSPACE * SUBVECTOR_DIM
        )
        return spark.createDataFrame(
            pa.table({"run": np.arange(len(rows)), "patterns": to_lists(rows)})
        )

    def encode(self, vector: Column | str) -> Column:
        """Encode a column of valid vectors as PQ codes."""
        centroids = self.patterns

        @F.arrow_udf("binary")
        def to_code(vectors: pa.Array) -> pa.Array:
            assignments = list(
                map(nearest_centre, _split_subvectors(directions(vectors)), centroids)
            )
            return to_bytes(np.column_stack(assignments).astype(np.uint8))

        return to_code(vector)

    def vectors(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Reconstruct approximate vectors from an Arrow array of PQ codes, for use inside a task."""
        return self.patterns[
            np.arange(len(self.patterns)), from_bytes(codes, np.uint8)
        ].reshape(len(codes), -1)

    def decode(self, code: Column | str) -> Column:
        """Decode a column of PQ codes into approximate vectors."""

        @F.arrow_udf("array<float>")
        def to_vector(codes: pa.Array) -> pa.Array:
            return to_lists(self.vectors(codes))

        return to_vector(code)
