"""Approximate vector search with an inverted file (IVF) index (Jégou et al. 2011).

Each query probes only its nearest cells. Scores are exact cosine similarities, so the only error is missing a
neighbour in an unprobed cell. :meth:`CellIndex.recall_curve` measures how often that happens.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import directions, is_usable, pack_vector
from shelfrank.operators.cells import CellPartitioner, train_cells
from shelfrank.operators.nearest import (
    TILE_ROWS,
    VectorIndex,
    nearest_in_cells,
    nearest_brute_force,
)
from shelfrank.operators.ranking import top_k_per_group, top_k
from shelfrank.operators.routing import Router
from shelfrank.operators.training import uniform_hash
from shelfrank.schema import DEFAULT_VECTOR_K
from shelfrank.workspace import materialize

_MIN_PROBES = 7

# The calibration sample is sized so that this many queries are expected to miss a neighbour at the target recall.
_MISSES_IN_TRIAL = 25


def count_records_per_cell(records: DataFrame) -> DataFrame:
    """Return the ``size`` of each non-empty ``cell``."""
    return records.groupBy("cell").agg(F.count("*").alias("size"))


def _probe_schedule(n_cells: int) -> list[int]:
    """Return the probe counts to evaluate: 1, 2, 3, 4, 6, 8, 12, 16 and so on, up to ``n_cells``."""
    probe_counts = {
        factor << shift for factor in (1, 3) for shift in range(n_cells.bit_length())
    }
    return sorted({min(n_probes, n_cells) for n_probes in probe_counts})


def sample_recall_queries(
    records: DataFrame, n_records: int, target_recall: float
) -> DataFrame:
    """Sample enough records to measure ``target_recall``, renaming ``item_id`` to ``query_id``.

    A higher target needs a larger sample, and a target of 1 selects every record.
    """
    sampled = records.filter(
        uniform_hash("item_id") * n_records * (1 - target_recall) < _MISSES_IN_TRIAL
    )
    return sampled.withColumnRenamed("item_id", "query_id")


def _top_k_excluding_self(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits for each record used as a query, excluding self-matches."""
    return top_k(
        hits.filter(F.col("item_id") != F.col("query_id")).drop("rank"), ["query_id"], k
    )


@dataclass(frozen=True)
class CellIndex:
    """An IVF index of usable, packed ``records`` with their ``cell``, plus the metadata for routing queries.

    Attributes:
        sizes: The number of records in each cell.
        n_probes: The number of cells probed per query. More are probed if they hold fewer than ``k`` records.
        extents: Optional per-axis bounds of each cell, which greatly improve routing for sparse queries.
    """

    records: DataFrame
    cells: CellPartitioner
    sizes: np.ndarray
    n_probes: int
    extents: pa.Table | None = None

    @classmethod
    def of(
        cls,
        records: DataFrame,
        partitioner: CellPartitioner,
        cell_sizes: DataFrame,
        n_probes: int | None = None,
        extents: DataFrame | None = None,
    ) -> CellIndex:
        """Build an index from assigned records. ``n_probes`` defaults to sqrt(cell count), at least ``_MIN_PROBES``."""
        size_table = cell_sizes.toArrow()
        sizes = np.zeros(len(partitioner.anchors), np.int64)
        sizes[size_table["cell"].to_numpy()] = size_table["size"].to_numpy()
        n_probes = n_probes or max(_MIN_PROBES, math.ceil(math.sqrt(len(sizes))))
        return cls(
            records,
            partitioner,
            sizes,
            n_probes,
            None if extents is None else extents.toArrow(),
        )

    @classmethod
    def over(cls, exact_index: VectorIndex, n_probes: int | None = None) -> CellIndex:
        """Train cells on the records of ``exact_index`` and assign the records, without saving the index."""
        usable = exact_index.usable_records()
        partitioner = train_cells(usable, exact_index.dimension)
        records = materialize(partitioner.assign(usable))
        return cls.of(records, partitioner, count_records_per_cell(records), n_probes)

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.cells.anchors.shape[1]

    def search(self, queries: DataFrame, k: int = DEFAULT_VECTOR_K) -> DataFrame:
        """Return the approximate ``k`` nearest records for each ``(query_id, embedding)`` row with a usable vector."""
        get_router = self._shared_router()
        n_probes = self.n_probes

        @F.arrow_udf("array<int>")
        def select_probe_cells(vectors: pa.Array) -> pa.Array:
            return get_router().visits(directions(vectors), n_probes, k)

        usable_queries = queries.filter(is_usable("embedding", self.dimension))
        routed = usable_queries.withColumns(
            {
                "embedding": pack_vector("embedding"),
                "cells": select_probe_cells("embedding"),
            }
        )
        cells_per_tile = max(int(TILE_ROWS / max(self.sizes.mean(), 1)), 1)
        return nearest_in_cells(self.records, routed, k, cells_per_tile).drop("cell")

    def recall_curve(
        self,
        queries: DataFrame,
        k: int = DEFAULT_VECTOR_K,
        queries_are_records: bool = False,
    ) -> DataFrame:
        """Compute ``recall`` at ``k`` and the fraction of records scored (``scored_share``) as ``n_probes`` grows.

        One exact search is enough, since a true neighbour is found as soon as its cell is probed.
        """
        queries = queries.filter(is_usable("embedding", self.dimension))
        records = self.records.select(
            "item_id", "embedding", F.col("cell").alias("home")
        )
        if queries_are_records:
            ground_truth = _top_k_excluding_self(
                nearest_brute_force(records, queries, k + 1), k
            )
        else:
            ground_truth = nearest_brute_force(records, queries, k)
        ground_truth_cells = ground_truth.groupBy("query_id").agg(
            F.collect_list("home").alias("homes")
        )
        get_router = self._shared_router()

        def compute_probe_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell_ids = get_router().numbers
            sizes = get_router().sizes
            probe_counts = np.array(_probe_schedule(len(cell_ids)))
            for batch in batches:
                n_found = np.zeros_like(probe_counts)
                n_scored = np.zeros_like(probe_counts)
                routing_scores = (
                    row
                    for scores in get_router().promise(directions(batch["embedding"]))
                    for row in scores
                )
                for scores, true_cells in zip(
                    routing_scores, batch["homes"].to_pylist(), strict=True
                ):
                    probe_order = np.argsort(-scores, kind="stable")
                    n_found += np.cumsum(
                        (cell_ids[probe_order, None] == true_cells).sum(axis=1)
                    )[probe_counts - 1]
                    n_scored += np.cumsum(sizes[probe_order])[probe_counts - 1]
                totals = {
                    "queries": len(batch),
                    "wanted": len(batch["homes"].flatten()),
                }
                totals = {
                    name: np.full_like(probe_counts, total)
                    for name, total in totals.items()
                }
                yield pa.record_batch(
                    {
                        "n_probes": probe_counts,
                        "found": n_found,
                        "scored": n_scored,
                        **totals,
                    }
                )

        eval_queries = queries.select("query_id", "embedding").join(
            ground_truth_cells, "query_id"
        )
        probe_stats = eval_queries.mapInArrow(
            compute_probe_stats,
            "n_probes bigint, found bigint, scored bigint, queries bigint, wanted bigint",
        )
        return probe_stats.groupBy(F.col("n_probes").cast("int").alias("n_probes")).agg(
            F.sum("queries").alias("n_queries"),
            (F.sum("found") / F.sum("wanted")).alias("recall"),
            (F.sum("scored") / F.sum("queries") / max(int(self.sizes.sum()), 1)).alias(
                "scored_share"
            ),
        )

    def calibrated(
        self,
        queries: DataFrame,
        target_recall: float,
        k: int = DEFAULT_VECTOR_K,
        queries_are_records: bool = False,
    ) -> CellIndex:
        """Return a copy with the fewest probes that reach ``target_recall`` on ``queries``, defaulting to all cells."""
        curve = self.recall_curve(
            materialize(queries.select("query_id", "embedding")), k, queries_are_records
        )
        required_probes = (
            curve.filter(F.col("recall") >= target_recall)
            .agg(F.min("n_probes"))
            .first()[0]
        )
        return replace(self, n_probes=required_probes or len(self.sizes))

    def _shared_router(self) -> Callable[[], Router]:
        """Broadcast the router state and return a function that rebuilds it in a task. Training bounds its size."""
        broadcast_state = self.records.sparkSession.sparkContext.broadcast(
            vars(Router.of(self.cells, self.sizes, self.extents))
        )
        return lambda: Router(**broadcast_state.value)


def find_similar_records(
    exact_index: VectorIndex, k: int = DEFAULT_VECTOR_K, target_recall: float = 0.95
) -> DataFrame:
    """Find each usable record's ``k`` nearest neighbours, excluding itself, at approximately ``target_recall``.

    Duplicate vectors tie and ties are broken by lowest id, so only the first ``k + 1`` copies of a vector can be
    neighbours. Indexing only those gives the same results and avoids all-pairs comparisons among duplicates.
    """
    usable = exact_index.usable_records().select("item_id", "embedding")
    fingerprints = usable.withColumns(
        {"wide_hash": F.xxhash64("embedding"), "short_hash": F.hash("embedding")}
    )
    first_copies = top_k_per_group(
        fingerprints, ["wide_hash", "short_hash"], ["item_id"], k + 1
    )
    candidates = materialize(first_copies.select(*usable.columns))

    index = CellIndex.over(VectorIndex(candidates, exact_index.dimension))
    index = index.calibrated(
        sample_recall_queries(candidates, int(index.sizes.sum()), target_recall),
        target_recall,
        k,
        queries_are_records=True,
    )
    hits = _top_k_excluding_self(
        index.search(usable.withColumnRenamed("item_id", "query_id"), k + 1), k
    )
    return hits.select(
        F.col("query_id").alias("item_id"),
        "rank",
        F.col("item_id").alias("neighbor_id"),
        "score",
    )
