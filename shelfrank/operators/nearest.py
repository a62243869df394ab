"""Batch k-nearest-neighbour search by cosine similarity.

Each task scores a block of queries against a block of records by matrix multiplication and emits only the top
``k`` per query. If the measured size of the queries is small enough, they are broadcast and the records are
scanned without a shuffle. Otherwise, both sides are shuffled into tiles of bounded size.

Each record belongs to a ``cell`` and each query lists the ``cells`` it probes. Exact search uses a single cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.matrices import (
    top_k_columns,
    quantize_scores,
    row_slices,
    group_indices_by_value,
)
from shelfrank.functions.vectors import (
    directions,
    is_usable,
    pack_vector,
    vector_validation_error,
)
from shelfrank.operators.partitioning import fits_broadcast, repartition_for_fanout
from shelfrank.operators.ranking import top_k
from shelfrank.schema import DIMENSION, DEFAULT_VECTOR_K
from shelfrank.workspace import materialize

# Target number of rows per tile on each side (records and queries).
TILE_ROWS = 8192

_TILES_PER_TASK = 2
_MAX_TILE_TASKS = 1_000_000
_RECORDS_PER_MATMUL = 1024

# Decodes the records' ``embedding`` column into a matrix of unit-length row vectors.
Decoder = Callable[[pa.ChunkedArray], np.ndarray]


class _QueryBlock:
    """A task-local block of queries, indexed by the cells they probe."""

    def __init__(self, queries: pa.Table, decode: Decoder) -> None:
        self.decode = decode
        cells = queries["cells"].combine_chunks()
        probe_to_query = cells.value_parent_indices().to_numpy()
        self.ids = queries["query_id"]
        self.vectors = directions(queries["embedding"])
        self.by_cell = {
            cell: probe_to_query[probes]
            for cell, probes in group_indices_by_value(cells.flatten()).items()
        }

    def best_of(self, records: pa.Table, k: int) -> pa.Table:
        """Return the top ``k`` records per query, dropping ``embedding`` and adding ``query_id`` and ``score``."""
        id_ranks = pc.rank(records["item_id"]).to_numpy()
        empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        query_idx, record_idx, score = map(
            np.concatenate, zip(empty, *self._pieces(records, id_ranks, k), strict=True)
        )

        # Sort by query, descending score and item ID, then keep the first ``k`` rows per query.
        order = np.lexsort((id_ranks[record_idx], -quantize_scores(score), query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        hits = records.drop_columns("embedding").take(record_idx[top_idx])
        return hits.append_column(
            "query_id", self.ids.take(query_idx[top_idx])
        ).append_column("score", [score[top_idx]])

    def _pieces(
        self, records: pa.Table, id_ranks: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for cell, cell_rows in group_indices_by_value(records["cell"]).items():
            query_idx = self.by_cell.get(cell, ())
            for record_idx in np.split(
                cell_rows,
                range(_RECORDS_PER_MATMUL, len(cell_rows), _RECORDS_PER_MATMUL),
            ):
                vectors = self.decode(records["embedding"].take(record_idx))
                for rows in row_slices(len(query_idx), max(vectors.shape)):
                    scores = self.vectors[query_idx[rows]] @ vectors.T
                    top_idx = top_k_columns(scores, id_ranks[record_idx], k)
                    top_scores = np.take_along_axis(scores, top_idx, axis=1)
                    yield np.repeat(query_idx[rows], top_idx.shape[1]), record_idx[
                        top_idx
                    ].ravel(), top_scores.ravel()


def _hit_schema(records: DataFrame, queries: DataFrame) -> StructType:
    fields = [*records.drop("embedding").schema, queries.schema["query_id"]]
    return StructType(fields).add("score", "double").toNullable()


def _scan_with_broadcast(
    records: DataFrame, queries: DataFrame, k: int, decode: Decoder
) -> DataFrame:
    query_table = queries.toArrow()
    probed_cells = pc.unique(pc.list_flatten(query_table["cells"])).to_pylist()
    broadcast_queries = records.sparkSession.sparkContext.broadcast(query_table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_block = _QueryBlock(broadcast_queries.value, decode)
        for batch in batches:
            yield from query_block.best_of(
                pa.Table.from_batches([batch]), k
            ).to_batches()

    candidates = records.filter(
        f"cell IN ({', '.join(map(str, probed_cells))})" if probed_cells else "false"
    )
    return candidates.mapInArrow(scan, _hit_schema(records, queries))


def _with_packed_vectors(df: DataFrame) -> DataFrame:
    return (
        df
        if ("embedding", "binary") in df.dtypes
        else df.withColumn("embedding", pack_vector("embedding"))
    )


def _scan_in_tiles(
    records: DataFrame,
    queries: DataFrame,
    k: int,
    decode: Decoder,
    cells_per_area: int,
    tile_rows: int,
) -> DataFrame:
    """Split each area's records and queries into blocks, and score every pair of blocks as one tile.

    An area is a range of consecutive cells. Areas with many records or queries get more tiles, which mitigates skew.
    """
    area_records = _with_packed_vectors(records).selectExpr(
        "*", f"cell div {cells_per_area} AS area"
    )
    areas_expr = f"explode(array_distinct(transform(cells, cell -> cell div {cells_per_area}))) AS area"
    area_queries = _with_packed_vectors(queries).selectExpr("*", areas_expr)

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("area").agg(
            F.expr(
                f"greatest(bigint(round(count(*) / {tile_rows})), 1) AS {side}_blocks"
            )
        )

    # Safe to broadcast: there is one row per area, and the number of cells is bounded.
    grid = F.broadcast(
        materialize(
            count_blocks(area_records, "record").join(
                count_blocks(area_queries, "query"), "area"
            )
        )
    )
    n_tiles = grid.selectExpr("sum(record_blocks * query_blocks)").first()[0] or 0
    tile_keys = ["area", "record_block", "query_block"]

    def assign_tiles(df: DataFrame, key: str, side: str, other_side: str) -> DataFrame:
        block_expr = f"pmod(xxhash64({key}), {side}_blocks) AS {side}_block"
        fanout_expr = (
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        tiled = df.join(grid, "area").selectExpr(
            *(f"{name} AS {name}" for name in df.columns), block_expr, fanout_expr
        )
        return repartition_for_fanout(
            tiled, *tile_keys, at_least=min(n_tiles // _TILES_PER_TASK, _MAX_TILE_TASKS)
        )

    def score_tile(tile_records: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _QueryBlock(tile_queries, decode).best_of(
            tile_records.drop_columns(tile_keys).combine_chunks(), k
        )

    left = assign_tiles(area_records, "item_id", "record", "query")
    right = assign_tiles(area_queries, "query_id", "query", "record")
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(score_tile, _hit_schema(records, queries))
    )


def nearest_in_cells(
    records: DataFrame,
    queries: DataFrame,
    k: int,
    cells_per_area: int = 1,
    tile_rows: int = TILE_ROWS,
    decode: Decoder = directions,
) -> DataFrame:
    """Return each query's ``k`` nearest records in the cells it probes, with ``score`` and ``rank``.

    Args:
        records: ``item_id``, ``cell``, a valid ``embedding``, and any columns to return with a hit.
        queries: ``query_id``, ``cells`` and a valid ``embedding``.
        cells_per_area: Number of consecutive cells tiled together. A query is shuffled once per area it probes.
        decode: Reconstructs vectors within a task when the records' ``embedding`` column holds encoded values.
    """
    queries = materialize(queries.select("query_id", "embedding", "cells"))
    if fits_broadcast(queries):
        return top_k(
            _scan_with_broadcast(records, queries, max(k, 1), decode), ["query_id"], k
        )
    return top_k(
        _scan_in_tiles(records, queries, max(k, 1), decode, cells_per_area, tile_rows),
        ["query_id"],
        k,
    )


def nearest_brute_force(
    records: DataFrame, queries: DataFrame, k: int, decode: Decoder = directions
) -> DataFrame:
    """Run an exhaustive search by calling :func:`nearest_in_cells` with a single cell for all records and queries."""
    cells = F.array(F.lit(0))
    # A plain literal would be constant-folded, leaving joins on the cell without a join key.
    single_cell_records = records.withColumn("cell", F.explode(cells))
    return nearest_in_cells(
        single_cell_records, queries.withColumn("cells", cells), k, decode=decode
    ).drop("cell")


def find_invalid_queries(queries: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the ``query_id`` and rejection ``reason`` of each query that vector search skips."""
    return queries.select(
        "query_id", vector_validation_error("embedding", dimension).alias("reason")
    ).dropna(subset="reason")


@dataclass(frozen=True)
class VectorIndex:
    """Exact search over ``records`` with a unique ``item_id``, an ``embedding`` and any columns to return."""

    records: DataFrame
    dimension: int = DIMENSION

    def usable_records(self) -> DataFrame:
        """Return the records whose embedding is valid for search."""
        return self.records.filter(is_usable("embedding", self.dimension))

    def search(self, queries: DataFrame, k: int = DEFAULT_VECTOR_K) -> DataFrame:
        """Return the ``k`` nearest records for each ``(query_id, embedding)`` row with a valid embedding."""
        return nearest_brute_force(
            self.usable_records(),
            queries.filter(is_usable("embedding", self.dimension)),
            k,
        )
