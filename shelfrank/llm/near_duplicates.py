"""Group near-duplicate documents, using MinHash LSH to find candidates and exact Jaccard similarity to verify them.

Only the connected components are needed, so a bucket is never exploded into one row per pair:

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no comparisons.
2. Buckets with the same minimum node are merged into a candidate pool, since their members mostly overlap.
3. Each pool is split into tiles of bounded size. A task prefilters a tile by sketch, intersects the full sets of the
   remaining candidates in one matrix product, and emits one edge per group merge.
4. The first pass compares every node of a large pool with one block of it, which merges most of a large cluster of
   near-duplicates. Only nodes still outside the pool's largest group are compared with further blocks, until they
   join that group or no blocks remain.

Any two nodes in a bucket are therefore either grouped or compared, so large buckets don't reduce recall. Rejecting a
false positive still requires comparing it with its whole pool, which is distributed over as many tasks as needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import to_lists, to_matrix
from shelfrank.llm.arrays import run_offsets
from shelfrank.llm.components import connected_components, spanning_forest_edges
from shelfrank.llm.corpus import document_texts, map_texts
from shelfrank.llm.grouping import task_count
from shelfrank.llm.minhash import Banding, ShingleSets
from shelfrank.operators.partitioning import broadcast_if_small, skew_aware_join
from shelfrank.workspace import materialize

MAX_MISS_PROBABILITY = 1e-3

# A node's weight is its shingle count plus a fixed overhead, which bounds both the bytes and the nodes per block.
BLOCK_WEIGHT = 1 << 19
_NODE_WEIGHT = 1 << 10

# Each pass compares the nodes outside the largest group with this many times more blocks than the previous pass.
_GROWTH_FACTOR = 16


def _compute_signatures(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each document's shingle count, sketch, LSH buckets and ``node``, the smallest id with the same set."""

    def hash_batch(batch: pa.RecordBatch) -> dict:
        sets = ShingleSets.of(batch["text"], shingle_words)
        signatures = banding.signatures(sets)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "digest": sets.digests(),
            "sketch": to_lists(banding.sketches(signatures)),
            "buckets": to_lists(banding.buckets(signatures)),
        }

    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>, buckets array<long>"
    hashed = materialize(map_texts(texts, hash_batch, schema))
    digests = (
        hashed.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    )
    duplicate_digests = materialize(digests.filter("n > 1").drop("n"))
    return skew_aware_join(hashed, duplicate_digests, ["digest"], "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )


def _build_candidate_pools(nodes: DataFrame) -> DataFrame:
    """Return the distinct (``pool``, ``node``) pairs for all buckets that contain more than one node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pool"), F.count("*").alias("n")
    )
    shared_buckets = materialize(buckets.filter("n > 1").drop("n"))
    return materialize(
        skew_aware_join(members, shared_buckets, ["bucket"])
        .select("pool", "node")
        .distinct()
    )


def _assign_tiles(members: DataFrame, max_columns: int) -> DataFrame:
    """Assign ``tiles`` to the members of each pool that contains more than one group.

    Members outside the largest group are hash-partitioned into ``n_rows`` row blocks, and all members into
    ``n_columns`` column blocks. A tile pairs one row block with one of the first ``max_columns`` column blocks.
    """
    group_weights = members.groupBy("pool", "group").agg(
        F.sum("weight").alias("weight")
    )
    pools = group_weights.groupBy("pool").agg(
        F.expr("max(struct(weight, group)).group AS largest"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {BLOCK_WEIGHT}) AS n_rows"),
        F.expr(f"ceil(sum(weight) / {BLOCK_WEIGHT}) AS n_columns"),
    )
    assignments = skew_aware_join(
        members, materialize(pools.filter("n_rows > 0")), ["pool"]
    ).selectExpr(
        "*",
        "if(group = largest, -1, pmod(xxhash64(node, 'row'), n_rows)) AS own_row",
        "pmod(xxhash64(node, 'column'), n_columns) AS own_column",
    )
    row_tiles = f"transform(sequence(0L, least(n_columns, {max_columns}) - 1), n -> (own_row AS row, n AS column))"
    column_tiles = "transform(array_remove(sequence(0L, n_rows - 1), own_row), n -> (n AS row, own_column AS column))"
    tiles = f"concat(if(own_row >= 0, {row_tiles}, array()), if(own_column < {max_columns}, {column_tiles}, array()))"
    return materialize(assignments).withColumn("tiles", F.expr(tiles))


@dataclass(frozen=True)
class _TileComparator:
    """Finds near-duplicate edges in a batch of tiles. Runs on the executors."""

    shingle_words: int
    min_percent: int
    banding: Banding

    def links(self, tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by(
            [(name, "ascending") for name in ("pool", "row", "column")]
        )
        sets = ShingleSets.of(tiles["text"], self.shingle_words)
        sketches = to_matrix(tiles["sketch"], np.int64)
        pool, row, column, group = (
            tiles[name].to_numpy() for name in ("pool", "row", "column", "group")
        )
        side_masks = (
            row == tiles["own_row"].to_numpy(),
            column == tiles["own_column"].to_numpy(),
        )
        edges = []
        for start, stop in pairwise(run_offsets(pool, row, column).tolist()):
            rows, columns = (
                start + np.flatnonzero(mask[start:stop]) for mask in side_masks
            )
            is_candidate = self.banding.may_be_similar(
                sketches[rows], sketches[columns], self.min_percent / 100
            )
            is_candidate &= group[rows, None] != group[columns]
            left, right = self._confirmed(
                sets, rows[is_candidate.any(axis=1)], columns[is_candidate.any(axis=0)]
            )
            edges.append(spanning_forest_edges(group[left], group[right]))
        return pa.table(list(np.hstack(edges)), ["one", "other"])

    def _confirmed(
        self, sets: ShingleSets, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_shared = sets.intersections(rows, columns)
        sizes = sets.sizes
        left, right = np.nonzero(
            100 * n_shared
            >= self.min_percent * (sizes[rows, None] + sizes[columns] - n_shared)
        )
        return rows[left], columns[right]


def _merge_similar_groups(
    members: DataFrame,
    node_data: DataFrame,
    groups: DataFrame,
    comparator: _TileComparator,
) -> DataFrame:
    """Iteratively merge ``groups`` that contain similar nodes until every pool has been fully searched."""
    max_columns = 1
    while not members.isEmpty():
        assignments = _assign_tiles(members.join(groups, "node"), max_columns)
        total_weight = (
            assignments.selectExpr("sum(weight * size(tiles))").first()[0] or 0
        )
        # Most tiles are tiny, so process them in batches of about one block's weight.
        n_batches = max(
            math.ceil(total_weight / BLOCK_WEIGHT), task_count(members.sparkSession)
        )
        tiles = assignments.join(node_data, "node").select(
            "pool",
            "group",
            "own_row",
            "own_column",
            "sketch",
            "text",
            F.inline("tiles"),
        )
        batches = tiles.withColumn(
            "batch", F.expr(f"pmod(xxhash64(pool, row, column), {n_batches})")
        ).groupBy("batch")
        components = connected_components(
            batches.applyInArrow(
                lambda batch: comparator.links(batch), "one long, other long"
            )
        )
        joined = skew_aware_join(
            groups, components.withColumnRenamed("node", "group"), ["group"], "left"
        )
        groups = materialize(
            joined.withColumn("group", F.coalesce("parent", "group")).drop("parent")
        )
        members = assignments.filter(F.col("n_columns") > max_columns).select(
            "pool", "node"
        )
        max_columns = max_columns * _GROWTH_FACTOR
    return groups


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: Banding = Banding(),
) -> DataFrame:
    """Link documents with a shingle Jaccard similarity of at least ``min_percent`` and label the connected components.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    yields one shingle. Null, empty and blank texts have no shingles and never match, not even each other. Rows with a
    null id are dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty input produces an
    empty result.

    There are no false positives. A pair is missed only if its documents share no band, which ``banding`` makes very
    unlikely. A banding that is too strict for ``min_percent`` raises ``ValueError``.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``
        (true for the document with that id).
    """
    if banding.miss_probability(min_percent / 100) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"{banding} would miss links at {min_percent}%; use more bands or fewer rows"
        )
    texts = document_texts(docs)
    signatures = _compute_signatures(texts, shingle_words, banding)
    nodes = signatures.filter("node = doc_id AND n_shingles > 0")
    members = _build_candidate_pools(nodes)
    candidates = materialize(
        nodes.select("node", "n_shingles", "sketch").join(
            members.select("node").distinct(), "node"
        )
    )
    node_data = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(candidates), "node"
    )
    weight_expr = f"least(n_shingles + {_NODE_WEIGHT}, {BLOCK_WEIGHT}) AS weight"
    singletons = candidates.selectExpr("node", "node AS group", weight_expr)
    groups = _merge_similar_groups(
        members,
        materialize(node_data),
        singletons,
        _TileComparator(shingle_words, min_percent, banding),
    )

    merged_nodes = groups.filter("group != node").select("node", "group")
    grouped = skew_aware_join(
        signatures.select("doc_id", "n_shingles", "node"),
        merged_nodes,
        ["node"],
        "left",
    )
    grouped = grouped.select(
        "doc_id", "n_shingles", F.coalesce("group", "node").alias("component_id")
    )
    return grouped.withColumn("kept", F.expr("doc_id = component_id"))
