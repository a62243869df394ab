"""Tests for fusing and reranking hits from multiple retrievers."""

import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfrank.operators import fusion, inference
from shelfrank.operators.cell_search import CellIndex
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.partitioning import SkewAwareGrouping
from shelfrank.operators.text_index import TextScan
from shelfrank.plans import search
from tests.samples import (
    FURNITURE_PRODUCTS,
    PRODUCT_SCHEMA,
    table,
    collect_sorted_tuples,
)

RAW_HITS = [
    (1, 0, "b", 0.9),
    (1, 0, "a", 0.9),
    (1, 0, "a", 0.1),
    (1, 0, "c", 0.2),
    (1, 1, "c", 70.0),
    (1, 1, "a", 50.0),
    (1, 1, "d", math.nan),
    (1, 2, "c", -5.0),
    (2, 0, "a", 1.0),
    (2, 0, "e", None),
    (3, 1, "a", math.inf),
]


@pytest.fixture
def hits(spark):
    return table(
        spark,
        RAW_HITS + RAW_HITS[:3],
        "request_id bigint, leg int, item_id string, score double",
    )


@pytest.fixture
def both_legs(spark):
    """Return a text index, a vector index and queries.

    Query 1 has text hits B1, B2, B3 and vector hits B3, B9, B1. B9 has no document in the text index.
    """
    vectors = {
        "B3": [2.0, 0.0],
        "B9": [4.0, 3.0],
        "B1": [3.0, 4.0],
        "B2": [0.0, 1.0],
        "B0": [0.0, 0.0],
    }
    queries = [
        (1, "kitchen table", [1.0, 0.0]),
        (2, "lamp", None),
        (3, None, [0.0, 0.0]),
    ]
    return (
        TextScan(table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA)),
        VectorIndex(
            table(spark, vectors.items(), "item_id string, embedding array<float>"), 2
        ),
        table(
            spark, queries, "query_id bigint, query_text string, embedding array<float>"
        ),
    )


def test_raw_hits_are_ranked_fused_and_truncated(spark, hits, any_size):
    grouping = SkewAwareGrouping.measure(hits, "request_id")
    ranked_df = fusion.rank_legs(hits, grouping)

    interleaved = collect_sorted_tuples(
        fusion.interleave(ranked_df, grouping), "request_id", "rank", "item_id"
    )
    assert interleaved == [
        *((1, rank, item_id) for rank, item_id in enumerate("accbac", 1)),
        (2, 1, "a"),
    ]

    assert collect_sorted_tuples(
        fusion.fuse(ranked_df, grouping),
        "request_id",
        "rank",
        "item_id",
        "n_legs",
        "score",
    ) == [
        (1, 1, "c", 3, pytest.approx(1 / 63 + 2 / 61)),
        (1, 2, "a", 2, pytest.approx(1 / 61 + 1 / 62)),
        (1, 3, "b", 1, 1 / 62),
        (2, 1, "a", 1, 1 / 61),
    ]

    requests_df = table(spark, [(1, 2), (1, 2), (2, 0)], "request_id bigint, top_k int")
    truncated_df = fusion.truncate_legs(ranked_df, requests_df, grouping, other_k=1)
    assert collect_sorted_tuples(truncated_df, "request_id", "leg", "item_id") == [
        (1, 0, "a"),
        (1, 0, "b"),
        (1, 1, "c"),
        (1, 2, "c"),
    ]


def test_union_candidates_keeps_hits_regardless_of_score(hits, any_size):
    candidates_df = fusion.union_candidates(
        hits, SkewAwareGrouping.measure(hits, "request_id")
    )
    assert collect_sorted_tuples(candidates_df.filter("item_id > 'b'")) == [
        (1, "c", [0, 1, 2], 4),
        (1, "d", [1], 4),
        (2, "e", [0], 2),
    ]


def test_leg_overlap(hits):
    assert collect_sorted_tuples(fusion.leg_overlap(hits, "request_id")) == [
        (1, 3, 2, 2, 2 / 3, False),
        (2, 1, 0, 0, 0.0, False),
    ]


@pytest.mark.parametrize("is_approximate", [False, True])
def test_fusion_sums_reciprocal_ranks(both_legs, is_approximate):
    text_index, vector_index, queries_df = both_legs
    fused_df = search.hybrid_rrf(
        text_index,
        CellIndex.over(vector_index) if is_approximate else vector_index,
        queries_df,
    )
    assert collect_sorted_tuples(fused_df.withColumn("score", F.round("score", 6))) == [
        (1, "B1", 1, 0.032266, 3, 1),
        (1, "B2", 3, 0.016129, None, 2),
        (1, "B3", 2, 0.032266, 1, 3),
        (1, "B9", 4, 0.016129, 2, None),
        (2, "B3", 1, 0.016393, None, 1),
    ]


def test_interleaving_keeps_duplicates(both_legs):
    interleaved_df = search.hybrid_interleave(*both_legs).filter("query_id = 1")
    assert [
        item_id
        for _, item_id in collect_sorted_tuples(interleaved_df, "rank", "item_id")
    ] == ["B3", "B1", "B9", "B2", "B1", "B3"]


def test_reranking_ignores_retrieval_scores(both_legs):
    reranked_df = search.hybrid_rerank(*both_legs).filter("query_id = 1")
    assert collect_sorted_tuples(reranked_df, "rank", "item_id", "score") == [
        (1, "B1", 1.0),
        (2, "B2", 1.0),
        (3, "B3", 0.5),
    ]


def test_custom_scorer_receives_only_candidates(both_legs):
    class ShortestPassageScorer:
        def compute_score(self, pairs):
            if any("Stool" in passage for _, passage in pairs):
                raise ValueError("the stool is no candidate")
            return [-len(passage) for _, passage in pairs]

    reranked_df = search.hybrid_rerank(
        *both_legs, vector_k=1, text_k=1, load_scorer=ShortestPassageScorer
    )
    assert collect_sorted_tuples(reranked_df, "query_id", "rank", "item_id") == [
        (1, 1, "B3"),
        (1, 2, "B1"),
        (2, 1, "B3"),
    ]


def test_pair_score_raises_on_score_count_mismatch(spark):
    class IncompleteScorer:
        def compute_score(self, pairs):
            return [1.0] * (len(pairs) - 1)

    with pytest.raises(PythonException, match="the scorer returned"):
        spark.range(1).select(
            inference.pair_score(F.lit("oak"), F.lit("oak"), IncompleteScorer)
        ).collect()
