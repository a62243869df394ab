"""Keyword, vector and hybrid search. Queries are DataFrame rows, so one job handles a batch of any size.

A query has a unique ``query_id``, a ``query_text`` for the text leg and an ``embedding`` for the vector leg.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.indexes.vectors import RecordStore
from shelfrank.models.lexical import CoverageScorer, HashingEncoder
from shelfrank.models.relevance import RelevanceModel, pair_features
from shelfrank.operators import fusion
from shelfrank.operators.bm25 import look_up_queries
from shelfrank.operators.catalog import document_fields
from shelfrank.operators.cell_search import CellIndex
from shelfrank.operators.inference import (
    EncoderLoader,
    ScorerLoader,
    embed_queries,
    query_passage_pairs,
    rerank,
)
from shelfrank.operators.keyword_search import top_hits
from shelfrank.operators.nearest import VectorIndex, find_invalid_queries
from shelfrank.operators.partitioning import SkewAwareGrouping, join_large_table
from shelfrank.operators.query_strings import query_string_hits, syntax_error
from shelfrank.operators.ranking import hit_sort_order
from shelfrank.operators.text_index import TextIndex
from shelfrank.plans.indexing import Indexes, build_indexes
from shelfrank.schema import (
    ATTRIBUTES,
    DEFAULT_LOCALE,
    DEFAULT_NAMESPACE,
    RRF_K,
    DEFAULT_TEXT_K,
    DEFAULT_VECTOR_K,
)
from shelfrank.workspace import materialize

log = logging.getLogger(__name__)

# Both legs are limited to their top k hits before merging, so per-query groups are small.
BY_QUERY = SkewAwareGrouping.small("query_id")


class VectorSearchResult(NamedTuple):
    """Vector search ``hits`` and the ``unusable`` queries that were skipped, each with a reason."""

    hits: DataFrame
    unusable: DataFrame


class ProductSearchResult(NamedTuple):
    """Product search ``hits`` and ``problems``, which lists each ``leg`` skipped for a query and the ``reason``."""

    hits: DataFrame
    problems: DataFrame


def encode_queries(
    store: RecordStore, queries: DataFrame, load_encoder: EncoderLoader
) -> DataFrame:
    """Add an ``embedding`` to ``(query_id, query_text)`` rows. Fails if the encoder does not match the index's."""
    store.require_encoder(load_encoder)
    return materialize(
        embed_queries(
            queries.select("query_id", "query_text"), load_encoder, store.dimension
        )
    )


def text_hits(
    index: TextIndex,
    queries: DataFrame,
    k: int = DEFAULT_TEXT_K,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Return the top ``k`` documents per query by best-field BM25 score, as ``(query_id, item_id, rank, score)``."""
    return top_hits(look_up_queries(index, queries, ignore), k)


def text_search(
    index: TextIndex, queries: DataFrame, k: int = DEFAULT_TEXT_K
) -> DataFrame:
    """Return :func:`text_hits` joined with the product text fields, which are fetched only for the hits."""
    documents = document_fields(index.documents)
    hits = text_hits(index, queries, k)
    return join_large_table(hits, documents, ["item_id"]).select(
        *hits.columns, *documents.drop("item_id").columns
    )


def compare_hits(
    before: TextIndex, after: TextIndex, queries: DataFrame, k: int = DEFAULT_TEXT_K
) -> DataFrame:
    """Compare each query's text hits across two index versions. Rank and score are null where a hit is missing."""

    def get_hits(index: TextIndex, suffix: str) -> DataFrame:
        return text_hits(index, queries, k).withColumnsRenamed(
            {"rank": f"rank_{suffix}", "score": f"score_{suffix}"}
        )

    return get_hits(before, "before").join(
        get_hits(after, "after"), ["query_id", "item_id"], "full"
    )


def vector_search(
    store: RecordStore,
    queries: DataFrame,
    namespace: str = DEFAULT_NAMESPACE,
    k: int = DEFAULT_VECTOR_K,
) -> VectorSearchResult:
    """Return each query's top ``k`` records in a namespace by cosine similarity, with metadata and no score cutoff."""
    index = store.open(namespace)
    invalid_queries = find_invalid_queries(queries, index.dimension)
    if n_invalid := invalid_queries.count():
        log.warning(
            "%d queries have no usable vector and get no vector hits", n_invalid
        )
    return VectorSearchResult(
        index.search(queries, k).select(
            "query_id", "item_id", "rank", "score", "metadata"
        ),
        invalid_queries,
    )


def retrieve(
    text_index: TextIndex,
    vector_index: VectorIndex | CellIndex,
    queries: DataFrame,
    vector_k: int = DEFAULT_VECTOR_K,
    text_k: int = DEFAULT_TEXT_K,
) -> DataFrame:
    """Return the hits from both legs as ``(query_id, leg, item_id, leg_rank, leg_score)``."""
    return fusion.union_legs(
        vector_index.search(queries, vector_k), text_hits(text_index, queries, text_k)
    )


def hybrid_rrf(
    text_index: TextIndex,
    vector_index: VectorIndex | CellIndex,
    queries: DataFrame,
    vector_k: int = DEFAULT_VECTOR_K,
    text_k: int = DEFAULT_TEXT_K,
    rrf_k: int = RRF_K,
) -> DataFrame:
    """Combine both legs with reciprocal rank fusion (RRF), returning one row per query and product."""
    fused = fusion.fuse(
        retrieve(text_index, vector_index, queries, vector_k, text_k), BY_QUERY, rrf_k
    )
    return fused.select(
        "query_id", "item_id", "rank", "score", "vector_rank", "text_rank"
    )


def hybrid_interleave(
    text_index: TextIndex,
    vector_index: VectorIndex | CellIndex,
    queries: DataFrame,
    vector_k: int = DEFAULT_VECTOR_K,
    text_k: int = DEFAULT_TEXT_K,
    rrf_k: int = RRF_K,
) -> DataFrame:
    """Interleave the hits from both legs by reciprocal rank. A product retrieved by both legs appears twice."""
    merged = fusion.interleave(
        retrieve(text_index, vector_index, queries, vector_k, text_k), BY_QUERY, rrf_k
    )
    return merged.select("query_id", "rank", "leg", "leg_rank", "item_id", "score")


def fused_products(
    documents: DataFrame,
    vector_results: DataFrame,
    text_results: DataFrame,
    rrf_k: int = RRF_K,
) -> DataFrame:
    """Fuse vector and text hits with RRF, adding the five product text fields and the vector hit's ``cosine``.

    Vector hits with no matching product are dropped before the final ranking and are not backfilled.
    """
    cosine = F.max(F.when(F.col("leg") == fusion.VECTOR_LEG, F.col("leg_score"))).alias(
        "cosine"
    )
    scores = fusion.union_legs(vector_results, text_results).groupBy(
        "query_id", "item_id"
    )
    scores = scores.agg(
        F.sum(fusion.reciprocal_rank(rrf_k)).alias("score"), *fusion.leg_ranks(), cosine
    )
    ranked = BY_QUERY.rank(
        join_large_table(scores, document_fields(documents), ["item_id"]),
        hit_sort_order(),
        "rank",
    )
    return ranked.select(
        "query_id",
        "item_id",
        "rank",
        "score",
        "vector_rank",
        "text_rank",
        "cosine",
        *ATTRIBUTES,
    )


def product_search(
    text_index: TextIndex,
    vector_index: VectorIndex | CellIndex,
    queries: DataFrame,
    vector_k: int = DEFAULT_VECTOR_K,
    text_k: int = DEFAULT_TEXT_K,
    rrf_k: int = RRF_K,
) -> ProductSearchResult:
    """Return :func:`fused_products` for raw query strings, applying their query operators in the text leg.

    Operators don't filter the vector leg. A query with a syntax error or an invalid vector falls back to the other leg.
    """
    validated = materialize(
        queries.select(
            "query_id", "query_text", syntax_error("query_text").alias("reason")
        )
    )
    malformed = validated.dropna(subset="reason").select(
        "query_id", "reason", F.lit("text").alias("leg")
    )
    problems = malformed.union(
        find_invalid_queries(queries, vector_index.dimension).withColumn(
            "leg", F.lit("vector")
        )
    )
    for leg, count in problems.groupBy("leg").count().collect():
        log.warning(
            "%d queries can't be used in the %s leg and get no hits from it", count, leg
        )

    text_results = query_string_hits(
        text_index, validated.filter("reason IS NULL"), text_k
    )
    hits = fused_products(
        text_index.documents,
        vector_index.search(queries, vector_k),
        text_results,
        rrf_k,
    )
    return ProductSearchResult(hits, problems)


def _candidates(leg_hits: DataFrame) -> DataFrame:
    return materialize(leg_hits.groupBy("query_id", "item_id").agg(*fusion.leg_ranks()))


def rerank_legs(
    leg_hits: DataFrame,
    queries: DataFrame,
    documents: DataFrame,
    load_scorer: ScorerLoader,
) -> DataFrame:
    """Rerank the distinct products in ``leg_hits`` using only the scorer. Hits without a document are dropped."""
    candidates = _candidates(leg_hits)
    ranked = rerank(
        query_passage_pairs(candidates, queries, documents, BY_QUERY),
        load_scorer,
        BY_QUERY,
    )
    return ranked.select(
        "query_id", "item_id", "rank", "score", "item_name", "vector_rank", "text_rank"
    )


def hybrid_rerank(
    text_index: TextIndex,
    vector_index: VectorIndex | CellIndex,
    queries: DataFrame,
    vector_k: int = DEFAULT_VECTOR_K,
    text_k: int = DEFAULT_TEXT_K,
    load_scorer: ScorerLoader = CoverageScorer,
) -> DataFrame:
    """Retrieve candidates from both legs and rerank them with a scorer. Only the retrieved candidates are scored."""
    return rerank_legs(
        retrieve(text_index, vector_index, queries, vector_k, text_k),
        queries,
        text_index.documents,
        load_scorer,
    )


def hybrid_learned_rerank(
    text_index: TextIndex,
    vector_index: VectorIndex,
    queries: DataFrame,
    model: RelevanceModel,
    vector_k: int = DEFAULT_VECTOR_K,
    text_k: int = DEFAULT_TEXT_K,
) -> DataFrame:
    """Retrieve candidates from both legs and rerank them by a trained model's predicted probability of relevance."""
    leg_hits = retrieve(text_index, vector_index, queries, vector_k, text_k)
    candidates = _candidates(
        join_large_table(leg_hits, text_index.documents.select("item_id"), ["item_id"])
    )
    scored = pair_features(text_index, vector_index, queries, candidates).withColumn(
        "score", model.probability()
    )
    ranked = BY_QUERY.rank(scored, hit_sort_order(), "rank")
    return ranked.select(
        "query_id", "item_id", "rank", "score", "vector_rank", "text_rank"
    )


def index_and_search(
    source: str,
    target: str,
    queries: DataFrame,
    locale: str = DEFAULT_LOCALE,
    load_encoder: EncoderLoader = HashingEncoder,
    load_scorer: ScorerLoader = CoverageScorer,
) -> DataFrame:
    """Build both indexes from listing files, then run ``(query_id, query_text)`` queries against the stored indexes."""
    spark = queries.sparkSession
    build_indexes(spark, source, target, locale, load_encoder)
    indexes = Indexes(spark, target)
    embedded_queries = encode_queries(indexes.vectors, queries, load_encoder)
    return hybrid_rerank(
        indexes.text.open(),
        indexes.vectors.open(),
        embedded_queries,
        load_scorer=load_scorer,
    )
