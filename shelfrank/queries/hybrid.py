"""Jobs for hybrid search and for fusing and reranking hits from external retrievers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.lexical import CoverageScorer
from shelfrank.models.pretrained import scorer_from_files
from shelfrank.operators import fusion, inference
from shelfrank.operators.catalog import document_fields
from shelfrank.operators.cell_search import CellIndex
from shelfrank.operators.inference import ScorerLoader
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.partitioning import SkewAwareGrouping, join_large_table
from shelfrank.plans import search
from shelfrank.queries.text import product_index, prose_index, stored_product_index
from shelfrank.queries.vectors import product_vectors, stored_vector_index
from shelfrank.schema import SEARCH_FIELDS
from shelfrank.sources.tables import read_table_parallel, read_table

# Logged result lists can have thousands of hits, and at that depth adjacent RRF scores differ by less than 1e-6.
_LONG_LIST_DECIMALS = 12


def hybrid_rrf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored vector and text indexes and combine each query's hits with reciprocal rank fusion (RRF)."""
    text_index = stored_product_index(spark, data_dir).open()
    vector_index = stored_vector_index(spark, data_dir).open()
    return search.hybrid_rrf(
        text_index, vector_index, read_table(spark, data_dir, "search_queries")
    )


def hybrid_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search both stored indexes for each raw query string, applying its search operators."""
    text_index = stored_product_index(spark, data_dir, positions=True).open()
    vector_index = stored_vector_index(spark, data_dir).open()
    queries = read_table(spark, data_dir, "operator_queries")
    return search.product_search(text_index, vector_index, queries).hits.drop("cosine")


def hybrid_rrf_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each query's approximate vector hits and exact text hits with RRF."""
    text_index = product_index(spark, data_dir)
    vector_index = CellIndex.over(product_vectors(spark, data_dir))
    return search.hybrid_rrf(
        text_index, vector_index, read_table(spark, data_dir, "search_queries")
    )


def hybrid_interleave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave each query's vector and text hits by reciprocal rank, without deduplicating across retrievers."""
    text_index = product_index(spark, data_dir)
    vector_index = product_vectors(spark, data_dir)
    return search.hybrid_interleave(
        text_index, vector_index, read_table(spark, data_dir, "search_queries")
    )


def hybrid_rerank(
    spark: SparkSession, data_dir: str, load_scorer: ScorerLoader = CoverageScorer
) -> DataFrame:
    """Retrieve each query's candidates from both stored indexes and rerank them with a query-passage scorer."""
    text_index = stored_product_index(spark, data_dir).open()
    vector_index = stored_vector_index(spark, data_dir).open()
    ranked = search.hybrid_rerank(
        text_index,
        vector_index,
        read_table(spark, data_dir, "search_queries"),
        load_scorer=load_scorer,
    )
    return ranked.select("query_id", "item_id", "rank", "score", "item_name")


def hybrid_single_query(
    spark: SparkSession,
    data_dir: str,
    text: str = "tion ther ble",
    like_id: int = 84,
    dimension: int = 64,
) -> DataFrame:
    """Run an ad hoc hybrid query over ``documents`` and ``embeddings`` using ``text`` and the vector for ``like_id``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("item_id"), "embedding"
    )
    query_vector = vectors.filter(F.col("item_id") == like_id).select("embedding")
    query = (
        spark.range(1)
        .toDF("query_id")
        .withColumns({"query_text": F.lit(text), "embedding": query_vector.scalar()})
    )
    fused = search.hybrid_rrf(
        prose_index(spark, data_dir), VectorIndex(vectors, dimension), query
    )
    return fused.drop("query_id").withColumnRenamed("item_id", "id")


def _logged_hits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SkewAwareGrouping]:
    hits = read_table(spark, data_dir, "retriever_hits")
    return hits, SkewAwareGrouping.measure(hits, "request_id")


def top_k_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hits per request and retriever, and truncate each list to its top-k limit."""
    hits, grouping = _logged_hits(spark, data_dir)
    top_hits = fusion.truncate_legs(
        fusion.rank_legs(hits, grouping),
        read_table(spark, data_dir, "search_requests"),
        grouping,
    )
    return top_hits.select("request_id", "leg", "item_id", "leg_rank", "score")


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's distinct candidates across all retrievers."""
    return fusion.union_candidates(*_logged_hits(spark, data_dir))


def rrf_interleave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave each request's hits by reciprocal rank, without deduplicating across retrievers."""
    hits, grouping = _logged_hits(spark, data_dir)
    interleaved = fusion.interleave(fusion.rank_legs(hits, grouping), grouping)
    return interleaved.select(
        "request_id",
        "rank",
        "leg",
        "leg_rank",
        "item_id",
        F.col("score").alias("rrf_score"),
    )


def rrf_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each request's hits from all retrievers by summing their reciprocal ranks."""
    hits, grouping = _logged_hits(spark, data_dir)
    fused = fusion.fuse(
        fusion.rank_legs(hits, grouping), grouping, decimals=_LONG_LIST_DECIMALS
    )
    return fused.select(
        "request_id", "item_id", "rank", F.col("score").alias("rrf_score"), "n_legs"
    )


def leg_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between vector and text hits for each request."""
    return fusion.leg_overlap(
        read_table(spark, data_dir, "retriever_hits"), "request_id"
    )


def fetch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored text fields for each request's candidates."""
    candidates = (
        read_table(spark, data_dir, "retriever_hits")
        .select("request_id", "item_id")
        .distinct()
    )
    documents = document_fields(read_table(spark, data_dir, "products"))
    return join_large_table(candidates, documents, ["item_id"]).select(
        "request_id", *SEARCH_FIELDS
    )


def _logged_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SkewAwareGrouping]:
    hits, grouping = _logged_hits(spark, data_dir)
    requests = read_table(spark, data_dir, "search_requests")
    products = read_table_parallel(spark, data_dir, "products")
    candidates = hits.select("request_id", "item_id").distinct()
    return (
        inference.query_passage_pairs(candidates, requests, products, grouping),
        grouping,
    )


def query_passage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build query-passage pairs for each request's candidates."""
    pairs, _ = _logged_pairs(spark, data_dir)
    return pairs.select("request_id", "item_id", "query_text", "passage")


def rerank_candidates(
    spark: SparkSession, data_dir: str, load_scorer: ScorerLoader = CoverageScorer
) -> DataFrame:
    """Rerank each request's candidates with a query-passage scorer."""
    pairs, grouping = _logged_pairs(spark, data_dir)
    ranked = inference.rerank(pairs.drop("item_name"), load_scorer, grouping)
    return ranked.select("request_id", "item_id", "rank", "score")


def neural_rerank(
    spark: SparkSession,
    data_dir: str,
    model_file: str,
    tokenizer_file: str,
    on_executors: bool = False,
) -> DataFrame:
    """Rerank each request's candidates with a pretrained cross-encoder (an ONNX file and a ``tokenizer.json``)."""
    load_scorer = scorer_from_files(
        spark, model_file, tokenizer_file, on_executors=on_executors
    )
    return rerank_candidates(spark, data_dir, load_scorer)
