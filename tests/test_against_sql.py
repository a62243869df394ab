"""Test that each built-in job with an exact result matches its reference SQL in DuckDB."""

import pytest

from shelfrank.queries import (
    catalog,
    catalog_sql,
    hybrid,
    hybrid_sql,
    relevance,
    relevance_sql,
    text,
    text_sql,
    vectors,
    vectors_sql,
)
from tests.comparison import assert_same_rows, data_dir, run_sql

SQL_BY_JOB = {
    catalog.infer_listing_schema: catalog_sql.KEY_TYPES,
    catalog.load_counts: catalog_sql.LOAD_COUNTS,
    catalog.locale_values: catalog_sql.LOCALE_VALUES,
    catalog.filter_locale: catalog_sql.NAMED_LISTINGS,
    catalog.flatten_listings: catalog_sql.FLAT_LISTINGS,
    catalog.delivered_products: catalog_sql.DELIVERED_PRODUCTS,
    catalog.flatten_all_locales: catalog_sql.LOCALE_CATALOG,
    catalog.locale_coverage: catalog_sql.LOCALE_COVERAGE,
    catalog.product_cards: catalog_sql.PRODUCT_CARDS,
    catalog.product_passages: catalog_sql.PRODUCT_PASSAGES,
    catalog.load_documents: catalog_sql.NUMBERED_DOCUMENTS,
    catalog.limit_corpus: catalog_sql.TRIAL_CORPUS,
    catalog.write_by_key: catalog_sql.MERGED_PRODUCTS,
    catalog.plan_reindex: catalog_sql.REINDEX_PLAN,
    catalog.refresh_indexes: catalog_sql.REFRESHED_INDEXES,
    catalog.compact_updates: catalog_sql.PATCHES,
    catalog.remove_stopwords: catalog_sql.STOP_WORD_FREE_TEXTS,
    text.analyze_text: text_sql.ANALYZED_FIELDS,
    text.build_postings: text_sql.POSTINGS,
    text.term_stats: text_sql.TERM_STATS,
    text.field_stats: text_sql.FIELD_STATS,
    text.merge_text_index: text_sql.MERGED_INDEX_STATS,
    text.text_search: text_sql.TEXT_HITS_WITH_TEXTS,
    text.field_search: text_sql.FIELD_HITS,
    text.bm25_field_scores: text_sql.LABELLED_FIELD_SCORES,
    text.text_match_counts: text_sql.MATCH_COUNTS,
    text.explain_text_hits: text_sql.EXPLAINED_HITS,
    text.locale_search: text_sql.LOCALE_HITS,
    text.stopword_free_search: text_sql.STOP_WORD_FREE_HITS,
    text.prose_search: text_sql.PROSE_HITS,
    text.replay_search_log: text_sql.REQUEST_HITS,
    text.zero_result_queries: text_sql.ZERO_RESULT_QUERIES,
    text.boolean_search: text_sql.BOOLEAN_HITS,
    text.boosted_search: text_sql.BOOSTED_HITS,
    text.phrase_search: text_sql.PHRASE_HITS,
    text.fuzzy_search: text_sql.FUZZY_HITS,
    text.pattern_search: text_sql.PATTERN_MATCHES,
    text.range_exists_search: text_sql.RANGE_AND_EXISTS_MATCHES,
    text.mixed_clause_search: text_sql.MIXED_CLAUSE_HITS,
    vectors.embed_documents: vectors_sql.PRODUCT_EMBEDDINGS,
    vectors.embed_queries: vectors_sql.QUERY_EMBEDDINGS,
    vectors.attach_embeddings: vectors_sql.ATTACHED_EMBEDDINGS,
    vectors.vector_write_rejects: vectors_sql.REJECTED_WRITES,
    vectors.upsert_vectors: vectors_sql.RECORDS_AFTER_WRITES,
    vectors.audit_indexes: vectors_sql.INDEX_AUDIT,
    vectors.vector_search: vectors_sql.VECTOR_HITS,
    hybrid.hybrid_rrf: hybrid_sql.FUSED_HITS,
    hybrid.hybrid_interleave: hybrid_sql.INTERLEAVED_HITS,
    hybrid.hybrid_rerank: hybrid_sql.RERANKED_HITS,
    hybrid.hybrid_single_query: hybrid_sql.SINGLE_QUERY_HITS,
    hybrid.top_k_hits: hybrid_sql.TRUNCATED_LEGS,
    hybrid.union_candidates: hybrid_sql.CANDIDATES,
    hybrid.rrf_interleave: hybrid_sql.INTERLEAVED_LEGS,
    hybrid.rrf_sum: hybrid_sql.FUSED_LEGS,
    hybrid.leg_overlap: hybrid_sql.LEG_OVERLAP,
    hybrid.fetch_documents: hybrid_sql.FETCHED_DOCUMENTS,
    hybrid.query_passage_pairs: hybrid_sql.QUERY_PASSAGE_PAIRS,
    hybrid.rerank_candidates: hybrid_sql.RERANKED_CANDIDATES,
    relevance.evaluate_retrieval: relevance_sql.METHOD_METRICS,
    relevance.tune_bm25: relevance_sql.BM25_GRID,
    relevance.tune_fusion: relevance_sql.FUSION_GRID,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, job):
    input_dir = data_dir("sf0.001")
    assert_same_rows(job(spark, input_dir), run_sql(SQL_BY_JOB[job], input_dir))
