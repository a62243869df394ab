"""Queries that build the text index and run keyword and structured searches against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.indexes.text import POSTINGS, TextIndexStore
from shelfrank.operators import bm25, catalog, clauses, keyword_search, postings
from shelfrank.operators.partitioning import join_large_table
from shelfrank.operators.pruning import pruned_hits
from shelfrank.operators.query_strings import query_string_hits
from shelfrank.operators.ranking import top_k, top_k_with_total
from shelfrank.operators.text_index import TextScan
from shelfrank.plans import request_log, search
from shelfrank.queries.catalog import LOAD_ORDER, delivered_products
from shelfrank.schema import DEFAULT_LOCALE, PREPROCESSED_FIELDS, DEFAULT_TEXT_K
from shelfrank.sources.tables import read_table_parallel, read_stop_words, read_table
from shelfrank.workspace import materialize, new_work_path


def product_index(spark: SparkSession, data_dir: str) -> TextScan:
    """Return a scan that searches the ``products`` table without a persisted index."""
    return TextScan(read_table_parallel(spark, data_dir, "products"))


def stored_product_index(
    spark: SparkSession, data_dir: str, positions: bool = False
) -> TextIndexStore:
    """Build and persist a new text index of the ``products`` table."""
    store = TextIndexStore(spark, new_work_path(spark, "text-index"))
    store.create(read_table_parallel(spark, data_dir, "products"), positions=positions)
    return store


def prose_index(spark: SparkSession, data_dir: str) -> TextScan:
    """Return a scan that searches the ``documents`` table without a persisted index."""
    return TextScan(
        read_table_parallel(spark, data_dir, "documents").withColumnRenamed(
            "doc_id", "item_id"
        ),
        ["text"],
    )


def _look_up_search_queries(spark: SparkSession, data_dir: str) -> bm25.TermLookup:
    return bm25.look_up_queries(
        product_index(spark, data_dir), read_table(spark, data_dir, "search_queries")
    )


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each product's fields into search terms."""
    return postings.analyze(read_table_parallel(spark, data_dir, "products"))


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a positional inverted index of the products and return its postings."""
    return (
        stored_product_index(spark, data_dir, positions=True).snapshot().read(POSTINGS)
    )


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequency, total term frequency and inverse document frequency per field and term."""
    return (
        product_index(spark, data_dir)
        .statistics()
        .select("field", "term", "df", "total_tf", "idf")
    )


def field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document counts and length statistics per field."""
    return postings.field_profile(read_table_parallel(spark, data_dir, "products"))


def estimate_index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size and posting count of a product text index."""
    return postings.estimate_size(read_table_parallel(spark, data_dir, "products"))


def merge_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings into a persisted product index and return the updated statistics."""
    store = stored_product_index(spark, data_dir)
    store.upsert(delivered_products(spark, data_dir).drop(*LOAD_ORDER))
    return (
        store.open()
        .statistics()
        .select("field", "term", "df", "total_tf", "n", "avgdl")
    )


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per query, with their text fields, from a persisted index."""
    index = stored_product_index(spark, data_dir).open()
    return search.text_search(index, read_table(spark, data_dir, "search_queries"))


def text_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's approximate top 10 from a persisted index, skipping its most frequent terms' postings."""
    index = stored_product_index(spark, data_dir).open()
    queries = read_table(spark, data_dir, "search_queries")
    return pruned_hits(bm25.look_up_queries(index, queries)).select(
        "query_id", "rank", "item_id", "score"
    )


def field_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per query and field."""
    hits = keyword_search.top_hits_by_field(_look_up_search_queries(spark, data_dir))
    return hits.select("query_id", "field", "item_id", "rank", "score")


def bm25_field_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field BM25 scores for labelled query-product pairs, to show which fields drive relevance."""
    term_lookup = _look_up_search_queries(spark, data_dir)
    pairs = (
        read_table(spark, data_dir, "relevance_labels")
        .select("query_id", "item_id")
        .distinct()
    )
    return bm25.field_scores(term_lookup.matches_of(pairs))


def text_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each query, count the products matching any term and those matching all terms."""
    products = read_table_parallel(spark, data_dir, "products")
    return keyword_search.match_counts(
        products, read_table(spark, data_dir, "search_queries")
    )


def explain_text_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-scoring field and per-term score contributions for each text hit."""
    term_lookup = _look_up_search_queries(spark, data_dir)
    return bm25.explain_hits(term_lookup, keyword_search.top_hits(term_lookup))


def locale_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per query from the catalog for the query's locale."""
    products = materialize(
        catalog.catalog_by_locale(
            read_table_parallel(spark, data_dir, "listings"), LOAD_ORDER
        )
    )
    queries = read_table(spark, data_dir, "search_queries").fillna(
        {"locale": DEFAULT_LOCALE}
    )
    hits = search.text_hits(TextScan(products, scope=["locale"]), queries)
    hits_with_locale = hits.join(queries.select("query_id", "locale"), "query_id")
    return join_large_table(hits_with_locale, products, ["locale", "item_id"]).select(
        *hits.columns, "locale", "item_name"
    )


def stopword_free_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per query, searching keywords and descriptions with stop words removed."""
    stop_words = read_stop_words(spark, data_dir)
    fields = list(PREPROCESSED_FIELDS.values())
    products = catalog.with_preprocessed_text(
        read_table_parallel(spark, data_dir, "products"), stop_words
    )
    index = TextScan(materialize(products.select("item_id", *fields)), fields)
    return search.text_hits(
        index, read_table(spark, data_dir, "search_queries"), ignore=stop_words
    )


def prose_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 long-form documents for each passage in the ``benchmark`` table."""
    passages = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text AS query_text"
    )
    return search.text_hits(prose_index(spark, data_dir), passages).withColumnRenamed(
        "item_id", "doc_id"
    )


def replay_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every request in the search log and return the persisted results."""
    requests = read_table(spark, data_dir, "search_requests")
    results = request_log.replay_log(
        product_index(spark, data_dir), requests, new_work_path(spark, "answers")
    )
    return results.drop("requested_at")


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged queries that have no results, with spelling suggestions where available."""
    requests = read_table(spark, data_dir, "search_requests")
    return request_log.zero_result_queries(product_index(spark, data_dir), requests)


def _keyword_clause_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    keyword_clauses = materialize(
        clauses.filter_keyword_searches(read_table(spark, data_dir, "query_clauses"))
    )
    return clauses.combine_clause_matches(
        clauses.term_matches(product_index(spark, data_dir), keyword_clauses),
        keyword_clauses,
    )


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per boolean keyword search (must, should, must_not), ignoring boosts."""
    matches = _keyword_clause_matches(spark, data_dir).withColumn(
        "score", F.col("plain_score")
    )
    return top_k_with_total(matches, ["search_id"], DEFAULT_TEXT_K)


def boosted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per boolean keyword search by boosted score, along with their unboosted scores."""
    hits = top_k(
        _keyword_clause_matches(spark, data_dir), ["search_id"], DEFAULT_TEXT_K
    )
    return hits.select("search_id", "item_id", "rank", "score", "plain_score")


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per phrase clause."""
    matches = clauses.phrase_matches(
        product_index(spark, data_dir), read_table(spark, data_dir, "query_clauses")
    )
    return top_k_with_total(matches, ["clause_id"], DEFAULT_TEXT_K)


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per fuzzy clause, matching terms by edit distance."""
    index = product_index(spark, data_dir).counted()
    matches = clauses.fuzzy_matches(index, read_table(spark, data_dir, "query_clauses"))
    return top_k_with_total(matches, ["clause_id"], DEFAULT_TEXT_K)


def pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with a term matching each prefix, wildcard or regex clause."""
    index = product_index(spark, data_dir).counted()
    return clauses.pattern_matches(index, read_table(spark, data_dir, "query_clauses"))


def range_exists_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products matching each term-range or field-exists clause."""
    index = product_index(spark, data_dir).counted()
    query_clauses = read_table(spark, data_dir, "query_clauses")
    return clauses.range_matches(index, query_clauses).union(
        clauses.exists_matches(index, query_clauses)
    )


def mixed_clause_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per structured search, for any combination of clause types."""
    index = product_index(spark, data_dir).counted()
    return clauses.clause_search(index, read_table(spark, data_dir, "query_clauses"))


def query_string_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per query, parsing its text as a query string with search operators."""
    index = product_index(spark, data_dir).counted()
    return query_string_hits(index, read_table(spark, data_dir, "search_queries"))
