"""DuckDB reference queries for the exact results of :mod:`shelfrank.queries.relevance`."""

from shelfrank.queries import sql_parts as sql

JUDGED_PAIRS = """
SELECT query_id, item_id, coalesce(held_out, false) AS held_out, max(grade) AS grade
FROM relevance_labels JOIN search_queries USING (query_id) JOIN products USING (item_id)
WHERE grade BETWEEN 0 AND 3 GROUP BY ALL"""

_DCG = "coalesce(sum((2 ** grade - 1) / log2(rank + 1)) FILTER (rank <= 10), 0)"

_JUDGED_CTES = f"""
WITH judged AS ({JUDGED_PAIRS}),
ideal AS (
    SELECT query_id, count(*) FILTER (grade >= 2) AS n_relevant, {_DCG} AS ideal_gain
    FROM (SELECT *, {sql.rank("query_id", "grade")} AS rank FROM judged) GROUP BY query_id HAVING n_relevant > 0)"""

METHOD_METRICS = f"""{_JUDGED_CTES},
text_hits AS {sql.text_hits()}, vector_hits AS {sql.vector_hits()},
found AS {sql.candidates("vector_hits", "text_hits")},
hits AS (
    SELECT 'text_search' AS method, query_id, item_id, rank FROM text_hits
    UNION ALL SELECT 'vector_search', query_id, item_id, rank FROM vector_hits
    UNION ALL SELECT 'hybrid_rrf', query_id, item_id, rank FROM {sql.fused("found")}
    UNION ALL SELECT 'hybrid_rerank', query_id, item_id, rank FROM {sql.reranked("found")}),
graded AS (FROM hits JOIN judged USING (query_id, item_id) WHERE rank <= 10)
SELECT method, query_id, {_DCG} / ideal_gain AS ndcg,
       coalesce(1 / min(rank) FILTER (grade >= 2), 0) AS reciprocal_rank,
       count(*) FILTER (grade >= 2) / n_relevant AS recall, count(grade)::INTEGER AS n_judged
FROM (SELECT *, unnest(['text_search', 'vector_search', 'hybrid_rrf', 'hybrid_rerank']) AS method FROM ideal)
LEFT JOIN graded USING (method, query_id) GROUP BY method, query_id, ideal_gain, n_relevant"""


def _grid_ndcg_sql(param_cols: str, grid_sql: str, scores_sql: str) -> str:
    return f"""{_JUDGED_CTES}, grid AS ({grid_sql}),
        hits AS (SELECT *, {sql.rank(f"query_id, {param_cols}")} AS rank FROM ({scores_sql})),
        per_query AS (
            SELECT {param_cols}, {_DCG} / ideal_gain AS ndcg
            FROM hits JOIN judged USING (query_id, item_id) JOIN ideal USING (query_id)
            GROUP BY {param_cols}, query_id, ideal_gain)
        SELECT {param_cols}, n_queries, coalesce(sum(ndcg), 0) / nullif(n_queries, 0) AS mean_ndcg
        FROM grid LEFT JOIN per_query USING ({param_cols}), (SELECT count(*) AS n_queries FROM ideal)
        GROUP BY {param_cols}, n_queries"""


BM25_GRID = _grid_ndcg_sql(
    "k1, b",
    "SELECT k1, unnest([0.25, 0.75, 1.0])::DOUBLE AS b FROM (SELECT unnest([0.6, 1.2, 1.8])::DOUBLE AS k1)",
    f"""SELECT k1, b, query_id, item_id, max(score) AS score
        FROM (SELECT k1, b, query_id, item_id, field,
               sum(idf * (k1 + 1) * tf / (tf + k1 * (1 - b + b * dl / avgdl))) AS score
              FROM {sql.query_terms()} JOIN {sql.postings()} USING (term), grid GROUP BY ALL) GROUP BY ALL""",
)

FUSION_GRID = _grid_ndcg_sql(
    "rrf_k, vector_k",
    "SELECT rrf_k, unnest([3, 10, 30]) AS vector_k FROM (SELECT unnest([1, 10, 60]) AS rrf_k)",
    f"""SELECT rrf_k, vector_k, query_id, item_id, sum(1 / (rrf_k + rank)) AS score
        FROM (FROM {sql.text_hits()}, grid UNION ALL FROM {sql.vector_hits(k=30)}, grid WHERE rank <= vector_k)
        GROUP BY ALL""",
)
