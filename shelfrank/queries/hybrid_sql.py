"""DuckDB reference queries for the exact results of :mod:`shelfrank.queries.hybrid`."""

from shelfrank.queries import sql_parts as sql
from shelfrank.queries.text_sql import PROSE_POSTINGS

FUSED_HITS = f"SELECT * FROM {sql.fused()}"

INTERLEAVED_HITS = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY leg_rank, leg)::INTEGER AS rank,
       leg, leg_rank, item_id, 1 / (60 + leg_rank) AS score
FROM (SELECT query_id, 0 AS leg, rank AS leg_rank, item_id FROM {sql.vector_hits()}
      UNION ALL SELECT query_id, 1, rank, item_id FROM {sql.text_hits()})"""

RERANKED_HITS = (
    f"SELECT query_id, item_id, rank, score, item_name FROM {sql.reranked()}"
)

_EXAMPLE_VECTOR_HITS = sql.vector_hits(
    "(SELECT vec_id AS item_id, embedding FROM embeddings)",
    "(SELECT 0 AS query_id, embedding FROM embeddings WHERE vec_id = 84)",
    dimension=64,
)
_EXAMPLE_TEXT_HITS = sql.text_hits(
    PROSE_POSTINGS,
    sql.query_terms("(SELECT 0 AS query_id, 'tion ther ble' AS query_text)"),
)

SINGLE_QUERY_HITS = f"""
SELECT item_id AS id, rank, score, vector_rank, text_rank
FROM {sql.fused(sql.candidates(_EXAMPLE_VECTOR_HITS, _EXAMPLE_TEXT_HITS))}"""

_RANKED_LEGS = """(
    SELECT request_id, leg, item_id,
           row_number() OVER (PARTITION BY request_id, leg ORDER BY max(score) DESC, item_id)::INTEGER AS leg_rank,
           max(score) AS score
    FROM retriever_hits WHERE isfinite(score) GROUP BY request_id, leg, item_id)"""

TRUNCATED_LEGS = f"""
SELECT request_id, leg, item_id, leg_rank, score
FROM {_RANKED_LEGS} LEFT JOIN (SELECT DISTINCT request_id, top_k FROM search_requests) USING (request_id)
WHERE leg_rank <= CASE WHEN leg = 0 THEN coalesce(top_k, 3) ELSE 10 END"""

CANDIDATES = """
SELECT request_id, item_id, list(DISTINCT leg ORDER BY leg) AS legs,
       count(*) OVER (PARTITION BY request_id) AS n_candidates
FROM retriever_hits GROUP BY request_id, item_id"""

INTERLEAVED_LEGS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY leg_rank, leg)::INTEGER AS rank,
       leg, leg_rank, item_id, 1 / (60 + leg_rank) AS rrf_score
FROM {_RANKED_LEGS}"""

FUSED_LEGS = f"""
SELECT request_id, item_id, {sql.rank("request_id", "rrf_score", 12)} AS rank, rrf_score, n_legs
FROM (SELECT request_id, item_id, sum(1 / (60 + leg_rank)) AS rrf_score, count(*)::INTEGER AS n_legs
    FROM {_RANKED_LEGS} GROUP BY ALL)"""

LEG_OVERLAP = f"""
SELECT request_id, count(*) FILTER (leg = 0) AS n_vector, count(*) FILTER (leg = 1) AS n_text,
       count(*) - count(DISTINCT item_id) AS n_both, n_both / (n_vector + n_text - n_both) AS jaccard,
       coalesce(min(item_id) FILTER (leg = 0 AND leg_rank = 1) = min(item_id) FILTER (leg = 1 AND leg_rank = 1),
              false) AS same_top
FROM {_RANKED_LEGS} WHERE leg IN (0, 1) GROUP BY request_id"""

FETCHED_DOCUMENTS = f"""
SELECT DISTINCT request_id, item_id, {sql.TEXT_COLUMNS_OR_EMPTY} FROM retriever_hits JOIN products USING (item_id)"""

QUERY_PASSAGE_PAIRS = f"""
SELECT DISTINCT request_id, item_id, coalesce(query_text, '') AS query_text, {sql.PASSAGE} AS passage
FROM retriever_hits JOIN search_requests USING (request_id) JOIN products USING (item_id)"""

RERANKED_CANDIDATES = f"""
SELECT request_id, item_id, {sql.rank("request_id")} AS rank, score
FROM (SELECT *, {sql.term_coverage("query_text", "passage")} AS score FROM ({QUERY_PASSAGE_PAIRS}))"""
