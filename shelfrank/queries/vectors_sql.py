"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`shelfrank.queries.vectors`."""

from shelfrank.queries import sql_parts as sql

PRODUCT_EMBEDDINGS = f"""
SELECT item_id, {sql.SENTENCE} AS sentence, embedding
FROM products JOIN {sql.hashed_embeddings("products", "item_id", sql.SENTENCE)} USING (item_id)"""

QUERY_EMBEDDINGS = f"""
WITH asked AS (
    SELECT query_text, count(DISTINCT request_id) AS n_requests FROM search_requests WHERE query_text IS NOT NULL
    GROUP BY ALL)
SELECT * FROM asked JOIN {sql.hashed_embeddings("asked", "query_text", "query_text")} USING (query_text)"""

ATTACHED_EMBEDDINGS = f"""
SELECT ns, item_id, embedding, {{'item_name': item_name}} AS metadata
FROM product_vectors JOIN products USING (item_id) WHERE {sql.is_usable("embedding")}"""

REJECTED_WRITES = """
SELECT write_no, ns, item_id,
       CASE WHEN coalesce(item_id, '') = '' OR coalesce(ns, '') = '' THEN 'no_key'
            WHEN embedding IS NULL THEN 'no_vector'
            WHEN len(embedding) <> 384 THEN 'wrong_dimension'
            WHEN len([x FOR x IN embedding IF isfinite(x)]) < 384 THEN 'not_finite'
            WHEN len([x FOR x IN embedding IF x <> 0]) = 0 THEN 'zero_vector' END AS reason,
       len(embedding)::INTEGER AS n_values
FROM vector_upserts WHERE reason IS NOT NULL"""

RECORDS_AFTER_WRITES = f"""
SELECT ns, item_id, embedding, metadata.item_name AS item_name, write_no
FROM (FROM product_vectors UNION ALL BY NAME FROM vector_upserts
    WHERE item_id <> '' AND ns <> '' AND {sql.is_usable("embedding")})
QUALIFY row_number() OVER (PARTITION BY ns, item_id ORDER BY write_no DESC NULLS LAST) = 1"""

INDEX_AUDIT = f"""
SELECT item_id,
       CASE WHEN v.item_id IS NULL THEN 'no_vector' WHEN p.item_id IS NULL THEN 'no_document'
            WHEN NOT {sql.is_usable("embedding")} THEN 'unusable_vector'
            WHEN coalesce(p.item_name, '') <> coalesce(metadata.item_name, '') THEN 'stale_name' END AS problem,
       p.item_name AS product_name, metadata.item_name AS vector_name
FROM products p FULL JOIN (FROM product_vectors WHERE ns = 'ns1') v USING (item_id) WHERE problem IS NOT NULL"""

VECTOR_HITS = f"""
SELECT query_id, item_id, rank, score, metadata.item_name AS item_name
FROM {sql.vector_hits()} JOIN product_vectors USING (item_id) WHERE ns = 'ns1'"""
