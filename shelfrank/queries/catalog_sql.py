"""DuckDB reference queries for :mod:`shelfrank.queries.catalog`."""

from shelfrank.queries import sql_parts as sql
from shelfrank.schema import ATTRIBUTES, REQUIRED_FIELDS

DELIVERED_PRODUCTS = f"""
SELECT load_no, item_id, {sql.TEXT_COLUMNS} FROM {sql.flattened("listings")} WHERE {sql.IS_COMPLETE}
QUALIFY load_no = max(load_no) OVER (PARTITION BY item_id)"""

KEY_TYPES = f"""
WITH members AS (
    SELECT file_name, line_no, member.key AS json_key, arg_max(member.type, member.id) AS kind
    FROM (SELECT *, {sql.json_object("json_line")} AS body FROM listing_lines), json_each(body) AS member GROUP BY ALL),
counted AS (
    SELECT json_key,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS n_lines, count(DISTINCT file_name) AS n_files
    FROM members GROUP BY ALL)
SELECT *, count(nullif(json_type, 'null')) OVER (PARTITION BY json_key) > 1 AS has_conflict FROM counted"""

_MATCHES_SCHEMA = " AND ".join(
    f"""coalesce(json_type(body, '$.{name}'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'OBJECT'], json_type(body, '$.{name}[*]'))"""
    for name in ATTRIBUTES
)
_TYPED_ATTRIBUTES = ", ".join(
    f"""from_json(json_extract(body, '$.{name}'), '[{{"language_tag": "VARCHAR", "value": "VARCHAR"}}]') AS {name}"""
    for name in ATTRIBUTES
)

VALID_LINES = f"""
SELECT file_name, line_no, body ->> 'item_id' AS item_id, {_TYPED_ATTRIBUTES}, body ->> 'country' AS country
FROM (SELECT *, {sql.json_object("json_line")} AS body FROM listing_lines) WHERE body IS NOT NULL AND {_MATCHES_SCHEMA}"""

LOAD_COUNTS = f"""
WITH accepted AS (
    SELECT file_name, line_no, {sql.IS_COMPLETE} AS is_prepared,
           row_number() OVER (PARTITION BY item_id, is_prepared ORDER BY file_name DESC, line_no DESC) = 1 AS is_last
    FROM {sql.flattened(f"({VALID_LINES})")} WHERE item_id IS NOT NULL)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_prepared IS NULL) AS n_rejected,
       count(*) FILTER (NOT is_prepared) AS n_incomplete, count(*) FILTER (is_prepared) AS n_prepared,
       count(*) FILTER (is_prepared AND is_last) AS n_indexed
FROM listing_lines LEFT JOIN accepted USING (file_name, line_no) GROUP BY ALL"""

LOCALE_VALUES = f"""
SELECT load_no, item_id, {sql.FIRST_NAME} AS product_name, {sql.values("item_keywords")} AS keywords,
       {sql.values("bullet_point")} AS bullet_points, {sql.values("product_description")} AS descriptions,
       {sql.IS_NAMED} AS in_locale
FROM listings"""

NAMED_LISTINGS = f"SELECT * FROM listings WHERE item_id IS NOT NULL AND {sql.IS_NAMED}"

_MISSING_FIELDS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in REQUIRED_FIELDS
)

FLAT_LISTINGS = f"""
SELECT load_no, item_id, {sql.TEXT_COLUMNS}, [name FOR name IN [{_MISSING_FIELDS}] IF name IS NOT NULL] AS missing
FROM {sql.flattened("listings")}"""

_LISTINGS_BY_LOCALE = f"""
(SELECT *, unnest(list_distinct([e.language_tag FOR e IN list_concat({sql.TEXT_COLUMNS})])) AS locale FROM listings)"""

LOCALE_CATALOG = f"""
SELECT locale, item_id, load_no, {sql.TEXT_COLUMNS} FROM {sql.flattened(_LISTINGS_BY_LOCALE, "locale")} WHERE {sql.IS_COMPLETE}
QUALIFY load_no = max(load_no) OVER (PARTITION BY locale, item_id)"""

_ENTRIES = " UNION ALL ".join(
    f"SELECT load_no, item_id, '{name}' AS attribute, unnest({name}) AS entry FROM listings"
    for name in ATTRIBUTES
)

LOCALE_COVERAGE = f"""
SELECT coalesce(entry.language_tag, '') AS locale, attribute, count(*) AS n_values,
       count(*) FILTER ({sql.strip("entry.value")} = '') AS n_blank, count(DISTINCT load_no) AS n_listings,
       count(DISTINCT item_id) AS n_items, count(DISTINCT load_no) / (SELECT count(*) FROM listings) AS listing_share
FROM ({_ENTRIES}) WHERE entry.value IS NOT NULL GROUP BY 1, 2"""

PRODUCT_CARDS = f"""
SELECT load_no, item_id, {sql.FIRST_NAME} AS item_name, {sql.CARD} AS card FROM listings WHERE {sql.FIRST_NAME} <> ''"""

PRODUCT_PASSAGES = f"SELECT item_id, {sql.PASSAGE} AS passage FROM products"

NUMBERED_DOCUMENTS = f"""
SELECT row_number() OVER (ORDER BY load_no) AS ordinal, item_id, {sql.TEXT_COLUMNS_OR_EMPTY}
FROM {sql.flattened("listings")} WHERE {sql.IS_COMPLETE}"""

TRIAL_CORPUS = f"""
SELECT row_number() OVER (ORDER BY load_no) AS ordinal, load_no, item_id, item_name
FROM {sql.flattened("listings")} WHERE {sql.IS_COMPLETE} QUALIFY ordinal <= 19900"""

MERGED_PRODUCTS = f"""
WITH winners AS (FROM {sql.flattened(f"({NAMED_LISTINGS})")} QUALIFY load_no = max(load_no) OVER (PARTITION BY item_id))
SELECT item_id, {sql.TEXT_COLUMNS}, country,
       CASE WHEN item_id IN (SELECT item_id FROM products) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM winners
UNION ALL SELECT item_id, {sql.TEXT_COLUMNS}, NULL, 'kept' FROM products ANTI JOIN winners USING (item_id)"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN p.item_id IS NOT NULL AND coalesce(d.{name}, '') <> coalesce(p.{name}, '') THEN '{name}' END"
    for name in sorted(ATTRIBUTES)
)

REINDEX_PLAN = f"""
WITH compared AS (
    SELECT d.item_id, load_no, p.item_id IS NULL AS is_new,
           [name FOR name IN [{_CHANGED_FIELDS}] IF name IS NOT NULL] AS changed_fields
    FROM ({DELIVERED_PRODUCTS}) d LEFT JOIN products p ON d.item_id = p.item_id)
SELECT item_id, load_no,
       CASE WHEN is_new THEN 'insert'
            WHEN list_has_any(changed_fields, ['item_name', 'bullet_point', 'product_description']) THEN 'reembed'
            WHEN len(changed_fields) > 0 THEN 'reindex' ELSE 'skip' END AS action,
       changed_fields
FROM compared"""

REFRESHED_INDEXES = f"""
WITH delivered AS ({DELIVERED_PRODUCTS}),
indexed AS (
    SELECT item_id, {sql.TEXT_COLUMNS_OR_EMPTY}
    FROM (FROM products ANTI JOIN delivered USING (item_id) UNION ALL BY NAME FROM delivered)),
vectors AS (FROM {sql.hashed_embeddings("indexed", "item_id", sql.SENTENCE)} WHERE {sql.is_usable("embedding")})
SELECT item_id, action, {sql.TEXT_COLUMNS}, coalesce(n_terms, 0)::BIGINT AS n_terms, embedding,
       CASE WHEN embedding IS NOT NULL THEN item_name END AS vector_name
FROM indexed LEFT JOIN (SELECT item_id, sum(dl) AS n_terms FROM {sql.analyzed("indexed")} GROUP BY ALL) USING (item_id)
LEFT JOIN vectors USING (item_id) LEFT JOIN ({REINDEX_PLAN}) USING (item_id)"""

PATCHES = f"SELECT * FROM {sql.patches()}"

STOP_WORD_FREE_TEXTS = f"""
SELECT item_id, {sql.tokens("product_description")} AS description_tokens, {sql.PREPROCESSED}
FROM products, {sql.STOP_LIST}"""
