"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""

from __future__ import annotations

from collections.abc import Sequence

from shelfrank.schema import ATTRIBUTES, DIMENSION, REQUIRED_FIELDS, SEARCH_FIELDS

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

TEXT_COLUMNS = ", ".join(ATTRIBUTES)
TEXT_COLUMNS_OR_EMPTY = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in ATTRIBUTES
)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
IS_NAMED = (
    "coalesce(list_contains([e.language_tag FOR e IN item_name], 'en_US'), false)"
)

PASSAGE = """CASE WHEN item_name <> '' THEN concat_ws(chr(10), 'Product Name: ' || item_name,
    '- bullet points: ' || nullif(bullet_point, ''),
    '- description: ' || nullif(product_description, '')) ELSE '' END"""

STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"


def terms(text: str) -> str:
    """Build an expression that extracts lowercase search terms from ``text``."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def tokens(text: str) -> str:
    """Build an expression that splits ``text`` into word and punctuation tokens."""
    return rf"regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+|[^{WHITESPACE_CHARS}]')"


def strip(text: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def without_stop_words(text: str) -> str:
    """Build an expression that removes the words in ``stop_list`` from ``text``."""
    filtered_tokens = (
        f"[t FOR t IN {tokens(text)} IF NOT list_contains(stop_list, lower(t))]"
    )
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce(array_to_string({filtered_tokens}, ' '), '') END"


PREPROCESSED = (
    f"{without_stop_words('item_keywords')} AS preprocessed_keywords, "
    f"{without_stop_words('product_description')} AS preprocessed_description"
)
SENTENCE = strip("concat(item_name, ' ', bullet_point, ' ', product_description)")


def values(attribute: str, locale: str = "'en_US'") -> str:
    """Build an expression that lists an attribute's non-null values for a locale."""
    return f"coalesce([e.value FOR e IN {attribute} IF e.language_tag = {locale} AND e.value IS NOT NULL], [])"


def joined(attribute: str, separator: str, locale: str = "'en_US'") -> str:
    """Build an expression that concatenates an attribute's values for a locale (null if there are none)."""
    return f"list_aggregate({values(attribute, locale)}, 'string_agg', '{separator}')"


def flattened(listings: str, locale: str = "'en_US'") -> str:
    """Build a subquery that flattens the five localized attributes of ``listings`` to strings."""
    text_columns = ", ".join(
        f"{strip(joined(name, ' ', locale))} AS {name}" for name in ATTRIBUTES
    )
    return f"(SELECT * REPLACE ({text_columns}) FROM {listings})"


FIRST_NAME = f"coalesce(({values('item_name')})[1], '')"
CARD = f"""concat_ws(chr(10), 'Product Name: ' || {FIRST_NAME},
    '- bullet points: ' || {joined("bullet_point", ",")}, '- description: ' || {joined("product_description", ",")})"""


def is_usable(vector: str, dimension: int = DIMENSION) -> str:
    """Build a predicate that checks a vector is finite, non-zero and of the expected dimension."""
    finite = f"[x FOR x IN {vector} IF isfinite(x)]"
    nonzero = f"[x FOR x IN {vector} IF x <> 0]"
    return f"coalesce(len({vector}) = {dimension} AND len({finite}) = {dimension} AND len({nonzero}) > 0, false)"


def rank(partition_by: str, score: str = "score", decimals: int = 6) -> str:
    """Build a window expression that ranks hits by descending rounded score, breaking ties by ``item_id``."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, {decimals}) DESC, item_id)::INTEGER"


def analyzed(
    documents: str = "products",
    fields: Sequence[str] = SEARCH_FIELDS,
    scope: str = "''",
) -> str:
    """Build a subquery that tokenizes each document field, dropping fields with no terms."""
    field_selects = (
        f"SELECT {scope} AS scope, item_id, '{field}' AS field, {terms(field)} AS terms FROM texts"
        for field in fields
    )
    union_sql = " UNION ALL ".join(field_selects)
    return f"""(
        WITH texts AS (FROM {documents})
        SELECT *, len(terms)::INTEGER AS dl FROM ({union_sql}) WHERE len(terms) > 0)"""


def postings(
    documents: str = "products",
    fields: Sequence[str] = SEARCH_FIELDS,
    scope: str = "''",
) -> str:
    """Build a subquery of postings with their term statistics, field statistics and BM25 ``weight``."""
    return f"""(
        WITH analyzed AS {analyzed(documents, fields, scope)},
        lengths AS (SELECT scope, field, count(*) AS n, avg(dl) AS avgdl FROM analyzed GROUP BY ALL),
        occurrences AS (
            SELECT scope, item_id, field, dl, unnest(terms) AS term, unnest(range(dl)) AS place FROM analyzed),
        counted AS (
            SELECT scope, field, term, item_id, dl, count(*)::INTEGER AS tf,
                   list(place::INTEGER ORDER BY place) AS positions
            FROM occurrences GROUP BY ALL),
        described AS (
            SELECT *, count(*) OVER term AS df, (sum(tf) OVER term)::BIGINT AS total_tf
            FROM counted JOIN lengths USING (scope, field) WINDOW term AS (PARTITION BY scope, field, term))
        SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf,
               idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS weight
        FROM described)"""


def query_terms(queries: str = "search_queries", scope: str = "''") -> str:
    """Build a subquery with one row per term occurrence in each query."""
    return f"(SELECT query_id, {scope} AS scope, unnest({terms('query_text')}) AS term FROM {queries})"


def field_scores(postings_sql: str = postings(), asked: str = query_terms()) -> str:
    """Build a subquery of BM25 scores per query, document and field for the query terms in ``asked``."""
    return f"""(
        SELECT query_id, item_id, field, sum(weight) AS score, count(DISTINCT term)::INTEGER AS n_matched
        FROM {asked} JOIN {postings_sql} USING (scope, term) GROUP BY ALL)"""


def text_hits(postings_sql: str = postings(), asked: str = query_terms()) -> str:
    """Build a subquery of the top 10 documents per query, ranked by their best field score."""
    return f"""(
        SELECT query_id, item_id, {rank("query_id")} AS rank, score
        FROM (SELECT query_id, item_id, max(score) AS score FROM {field_scores(postings_sql, asked)} GROUP BY ALL)
        QUALIFY rank <= 10)"""


def vector_hits(
    records: str = "(FROM product_vectors WHERE ns = 'ns1')",
    queries: str = "search_queries",
    k: int = 3,
    dimension: int = DIMENSION,
) -> str:
    """Build a subquery of the ``k`` nearest neighbours per query, using brute-force cosine similarity."""
    is_valid = is_usable("embedding", dimension)
    return f"""(
        SELECT query_id, item_id, {rank("query_id")} AS rank, score
        FROM (SELECT query_id, item_id, list_cosine_similarity(q.embedding::DOUBLE[], r.embedding::DOUBLE[]) AS score
              FROM (FROM {queries} WHERE {is_valid}) q, (FROM {records} WHERE {is_valid}) r)
        QUALIFY rank <= {k})"""


def candidates(
    vector_hits_sql: str = vector_hits(), text_hits_sql: str = text_hits()
) -> str:
    """Build a subquery that full outer joins vector and text hits, keeping the rank from each."""
    return f"""(
        WITH v AS (FROM {vector_hits_sql}), t AS (FROM {text_hits_sql})
        SELECT query_id, item_id, v.rank AS vector_rank, t.rank AS text_rank
        FROM v FULL JOIN t USING (query_id, item_id))"""


def fused(candidates_sql: str = candidates()) -> str:
    """Build a subquery that ranks candidates by reciprocal rank fusion (RRF)."""
    return f"""(
        SELECT query_id, item_id, {rank("query_id")} AS rank, score, vector_rank, text_rank
        FROM (SELECT *, coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + text_rank), 0) AS score
              FROM {candidates_sql}))"""


def term_coverage(query: str, text: str) -> str:
    """Build an expression for the fraction of distinct query terms that appear in ``text``."""
    distinct_terms = f"list_distinct({terms(query)})"
    return f"coalesce(len(list_intersect({distinct_terms}, {terms(text)})) / nullif(len({distinct_terms}), 0), 0)"


def reranked(candidates_sql: str = candidates(), documents: str = "products") -> str:
    """Build a subquery that reranks candidates by the query term coverage of their passages."""
    return f"""(
        SELECT *, {rank("query_id")} AS rank
        FROM (SELECT query_id, item_id, vector_rank, text_rank, coalesce(item_name, '') AS item_name,
                     {term_coverage("query_text", PASSAGE)} AS score
              FROM {candidates_sql} JOIN {documents} USING (item_id) JOIN search_queries USING (query_id)))"""


def hashed_embeddings(source: str, key: str, text: str) -> str:
    """Build a subquery that returns ``key`` and the feature-hashed ``embedding`` of ``text``."""
    return f"""(
        WITH given AS (SELECT {key}, {text} AS given_text FROM {source}),
        digests AS (SELECT {key}, md5(unnest({terms("given_text")})) AS digest FROM given),
        parts AS (
            SELECT {key}, ('0x' || digest[1:8])::BIGINT % {DIMENSION} AS place,
                   1 - 2 * (('0x' || digest[9])::INTEGER % 2) AS part
            FROM digests
            UNION ALL SELECT {key}, unnest(range({DIMENSION})), 0 FROM given)
        SELECT {key}, list(total::FLOAT ORDER BY place) AS embedding
        FROM (SELECT {key}, place, sum(part) AS total FROM parts GROUP BY ALL) GROUP BY ALL)"""


def json_object(text: str) -> str:
    """Build an expression that returns ``text`` if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def messages(update_log: str = "listing_updates") -> str:
    """Build a subquery that parses update message payloads and flags malformed ones."""
    return f"""(
        SELECT msg_partition, msg_offset, sent_at, body IS NULL AS is_malformed, body ->> 'ASIN' AS item_id,
               body ->> 'item_keywords' AS item_keywords, body ->> 'product_description' AS product_description
        FROM (SELECT *, {json_object("try(decode(payload))")} AS body FROM {update_log}))"""


def patches(update_log: str = "listing_updates") -> str:
    """Build a subquery of the latest non-null value per item and field, ordering messages by partition and offset."""
    return f"""(
        SELECT item_id, arg_max(item_keywords, (msg_partition, msg_offset)) AS item_keywords,
               arg_max(product_description, (msg_partition, msg_offset)) AS product_description,
               count(DISTINCT (msg_partition, msg_offset)) AS n_messages
        FROM {messages(update_log)} WHERE item_id IS NOT NULL GROUP BY ALL)"""
