"""DuckDB SQL equivalents of the queries in :mod:`shelfrank.queries.text`."""

from shelfrank.queries import sql_parts as sql
from shelfrank.queries.catalog_sql import (
    DELIVERED_PRODUCTS,
    LOCALE_CATALOG,
    STOP_WORD_FREE_TEXTS,
)
from shelfrank.schema import PREPROCESSED_FIELDS, SEARCH_FIELDS

ANALYZED_FIELDS = f"SELECT item_id, field, terms, dl FROM {sql.analyzed()}"

POSTINGS = f"SELECT field, term, item_id, tf, dl, positions FROM {sql.postings()}"

TERM_STATS = f"SELECT DISTINCT field, term, df, total_tf, idf FROM {sql.postings()}"

FIELD_STATS = f"""
SELECT field, count(dl) AS n, (SELECT count(*) FROM products) - count(dl) AS n_empty,
       coalesce(sum(dl), 0)::BIGINT AS total_terms, avg(dl) AS avgdl, max(dl) AS max_dl
FROM (SELECT unnest({list(SEARCH_FIELDS)}) AS field) LEFT JOIN {sql.analyzed()} USING (field) GROUP BY field"""

_MERGED = f"""(
    WITH delivered AS (SELECT item_id, {sql.TEXT_COLUMNS} FROM ({DELIVERED_PRODUCTS}))
    FROM delivered UNION ALL SELECT item_id, {sql.TEXT_COLUMNS} FROM products ANTI JOIN delivered USING (item_id))"""

MERGED_INDEX_STATS = (
    f"SELECT DISTINCT field, term, df, total_tf, n, avgdl FROM {sql.postings(_MERGED)}"
)

TEXT_HITS_WITH_TEXTS = f"""
SELECT query_id, item_id, rank, score, {sql.TEXT_COLUMNS_OR_EMPTY} FROM {sql.text_hits()} JOIN products USING (item_id)"""

FIELD_HITS = f"""
SELECT query_id, field, item_id, {sql.rank("query_id, field")} AS rank, score FROM {sql.field_scores()}
QUALIFY rank <= 10"""

LABELLED_FIELD_SCORES = f"SELECT * FROM {sql.field_scores()} SEMI JOIN relevance_labels USING (query_id, item_id)"

MATCH_COUNTS = f"""
WITH asked AS (SELECT DISTINCT query_id, term FROM {sql.query_terms()}),
held AS (SELECT DISTINCT item_id, term FROM {sql.postings()}),
sizes AS (
    SELECT query_id, count(term)::INTEGER AS n_terms,
           (count(term) FILTER (term NOT IN (SELECT term FROM held)))::INTEGER AS n_unknown
    FROM search_queries LEFT JOIN asked USING (query_id) GROUP BY ALL),
matched AS (SELECT query_id, item_id, count(*) AS n_held FROM asked JOIN held USING (term) GROUP BY ALL)
SELECT query_id, n_terms, n_unknown, count(item_id) AS n_any, count(*) FILTER (n_held = n_terms) AS n_all
FROM sizes LEFT JOIN matched USING (query_id) GROUP BY ALL"""

EXPLAINED_HITS = f"""
WITH postings AS {sql.postings()},
winners AS (
    SELECT query_id, item_id, rank, first(field ORDER BY round(f.score, 6) DESC, field) AS field
    FROM {sql.text_hits("postings")} JOIN {sql.field_scores("postings")} f USING (query_id, item_id) GROUP BY ALL)
SELECT query_id, item_id, term, rank, field, tf, dl, df, sum(weight) AS contribution
FROM winners JOIN {sql.query_terms()} USING (query_id) JOIN postings USING (item_id, field, term) GROUP BY ALL"""

_QUERY_LOCALE = "coalesce(locale, 'en_US')"

LOCALE_HITS = f"""
WITH catalog AS ({LOCALE_CATALOG})
SELECT query_id, item_id, rank, score, locale, item_name
FROM {sql.text_hits(sql.postings("catalog", scope="locale"), sql.query_terms(scope=_QUERY_LOCALE))}
JOIN (SELECT query_id, {_QUERY_LOCALE} AS locale FROM search_queries) USING (query_id)
JOIN catalog USING (locale, item_id)"""

_PREPROCESSED_POSTINGS = sql.postings(
    f"({STOP_WORD_FREE_TEXTS})", list(PREPROCESSED_FIELDS.values())
)
_CONTENT_TERMS = f"(FROM {sql.query_terms()} ANTI JOIN stop_words ON term = word)"

STOP_WORD_FREE_HITS = (
    f"SELECT * FROM {sql.text_hits(_PREPROCESSED_POSTINGS, _CONTENT_TERMS)}"
)

PROSE_POSTINGS = sql.postings(
    "(SELECT doc_id AS item_id, text FROM documents)", ["text"]
)
_PASSAGE_TERMS = sql.query_terms(
    "(SELECT item_id AS query_id, text AS query_text FROM benchmark)"
)

PROSE_HITS = f"SELECT query_id, item_id AS doc_id, rank, score FROM {sql.text_hits(PROSE_POSTINGS, _PASSAGE_TERMS)}"

_REQUEST_TERMS = sql.query_terms(
    "(SELECT DISTINCT query_text AS query_id, query_text FROM search_requests)"
)

REQUEST_HITS = f"""
SELECT DISTINCT request_id, item_id, rank, score
FROM search_requests JOIN {sql.text_hits(asked=_REQUEST_TERMS)} ON query_id = query_text"""


def _edit_distance(left: str, right: str) -> str:
    """Build an expression for the Levenshtein distance in code points.

    DuckDB counts bytes, so non-ASCII characters are mapped to ASCII capitals and symbols, which never occur in terms.
    """
    non_ascii = rf"coalesce(array_to_string(list_distinct(regexp_extract_all({left} || {right}, '[^\x00-\x7f]')), ''), '')"
    placeholders = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,:;<=>?@'"
    return f"levenshtein(translate({left}, {non_ascii}, {placeholders}), translate({right}, {non_ascii}, {placeholders}))"


ZERO_RESULT_QUERIES = f"""
WITH vocabulary AS (SELECT DISTINCT field, term, df FROM {sql.postings()}),
asked AS (
    SELECT {sql.terms("query_text")} AS words, count(DISTINCT request_id) AS n_requests,
           max(requested_at) AS last_requested_at
    FROM search_requests WHERE len({sql.terms("query_text")}) > 0 GROUP BY ALL),
placed AS (SELECT words, unnest(words) AS word, unnest(range(len(words))) AS place FROM asked),
failed AS (FROM placed WHERE words NOT IN (SELECT words FROM placed JOIN vocabulary ON word = term)),
spellings AS (
    SELECT word, first(term ORDER BY df DESC, term) AS term
    FROM (SELECT DISTINCT word FROM failed) JOIN (FROM vocabulary WHERE field = 'item_name')
      ON CASE WHEN abs(length(word) - length(term)) <= 1 AND levenshtein(word, term) <= 4
          THEN {_edit_distance("word", "term")} = 1 END
    GROUP BY word)
SELECT array_to_string(words, ' ') AS query_terms, n_requests, last_requested_at,
       string_agg(term, ' ' ORDER BY place) AS suggestion
FROM asked JOIN failed USING (words) LEFT JOIN spellings USING (word) GROUP BY ALL"""

_FIELD_MATCHES = "coalesce(field_name, field) = field"
_LIKE_PATTERN = (
    r"translate(regexp_replace(lower(clause_text), '[%_]', ' ', 'g'), '*?', '%_')"
)

_CLAUSE_CTES = f"""
WITH RECURSIVE postings AS {sql.postings()},
vocabulary AS (SELECT DISTINCT field, term FROM postings),
slots AS (
    SELECT *, unnest(words) AS term, unnest(range(len(words))) AS slot
    FROM (SELECT *, {sql.terms("clause_text")} AS words FROM query_clauses WHERE kind IN ('term', 'phrase'))),
written AS (FROM slots JOIN postings USING (term) WHERE {_FIELD_MATCHES}),
written_scores AS (SELECT clause_id, kind, item_id, field, sum(weight) AS score FROM written GROUP BY ALL),
occurrences AS (
    SELECT clause_id, item_id, field, slot, slot = len(words) - 1 AS is_last, greatest(distance, 0) AS slack,
           unnest(positions) AS place
    FROM written WHERE kind = 'phrase'),
chains AS (
    SELECT clause_id, item_id, field, slot, is_last, place AS start, place FROM occurrences WHERE slot = 0
    UNION
    SELECT clause_id, item_id, field, o.slot, o.is_last, start, o.place
    FROM chains c JOIN occurrences o USING (clause_id, item_id, field)
    WHERE o.slot = c.slot + 1 AND o.place > c.place AND o.place - start - o.slot <= slack),
fitting_terms AS (
    SELECT clause_id, kind, field, term FROM query_clauses JOIN vocabulary ON {_FIELD_MATCHES}
    WHERE CASE WHEN kind = 'exists' THEN true
               WHEN kind = 'range'
                   THEN term BETWEEN coalesce(lower(clause_text), term) AND coalesce(lower(upper_text), term)
               WHEN clause_text = '' THEN false
               WHEN kind = 'prefix' THEN starts_with(term, lower(clause_text))
               WHEN kind = 'wildcard' THEN term LIKE {_LIKE_PATTERN}
               WHEN kind = 'regex' THEN try(regexp_full_match(term, clause_text))
               WHEN kind = 'fuzzy' THEN {_edit_distance("term", "lower(clause_text)")} <= coalesce(distance, 2) END),
fitting AS (FROM fitting_terms JOIN postings USING (field, term)),
matches AS (
    SELECT clause_id, kind, item_id, max(score) AS score FROM written_scores
    WHERE kind = 'term' OR (clause_id, item_id, field) IN (SELECT (clause_id, item_id, field) FROM chains WHERE is_last)
    GROUP BY ALL
    UNION ALL SELECT clause_id, kind, item_id, max(CASE WHEN kind = 'fuzzy' THEN weight ELSE 1 END) FROM fitting
    GROUP BY ALL),
searches AS (
    SELECT search_id, count(*) FILTER (occur = 'must') AS n_required,
           bool_and(kind IS NOT DISTINCT FROM 'term') AS is_keyword_only
    FROM query_clauses GROUP BY ALL),
qualifying AS (
    SELECT search_id, is_keyword_only, item_id, sum(score) AS plain_score,
           sum(score * CASE WHEN isfinite(boost) AND boost >= 0 THEN boost ELSE 1 END) AS score
    FROM matches JOIN query_clauses USING (clause_id) JOIN searches USING (search_id)
    WHERE occur IN ('must', 'should', 'must_not') GROUP BY search_id, is_keyword_only, item_id, n_required
    HAVING count(*) FILTER (occur = 'must') = n_required AND count(*) FILTER (occur = 'must_not') = 0)"""


def _top_ten_sql(source: str, partition_by: str, score: str = "score") -> str:
    return f"""{_CLAUSE_CTES}
        SELECT {partition_by}, item_id, {sql.rank(partition_by, score)} AS rank, {score} AS score,
               count(*) OVER (PARTITION BY {partition_by}) AS n_matches
        FROM {source} QUALIFY rank <= 10"""


BOOLEAN_HITS = _top_ten_sql(
    "qualifying WHERE is_keyword_only", "search_id", "plain_score"
)

BOOSTED_HITS = f"""{_CLAUSE_CTES}
SELECT search_id, item_id, {sql.rank("search_id")} AS rank, score, plain_score
FROM qualifying WHERE is_keyword_only QUALIFY rank <= 10"""

PHRASE_HITS = _top_ten_sql("matches WHERE kind = 'phrase'", "clause_id")

FUZZY_HITS = _top_ten_sql("matches WHERE kind = 'fuzzy'", "clause_id")

PATTERN_MATCHES = f"""{_CLAUSE_CTES}
SELECT clause_id, item_id, list(DISTINCT term ORDER BY term) AS matched_terms
FROM fitting WHERE kind IN ('prefix', 'wildcard', 'regex') GROUP BY ALL"""

RANGE_AND_EXISTS_MATCHES = f"""{_CLAUSE_CTES}
SELECT clause_id, item_id, count(DISTINCT field)::INTEGER AS n_fields FROM fitting WHERE kind IN ('range', 'exists')
GROUP BY ALL"""

MIXED_CLAUSE_HITS = _top_ten_sql("qualifying", "search_id")
