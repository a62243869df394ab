"""Jobs over a skewed search request log, in which a few queries are very frequent and most are rare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import terms
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.operators.text_index import TextIndex
from shelfrank.operators.vocabulary import suggest_spellings
from shelfrank.plans.search import text_hits
from shelfrank.schema import DEFAULT_TEXT_K
from shelfrank.sources.store import Store, Table
from shelfrank.workspace import materialize

SEARCH_RESULTS = Table("answers")


def run_search_requests(
    index: TextIndex, requests: DataFrame, k: int = DEFAULT_TEXT_K
) -> DataFrame:
    """Return the text hits for each distinct request, with its ``requested_at``.

    Requests with the same terms, in any order, are searched once and share the results.
    """
    normalized_query = F.array_join(F.sort_array(terms("query_text")), " ").alias(
        "wording"
    )
    normalized_requests = materialize(
        requests.select("request_id", "requested_at", normalized_query)
        .filter(F.col("wording") != "")
        .distinct()
    )
    distinct_queries = materialize(
        normalized_requests.groupBy("wording").agg(
            F.min("request_id").alias("query_id")
        )
    )

    hits = text_hits(
        index, distinct_queries.withColumnRenamed("wording", "query_text"), k
    )
    hits_by_query = hits.groupBy("query_id").agg(
        F.collect_list(F.struct("item_id", "rank", "score")).alias("hits")
    )
    results = materialize(
        hits_by_query.join(distinct_queries, "query_id").select("wording", "hits")
    )
    return skew_aware_join(normalized_requests, results, ["wording"]).select(
        "request_id", F.inline("hits"), "requested_at"
    )


def replay_log(
    index: TextIndex,
    requests: DataFrame,
    target: str,
    k: int = DEFAULT_TEXT_K,
    replace: bool = False,
) -> DataFrame:
    """Run all logged requests, write :data:`SEARCH_RESULTS` to ``target`` and return the stored table."""
    store = Store(requests.sparkSession, target)
    if not replace:
        store.require_absent()
    return store.start(
        {SEARCH_RESULTS: run_search_requests(index, requests, k)}, replace=replace
    ).read(SEARCH_RESULTS)


def zero_result_queries(
    index: TextIndex, requests: DataFrame, spelling_field: str = "item_name"
) -> DataFrame:
    """Return the logged queries that have no indexed terms, with their request count and latest request time.

    The ``suggestion`` replaces each term with the most frequent term in ``spelling_field`` at edit distance 1.
    """
    normalized_requests = requests.select(
        "request_id",
        "requested_at",
        F.array_join(terms("query_text"), " ").alias("query_terms"),
    )
    query_stats = normalized_requests.filter(F.col("query_terms") != "").groupBy(
        "query_terms"
    )
    query_stats = query_stats.agg(
        F.min("request_id").alias("query_id"),
        F.count_distinct("request_id").alias("n_requests"),
        F.max("requested_at").alias("last_requested_at"),
    )
    query_stats = materialize(query_stats)
    words = query_stats.select(
        "query_id", F.posexplode(F.split("query_terms", " ")).alias("place", "word")
    )

    term_stats = index.vocabulary()
    unknown_words = (
        words.select("word")
        .distinct()
        .join(term_stats, F.col("word") == F.col("term"), "left_anti")
    )
    unknown_words = materialize(unknown_words)
    corrections = suggest_spellings(
        unknown_words, term_stats.filter(F.col("field") == spelling_field)
    )

    corrected_words = skew_aware_join(
        words, materialize(unknown_words.join(corrections, "word", "left")), ["word"]
    )
    ordered_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    suggestions = corrected_words.groupBy("query_id").agg(
        F.count("*").alias("n_unknown"),
        F.nullif(F.array_join(ordered_terms, " "), F.lit("")).alias("suggestion"),
    )
    unmatched_queries = query_stats.join(suggestions, "query_id").filter(
        F.col("n_unknown") == F.size(F.split("query_terms", " "))
    )
    return unmatched_queries.select(
        "query_terms", "n_requests", "last_requested_at", "suggestion"
    )
