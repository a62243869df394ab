"""Top-k retrieval and match counts for batches of keyword queries.

Broad queries, which match a significant fraction of the documents, are scored in blocks
(:mod:`shelfrank.operators.text_blocks`) if they can be broadcast. All others, such as the long tail of IDs and model
codes in a request log, are joined to the postings of their terms. Both strategies are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import terms
from shelfrank.operators.bm25 import DEFAULT_BM25, Bm25, TermLookup, look_up_queries
from shelfrank.operators.ranking import top_k
from shelfrank.operators.text_blocks import block_top_k_candidates, block_match_counts
from shelfrank.operators.text_index import TextScan
from shelfrank.schema import SEARCH_FIELDS, DEFAULT_TEXT_K

# Up to this many weighted terms, scoring a few narrow queries against every block is cheaper than a second pass.
MAX_UNDIVIDED_TERMS = 50_000

# Minimum average number of matches per document for a query to be classified as broad.
BROAD_SHARE = 0.0005

_SearchStrategy = Callable[[TermLookup], DataFrame]


def _dispatch_by_query_breadth(
    found: TermLookup, block_strategy: _SearchStrategy, join_strategy: _SearchStrategy
) -> DataFrame:
    if found.is_small and found.n_terms <= MAX_UNDIVIDED_TERMS:
        return block_strategy(found)
    breadth = F.sum(F.col("df") / F.col("n")).over(Window.partitionBy("query_id"))
    flagged = found.weighted.withColumn("is_broad", breadth >= BROAD_SHARE)
    broad, narrow = (
        found.part(flagged.filter(predicate).drop("is_broad"))
        for predicate in ("is_broad", "NOT is_broad")
    )
    if not (broad.is_small and broad.n_terms):
        return join_strategy(found)
    return (
        block_strategy(broad).unionByName(join_strategy(narrow))
        if narrow.n_terms
        else block_strategy(broad)
    )


def top_hits_by_field(
    found: TermLookup,
    k: int = DEFAULT_TEXT_K,
    settings: Sequence[Bm25] = (DEFAULT_BM25,),
) -> DataFrame:
    """Return the top ``k`` documents per query, ``field`` and ``setting`` index, scoring each field independently."""

    def score_all_matches(lookup: TermLookup) -> DataFrame:
        keys = ["query_id", "item_id", "field"]
        sums = F.array(*(F.sum(bm25.contribution()) for bm25 in settings)).alias("sums")
        return (
            lookup.matches()
            .groupBy(*keys)
            .agg(sums)
            .selectExpr(*keys, "posexplode(sums) AS (setting, score)")
        )

    scores = _dispatch_by_query_breadth(
        found,
        lambda lookup: block_top_k_candidates(lookup, max(k, 1), settings),
        score_all_matches,
    )
    return top_k(scores, ["query_id", "setting", "field"], k)


def top_hits_by_setting(
    found: TermLookup, k: int, settings: Sequence[Bm25]
) -> DataFrame:
    """Return the top ``k`` documents per query and ``setting`` index, ranked by best-field score.

    Anything that outranks a document in its best field also outranks it overall, so the top ``k`` per field suffice.
    """
    field_hits = top_hits_by_field(found, k, settings).repartition("query_id")
    scores = field_hits.groupBy("query_id", "setting", "item_id").agg(
        F.max("score").alias("score")
    )
    return top_k(scores, ["query_id", "setting"], k)


def top_hits(
    found: TermLookup, k: int = DEFAULT_TEXT_K, bm25: Bm25 = DEFAULT_BM25
) -> DataFrame:
    """Return the top ``k`` documents per query by best-field score, as ``(query_id, item_id, rank, score)``."""
    return top_hits_by_setting(found, k, [bm25]).select(
        "query_id", "item_id", "rank", "score"
    )


def _joined_match_counts(found: TermLookup) -> DataFrame:
    with_counts = found.part(
        found.weighted.withColumn(
            "n_known", F.count("*").over(Window.partitionBy("query_id"))
        )
    )
    documents = (
        with_counts.matches()
        .groupBy("query_id", "item_id")
        .agg(F.expr("count(*) = max(n_known) AS has_all"))
    )
    return documents.groupBy("query_id").agg(
        F.count("*").alias("n_any"), F.count_if("has_all").alias("n_all")
    )


def match_counts(
    documents: DataFrame, queries: DataFrame, fields: Sequence[str] = SEARCH_FIELDS
) -> DataFrame:
    """Count each query's distinct and unknown terms, and the documents matching any or all terms across ``fields``."""
    concatenated = documents.select(
        "item_id", F.concat_ws(" ", *fields).alias("all_fields")
    )
    found = look_up_queries(TextScan(concatenated, ["all_fields"]), queries)

    term_counts = queries.select(
        "query_id", F.array_size(F.array_distinct(terms("query_text"))).alias("n_terms")
    )
    known_terms = found.weighted.selectExpr("query_id", "1 AS n_known")
    doc_counts = _dispatch_by_query_breadth(
        found, block_match_counts, _joined_match_counts
    )
    partial_counts = term_counts.unionByName(
        known_terms, allowMissingColumns=True
    ).unionByName(doc_counts, allowMissingColumns=True)
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_terms", "n_known", "n_any", "n_all")
    )
    totals = partial_counts.groupBy("query_id").agg(*sums)
    return totals.selectExpr(
        "query_id",
        "int(n_terms) AS n_terms",
        "int(n_terms - n_known) AS n_unknown",
        "n_any",
        "if(n_known = n_terms, n_all, 0) AS n_all",
    )
