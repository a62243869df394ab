"""Approximate keyword search that skips the postings of high-frequency terms.

A few common terms account for much of an index but contribute little to scores. Candidates are retrieved using each
query's remaining terms, then rescored from their text with all terms. Scores are exact, and each query returns as many
hits as exact search. The only error is missing a hit that would have qualified solely because of the common terms.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.bm25 import TermLookup, best_field_score
from shelfrank.operators.keyword_search import top_hits_by_field
from shelfrank.operators.ranking import top_k
from shelfrank.operators.text_index import TextScan
from shelfrank.schema import DEFAULT_TEXT_K

COMMON_TERM_RATIO = 0.2


def prune_common_terms(
    found: TermLookup, k: int = DEFAULT_TEXT_K, common_share: float = COMMON_TERM_RATIO
) -> TermLookup:
    """Drop query terms whose document frequency ratio exceeds ``common_share`` in any field.

    If a query's other terms might match fewer than ``k`` documents, keep common terms, rarest first, to guarantee ``k``.
    """
    term_window = Window.partitionBy("query_id", "term")
    rarer_terms_window = (
        Window.partitionBy("query_id")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranked_terms = (
        found.weighted.repartition("query_id")
        .withColumn("share", F.max(F.col("df") / F.col("n")).over(term_window))
        .withColumn(
            "place",
            F.dense_rank().over(
                Window.partitionBy("query_id").orderBy("share", "term")
            ),
        )
        .withColumn(
            "sure_hits", F.coalesce(F.max("df").over(rarer_terms_window), F.lit(0))
        )
    )
    return found.part(
        ranked_terms.filter(f"share <= {common_share} OR sure_hits < {k}").select(
            *found.weighted.columns
        )
    )


def pruned_hits(
    found: TermLookup, k: int = DEFAULT_TEXT_K, common_share: float = COMMON_TERM_RATIO
) -> DataFrame:
    """Approximate :func:`~shelfrank.operators.keyword_search.top_hits`. The result is exact if ``common_share`` is 1."""
    candidates = (
        top_hits_by_field(prune_common_terms(found, k, common_share), k)
        .select("query_id", "item_id")
        .distinct()
    )
    text_scan = TextScan(found.index.documents, found.index.fields, found.index.scope)
    matches = replace(found, index=text_scan).matches_of(candidates)
    scores = matches.groupBy("query_id", "item_id").agg(
        best_field_score(found.index.fields).alias("score")
    )
    return top_k(scores, ["query_id"], k).select("query_id", "item_id", "rank", "score")
