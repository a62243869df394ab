"""Combining the hit lists of several retrievers. A *leg* is one retriever's list for one query.

The functions take the grouping into queries as :class:`~shelfrank.operators.partitioning.Groups`, so that
they serve both the short lists of a hybrid search and a log in which one list may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.partitioning import SkewAwareGrouping
from shelfrank.operators.ranking import hit_sort_order
from shelfrank.schema import RRF_K, SCORE_DECIMALS, DEFAULT_TEXT_K, DEFAULT_VECTOR_K

VECTOR_LEG = 0
TEXT_LEG = 1


def union_legs(vector_hits: DataFrame, text_hits: DataFrame) -> DataFrame:
    """Two ranked hit tables as one of ``(query_id, leg, item_id, leg_rank, leg_score)``."""

    def tagged(hits: DataFrame, leg: int) -> DataFrame:
        return hits.selectExpr(
            "query_id",
            f"{leg} AS leg",
            "item_id",
            "rank AS leg_rank",
            "score AS leg_score",
        )

    return tagged(vector_hits, VECTOR_LEG).union(tagged(text_hits, TEXT_LEG))


def _filter_finite_scores(hits: DataFrame) -> DataFrame:
    # NaN sorts above infinity, so this drops it as well.
    return hits.filter(F.abs("score") < float("inf"))


def rank_legs(hits: DataFrame, queries: SkewAwareGrouping) -> DataFrame:
    """Give raw ``(leg, item_id, score)`` hits their ``leg_rank``.

    An item counts once per leg, at its highest score. Hits without a finite score are ignored.
    """
    best = (
        _filter_finite_scores(hits)
        .groupBy(*queries.keys, "leg", "item_id")
        .agg(F.max("score").alias("score"))
    )
    return queries.rank(best, [F.desc("score"), "item_id"], "leg_rank", within=["leg"])


def truncate_legs(
    legs: DataFrame,
    requests: DataFrame,
    queries: SkewAwareGrouping,
    vector_k: int = DEFAULT_VECTOR_K,
    other_k: int = DEFAULT_TEXT_K,
) -> DataFrame:
    """Cut the vector leg at its request's ``top_k``, or else at ``vector_k``, and every other leg at ``other_k``."""
    asked = requests.groupBy(*queries.keys).agg(F.max("top_k").alias("top_k"))
    length = F.when(
        F.col("leg") == VECTOR_LEG, F.coalesce("top_k", F.lit(vector_k))
    ).otherwise(other_k)
    return (
        queries.join(legs, asked, "left")
        .filter(F.col("leg_rank") <= length)
        .drop("top_k")
    )


def reciprocal_rank(constant: Column | int = RRF_K) -> Column:
    """What a hit is worth at its ``leg_rank`` (Cormack et al. 2009)."""
    return 1.0 / (F.col("leg_rank").cast("double") + constant)


def leg_ranks() -> list[Column]:
    """Aggregates over an item's hits: its ``vector_rank`` and ``text_rank``, null where it is absent."""
    return [
        F.min(F.when(F.col("leg") == leg, F.col("leg_rank"))).alias(name)
        for name, leg in (("vector_rank", VECTOR_LEG), ("text_rank", TEXT_LEG))
    ]


def interleave(
    legs: DataFrame, queries: SkewAwareGrouping, constant: int = RRF_K
) -> DataFrame:
    """Merge the legs by reciprocal rank, the lower leg first on ties. An item in two legs appears twice."""
    return queries.rank(
        legs.withColumn("score", reciprocal_rank(constant)), ["leg_rank", "leg"], "rank"
    )


def fuse(
    legs: DataFrame,
    queries: SkewAwareGrouping,
    constant: Column | int = RRF_K,
    decimals: int = SCORE_DECIMALS,
) -> DataFrame:
    """One row per item, ranked by the sum of its reciprocal ranks.

    Neighbouring ranks beyond about 900 are equal at six decimals, so longer lists need more ``decimals``.
    """
    totals = legs.groupBy(*queries.keys, "item_id").agg(
        F.sum(reciprocal_rank(constant)).alias("score"),
        F.count("*").cast("int").alias("n_legs"),
        *leg_ranks(),
    )
    return queries.rank(totals, hit_sort_order(decimals=decimals), "rank")


def union_candidates(hits: DataFrame, queries: SkewAwareGrouping) -> DataFrame:
    """Each query's distinct items, with the ``legs`` that found them and the query's ``n_candidates``."""
    candidates = hits.groupBy(*queries.keys, "item_id").agg(
        F.sort_array(F.collect_set("leg")).alias("legs")
    )
    return queries.count(candidates, "n_candidates")


def leg_overlap(hits: DataFrame, by: str) -> DataFrame:
    """Per query, how far the raw hits of the vector leg and the text leg agree. Needs no ranking."""
    legs = {"vector": VECTOR_LEG, "text": TEXT_LEG}
    items = (
        _filter_finite_scores(hits)
        .filter(F.col("leg").isin(*legs.values()))
        .groupBy(by, "item_id")
    )
    items = items.agg(
        *(
            F.max(F.when(F.col("leg") == leg, F.col("score"))).alias(name)
            for name, leg in legs.items()
        )
    )

    def top_item(score: str) -> Column:
        return F.min(F.when(F.isnotnull(score), F.struct(-F.col(score), "item_id")))[
            "item_id"
        ]

    n_both = F.count_if(F.isnotnull("vector") & F.isnotnull("text"))
    return items.groupBy(by).agg(
        F.count("vector").alias("n_vector"),
        F.count("text").alias("n_text"),
        n_both.alias("n_both"),
        (n_both / F.count("*")).alias("jaccard"),
        F.coalesce(top_item("vector") == top_item("text"), F.lit(False)).alias(
            "same_top"
        ),
    )
