"""Evaluate rankings against relevance judgments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.workspace import materialize

TOP_GRADE = 3
RELEVANT_GRADE = 2

# Rank cutoff for the evaluation metrics.
EVAL_DEPTH = 10
DISCOUNTS = [1 / math.log2(rank + 1) for rank in range(1, EVAL_DEPTH + 1)]


def judged_pairs(
    labels: DataFrame, queries: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the highest valid ``grade`` per known query and product, with ``relevant`` and ``held_out`` flags."""
    valid_labels = labels.filter(F.col("grade").between(0, TOP_GRADE))
    pairs = valid_labels.groupBy("query_id", "item_id").agg(
        F.max("grade").alias("grade")
    )
    pairs = skew_aware_join(pairs, products.select("item_id"), ["item_id"], "left_semi")
    splits = queries.select(
        "query_id", F.col("held_out").eqNullSafe(True).alias("held_out")
    )
    return materialize(
        skew_aware_join(pairs, splits, ["query_id"]).withColumn(
            "relevant", F.col("grade") >= RELEVANT_GRADE
        )
    )


def gain() -> Column:
    """Return the undiscounted gain of a hit, ``2 ** grade - 1``."""
    return F.pow(F.lit(2.0), F.col("grade")) - 1


def ideal_rankings(judgments: DataFrame) -> DataFrame:
    """Compute the relevant pair count and ideal DCG for each query with at least one relevant pair.

    The ideal ranking is by descending grade, so its DCG follows from the counts at or above each grade without a sort.
    """
    cumulative_discounts = F.lit(list(accumulate(DISCOUNTS, initial=0.0)))
    ideal_dcg = sum(
        cumulative_discounts[
            F.least(F.count_if(F.col("grade") >= grade), F.lit(EVAL_DEPTH))
        ]
        * 2 ** (grade - 1)
        for grade in range(1, TOP_GRADE + 1)
    )
    totals = judgments.groupBy("query_id").agg(
        F.count_if("relevant").alias("n_relevant"), ideal_dcg.alias("ideal_gain")
    )
    return totals.filter(F.col("n_relevant") > 0)


def explode_settings(
    column_names: Sequence[str], settings: Sequence[Sequence[object]]
) -> Column:
    """Return a generator expression that repeats a row for each entry in a small, fixed list of ``settings``."""
    structs = (
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(column_names, row, strict=True)
            )
        )
        for row in settings
    )
    return F.inline(F.array(*structs))


def query_metrics(
    hits: DataFrame,
    judgments: DataFrame,
    run_cols: Sequence[str],
    runs: Sequence[Sequence[object]],
) -> DataFrame:
    """Compute NDCG, reciprocal rank, recall and judged hit count per run for each query with a relevant pair.

    Args:
        hits: Ranked hits from multiple runs, identified by the ``run_cols`` columns.
        runs: The ``run_cols`` values for each run. A run with no hits for a query scores 0 on that query.
    """
    discount = F.lit(DISCOUNTS)[F.col("rank") - 1]
    judged_hits = hits.filter(F.col("rank") <= EVAL_DEPTH).join(
        judgments, ["query_id", "item_id"]
    )
    actual = judged_hits.groupBy(*run_cols, "query_id").agg(
        F.sum(gain() * discount).alias("gain"),
        F.max(F.when(F.col("relevant"), 1 / F.col("rank"))).alias("reciprocal_rank"),
        F.count_if("relevant").alias("n_found"),
        F.count("*").cast("int").alias("n_judged"),
    )
    ideal = ideal_rankings(judgments).select("*", explode_settings(run_cols, runs))
    return (
        ideal.join(actual, [*run_cols, "query_id"], "left")
        .fillna(0)
        .select(
            *run_cols,
            "query_id",
            (F.col("gain") / F.col("ideal_gain")).alias("ndcg"),
            "reciprocal_rank",
            (F.col("n_found") / F.col("n_relevant")).alias("recall"),
            "n_judged",
        )
    )


def mean_ndcg(
    hits: DataFrame,
    judgments: DataFrame,
    run_cols: Sequence[str],
    runs: Sequence[Sequence[object]],
) -> DataFrame:
    """Return each run's mean NDCG over the ``n_queries`` queries with a relevant pair, or null if there are none."""
    run_placeholders = hits.sparkSession.range(1).select(
        explode_settings(run_cols, runs)
    )
    metrics = query_metrics(hits, judgments, run_cols, runs).unionByName(
        run_placeholders, allowMissingColumns=True
    )
    return metrics.groupBy(*run_cols).agg(
        F.count("ndcg").alias("n_queries"), F.avg("ndcg").alias("mean_ndcg")
    )
