"""Retrieval evaluation and hyperparameter tuning against relevance judgments.

``judgments`` is always the result of :func:`shelfrank.operators.evaluation.judged_pairs`. Each job reads the indexes
once, regardless of the size of its parameter grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import to_matrix
from shelfrank.models.lexical import CoverageScorer
from shelfrank.operators import evaluation, fusion
from shelfrank.operators.bm25 import Bm25, look_up_queries, score_by_field
from shelfrank.operators.inference import ScorerLoader
from shelfrank.operators.keyword_search import top_hits_by_setting
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.partitioning import SkewAwareGrouping, repartition_for_fanout
from shelfrank.operators.ranking import top_k
from shelfrank.operators.text_index import TextIndex
from shelfrank.plans.search import BY_QUERY, rerank_legs, retrieve
from shelfrank.schema import SCORE_DECIMALS
from shelfrank.workspace import materialize

MAX_BOOST_SETTINGS = 20_000


def _filter_evaluable_queries(queries: DataFrame, judgments: DataFrame) -> DataFrame:
    """Keep queries with at least one relevant product, since the others do not contribute to any metric."""
    return materialize(
        queries.join(evaluation.ideal_rankings(judgments), "query_id", "left_semi")
    )


def compare_methods(
    text_index: TextIndex,
    vector_index: VectorIndex,
    queries: DataFrame,
    judgments: DataFrame,
    load_scorer: ScorerLoader = CoverageScorer,
) -> DataFrame:
    """Compute per-query ranking metrics for text, vector, fused and reranked search."""
    queries = _filter_evaluable_queries(queries, judgments)
    legs = materialize(retrieve(text_index, vector_index, queries))
    leg_hits = legs.withColumnRenamed("leg_rank", "rank")
    methods = {
        "text_search": leg_hits.filter(F.col("leg") == fusion.TEXT_LEG),
        "vector_search": leg_hits.filter(F.col("leg") == fusion.VECTOR_LEG),
        "hybrid_rrf": fusion.fuse(legs, BY_QUERY),
        "hybrid_rerank": rerank_legs(legs, queries, text_index.documents, load_scorer),
    }
    runs = [
        hits.select(F.lit(name).alias("method"), "query_id", "item_id", "rank")
        for name, hits in methods.items()
    ]
    return evaluation.query_metrics(
        reduce(DataFrame.union, runs),
        judgments,
        ["method"],
        [[method] for method in methods],
    )


def tune_bm25(
    text_index: TextIndex,
    queries: DataFrame,
    judgments: DataFrame,
    k1_values: Sequence[float] = (0.6, 1.2, 1.8),
    b_values: Sequence[float] = (0.25, 0.75, 1.0),
) -> DataFrame:
    """Compute the mean NDCG of text search for each combination of ``k1`` and ``b``."""
    grid = list(product(map(float, k1_values), map(float, b_values)))
    lookup = look_up_queries(text_index, _filter_evaluable_queries(queries, judgments))
    hits = top_hits_by_setting(
        lookup, evaluation.EVAL_DEPTH, [Bm25(k1, b) for k1, b in grid]
    )
    k1_by_setting, b_by_setting = (
        F.lit(list(values)) for values in zip(*grid, strict=True)
    )
    hits = hits.withColumns(
        {"k1": k1_by_setting[F.col("setting")], "b": b_by_setting[F.col("setting")]}
    )
    return evaluation.mean_ndcg(hits, judgments, ["k1", "b"], grid)


def tune_fusion(
    text_index: TextIndex,
    vector_index: VectorIndex,
    queries: DataFrame,
    judgments: DataFrame,
    rrf_k_values: Sequence[int] = (1, 10, 60),
    vector_k_values: Sequence[int] = (3, 10, 30),
) -> DataFrame:
    """Compute the mean NDCG of fused search for each RRF constant ``rrf_k`` and vector hit count ``vector_k``."""
    param_names = ["rrf_k", "vector_k"]
    grid = list(product(rrf_k_values, vector_k_values))
    legs = retrieve(
        text_index,
        vector_index,
        _filter_evaluable_queries(queries, judgments),
        vector_k=max(vector_k_values),
    )
    within_cutoff = (F.col("leg") != fusion.VECTOR_LEG) | (
        F.col("leg_rank") <= F.col("vector_k")
    )
    trials = legs.select("*", evaluation.explode_settings(param_names, grid)).filter(
        within_cutoff
    )
    hits = fusion.fuse(
        trials, SkewAwareGrouping.small("query_id", *param_names), F.col("rrf_k")
    )
    return evaluation.mean_ndcg(hits, judgments, param_names, grid)


@dataclass(frozen=True)
class FieldBoosts:
    """The best per-field ``boosts``, with the boosted and baseline mean NDCG on the training queries."""

    boosts: dict[str, float]
    train_ndcg: float | None
    base_ndcg: float | None


def _boost_candidates(
    text_index: TextIndex,
    queries: DataFrame,
    judgments: DataFrame,
    choices: Sequence[float],
) -> DataFrame:
    """Return the judged pairs that could rank within the evaluation depth, with their ``field_scores``.

    A pair is ranked by its highest boosted field score, so any pair that outranks it in that field also outranks it
    overall. Keeping only the top k per field is therefore safe for every setting, and bounds the candidates per query
    regardless of the number of judgments.
    """
    keys = ["query_id", "item_id"]
    matches = look_up_queries(text_index, queries).matches_of(judgments.select(*keys))
    scores = F.array(*score_by_field(text_index.fields).values()).alias("scores")
    pairs = materialize(
        repartition_for_fanout(
            judgments.join(matches.groupBy(*keys).agg(scores), keys, "left"), "item_id"
        )
    )

    # Pairs with no matching field get a null field_no and are ranked as a separate group.
    matched_fields = "filter(transform(scores, (unboosted, field_no) -> (unboosted, field_no)), entry -> entry.unboosted > 0)"
    per_field = pairs.selectExpr(
        *keys, "grade", "scores", f"inline_outer({matched_fields})"
    )
    boosted = per_field.withColumn("boost", F.explode(F.lit(list(choices))))
    boosted = boosted.withColumn("score", F.expr("unboosted * boost"))
    top_pairs = top_k(boosted, ["query_id", "field_no", "boost"], evaluation.EVAL_DEPTH)
    field_scores = F.array(
        *(F.expr(f"coalesce(scores[{i}], 0)") for i in range(len(text_index.fields)))
    )
    return top_pairs.select(
        *keys, evaluation.gain().alias("gain"), field_scores.alias("field_scores")
    ).dropDuplicates(keys)


def learn_field_boosts(
    text_index: TextIndex,
    queries: DataFrame,
    judgments: DataFrame,
    choices: Sequence[float] = (0.5, 1.0, 2.0, 4.0),
) -> FieldBoosts:
    """Grid-search ``choices`` for the per-field boosts that maximize mean NDCG over the judged products.

    The search is exhaustive, so the result is the global optimum of the grid. Held-out queries are excluded.
    """
    # Sort 1.0 first so that setting 0 is the unboosted baseline, which is also preferred on ties.
    choices = sorted({1.0, *map(float, choices)}, key=lambda boost: (boost != 1, boost))
    if len(choices) ** len(text_index.fields) > MAX_BOOST_SETTINGS:
        raise ValueError(
            f"{len(choices)} boosts for each of {len(text_index.fields)} fields are too many combinations"
        )
    settings = np.array(list(product(choices, repeat=len(text_index.fields))))
    discounts = np.array(evaluation.DISCOUNTS)

    def compute_ndcg_per_setting(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("item_id")
        scores = (settings[:, None, :] * to_matrix(candidates["field_scores"])).max(
            axis=2
        )
        order = np.argsort(
            -np.rint(scores * 10.0**SCORE_DECIMALS), axis=1, kind="stable"
        )[:, : len(discounts)]
        dcg = (candidates["gain"].to_numpy()[order] * discounts[: order.shape[1]]).sum(
            axis=1
        )
        return pa.table(
            {
                "setting": np.arange(len(settings)),
                "ndcg": dcg / candidates["ideal_gain"][0].as_py(),
            }
        )

    train_pairs = judgments.filter(~F.col("held_out"))
    candidates = _boost_candidates(text_index, queries, train_pairs, choices).join(
        evaluation.ideal_rankings(train_pairs), "query_id"
    )
    by_query = repartition_for_fanout(candidates, "query_id").groupBy("query_id")
    trials = by_query.applyInArrow(
        compute_ndcg_per_setting, "setting bigint, ndcg double"
    )
    mean_ndcg = (
        trials.groupBy("setting")
        .agg(F.avg("ndcg").alias("ndcg"))
        .toArrow()
        .sort_by("setting")["ndcg"]
        .to_numpy()
    )
    if not len(mean_ndcg):
        return FieldBoosts(dict.fromkeys(text_index.fields, 1.0), None, None)
    best_idx = int(np.argmax(mean_ndcg.round(12)))
    boosts = dict(zip(text_index.fields, settings[best_idx].tolist(), strict=True))
    return FieldBoosts(boosts, float(mean_ndcg[best_idx]), float(mean_ndcg[0]))
