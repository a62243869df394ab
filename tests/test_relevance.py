"""Tests for ranking metrics and for training on relevance judgments without held-out data leakage."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.models.relevance import INTERCEPT, RelevanceModel, pair_features
from shelfrank.operators import evaluation
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.text_index import TextScan
from shelfrank.plans import search, tuning
from shelfrank.queries import relevance
from shelfrank.queries.text import product_index
from shelfrank.queries.vectors import product_vectors
from shelfrank.schema import SEARCH_FIELDS
from shelfrank.sources.tables import read_table
from tests.brute_force import (
    ReferenceBM25,
    assert_top_k_hits,
    cosine_similarities,
    ndcg,
    top_k_ids,
)
from tests.comparison import data_dir
from tests.samples import (
    PRODUCT_SCHEMA,
    clustered_vectors,
    random_products,
    table,
    collect_sorted_tuples,
)

PRODUCTS = random_products(45)
REFERENCE_BM25 = ReferenceBM25(PRODUCTS)
QUERY_TEXTS = ["oak table", "tall lamp", "kitchen stool", "the pine", None, "oak lamp"]
HELD_OUT = 5

ITEM_VECTORS = {
    item_id: vector.tolist()
    for (item_id, *_), vector in zip(PRODUCTS[:35], clustered_vectors(35), strict=True)
}
QUERY_VECTORS = dict(
    enumerate(clustered_vectors(len(QUERY_TEXTS) - 1, seed=1).tolist(), 1)
)

_RNG = random.Random(1)
RELEVANCE_GRADES = {
    query_id: {
        item_id: _RNG.choice([0, 0, 1, 2, 3])
        for item_id, *_ in _RNG.sample(PRODUCTS, 30)
    }
    for query_id in range(len(QUERY_TEXTS))
}


@pytest.fixture(scope="module")
def queries(spark):
    rows = [
        (query_id, text, QUERY_VECTORS.get(query_id), query_id == HELD_OUT or None)
        for query_id, text in enumerate(QUERY_TEXTS)
    ]
    return table(
        spark,
        rows,
        "query_id bigint, query_text string, embedding array<float>, held_out boolean",
    )


@pytest.fixture(scope="module")
def text(spark):
    return TextScan(table(spark, PRODUCTS, PRODUCT_SCHEMA)).counted()


@pytest.fixture(scope="module")
def vectors(spark):
    return VectorIndex(
        table(
            spark,
            [*ITEM_VECTORS.items(), ("P0040", [1.0])],
            "item_id string, embedding array<float>",
        ),
        16,
    )


@pytest.fixture(scope="module")
def judged(spark, queries, text):
    labels = [
        (query_id, item_id, grade)
        for query_id, grades in RELEVANCE_GRADES.items()
        for item_id, grade in grades.items()
    ]
    noisy_labels = [
        (query_id, item_id, grade)
        for query_id, item_id, _ in labels[:9]
        for grade in (0, None, 7, -1)
    ]
    rows = [*labels, *noisy_labels, (0, "unknown", 3), (99, "P0001", 3)]
    judgments_df = table(spark, rows, "query_id bigint, item_id string, grade int")
    return evaluation.judged_pairs(judgments_df, queries, text.documents)


def test_query_metrics_match_reference(text, queries, judged):
    hits_df = search.text_hits(text, queries, k=12).withColumn("run", F.lit("text"))
    metrics_df = evaluation.query_metrics(
        hits_df, judged, ["run"], [["text"], ["silent"]]
    )
    expected = [("silent", query_id, 0, 0, 0, 0) for query_id in RELEVANCE_GRADES]
    for query_id, grades in RELEVANCE_GRADES.items():
        ranked_ids = top_k_ids(REFERENCE_BM25.scores(QUERY_TEXTS[query_id]))
        relevant_ranks = [
            rank
            for rank, item_id in enumerate(ranked_ids, 1)
            if grades.get(item_id, 0) >= 2
        ]
        n_relevant = sum(grade >= 2 for grade in grades.values())
        n_judged = len(grades.keys() & ranked_ids)
        expected_ndcg = pytest.approx(ndcg(ranked_ids, grades))
        expected.append(
            (
                "text",
                query_id,
                expected_ndcg,
                1 / relevant_ranks[0] if relevant_ranks else 0,
                len(relevant_ranks) / n_relevant,
                n_judged,
            )
        )
    assert collect_sorted_tuples(metrics_df) == expected


def test_pair_features_match_bm25_and_cosine_scores(
    text, vectors, queries, judged, any_size
):
    features = collect_sorted_tuples(
        pair_features(text, vectors, queries, judged),
        "query_id",
        "item_id",
        "text",
        "cosine",
    )
    scores = list(map(REFERENCE_BM25.scores, QUERY_TEXTS))
    similarities = {0: {}} | cosine_similarities(QUERY_VECTORS, ITEM_VECTORS)
    assert features == [
        (
            query_id,
            item_id,
            pytest.approx(scores[query_id].get(item_id, 0)),
            pytest.approx(similarities[query_id].get(item_id, 0)),
        )
        for query_id, grades in RELEVANCE_GRADES.items()
        for item_id in sorted(grades)
    ]


def test_learned_boosts_maximize_training_ndcg(text, queries, judged):
    field_scores = [
        [REFERENCE_BM25.scores(query_text, [field]) for field in SEARCH_FIELDS]
        for query_text in QUERY_TEXTS
    ]

    def compute_mean_ndcg(boosts):
        def score(query_id, item_id):
            return max(
                boost * scores.get(item_id, 0)
                for boost, scores in zip(boosts, field_scores[query_id], strict=True)
            )

        train_grades = [
            (query_id, grades)
            for query_id, grades in RELEVANCE_GRADES.items()
            if query_id != HELD_OUT
        ]
        return np.mean(
            [
                ndcg(
                    top_k_ids(
                        {item_id: score(query_id, item_id) for item_id in grades}
                    ),
                    grades,
                )
                for query_id, grades in train_grades
            ]
        )

    result = tuning.learn_field_boosts(text, queries, judged, choices=[0.5, 4])
    assert result.base_ndcg == pytest.approx(compute_mean_ndcg([1] * 6))
    assert result.train_ndcg == pytest.approx(compute_mean_ndcg(result.boosts.values()))
    assert result.train_ndcg == pytest.approx(
        max(map(compute_mean_ndcg, product([0.5, 1, 4], repeat=6)))
    )


def test_boosts_default_to_one_without_training_queries(text, queries, judged):
    result = tuning.learn_field_boosts(text, queries, judged.where("held_out"))
    assert result == tuning.FieldBoosts(dict.fromkeys(SEARCH_FIELDS, 1.0), None, None)


def test_fitted_weights_minimize_regularized_loss(spark, tmp_path):
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.exponential(4, 300), rng.uniform(-0.2, 0.8, 300)])
    is_relevant = rng.random(300) < 1 / (1 + np.exp(2 - features @ [0.3, 2.0]))
    train_rows = [
        (*row, label, False)
        for row, label in zip(features.tolist(), is_relevant.tolist(), strict=True)
    ]
    held_out_outliers = [(50.0, 1.0, False, True)] * 40
    examples_df = table(
        spark,
        train_rows + held_out_outliers,
        "text double, cosine double, relevant boolean, held_out boolean",
    )

    RelevanceModel.fit(examples_df, ["text", "cosine"]).save(spark, str(tmp_path))
    model = RelevanceModel.load(spark, str(tmp_path))
    weights = np.array([model.weights["text"], model.weights["cosine"]])
    residuals = (
        1 / (1 + np.exp(-model.weights[INTERCEPT] - features @ weights)) - is_relevant
    )
    assert model.n_pairs == 300
    assert [
        residuals.mean(),
        *(residuals @ features / 300 + 2 * 0.0005 * weights),
    ] == pytest.approx([0, 0, 0], abs=1e-6)

    assert (
        RelevanceModel.fit(examples_df.where("relevant OR held_out"), ["text"]).weights
        == {}
    )


def test_learned_model_reranks_text_and_vector_candidates(text, vectors, queries):
    model = RelevanceModel({"text": 0.5, "cosine": 2.0}, n_pairs=1)
    hits_df = search.hybrid_learned_rerank(text, vectors, queries, model, text_k=4)
    expected = {}
    for query_id, similarities in (
        {0: {}} | cosine_similarities(QUERY_VECTORS, ITEM_VECTORS)
    ).items():
        scores = REFERENCE_BM25.scores(QUERY_TEXTS[query_id])
        logits = {
            item_id: 0.5 * scores.get(item_id, 0) + 2 * similarities.get(item_id, 0)
            for item_id in top_k_ids(scores, 4) + top_k_ids(similarities, 3)
        }
        expected[query_id] = {
            item_id: 1 / (1 + np.exp(-logit)) for item_id, logit in logits.items()
        }
    assert_top_k_hits(hits_df, expected)


def test_reranker_outperforms_each_feature_on_held_out_queries(spark):
    dataset_dir = data_dir("sf0.01")
    held_out_df = relevance.train_reranker(spark, dataset_dir).where("held_out")
    indexes = product_index(spark, dataset_dir), product_vectors(spark, dataset_dir)
    pairs = pair_features(
        *indexes, read_table(spark, dataset_dir, "search_queries"), held_out_df
    ).toPandas()

    def compute_roc_auc(scores):
        pairwise_signs = np.sign(
            np.subtract.outer(
                scores[pairs.relevant].to_numpy(), scores[~pairs.relevant].to_numpy()
            )
        )
        return (pairwise_signs.mean() + 1) / 2

    assert pairs.score.between(0, 1, inclusive="neither").all()
    assert (
        compute_roc_auc(pairs.score)
        > max(compute_roc_auc(pairs.text), compute_roc_auc(pairs.cosine)) + 0.05
    )
