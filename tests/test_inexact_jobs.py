"""Tests for predefined jobs with no SQL equivalent, checked against brute force on small tables with edge cases."""

import hashlib
import random

import numpy as np
import pytest

from shelfrank.queries import hybrid, relevance, text, vectors
from shelfrank.schema import DIMENSION, SEARCH_FIELDS, VECTOR_WRITE_SCHEMA
from tests.brute_force import (
    ReferenceBM25,
    assert_top_k_hits,
    cosine_similarities,
    ndcg,
    top_k_ids,
    recall,
    l2_normalize,
)
from tests.samples import (
    PRODUCT_SCHEMA,
    QUERY_SCHEMA,
    table,
    collect_sorted_tuples,
    invalid_vectors,
)

CATEGORIES = ["table", "lamp", "sofa", "stool", "shelf", "desk"]
MATERIALS = ["oak", "pine", "steel", "glass"]

_DICE = random.Random(0)
_NOISE = np.random.default_rng(0)
_WORD_VECTORS = {word: _NOISE.normal(size=DIMENSION) for word in CATEGORIES + MATERIALS}


def make_embedding(material, category):
    vector = (
        _WORD_VECTORS[material]
        + 2 * _WORD_VECTORS[category]
        + _NOISE.normal(size=DIMENSION)
    )
    return vector.astype(np.float32).tolist()


PRODUCT_ATTRIBUTES = {
    f"P{i:03d}": (_DICE.choice(MATERIALS), _DICE.choice(CATEGORIES)) for i in range(300)
}
PRODUCTS = [
    (item_id, "Acme", " ".join(attributes), attributes[1], "the best", None)
    for item_id, attributes in PRODUCT_ATTRIBUTES.items()
]
PRODUCTS += [
    ("blank", None, "", " ", "?", None),
    ("long", None, None, None, None, "the " * 9000 + "oak"),
]
REFERENCE_BM25 = ReferenceBM25(PRODUCTS)

ITEM_VECTORS = {
    item_id: make_embedding(*attributes)
    for item_id, attributes in list(PRODUCT_ATTRIBUTES.items())[:260]
}
ITEM_VECTORS |= {f"copy{i}": ITEM_VECTORS["P000"] for i in range(10)}
UPSERTS = {"P001": make_embedding("oak", "lamp"), "new": make_embedding("pine", "desk")}

QUERY_ATTRIBUTES = [
    (material, category) for material in MATERIALS[:3] for category in CATEGORIES
]
QUERY_TEXTS = [
    *(f"the {material} {category}" for material, category in QUERY_ATTRIBUTES),
    "the",
    None,
]
QUERY_VECTORS = {
    query_id: make_embedding(*query_attributes)
    for query_id, query_attributes in enumerate(QUERY_ATTRIBUTES)
}
HELD_OUT_QUERY_IDS = range(0, len(QUERY_ATTRIBUTES), 3)
RELEVANCE_GRADES = {
    query_id: {
        item_id: (material == query_attributes[0])
        + 2 * (category == query_attributes[1])
        for item_id, (material, category) in PRODUCT_ATTRIBUTES.items()
    }
    for query_id, query_attributes in enumerate(QUERY_ATTRIBUTES)
}

BM25_SCORES = dict(enumerate(map(REFERENCE_BM25.scores, QUERY_TEXTS)))
COSINE_SCORES = cosine_similarities(QUERY_VECTORS, ITEM_VECTORS)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Write the test tables to Parquet and return a function that runs a job on them."""
    invalid_embeddings = invalid_vectors(DIMENSION)

    def create_vector_writes_df(embeddings):
        return table(
            spark,
            [
                (write_no, item_id, "ns1", embeddings[item_id], None)
                for write_no, item_id in enumerate(embeddings)
            ],
            VECTOR_WRITE_SCHEMA,
        )

    queries = [
        (
            query_id,
            query_text,
            QUERY_VECTORS.get(query_id, [1.0]),
            query_id in HELD_OUT_QUERY_IDS or None,
        )
        for query_id, query_text in enumerate(QUERY_TEXTS)
    ]
    labels = [
        (query_id, item_id, grade)
        for query_id, grades in RELEVANCE_GRADES.items()
        for item_id, grade in grades.items()
    ]
    edge_case_labels = [labels[0], (1, "P000", None), (1, "unknown", 3)]
    tables = {
        "products": table(spark, PRODUCTS, PRODUCT_SCHEMA),
        "product_vectors": create_vector_writes_df(
            ITEM_VECTORS | invalid_embeddings
        ).drop("write_no"),
        "vector_upserts": create_vector_writes_df(
            UPSERTS | {"P002": invalid_embeddings["nan"]}
        ),
        "search_queries": table(
            spark, queries, f"{QUERY_SCHEMA}, embedding array<float>, held_out boolean"
        ),
        "relevance_labels": table(
            spark, labels + edge_case_labels, "query_id long, item_id string, grade int"
        ),
    }
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return lambda job: job(spark, str(tables_dir))


def collect_hits(hits_df):
    return collect_sorted_tuples(hits_df, "query_id", "rank", "item_id", "score")


def test_estimate_index_size(run):
    sizes = {
        field: tuple(counts)
        for field, *counts in collect_sorted_tuples(run(text.estimate_index_size))
    }
    vocabulary = {term for _, term in REFERENCE_BM25.df}
    assert sizes["all"] == (
        pytest.approx(len(vocabulary), rel=0.05),
        REFERENCE_BM25.df.total(),
    )
    assert sizes["product_description"] == (2, 2)


def test_query_string_search_without_operators_matches_bm25(run):
    assert_top_k_hits(run(text.query_string_search), BM25_SCORES)


@pytest.mark.parametrize(
    "job", [vectors.vector_search_approx, vectors.quantized_search]
)
def test_approximate_vector_search(run, job):
    assert recall(collect_hits(run(job)), COSINE_SCORES, 3) >= 0.9


def test_search_after_upserts(run):
    hits_df = run(vectors.search_after_upserts)
    assert (
        recall(
            collect_hits(hits_df),
            cosine_similarities(QUERY_VECTORS, ITEM_VECTORS | UPSERTS),
            3,
        )
        >= 0.9
    )
    assert all(
        (item_id in UPSERTS) == (write_no is not None)
        for item_id, write_no in collect_sorted_tuples(hits_df, "item_id", "write_no")
    )


def test_train_vector_cells(run):
    rows = collect_sorted_tuples(run(vectors.train_vector_cells))
    vectors_by_cell = {
        cell: [
            ITEM_VECTORS[item_id]
            for item_id, assigned_cell, _ in rows
            if assigned_cell == cell
        ]
        for _, cell, _ in rows
    }
    centroid_scores = cosine_similarities(
        ITEM_VECTORS,
        {
            cell: l2_normalize(points).mean(axis=0)
            for cell, points in vectors_by_cell.items()
        },
    )
    assert rows == [
        (item_id, cell, pytest.approx(centroid_scores[item_id][cell], abs=1e-5))
        for item_id, cell, _ in rows
    ]
    assert sum(
        top_k_ids(centroid_scores[item_id], 1) == [cell] for item_id, cell, _ in rows
    ) >= 0.9 * len(ITEM_VECTORS)


def test_vector_recall_curve(run):
    first, *_, last = collect_sorted_tuples(
        run(vectors.vector_recall_curve),
        "n_probes",
        "n_queries",
        "recall",
        "scored_share",
    )
    assert last[1:] == (len(QUERY_VECTORS), 1.0, 1.0)
    assert first[0] == 1 and first[2] > 3 * first[3]


def test_similar_products(run):
    pairwise_scores = cosine_similarities(ITEM_VECTORS, ITEM_VECTORS)
    scores_excluding_self = {
        item_id: {
            other_id: score
            for other_id, score in pairwise_scores[item_id].items()
            if other_id != item_id
        }
        for item_id in ITEM_VECTORS
    }
    assert (
        recall(
            collect_sorted_tuples(run(vectors.similar_products)),
            scores_excluding_self,
            3,
        )
        >= 0.9
    )


def test_quantize_vectors(run):
    item_ids, codes, decoded, similarities = zip(
        *collect_sorted_tuples(run(vectors.quantize_vectors)), strict=True
    )
    assert list(item_ids) == sorted(ITEM_VECTORS) and {len(code) for code in codes} == {
        48
    }
    assert similarities == pytest.approx(
        (
            l2_normalize(decoded)
            * l2_normalize([ITEM_VECTORS[item_id] for item_id in item_ids])
        ).sum(axis=1)
    )
    assert np.mean(similarities) >= 0.8


def test_train_text_encoder(run):
    rows = collect_sorted_tuples(run(vectors.train_text_encoder))
    assert [item_id for item_id, *_ in rows] == sorted(
        product[0] for product in PRODUCTS
    )
    assert all(
        held_out == (hashlib.md5(item_id.encode()).hexdigest()[0] in "012")
        for item_id, held_out, _ in rows
    )

    held_out_predictions = {
        item_id: vector
        for item_id, held_out, vector in rows
        if held_out and item_id in ITEM_VECTORS
    }
    targets = l2_normalize([ITEM_VECTORS[item_id] for item_id in held_out_predictions])
    mean_baseline = l2_normalize(l2_normalize(list(ITEM_VECTORS.values())).mean(axis=0))
    assert (targets * list(held_out_predictions.values())).sum(axis=1).mean() > (
        targets @ mean_baseline
    ).mean() + 0.15


def test_hybrid_rrf_approx(run):
    fused_rows = run(hybrid.hybrid_rrf_approx).collect()
    vector_rows = [row for row in fused_rows if row.vector_rank]
    vector_hits = [
        (
            row.query_id,
            row.vector_rank,
            row.item_id,
            COSINE_SCORES[row.query_id][row.item_id],
        )
        for row in vector_rows
    ]
    assert recall(vector_hits, COSINE_SCORES, 3) >= 0.9
    assert {
        (row.query_id, row.text_rank, row.item_id)
        for row in fused_rows
        if row.text_rank
    } == {
        (query_id, rank, item_id)
        for query_id, scores in BM25_SCORES.items()
        for rank, item_id in enumerate(top_k_ids(scores), 1)
    }
    for row in fused_rows:
        assert row.score == pytest.approx(
            sum(1 / (60 + rank) for rank in (row.vector_rank, row.text_rank) if rank)
        )


def test_learn_field_boosts(run):
    rows = run(relevance.learn_field_boosts).collect()
    baseline_ndcgs = [
        ndcg(
            top_k_ids(
                {item_id: BM25_SCORES[query_id].get(item_id, 0) for item_id in grades}
            ),
            grades,
        )
        for query_id, grades in RELEVANCE_GRADES.items()
        if query_id not in HELD_OUT_QUERY_IDS
    ]
    assert sorted(row.field for row in rows) == sorted(SEARCH_FIELDS)
    assert all(
        row.train_ndcg >= row.base_ndcg == pytest.approx(np.mean(baseline_ndcgs))
        for row in rows
    )


def test_fit_score_fusion(run):
    pairs = [
        (query_id, item_id)
        for query_id in RELEVANCE_GRADES
        if query_id not in HELD_OUT_QUERY_IDS
        for item_id in PRODUCT_ATTRIBUTES
    ]
    features = np.array(
        [
            (
                1,
                BM25_SCORES[query_id].get(item_id, 0),
                COSINE_SCORES[query_id].get(item_id, 0),
            )
            for query_id, item_id in pairs
        ]
    )
    is_relevant = np.array(
        [RELEVANCE_GRADES[query_id][item_id] >= 2 for query_id, item_id in pairs]
    )

    weights, l2_penalty = np.zeros(3), np.diag([0, 0.001, 0.001]) * len(pairs)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * probabilities * (1 - probabilities) @ features + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - is_relevant) + l2_penalty @ weights
        )

    actual = {
        feature: (weight, n_pairs)
        for feature, weight, n_pairs in collect_sorted_tuples(
            run(relevance.fit_score_fusion)
        )
    }
    expected = [(pytest.approx(weight, abs=1e-6), len(pairs)) for weight in weights]
    assert actual == dict(zip(["intercept", "text", "cosine"], expected, strict=True))


def test_hybrid_learned_rerank(run):
    hits = collect_sorted_tuples(
        run(relevance.hybrid_learned_rerank), "query_id", "rank", "item_id"
    )
    for query_id in HELD_OUT_QUERY_IDS:
        ranked_ids = [
            item_id for hit_query_id, _, item_id in hits if hit_query_id == query_id
        ]
        assert sorted(ranked_ids) == sorted(
            {*top_k_ids(BM25_SCORES[query_id]), *top_k_ids(COSINE_SCORES[query_id], 3)}
            & PRODUCT_ATTRIBUTES.keys()
        )
        assert RELEVANCE_GRADES[query_id][ranked_ids[0]] == 3
