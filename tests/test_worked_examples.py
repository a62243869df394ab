"""Test the built-in jobs on small tables against hand-computed or brute-force results."""

from itertools import product

import numpy as np
import pytest

from shelfrank.models.lexical import HashingEncoder
from shelfrank.queries import catalog, hybrid, relevance, text, vectors
from shelfrank.schema import DIMENSION, SEARCH_REQUEST, VECTOR_WRITE_SCHEMA
from tests.brute_force import (
    ReferenceBM25,
    assert_top_k_hits,
    cosine_similarities,
    ndcg,
    top_k_ids,
    terms,
)
from tests.samples import (
    PRODUCT_SCHEMA,
    QUERY_SCHEMA,
    START_TIME,
    STOP_WORDS,
    clustered_vectors,
    listing,
    create_listing_df,
    random_products,
    table,
    localized_values,
    collect_sorted_tuples,
)

PRODUCTS = random_products(60)[:60]
PRODUCTS_BY_ID = {row[0]: row for row in PRODUCTS}
QUERY_TEXTS = [
    "oak table",
    "the tall lamp",
    "sofa and the stool",
    "the",
    "unheardof",
    None,
]
QUERY_VECTORS = dict(
    enumerate(clustered_vectors(len(QUERY_TEXTS) - 1, DIMENSION, seed=1).tolist())
)
ITEM_VECTORS = dict(
    zip(
        [*list(PRODUCTS_BY_ID)[:58], "orphan"],
        clustered_vectors(59, DIMENSION).tolist(),
        strict=True,
    )
)
RELEVANCE_GRADES = {
    query: {
        item_id: (query + n) % 4 for n, item_id in enumerate(PRODUCTS_BY_ID) if n % 5
    }
    for query in (0, 1, 2, 4, 5)
}

DOCUMENT_TEXTS = {
    3: "tion tion ble",
    84: "Ther",
    7: "ble " * 50 + "oak",
    9: None,
    11: "oak",
}
DOCUMENT_VECTORS = dict(
    zip([3, 84, 9, 11, 12], clustered_vectors(5, 64).tolist(), strict=True)
)
PASSAGES = {1: "oak ble, OAK", 2: None}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Write the sample tables to Parquet and return a function that runs a job on them."""
    item_names = {item_id: row[2] for item_id, row in PRODUCTS_BY_ID.items()} | {
        "P0003": "an older name"
    }
    records = [
        (None, item_id, "ns1", vector, {"item_name": item_names.get(item_id)})
        for item_id, vector in ITEM_VECTORS.items()
    ]
    records += [
        (None, "P0058", "ns1", [1.0], None),
        (None, "P0059", "ns2", ITEM_VECTORS["P0000"], None),
    ]
    labels = [
        (query, item_id, grade)
        for query, grades in RELEVANCE_GRADES.items()
        for item_id, grade in grades.items()
    ]
    labels += [(0, "P0002", 0), (0, "P0005", None), (0, "orphan", 3), (3, "P0001", 1)]
    # The last two lines are intentionally invalid.
    json_lines = [
        '{"a": 1, "b": null}',
        '{"a": "1", "b": [], "A": {}}',
        '{"a": true, "a": 2}',
        '{"a": 1',
        "[1]",
    ]
    requests = [(1, "oak"), (1, "oak"), (2, "oak"), (3, "Oak"), (4, None), (5, "")]
    listings = [
        listing("A", "Oak"),
        listing(None, "Oak"),
        listing("B", "", item_name=localized_values("Eiche", tag="de_DE")),
    ]
    listings.append(
        listing(
            "C",
            "",
            item_name=localized_values("Eiche", tag="de_DE") + localized_values(None),
        )
    )
    queries = [
        (query, query_text, QUERY_VECTORS.get(query), False)
        for query, query_text in enumerate(QUERY_TEXTS)
    ]
    tables = {
        "products": table(spark, PRODUCTS, PRODUCT_SCHEMA),
        "product_vectors": table(spark, records, VECTOR_WRITE_SCHEMA).drop("write_no"),
        "search_queries": table(
            spark, queries, f"{QUERY_SCHEMA}, embedding array<float>, held_out boolean"
        ),
        "relevance_labels": table(
            spark, labels, "query_id long, item_id string, grade int"
        ),
        "stop_words": table(spark, zip(STOP_WORDS), "word string"),
        "documents": table(spark, DOCUMENT_TEXTS.items(), "doc_id long, text string"),
        "embeddings": table(
            spark,
            [*DOCUMENT_VECTORS.items(), (7, [1.0])],
            "vec_id long, embedding array<float>",
        ),
        "benchmark": table(spark, PASSAGES.items(), "item_id long, text string"),
        "listing_lines": table(
            spark, zip("fgggg", json_lines), "file_name string, json_line string"
        ),
        "search_requests": table(
            spark,
            [
                (request_id, START_TIME, query_text, None)
                for request_id, query_text in requests
            ],
            SEARCH_REQUEST,
        ),
        "retriever_hits": table(
            spark,
            [(1, "P0000"), (1, "P0000"), (2, "p0000")],
            "request_id long, item_id string",
        ),
        "listings": create_listing_df(spark, listings),
    }
    data_dir = tmp_path_factory.mktemp("tables")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return lambda job: job(spark, str(data_dir))


def text_list(query, **setting):
    return top_k_ids(ReferenceBM25(PRODUCTS, **setting).scores(QUERY_TEXTS[query]))


def vector_list(query, k=3):
    return top_k_ids(cosine_similarities(QUERY_VECTORS, ITEM_VECTORS).get(query, {}), k)


def compute_rrf_scores(*rankings, constant=60):
    return {
        item_id: sum(
            1 / (constant + hits.index(item_id) + 1)
            for hits in rankings
            if item_id in hits
        )
        for item_id in set().union(*rankings)
    }


def reranked(query):
    def compute_term_coverage(item_id):
        _, _, name, _, bullets, description = PRODUCTS_BY_ID[item_id]
        fields = {
            "product name": name,
            "bullet points": bullets,
            "description": description,
        }
        passage = " ".join(
            f"{label} {value}" for label, value in fields.items() if name and value
        )
        return len(query_terms & set(terms(passage))) / max(len(query_terms), 1)

    query_terms = set(terms(QUERY_TEXTS[query]))
    return top_k_ids(
        {
            item_id: compute_term_coverage(item_id)
            for item_id in {*text_list(query), *vector_list(query)}
            & PRODUCTS_BY_ID.keys()
        }
    )


def mean_ndcg(rank_fn):
    return pytest.approx(
        np.mean(
            [ndcg(rank_fn(query), grades) for query, grades in RELEVANCE_GRADES.items()]
        )
    )


def compute_document_scores(query_text):
    return ReferenceBM25(
        [
            (str(doc_id), None, None, None, None, doc_text)
            for doc_id, doc_text in DOCUMENT_TEXTS.items()
        ]
    ).scores(query_text)


def test_tune_bm25(run):
    assert collect_sorted_tuples(run(relevance.tune_bm25)) == [
        (
            k1,
            b,
            len(RELEVANCE_GRADES),
            mean_ndcg(lambda query: text_list(query, k1=k1, b=b)),
        )
        for k1, b in product((0.6, 1.2, 1.8), (0.25, 0.75, 1.0))
    ]


def test_tune_fusion(run):
    def compute_expected_ndcg(constant, depth):
        return mean_ndcg(
            lambda query: top_k_ids(
                compute_rrf_scores(
                    text_list(query), vector_list(query, depth), constant=constant
                )
            )
        )

    assert collect_sorted_tuples(run(relevance.tune_fusion)) == [
        (*params, len(RELEVANCE_GRADES), compute_expected_ndcg(*params))
        for params in product((1, 10, 60), (3, 10, 30))
    ]


def test_evaluate_retrieval(run):
    methods = {
        "hybrid_rerank": reranked,
        "hybrid_rrf": lambda query: top_k_ids(
            compute_rrf_scores(text_list(query), vector_list(query))
        ),
        "text_search": text_list,
        "vector_search": vector_list,
    }
    expected = []
    for (method, rank_fn), (query, grades) in product(
        methods.items(), RELEVANCE_GRADES.items()
    ):
        hits, relevant_ids = rank_fn(query), {
            item_id for item_id, grade in grades.items() if grade >= 2
        }
        reciprocal_rank = max(
            (
                1 / rank
                for rank, item_id in enumerate(hits, 1)
                if item_id in relevant_ids
            ),
            default=0,
        )
        metrics = (
            ndcg(hits, grades),
            reciprocal_rank,
            len(relevant_ids & set(hits)) / len(relevant_ids),
            len(grades.keys() & hits),
        )
        expected.append((method, query, *map(pytest.approx, metrics)))
    assert collect_sorted_tuples(run(relevance.evaluate_retrieval)) == expected


def test_hybrid_single_query(run):
    text_hits = list(map(int, top_k_ids(compute_document_scores("tion ther ble"))))
    vector_hits = top_k_ids(
        cosine_similarities(DOCUMENT_VECTORS, DOCUMENT_VECTORS)[84], 3
    )
    scores = compute_rrf_scores(text_hits, vector_hits)
    assert collect_sorted_tuples(
        run(hybrid.hybrid_single_query), "rank", "id", "score"
    ) == [
        (rank, doc_id, pytest.approx(scores[doc_id]))
        for rank, doc_id in enumerate(top_k_ids(scores), 1)
    ]


def test_prose_search(run):
    hits_df = run(text.prose_search).selectExpr("*", "string(doc_id) AS item_id")
    assert_top_k_hits(
        hits_df,
        {
            query: compute_document_scores(passage)
            for query, passage in PASSAGES.items()
        },
    )


def test_stopword_free_search(run):
    def remove_stop_words(raw_text):
        return " ".join(term for term in terms(raw_text) if term not in STOP_WORDS)

    bm25 = ReferenceBM25(
        [
            (
                row[0],
                None,
                None,
                remove_stop_words(row[3]),
                None,
                remove_stop_words(row[5]),
            )
            for row in PRODUCTS
        ]
    )
    assert_top_k_hits(
        run(text.stopword_free_search),
        dict(
            enumerate(
                bm25.scores(remove_stop_words(query_text)) for query_text in QUERY_TEXTS
            )
        ),
    )


def test_attach_embeddings(run):
    expected = [
        ("ns1", item_id, vector, PRODUCTS_BY_ID[item_id][2])
        for item_id, vector in ITEM_VECTORS.items()
        if item_id in PRODUCTS_BY_ID
    ]
    expected.append(("ns2", "P0059", ITEM_VECTORS["P0000"], PRODUCTS_BY_ID["P0059"][2]))
    assert (
        collect_sorted_tuples(
            run(vectors.attach_embeddings),
            "ns",
            "item_id",
            "embedding",
            "metadata.item_name",
        )
        == expected
    )


def test_audit_indexes(run):
    assert collect_sorted_tuples(run(vectors.audit_indexes)) == [
        ("P0003", "stale_name", "oak table", "an older name"),
        ("P0058", "unusable_vector", PRODUCTS_BY_ID["P0058"][2], None),
        ("P0059", "no_vector", PRODUCTS_BY_ID["P0059"][2], None),
        ("orphan", "no_document", None, None),
    ]


def test_fetch_documents(run):
    assert collect_sorted_tuples(run(hybrid.fetch_documents)) == [
        (1, *PRODUCTS_BY_ID["P0000"][:-1], "")
    ]


def test_embed_queries(run):
    oak_embedding = HashingEncoder().encode(["oak"])[0].tolist()
    assert collect_sorted_tuples(run(vectors.embed_queries)) == [
        ("", 1, [0.0] * DIMENSION),
        ("Oak", 1, oak_embedding),
        ("oak", 2, oak_embedding),
    ]


def test_infer_listing_schema(run):
    assert collect_sorted_tuples(run(catalog.infer_listing_schema)) == [
        ("A", "object", 1, 1, False),
        ("a", "number", 2, 2, True),
        ("a", "string", 1, 1, True),
        ("b", "array", 1, 1, False),
        ("b", "null", 1, 1, False),
    ]


def test_filter_locale(run):
    assert collect_sorted_tuples(
        run(catalog.filter_locale), "item_id", "item_name.value"
    ) == [("A", ["Oak"]), ("C", ["Eiche", None])]
