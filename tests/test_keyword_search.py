"""Tests for the text index and keyword search, checked against a brute-force BM25 implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.indexes.text import TextIndexStore
from shelfrank.operators import bm25, keyword_search, postings
from shelfrank.operators.pruning import pruned_hits, prune_common_terms
from shelfrank.operators.text_index import TextScan
from shelfrank.plans import request_log, search
from shelfrank.queries.text import text_search_approx
from shelfrank.schema import SEARCH_FIELDS, SEARCH_REQUEST
from shelfrank.sources.tables import read_table
from tests.brute_force import ReferenceBM25, assert_top_k_hits, recall, terms
from tests.comparison import assert_same_rows, data_dir
from tests.samples import (
    FURNITURE_PRODUCTS,
    PRODUCT_SCHEMA,
    START_TIME,
    create_query_df,
    random_products,
    table,
    collect_sorted_tuples,
)

PRODUCTS = random_products(150)
REFERENCE_BM25 = ReferenceBM25(PRODUCTS)
QUERY_TEXTS = [
    "oak table",
    "TABLE, table oak",
    "the",
    "the and a",
    "the tall lamp",
    "café уют 100",
    "needle the",
    "P0007",
    "sofa unheardof",
    "unheardof",
    " ?! ",
    "",
    None,
]
BM25_SCORES = dict(enumerate(map(REFERENCE_BM25.scores, QUERY_TEXTS)))


@pytest.fixture(scope="module")
def products(spark):
    return table(spark, PRODUCTS, PRODUCT_SCHEMA)


@pytest.fixture(scope="module")
def queries(spark):
    return create_query_df(spark, QUERY_TEXTS)


@pytest.fixture(scope="module")
def stored(spark, products, tmp_path_factory):
    store = TextIndexStore(spark, str(tmp_path_factory.mktemp("index")))
    store.create(products)
    return store.open()


def test_scores_match_hand_computed_values(spark):
    hits_df = search.text_search(
        TextScan(table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA)),
        create_query_df(spark, ["kitchen table"]),
    )
    assert collect_sorted_tuples(
        hits_df.withColumn("score", F.round("score", 6)),
        "rank",
        "item_id",
        "score",
        "product_description",
    ) == [
        (1, "B1", 0.940007, "A table for the kitchen."),
        (2, "B2", 0.906649, ""),
        (3, "B3", 0.544215, ""),
    ]


def test_postings_reconstruct_tokenized_texts(stored):
    reconstructed = {}
    for posting in stored.postings().collect():
        assert posting.tf == len(posting.positions) and posting.positions == sorted(
            posting.positions
        )
        tokens = reconstructed.setdefault(
            (posting.item_id, posting.field), [None] * posting.dl
        )
        for position in posting.positions:
            tokens[position] = posting.term
    assert reconstructed == REFERENCE_BM25.texts


def test_table_scan_search_matches_reference(products, queries, any_size):
    assert_top_k_hits(search.text_hits(TextScan(products), queries), BM25_SCORES)


def test_stored_index_search_matches_reference(stored, queries, any_size):
    assert_top_k_hits(search.text_hits(stored, queries, k=4), BM25_SCORES, k=4)


def test_splitting_broad_and_narrow_queries_preserves_hits(
    stored, queries, monkeypatch
):
    monkeypatch.setattr(keyword_search, "MAX_UNDIVIDED_TERMS", 0)
    monkeypatch.setattr(keyword_search, "BROAD_SHARE", 0.5)
    assert_top_k_hits(search.text_hits(stored, queries), BM25_SCORES)


def test_hits_are_independent_of_arrow_batching(spark, products, queries):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        assert_top_k_hits(
            search.text_hits(
                TextScan(products.orderBy(F.desc("item_id")).coalesce(1)), queries
            ),
            BM25_SCORES,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_hits_for_empty_index_null_query_or_zero_k(spark, products, queries):
    assert search.text_hits(TextScan(products.limit(0)), queries).count() == 0
    assert (
        search.text_hits(TextScan(products), create_query_df(spark, [None])).count()
        == 0
    )
    assert search.text_hits(TextScan(products), queries, k=0).count() == 0


def test_top_hits_per_field_and_bm25_setting(stored, queries, any_size):
    settings = [bm25.DEFAULT_BM25, bm25.Bm25(k1=0.6, b=1.0)]
    hits_df = keyword_search.top_hits_by_field(
        bm25.look_up_queries(stored, queries), 5, settings
    )
    reference = ReferenceBM25(PRODUCTS, k1=0.6, b=1.0)
    expected_scores = {
        query_id: reference.scores(query_text, ["item_name"])
        for query_id, query_text in enumerate(QUERY_TEXTS)
    }
    assert_top_k_hits(
        hits_df.filter("setting = 1 AND field = 'item_name'"), expected_scores, k=5
    )


def test_statistics_are_scoped_by_locale(spark, any_size):
    catalogs = {"en": PRODUCTS[:60], "de": PRODUCTS[40:]}
    documents = [
        (locale, *product)
        for locale, catalog in catalogs.items()
        for product in catalog
    ]
    index = TextScan(
        table(spark, documents, f"locale string, {PRODUCT_SCHEMA}"), scope=["locale"]
    )
    query_rows = [(locale, "oak lamp", locale) for locale in ("en", "de", "fr")]
    hits_df = search.text_hits(
        index,
        table(spark, query_rows, "query_id string, query_text string, locale string"),
    )
    assert_top_k_hits(
        hits_df,
        {
            locale: ReferenceBM25(catalog).scores("oak lamp")
            for locale, catalog in catalogs.items()
        },
    )


def test_explained_contributions_sum_to_scores(products, queries, any_size):
    lookup = bm25.look_up_queries(TextScan(products), queries)
    explanations_df = bm25.explain_hits(lookup, keyword_search.top_hits(lookup))
    assert_top_k_hits(
        explanations_df.groupBy("query_id", "item_id", "rank").agg(
            F.sum("contribution").alias("score")
        ),
        BM25_SCORES,
    )


def test_match_counts(products, queries, any_size):
    product_term_sets = [
        set(terms(" ".join(filter(None, product)))) for product in PRODUCTS
    ]
    query_term_sets = [set(terms(query_text)) for query_text in QUERY_TEXTS]
    assert collect_sorted_tuples(keyword_search.match_counts(products, queries)) == [
        (
            query_id,
            len(query_terms),
            len(query_terms.difference(*product_term_sets)),
            sum(
                bool(query_terms & product_terms) for product_terms in product_term_sets
            ),
            sum(
                bool(query_terms) and query_terms <= product_terms
                for product_terms in product_term_sets
            ),
        )
        for query_id, query_terms in enumerate(query_term_sets)
    ]


def test_pruning_preserves_hit_counts_and_exact_scores(stored, queries, any_size):
    lookup = bm25.look_up_queries(stored, queries)
    assert (
        recall(
            collect_sorted_tuples(
                pruned_hits(lookup, k=4), "query_id", "rank", "item_id", "score"
            ),
            BM25_SCORES,
            4,
        )
        > 0
    )
    assert_top_k_hits(pruned_hits(lookup, k=2, common_share=1), BM25_SCORES, k=2)


def test_pruning_skips_most_matches_with_high_recall(spark):
    products_df, queries_df = (
        read_table(spark, data_dir("sf0.01"), name)
        for name in ("products", "search_queries")
    )
    lookup = bm25.look_up_queries(TextScan(products_df), queries_df)
    assert prune_common_terms(lookup).n_matches < lookup.n_matches / 2

    reference = ReferenceBM25(collect_sorted_tuples(products_df))
    expected_scores = {
        query_id: reference.scores(query_text)
        for query_id, query_text in collect_sorted_tuples(
            queries_df, "query_id", "query_text"
        )
    }
    assert (
        recall(
            collect_sorted_tuples(text_search_approx(spark, data_dir("sf0.01"))),
            expected_scores,
            10,
        )
        >= 0.9
    )


def test_index_size_estimate_is_within_tolerance(products):
    distinct_terms = {
        key: set(tokens)
        for key, tokens in REFERENCE_BM25.texts.items()
        if key[1] != "brand"
    }
    estimates = postings.estimate_size(
        products.withColumn("brand", F.lit("?"))
    ).collect()
    assert sorted(row.field for row in estimates) == sorted([*SEARCH_FIELDS, "all"])
    for row in estimates:
        term_sets = [
            field_terms
            for (_, field), field_terms in distinct_terms.items()
            if row.field in (field, "all")
        ]
        assert row.postings == sum(map(len, term_sets))
        assert row.vocabulary == pytest.approx(len(set().union(*term_sets)), rel=0.05)


def test_incremental_upsert_matches_full_rebuild(spark, tmp_path, any_size):
    upserts = [
        ("B1", "Acme", "Pine Desk", "desk desk", None, ""),
        ("B4", None, "Table", None, None, None),
    ]
    rebuilt_index = TextScan(
        table(spark, FURNITURE_PRODUCTS[1:] + upserts, PRODUCT_SCHEMA)
    ).counted()
    store = TextIndexStore(spark, str(tmp_path))
    store.create(table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA))

    def assert_matches_rebuilt_index():
        merged_index = store.open()
        assert_same_rows(merged_index.statistics(), rebuilt_index.statistics())
        assert_same_rows(
            merged_index.postings(),
            rebuilt_index.postings().select(*merged_index.postings().columns),
        )

    for _ in range(2):
        store.upsert(table(spark, upserts, PRODUCT_SCHEMA))
    assert_matches_rebuilt_index()
    store.compact()
    assert_matches_rebuilt_index()


def create_request_df(spark, query_texts):
    rows = [
        (request_id, START_TIME, query_text, None)
        for request_id, query_text in enumerate(query_texts)
    ]
    return table(spark, rows + rows[:2], SEARCH_REQUEST)


def test_run_search_requests_deduplicates_requests(spark, stored, any_size):
    query_texts = ["oak table"] * 8 + [
        "Table  OAK",
        "oak table oak",
        "P0007",
        "unheardof",
        None,
    ]
    hits_df = request_log.run_search_requests(
        stored, create_request_df(spark, query_texts), k=3
    )
    assert (
        max(Counter(collect_sorted_tuples(hits_df, "request_id", "rank")).values()) == 1
    )
    assert_top_k_hits(
        hits_df,
        dict(enumerate(map(REFERENCE_BM25.scores, query_texts))),
        k=3,
        by="request_id",
    )


def test_zero_result_queries_suggests_most_frequent_fuzzy_match(spark, any_size):
    names = ["lamp", "lamp", "lamb", "café", "oak", "oat"]
    products = [
        (f"P{i}", "brand", name, None, None, None) for i, name in enumerate(names)
    ]
    index = TextScan(table(spark, products, PRODUCT_SCHEMA))
    query_texts = [
        "Lamx",
        "lamx!",
        "cafe zzz oa",
        "lmap",
        "brant",
        "oak lamx",
        "laamp",
        "?",
        None,
    ]
    zero_result_df = request_log.zero_result_queries(
        index, create_request_df(spark, query_texts)
    )
    assert collect_sorted_tuples(
        zero_result_df, "query_terms", "n_requests", "suggestion"
    ) == [
        ("brant", 1, None),
        ("cafe zzz oa", 1, "café oak"),
        ("laamp", 1, "lamp"),
        ("lamx", 2, "lamp"),
        ("lmap", 1, None),
    ]
