"""End-to-end tests for product search, index refresh, streaming catalog updates and encoder consistency."""

import pytest

from shelfrank.functions.vectors import is_usable
from shelfrank.indexes.vectors import CENTROIDS
from shelfrank.models.lexical import HashingEncoder
from shelfrank.operators.inference import NamedEncoder, embed_products, encoder_name
from shelfrank.operators.nearest import VectorIndex
from shelfrank.operators.text_index import TextScan
from shelfrank.plans import indexing, live_catalog, search
from shelfrank.schema import SEARCH_FIELDS, UPDATE_MESSAGE_SCHEMA
from shelfrank.sources.topics import read_parquet_stream
from shelfrank.streaming.products import stream_updates_with_vectors
from tests.brute_force import ReferenceBM25, cosine_similarities, top_k_ids, recall
from tests.comparison import assert_same_rows
from tests.samples import (
    FURNITURE_PRODUCTS,
    PRODUCT_SCHEMA,
    QUERY_SCHEMA,
    listing,
    create_listing_df,
    message,
    create_query_df,
    random_products,
    table,
    localized_values,
    collect_sorted_tuples,
    write_gzipped_jsonl,
)


@pytest.fixture
def indexes(spark, tmp_path):
    stores = indexing.Indexes(spark, str(tmp_path / "indexes"))
    products_df = table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA)
    indexing.index_vectors(products_df, stores.vectors)
    stores.text.create(products_df)
    return stores


def recompute_embeddings(products_df):
    valid_df = embed_products(products_df, HashingEncoder).filter(
        is_usable("embedding", 384)
    )
    return dict(collect_sorted_tuples(valid_df, "item_id", "embedding"))


def test_product_search_applies_query_operators_and_returns_product_fields(
    spark, any_size
):
    vector_rows = [("orphan", [1.0, 0.0]), ("B3", [1.0, 0.1]), ("B1", [0.0, 1.0])]
    vector_index = VectorIndex(
        table(spark, vector_rows, "item_id string, embedding array<float>"), 2
    )
    query_rows = [
        (1, "item_name:table -lamp", [1.0, 0.0]),
        (2, "(table", [0.0, 1.0]),
        (3, '"bar stool"', None),
    ]
    queries_df = table(
        spark,
        [*query_rows, (4, None, [0.0, 0.0])],
        f"{QUERY_SCHEMA}, embedding array<float>",
    )
    results = search.product_search(
        TextScan(table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA)),
        vector_index,
        queries_df,
        vector_k=2,
    )
    columns = (
        "query_id",
        "rank",
        "item_name",
        "score",
        "vector_rank",
        "text_rank",
        "product_description",
    )
    assert collect_sorted_tuples(results.hits, *columns) == [
        (1, 1, "Oak Kitchen Table", 1 / 61, None, 1, "A table for the kitchen."),
        (1, 2, "Table Lamp", 1 / 62, 2, None, ""),
        (2, 1, "Oak Kitchen Table", 1 / 61, 1, None, "A table for the kitchen."),
        (2, 2, "Table Lamp", 1 / 62, 2, None, ""),
        (3, 1, "Kitchen Stool Bar Stool", 1 / 61, None, 1, ""),
    ]
    expected_problems = [
        (2, "unbalanced_brackets", "text"),
        (3, "no_vector", "vector"),
        (4, "zero_vector", "vector"),
    ]
    assert collect_sorted_tuples(results.problems) == expected_problems


def test_refresh_encodes_only_changed_texts_and_matches_full_rebuild(spark, indexes):
    class AssertingEncoder(HashingEncoder):
        name = encoder_name(HashingEncoder)

        def encode(self, texts):
            assert set(texts) <= {"? !", "Shelf Solid"}
            return super().encode(texts)

    listings = [
        listing(
            "B2",
            "Kitchen Stool Bar Stool",
            bullet_point=localized_values("Fits under a table"),
        ),
        listing("B3", "?", bullet_point=localized_values("!")),
        listing("B4", "Superseded"),
        listing("B4", "Shelf"),
        listing("B1", "Incomplete", brand=None),
    ]
    for actions, n_indexed in (
        (["reindex", "reembed", "insert"], 3),
        (["skip"] * 3, 0),
    ):
        result = indexing.refresh_indexes(
            indexes,
            create_listing_df(spark, listings),
            ["load_no"],
            load_encoder=AssertingEncoder,
        )
        assert collect_sorted_tuples(result.actions) == list(
            zip(["B2", "B3", "B4"], actions, strict=True)
        )
        assert (result.prepared, result.indexed) == (3, n_indexed)
    index = indexes.text.open()
    rebuilt = TextScan(indexes.text.read())
    assert_same_rows(index.statistics(), rebuilt.statistics())
    assert_same_rows(
        index.postings(), rebuilt.postings().select(*index.postings().columns)
    )
    assert dict(
        collect_sorted_tuples(indexes.vectors.records(), "item_id", "embedding")
    ) == recompute_embeddings(index.documents)
    assert collect_sorted_tuples(indexes.vectors.records(), "item_id") == [
        ("B1",),
        ("B2",),
        ("B4",),
    ]


def test_rejects_mismatched_encoder(spark, indexes, tmp_path):
    other_encoder = NamedEncoder("another model", HashingEncoder)
    stream_df = spark.readStream.format("rate").load()
    for operation in (
        lambda: search.encode_queries(
            indexes.vectors, create_query_df(spark, ["oak"]), other_encoder
        ),
        lambda: indexing.index_vectors(
            indexes.text.read(), indexes.vectors, other_encoder
        ),
        lambda: indexing.refresh_indexes(
            indexes,
            create_listing_df(spark, []),
            ["load_no"],
            load_encoder=other_encoder,
        ),
        lambda: stream_updates_with_vectors(
            stream_df,
            indexes.text,
            indexes.vectors,
            f"{tmp_path}/progress",
            other_encoder,
        ),
    ):
        with pytest.raises(
            ValueError, match="built with the encoder HashingEncoder, not another model"
        ):
            operation()
    with pytest.raises(ValueError, match="NamedEncoder"):
        indexes.vectors.require_encoder(lambda: HashingEncoder())


def test_indexes_and_search_reflect_streaming_catalog_updates(spark, tmp_path):
    names = {product[0]: product[2] or "?" for product in random_products(200)[:200]}
    listings = [
        listing(item_id, name, bullet_point=localized_values(""))
        for item_id, name in names.items()
    ]
    write_gzipped_jsonl(tmp_path / "source" / "listings_0.json.gz", listings)
    texts = ["oak table", "brass", "the tall lamp", "?", None]
    topic_dir = f"{tmp_path}/topic"
    target_dir = f"{tmp_path}/target"
    tokenless_item_id = next(item_id for item_id, name in names.items() if name == "?")
    update_batches = [
        [(5, "P0001", "brass brass"), (1, tokenless_item_id, "brass")],
        [(4, "P0001", "late"), (2, tokenless_item_id, "")],
    ]
    for batch in update_batches:
        messages = [
            message(offset, {"ASIN": item_id, "product_description": text})
            for offset, item_id, text in batch
        ]
        table(spark, messages, UPDATE_MESSAGE_SCHEMA).write.parquet(
            topic_dir, mode="append"
        )
        stream_df = read_parquet_stream(spark, topic_dir, UPDATE_MESSAGE_SCHEMA)
        queries_df = create_query_df(spark, texts)
        hits_df = live_catalog.index_update_and_search(
            f"{tmp_path}/source",
            stream_df,
            queries_df,
            target_dir,
            f"{topic_dir}-progress",
        )

    indexes = indexing.Indexes(spark, target_dir)
    docs_df = indexes.text.read()
    stored_embeddings = dict(
        collect_sorted_tuples(indexes.vectors.records(), "item_id", "embedding")
    )
    assert (
        stored_embeddings == recompute_embeddings(docs_df)
        and tokenless_item_id not in stored_embeddings
    )
    assert len(indexes.vectors.snapshot().tables[CENTROIDS.name]["folders"]) == 1
    assert (1, 1, "P0001", "brass brass") in collect_sorted_tuples(
        hits_df, "query_id", "rank", "item_id", "product_description"
    )

    reference_bm25 = ReferenceBM25(collect_sorted_tuples(docs_df, *SEARCH_FIELDS))
    expected_text_hits = [
        (query_id, *hit)
        for query_id, text in enumerate(texts)
        for hit in enumerate(top_k_ids(reference_bm25.scores(text)), 1)
    ]
    assert (
        collect_sorted_tuples(
            hits_df.dropna(subset="text_rank"), "query_id", "text_rank", "item_id"
        )
        == expected_text_hits
    )
    vector_hits = collect_sorted_tuples(
        hits_df.dropna(subset="cosine"), "query_id", "vector_rank", "item_id", "cosine"
    )
    assert (
        recall(
            vector_hits,
            cosine_similarities(
                dict(enumerate(HashingEncoder().encode(texts[:3]))), stored_embeddings
            ),
            3,
        )
        >= 0.85
    )
