"""Test the transformation of nested listings into flat product records."""

import pytest

from shelfrank.operators import catalog, profiling
from shelfrank.plans import indexing
from shelfrank.sources.store import Store
from tests.samples import (
    PRODUCT_SCHEMA,
    listing,
    create_listing_df,
    table,
    localized_values,
    collect_sorted_tuples,
)

GERMAN_ATTRIBUTES = {
    name: localized_values("Stuhl", tag="de_DE")
    for name in ("brand", "item_name", "item_keywords", "bullet_point")
}


@pytest.fixture
def listings(spark):
    return create_listing_df(
        spark,
        [
            listing(
                "B1",
                "",
                item_name=[
                    *localized_values("Tisch", tag="de_DE"),
                    None,
                    *localized_values(None, "Oak Table", " Desk\t"),
                ],
                bullet_point=[
                    *localized_values("Solid", "Solid"),
                    *localized_values("untagged", tag=None),
                    *localized_values("typo", tag="en_us"),
                ],
                product_description=localized_values("Seats four."),
            ),
            listing("B2", "Stool", brand=localized_values(" ")),
            listing("B3", "", **GERMAN_ATTRIBUTES),
            listing(None, "Shelf", item_keywords=[]),
            listing("B4", None, brand=None),
            listing("B2", "Bar Stool"),
        ],
    )


def test_locale_values_preserve_order_and_duplicates(listings):
    values_df = catalog.with_locale_values(listings).filter("load_no IN (10, 30, 50)")
    assert collect_sorted_tuples(
        values_df,
        "item_id",
        "product_name",
        "bullet_points",
        "descriptions",
        "in_locale",
    ) == [
        ("B1", "Oak Table", ["Solid", "Solid"], ["Seats four."], True),
        ("B3", "", [], [], False),
        ("B4", "", ["Solid"], [], True),
    ]


def test_flatten_distinguishes_blank_from_missing(listings):
    flat_df = catalog.with_missing_fields(catalog.flatten(listings))
    assert collect_sorted_tuples(
        flat_df, "load_no", "brand", "item_name", "missing"
    ) == [
        (10, "Acme", "Oak Table  Desk", []),
        (20, "", "Stool", []),
        (30, None, None, ["brand", "item_name", "item_keywords", "bullet_point"]),
        (40, "Acme", "Shelf", ["item_id", "item_keywords"]),
        (50, None, None, ["brand", "item_name"]),
        (60, "Acme", "Bar Stool", []),
    ]


def test_product_cards_require_name(listings):
    cards = dict(
        collect_sorted_tuples(catalog.product_cards(listings), "load_no", "card")
    )
    assert list(cards) == [10, 20, 40, 60]
    assert (
        cards[10]
        == "Product Name: Oak Table\n- bullet points: Solid,Solid\n- description: Seats four."
    )
    assert cards[20] == "Product Name: Stool\n- bullet points: Solid"


def test_trial_corpus_takes_first_complete_listings(listings):
    corpus_df = catalog.trial_corpus(
        catalog.complete_products(listings), ["load_no"], size=2
    )
    assert collect_sorted_tuples(corpus_df, "ordinal", "load_no") == [(1, 10), (2, 20)]


def test_load_documents_assigns_distinct_ordinals_to_duplicate_ids(
    spark, listings, tmp_path
):
    target_dir = str(tmp_path)
    assert indexing.load_documents(listings, ["load_no"], target_dir) == 3
    stored_df = Store(spark, target_dir).snapshot().read(indexing.COLLECTION)
    assert collect_sorted_tuples(
        stored_df, "ordinal", "item_id", "product_description"
    ) == [
        (1, "B1", "Seats four."),
        (2, "B2", ""),
        (3, "B2", ""),
    ]
    with pytest.raises(FileExistsError):
        indexing.load_documents(listings, ["load_no"], target_dir)
    assert (
        indexing.load_documents(
            listings, ["load_no"], target_dir, "de_DE", replace=True
        )
        == 1
    )


def test_catalog_is_partitioned_by_locale(spark, tmp_path):
    tags = ["en_US", "en_us", "", "a/b=c"]
    listings = [
        {
            "item_id": "B1",
            **{
                name: localized_values(f"in {tag}.", tag=tag)
                for name in GERMAN_ATTRIBUTES
            },
        }
        for tag in tags
    ]
    indexing.write_locale_catalog(
        create_listing_df(spark, listings), ["load_no"], str(tmp_path)
    )
    for tag in tags:
        products_df = indexing.read_locale_catalog(spark, str(tmp_path), tag)
        assert collect_sorted_tuples(products_df, "locale", "item_name") == [
            (tag, f"in {tag}.")
        ]
    assert len(list(tmp_path.glob("catalog/*/locale_folder=*"))) == len(tags)


def test_coverage_counts_values_listings_and_ids(listings):
    brand_coverage_df = (
        profiling.locale_coverage(listings)
        .filter("attribute = 'brand'")
        .drop("attribute")
    )
    assert collect_sorted_tuples(brand_coverage_df) == [
        ("de_DE", 1, 0, 1, 1, 1 / 6),
        ("en_US", 4, 1, 4, 2, 4 / 6),
    ]


def test_reindex_plan_selects_minimal_action(spark):
    stored_df = table(
        spark,
        [(item_id, "Acme", "Lamp", "light", "Warm", None) for item_id in "ABC"],
        PRODUCT_SCHEMA,
    )
    incoming_rows = [
        ("A", "Acme", "Lamp", "light", "Warm", ""),
        ("B", "ACME", "Lamp", "light", "Warm", None),
        ("C", "Acme", "Lamp ", "dark", "Warm", None),
        ("D", "Acme", "Lamp", "light", "Warm", None),
    ]
    plan_df = catalog.build_reindex_plan(
        table(spark, incoming_rows, PRODUCT_SCHEMA), stored_df
    )
    assert collect_sorted_tuples(plan_df, "item_id", "action", "changed_fields") == [
        ("A", "skip", []),
        ("B", "reindex", ["brand"]),
        ("C", "reembed", ["item_keywords", "item_name"]),
        ("D", "insert", []),
    ]
