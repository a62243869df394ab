"""Jobs for preparing, loading and maintaining the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import null_to_empty, passage, word_tokens
from shelfrank.indexes.documents import DOCUMENTS, DocumentStore
from shelfrank.operators import catalog, profiling, updates
from shelfrank.operators.ranking import latest_per_key
from shelfrank.plans import indexing
from shelfrank.schema import (
    ATTRIBUTES,
    PREPROCESSED_FIELDS,
    SEARCH_FIELDS,
    UPDATABLE_FIELDS,
)
from shelfrank.sources.listing_files import parse_lines
from shelfrank.sources.store import Store, Table
from shelfrank.sources.tables import read_table_parallel, read_stop_words, read_table
from shelfrank.workspace import new_work_path

LOAD_ORDER = ["load_no"]

PATCHES = Table("patches", key=("item_id",))


def delivered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete listing for each ``item_id``, flattened for indexing."""
    complete_products = catalog.complete_products(
        read_table(spark, data_dir, "listings")
    )
    return latest_per_key(
        complete_products.select("load_no", *SEARCH_FIELDS), ["item_id"], LOAD_ORDER
    )


def infer_listing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the raw lines, flagging keys with conflicting types."""
    return profiling.key_type_counts(
        read_table_parallel(spark, data_dir, "listing_lines")
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, incomplete, prepared and indexed lines in each raw file."""
    return profiling.line_counts(
        parse_lines(read_table_parallel(spark, data_dir, "listing_lines"))
    )


def locale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's first product name and attribute value arrays for the default locale."""
    localized = catalog.with_locale_values(read_table(spark, data_dir, "listings"))
    return localized.select(
        "load_no",
        "item_id",
        "product_name",
        "keywords",
        "bullet_points",
        "descriptions",
        "in_locale",
    )


def filter_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep listings with an ID and a name in the default locale, preserving all columns and other locales."""
    return catalog.filter_named_listings(read_table(spark, data_dir, "listings"))


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each listing for the default locale and report its missing required fields."""
    flattened = catalog.with_missing_fields(
        catalog.flatten(read_table(spark, data_dir, "listings"))
    )
    return flattened.select("load_no", *SEARCH_FIELDS, "missing")


def flatten_all_locales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened catalog for all locales and read it back."""
    output_path = new_work_path(spark, "locale-catalog")
    indexing.write_locale_catalog(
        read_table_parallel(spark, data_dir, "listings"), LOAD_ORDER, output_path
    )
    return indexing.read_locale_catalog(spark, output_path)


def locale_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attribute coverage per locale to help decide which locales to index."""
    return profiling.locale_coverage(read_table_parallel(spark, data_dir, "listings"))


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled product card for each listing with a name in the default locale."""
    cards = catalog.product_cards(read_table(spark, data_dir, "listings"))
    return cards.select("load_no", "item_id", "item_name", "card")


def product_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reranker input passage for each stored product."""
    return read_table(spark, data_dir, "products").select(
        "item_id", passage().alias("passage")
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all complete listings to a sequentially numbered collection and read it back."""
    output_path = new_work_path(spark, "collection")
    indexing.load_documents(
        read_table_parallel(spark, data_dir, "listings"), LOAD_ORDER, output_path
    )
    return Store(spark, output_path).snapshot().read(indexing.COLLECTION)


def limit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trial corpus of the first 19,900 complete listings in load order."""
    complete_products = catalog.complete_products(
        read_table(spark, data_dir, "listings")
    )
    return catalog.trial_corpus(complete_products, LOAD_ORDER).select(
        "ordinal", "load_no", "item_id", "item_name"
    )


def write_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings into the product store and return every product with its upsert outcome."""
    store = DocumentStore(spark, new_work_path(spark, "products"))
    existing = store.create(read_table(spark, data_dir, "products")).read(DOCUMENTS)
    named_listings = catalog.flatten(
        catalog.filter_named_listings(read_table(spark, data_dir, "listings"))
    )
    incoming = latest_per_key(named_listings, ["item_id"], LOAD_ORDER).drop(*LOAD_ORDER)
    indexing.write_by_key(store, incoming)
    return store.read().join(catalog.upsert_outcomes(existing, incoming), "item_id")


def refresh_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the text and vector indexes from the listings and return their contents with each product's action."""
    indexes = indexing.Indexes(spark, new_work_path(spark, "indexes"))
    products = read_table_parallel(spark, data_dir, "products")
    indexing.index_vectors(products, indexes.vectors)
    indexes.text.create(products, positions=False)
    refresh_result = indexing.refresh_indexes(
        indexes, read_table(spark, data_dir, "listings"), LOAD_ORDER
    )
    vector_name = F.when(
        F.isnotnull("embedding"), null_to_empty("metadata.item_name")
    ).alias("vector_name")
    text_cols = (null_to_empty(attribute).alias(attribute) for attribute in ATTRIBUTES)
    contents = indexes.contents().join(refresh_result.actions, "item_id", "left")
    return contents.select(
        "item_id", "action", *text_cols, "n_terms", "embedding", vector_name
    )


def plan_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming product an action: ``insert``, ``reembed``, ``reindex`` or ``skip``."""
    plan = catalog.build_reindex_plan(
        delivered_products(spark, data_dir), read_table(spark, data_dir, "products")
    )
    return plan.select("item_id", "load_no", "action", "changed_fields")


def compact_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the update log into one stored patch per item."""
    patches = updates.compact_log(read_table(spark, data_dir, "listing_updates"))
    stored_patches = (
        Store(spark, new_work_path(spark, "patches"))
        .start({PATCHES: patches})
        .read(PATCHES)
    )
    return stored_patches.select("item_id", *UPDATABLE_FIELDS, "n_messages")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's description tokens, plus its keywords and description with stop words removed."""
    stop_words = read_stop_words(spark, data_dir)
    products = catalog.with_preprocessed_text(
        read_table_parallel(spark, data_dir, "products"), stop_words
    )
    tokens = word_tokens("product_description").alias("description_tokens")
    return products.select("item_id", tokens, *PREPROCESSED_FIELDS.values())
