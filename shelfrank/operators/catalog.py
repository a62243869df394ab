"""Transform nested, multilingual listings into flat product records."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.json_objects import object_entries
from shelfrank.functions.listings import (
    has_locale_values,
    locale_text,
    locale_values,
    has_name_in_locale,
    product_card,
    product_name,
)
from shelfrank.functions.text import null_to_empty, remove_stop_words
from shelfrank.operators.partitioning import add_row_numbers
from shelfrank.operators.ranking import latest_per_key
from shelfrank.schema import (
    ATTRIBUTES,
    DEFAULT_LOCALE,
    EMBEDDED_FIELDS,
    PREPROCESSED_FIELDS,
    REQUIRED_FIELDS,
    SEARCH_FIELDS,
)
from shelfrank.workspace import materialize

TRIAL_CORPUS_SIZE = 19_900


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def with_locale_values(listings: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Add the first product name and the value lists for ``locale``, and a flag for having a name in it."""
    return listings.withColumns(
        {
            "product_name": product_name(locale),
            "keywords": locale_values("item_keywords", locale),
            "bullet_points": locale_values("bullet_point", locale),
            "descriptions": locale_values("product_description", locale),
            "in_locale": has_name_in_locale(locale),
        }
    )


def flatten(
    listings: DataFrame,
    locale: Column | str = DEFAULT_LOCALE,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Replace each localized attribute with its text in ``locale``. Other columns pass through."""
    return listings.withColumns(
        {attribute: locale_text(attribute, locale) for attribute in attributes}
    )


def with_missing_fields(products: DataFrame) -> DataFrame:
    """Add ``missing``, the required fields that are null in a flat product. Blank strings don't count as missing."""
    return products.withColumn(
        "missing",
        _matching_condition_names(
            {field: F.isnull(field) for field in REQUIRED_FIELDS}
        ),
    )


def is_complete(locale: Column | str = DEFAULT_LOCALE) -> Column:
    """Whether a listing has an id, brand, name, keywords and bullet points in ``locale``."""
    field_checks = (
        has_locale_values(field, locale) if field in ATTRIBUTES else F.isnotnull(field)
        for field in REQUIRED_FIELDS
    )
    return reduce(and_, field_checks)


def complete_products(
    listings: DataFrame, locale: Column | str = DEFAULT_LOCALE
) -> DataFrame:
    """Filter to the listings that are complete in ``locale`` and flatten them."""
    return flatten(listings.filter(is_complete(locale)), locale)


def filter_named_listings(
    listings: DataFrame, locale: str = DEFAULT_LOCALE
) -> DataFrame:
    """Return the listings that have an id and at least one name entry tagged ``locale``."""
    return listings.filter(F.col("item_id").isNotNull() & has_name_in_locale(locale))


def product_cards(listings: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Set ``item_name`` to the first name in ``locale``, add ``card``, and keep listings with a non-empty name."""
    cards = listings.withColumns(
        {"item_name": product_name(locale), "card": product_card(locale)}
    )
    return cards.filter(F.col("item_name") != "")


def catalog_by_locale(listings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest complete listing for each locale and id, flattened."""
    # A complete listing must have a name, so only the locales tagged on its names need checking.
    locales = F.array_distinct(F.array_compact(F.col("item_name")["language_tag"]))
    products = complete_products(
        listings.withColumn("locale", F.explode(locales)), F.col("locale")
    )
    return latest_per_key(
        products.select("locale", "item_id", *order_by, *ATTRIBUTES),
        ["locale", "item_id"],
        order_by,
    )


def document_fields(products: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols`` and the six searchable fields, replacing null text with the empty string."""
    return products.select(
        *extra_cols,
        "item_id",
        *(null_to_empty(attribute).alias(attribute) for attribute in ATTRIBUTES),
    )


def numbered_documents(products: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert products to documents with a 1-based ``ordinal`` ordered by ``order_by``."""
    documents = materialize(document_fields(products, *order_by))
    return add_row_numbers(documents, order_by, "ordinal").select(
        "ordinal", *SEARCH_FIELDS
    )


def latest_documents(products: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest product per id as a document, with a 1-based ``ordinal`` ordered by ``order_by``.

    Only the ids and ordering columns are sorted and numbered; the text is joined back after deduplication.
    """
    join_keys = ["item_id", *order_by]
    latest_keys = add_row_numbers(
        latest_per_key(products.select(*join_keys), ["item_id"], order_by),
        order_by,
        "ordinal",
    )
    return document_fields(products.join(latest_keys, join_keys), "ordinal")


def upsert_products(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ``item_id``. The result has the columns of both inputs."""
    return stored.join(incoming, "item_id", "left_anti").unionByName(
        incoming, allowMissingColumns=True
    )


def upsert_outcomes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``outcome`` of :func:`upsert_products` for each ``item_id``: inserted, replaced or kept."""
    ids = stored.selectExpr("item_id", "1 AS old").join(
        incoming.selectExpr("item_id", "1 AS new"), "item_id", "full"
    )
    outcome = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("replaced")
    )
    return ids.select("item_id", outcome.alias("outcome"))


def trial_corpus(
    products: DataFrame, order_by: Sequence[str], size: int = TRIAL_CORPUS_SIZE
) -> DataFrame:
    """Return the first ``size`` products ordered by ``order_by``, with their ``ordinal``."""
    # Each task emits its own top rows, so coalesce to bound their total by core count rather than input size.
    first_rows = (
        products.coalesce(products.sparkSession.sparkContext.defaultParallelism)
        .orderBy(*order_by)
        .limit(size)
    )
    return first_rows.withColumn(
        "ordinal", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def with_preprocessed_text(
    products: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Add copies of the keywords and description with stop words removed."""
    return products.withColumns(
        {
            target: remove_stop_words(source, stop_words)
            for source, target in PREPROCESSED_FIELDS.items()
        }
    )


def with_other_keys(listings: DataFrame) -> DataFrame:
    """Add ``other_keys``, a map of the ``json_line`` entries that are not in the listing schema.

    A map accommodates arbitrary keys and value types, so batches with schema drift still fit one table.
    """
    unknown_entries = F.filter(
        object_entries("json_line"), lambda entry: ~entry["key"].isin(*SEARCH_FIELDS)
    )
    return listings.withColumn("other_keys", F.map_from_entries(unknown_entries))


def build_reindex_plan(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each incoming product's ``changed_fields`` and the minimal ``action`` needed to update the indexes.

    The action is ``insert`` for a new product, ``reembed`` if an embedded field changed, ``reindex`` for any
    other change and ``skip`` if nothing changed. Null and the empty string are treated as equal.
    """
    existing = stored.select("item_id", F.struct(*ATTRIBUTES).alias("_stored"))
    is_existing = F.col("_stored").isNotNull()
    changed_fields = _matching_condition_names(
        {
            field: is_existing
            & (null_to_empty(field) != null_to_empty(f"_stored.{field}"))
            for field in sorted(ATTRIBUTES)
        }
    )
    action = (
        F.when(~is_existing, "insert")
        .when(
            F.arrays_overlap("changed_fields", F.lit(list(EMBEDDED_FIELDS))), "reembed"
        )
        .when(F.size("changed_fields") > 0, "reindex")
        .otherwise("skip")
    )
    compared = incoming.join(existing, "item_id", "left").withColumn(
        "changed_fields", changed_fields
    )
    return compared.withColumn("action", action).drop("_stored")
