"""Jobs that load listings into stores and indexes."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.indexes.documents import DOCUMENTS, DocumentStore
from shelfrank.indexes.text import TextIndexStore
from shelfrank.indexes.vectors import (
    CellStore,
    RecordStore,
    VectorStore,
    open_vector_store,
)
from shelfrank.models.lexical import HashingEncoder
from shelfrank.operators import catalog, typed_keys
from shelfrank.operators.cell_search import CellIndex, sample_recall_queries
from shelfrank.operators.inference import EncoderLoader, embed_products, encode_text
from shelfrank.operators.ranking import latest_per_key
from shelfrank.operators.vector_records import to_vector_records
from shelfrank.schema import (
    DEFAULT_LOCALE,
    DEFAULT_NAMESPACE,
    DIMENSION,
    SEARCH_FIELDS,
    UPDATABLE_FIELDS,
)
from shelfrank.sources.listing_files import (
    LOAD_ORDER,
    REJECTED_LINES,
    read_listing_batch,
)
from shelfrank.sources.store import (
    RESERVED_COLUMNS,
    TableDataFrames,
    Store,
    Table,
    encode_partition_value,
)
from shelfrank.workspace import cached, materialize

log = logging.getLogger(__name__)

COLLECTION = Table("collection")
CARDS = Table("cards", key=("item_id",))
LOCALE_CATALOG = Table("catalog", partition_by="locale_folder")

# Attributes that the keyed listing store flattens to text in a single locale. The others stay nested.
_FLAT_ATTRIBUTES = ("item_name", *UPDATABLE_FIELDS)


class Indexes:
    """A catalog's ``text`` and ``vectors`` indexes, stored in subdirectories of ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.text = TextIndexStore(spark, f"{path}/text")
        self.vectors = open_vector_store(spark, f"{path}/vectors")

    def contents(self, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
        """Return each stored document with its indexed term count ``n_terms`` and vector record (null if missing)."""
        index = self.text.open()
        doc_lengths = (
            index.postings().groupBy("item_id").agg(F.sum("tf").alias("n_terms"))
        )
        documents = index.documents.join(doc_lengths, "item_id", "left").fillna(
            {"n_terms": 0}
        )
        return self.vectors.with_embedding(documents, namespace)


@dataclass(frozen=True)
class LoadReport:
    """Counts of rejected lines, complete listings and distinct indexed products for one load."""

    rejected: int
    prepared: int
    indexed: int


def scan_listings(spark: SparkSession, source: str, quarantine_path: str) -> DataFrame:
    """Read valid lines from a directory or glob as typed rows. Append the rest to the store at ``quarantine_path``."""
    batch = read_listing_batch(spark, source, require_id=False)
    Store(spark, quarantine_path).commit(append={REJECTED_LINES: batch.rejected})
    return batch.listings.select("file_name", *SEARCH_FIELDS)


def index_vectors(
    products: DataFrame,
    vector_store: RecordStore,
    load_encoder: EncoderLoader = HashingEncoder,
    namespace: str = DEFAULT_NAMESPACE,
    dimension: int = DIMENSION,
) -> None:
    """Embed flattened products and upsert their vectors. Create an exact index of ``dimension`` if none exists."""
    if not vector_store.exists():
        vector_store = VectorStore(vector_store.spark, vector_store.path)
        vector_store.create_if_absent(dimension, load_encoder=load_encoder)
    vector_store.require_encoder(load_encoder)
    vector_store.put(
        to_vector_records(
            embed_products(products, load_encoder, vector_store.dimension), namespace
        )
    )


def _build_cell_index(
    documents: DataFrame,
    path: str,
    load_encoder: EncoderLoader,
    dimension: int,
    recall: float,
) -> None:
    """Build an approximate index calibrated to the target ``recall``, using product names as sample queries."""

    def calibrate(index: CellIndex) -> CellIndex:
        queries = sample_recall_queries(documents, int(index.sizes.sum()), recall)
        return index.calibrated(
            queries.withColumn(
                "embedding", encode_text("item_name", load_encoder, dimension)
            ),
            recall,
        )

    with cached(
        to_vector_records(embed_products(documents, load_encoder, dimension))
    ) as records:
        store = CellStore(documents.sparkSession, path)
        store.create(
            records,
            dimension=dimension,
            replace=True,
            load_encoder=load_encoder,
            calibrate=calibrate,
        )


def build_indexes(
    spark: SparkSession,
    source: str,
    target: str,
    locale: str = DEFAULT_LOCALE,
    load_encoder: EncoderLoader = HashingEncoder,
    *,
    replace: bool = False,
    limit: int | None = None,
    dimension: int = DIMENSION,
    recall: float | None = None,
) -> LoadReport:
    """Build the :class:`Indexes` at ``target`` from listing files. Both indexes contain the same products.

    Complete listings are deduplicated by id, keeping the last in load order. Rejected lines are stored in the text
    index with their rejection reason.

    Args:
        source: A directory or glob pattern.
        replace: Overwrite an existing text index. If false, fail before doing any work when one exists.
        limit: Index only the first ``limit`` products in load order, for a trial run.
        recall: If set, rebuild the vector index for approximate search, calibrated to roughly this recall.
    """
    indexes = Indexes(spark, target)
    if not replace:
        indexes.text.require_absent()

    def filter_and_flatten(lines: DataFrame) -> DataFrame:
        return catalog.flatten(
            lines.filter(F.isnotnull("reason") | catalog.is_complete(locale)), locale
        )

    batch = read_listing_batch(spark, source, filter_and_flatten)
    documents = catalog.latest_documents(batch.listings, LOAD_ORDER)
    with cached(
        documents if limit is None else documents.filter(F.col("ordinal") <= limit)
    ) as documents:
        if recall is not None:
            _build_cell_index(
                documents, indexes.vectors.path, load_encoder, dimension, recall
            )
        else:
            index_vectors(documents, indexes.vectors, load_encoder, dimension=dimension)
            if indexes.text.exists():
                indexes.vectors.remove(
                    indexes.text.read().join(documents, "item_id", "left_anti")
                )
        # Write the text index last: it marks the build as complete, and a build that fails earlier is safe to retry.
        snapshot = indexes.text.create(
            documents, replace, also={REJECTED_LINES: batch.rejected}
        )

    report = LoadReport(
        batch.n_rejected, batch.n_listings, snapshot.read(DOCUMENTS).count()
    )
    log.info("Built the indexes at %s: %s", target, report)
    return report


@dataclass(frozen=True)
class RefreshResult:
    """The ``action`` for each ``item_id`` in a batch, with counts of prepared and indexed products."""

    actions: DataFrame
    prepared: int
    indexed: int


def refresh_indexes(
    indexes: Indexes,
    listings: DataFrame,
    order_by: Sequence[str],
    locale: str = DEFAULT_LOCALE,
    load_encoder: EncoderLoader = HashingEncoder,
) -> RefreshResult:
    """Upsert the latest complete listing for each id into both indexes, replacing existing products in full.

    Only new and changed products are indexed, and only those whose embedding input may have changed are encoded. The
    refresh is idempotent and equivalent to a rebuild. Fails if the encoder does not match the index's encoder.
    """
    indexes.vectors.require_encoder(load_encoder)
    complete = catalog.complete_products(listings, locale).select(
        *order_by, *SEARCH_FIELDS
    )
    with (
        cached(
            latest_per_key(complete, ["item_id"], order_by).drop(*order_by)
        ) as incoming,
        cached(indexes.text.read(incoming)) as existing,
    ):
        plan = materialize(catalog.build_reindex_plan(incoming, existing))
        changed = plan.filter("action != 'skip'").select(*SEARCH_FIELDS)
        # The plan is derived from the text index, so write it last: a retry after a partial failure gets the same plan.
        index_vectors(
            plan.filter("action IN ('insert', 'reembed')"),
            indexes.vectors,
            load_encoder,
        )
        indexes.text.upsert(
            changed, previous=existing.join(changed, "item_id", "left_semi")
        )

    n_prepared, n_indexed = plan.selectExpr(
        "count(*)", "count_if(action != 'skip')"
    ).first()
    log.info(
        "Prepared %d documents and indexed %d of them at %s",
        n_prepared,
        n_indexed,
        indexes.text.path,
    )
    return RefreshResult(plan.select("item_id", "action"), n_prepared, n_indexed)


def build_card_index(
    spark: SparkSession,
    source: str,
    target: str,
    locale: str = DEFAULT_LOCALE,
    load_encoder: EncoderLoader = HashingEncoder,
    dimension: int = DIMENSION,
) -> int:
    """Embed the product card of each listing that has a name and upsert it into the vector index at ``target``.

    Cards and rejected lines are stored alongside the vector records. Returns the number of cards.
    """
    vector_store = VectorStore(spark, target)
    vector_store.create_if_absent(dimension, load_encoder=load_encoder)

    batch = read_listing_batch(spark, source)
    all_cards = catalog.product_cards(batch.listings, locale).select(
        *LOAD_ORDER, "item_id", "item_name", "card"
    )
    cards = materialize(
        latest_per_key(all_cards, ["item_id"], LOAD_ORDER).drop(*LOAD_ORDER)
    )
    records = to_vector_records(
        cards.withColumn("embedding", encode_text("card", load_encoder, dimension))
    )
    vector_store.put(records, also={CARDS: cards, REJECTED_LINES: batch.rejected})

    count = cards.count()
    log.info("Made %d product cards for %s", count, target)
    return count


def write_by_key(
    store: DocumentStore, documents: DataFrame, also: TableDataFrames | None = None
) -> None:
    """Upsert ``documents`` into a plain store, creating it if needed, and commit the merged table atomically."""
    merged = (
        catalog.upsert_products(store.read(), documents)
        if store.exists()
        else documents
    )
    store.commit(replace={DOCUMENTS: merged}, append=also)


def _latest_named_listings(listings: DataFrame, locale: str) -> DataFrame:
    flattened = catalog.flatten(
        catalog.filter_named_listings(listings, locale), locale, _FLAT_ATTRIBUTES
    )
    return latest_per_key(flattened, ["item_id"], LOAD_ORDER).drop(*LOAD_ORDER)


def batch_index(
    spark: SparkSession,
    pattern: str,
    target: str,
    stop_words: Collection[str],
    locale: str = DEFAULT_LOCALE,
) -> DocumentStore:
    """Upsert listings that have a name in ``locale`` into the store at ``target``, with stop-word-filtered text.

    The name, keywords and description are flattened. The other attributes stay nested, and keys outside the
    listing schema go to ``other_keys``. Existing listings are replaced in full.
    """
    batch = read_listing_batch(spark, pattern, catalog.with_other_keys)
    documents = catalog.with_preprocessed_text(
        _latest_named_listings(batch.listings, locale), stop_words
    )
    store = DocumentStore(spark, target)
    write_by_key(store, documents, also={REJECTED_LINES: batch.rejected})
    return store


def load_typed_listings(
    spark: SparkSession,
    pattern: str,
    target: str,
    locale: str = DEFAULT_LOCALE,
    replace: bool = False,
) -> DocumentStore:
    """Create a store of the same listings as :func:`batch_index`, with each extra JSON key as a typed column.

    Types are inferred from all non-rejected lines; see :mod:`shelfrank.operators.typed_keys`. Fails if the store
    already exists, unless ``replace`` is set.
    """
    store = DocumentStore(spark, target)
    if not replace:
        store.require_absent()
    batch = read_listing_batch(
        spark, pattern, lambda lines: lines.withColumn("object", F.col("json_line"))
    )
    listings = _latest_named_listings(batch.listings, locale)
    reserved_names = [*listings.columns, *RESERVED_COLUMNS]
    extra_columns = typed_keys.infer_columns(
        batch.listings, "object", SEARCH_FIELDS, reserved_names
    )
    documents = typed_keys.with_typed_columns(listings, "object", extra_columns)
    store.start({DOCUMENTS: documents, REJECTED_LINES: batch.rejected}, replace=replace)
    return store


def load_documents(
    listings: DataFrame,
    order_by: Sequence[str],
    target: str,
    locale: str = DEFAULT_LOCALE,
    replace: bool = False,
) -> int:
    """Create the :data:`COLLECTION` at ``target`` from all complete listings, numbered in ``order_by`` order.

    Fails if the collection already exists, unless ``replace`` is set. Returns the number of documents.
    """
    store = Store(listings.sparkSession, target)
    if not replace:
        store.require_absent()
    documents = catalog.numbered_documents(
        catalog.complete_products(listings, locale), order_by
    )
    count = (
        store.start({COLLECTION: documents}, {"fields": SEARCH_FIELDS}, replace)
        .read(COLLECTION)
        .count()
    )
    log.info("Indexed %d documents at %s", count, target)
    return count


def write_locale_catalog(
    listings: DataFrame, order_by: Sequence[str], target: str, replace: bool = False
) -> None:
    """Write the flattened products of every locale to ``target``, partitioned by locale."""
    products = catalog.catalog_by_locale(listings, order_by).withColumn(
        "locale_folder", encode_partition_value(F.col("locale"))
    )
    Store(listings.sparkSession, target).start(
        {LOCALE_CATALOG: products}, replace=replace
    )


def read_locale_catalog(
    spark: SparkSession, path: str, locale: str | None = None
) -> DataFrame:
    """Read the products for ``locale`` using partition pruning, or for all locales if none is given."""
    products = Store(spark, path).snapshot().read(LOCALE_CATALOG)
    if locale is not None:
        products = products.filter(
            (F.col("locale_folder") == encode_partition_value(F.lit(locale)))
            & (F.col("locale") == locale)
        )
    return products.drop("locale_folder")
