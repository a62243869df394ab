"""Apply the update stream to stored products, their postings and their vectors."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.text import null_to_empty
from shelfrank.indexes.documents import DocumentStore
from shelfrank.indexes.vectors import RecordStore
from shelfrank.models.lexical import HashingEncoder
from shelfrank.operators import updates
from shelfrank.operators.catalog import with_preprocessed_text
from shelfrank.operators.inference import EncoderLoader
from shelfrank.plans.indexing import batch_index, index_vectors
from shelfrank.schema import DEFAULT_LOCALE, DEFAULT_NAMESPACE, PREPROCESSED_FIELDS
from shelfrank.sources.store import Table
from shelfrank.streaming.batches import start_foreach_batch
from shelfrank.workspace import cached

REJECTED_MESSAGES = Table("rejected_messages", key=updates.MESSAGE_KEY)


def apply_updates(
    messages: DataFrame,
    store: DocumentStore,
    stop_words: Collection[str] | None = None,
    on_change: Callable[[DataFrame], None] | None = None,
) -> None:
    """Apply a batch of messages to ``store``, writing those that can't be applied to :data:`REJECTED_MESSAGES`.

    Only the referenced products are read and written. For a text index, postings and statistics are also updated.

    Args:
        stop_words: Required if the store has preprocessed text columns (stop words removed), which are recomputed.
        on_change: Callback that receives the changed products, with their previous text in ``earlier``. It runs
            before the commit, so it is called at least once even if the job fails in between.
    """
    with (
        cached(
            updates.parse_messages(messages.select(*updates.MESSAGE_KEY, "payload"))
        ) as parsed,
        cached(updates.latest_patches(parsed)) as patches,
        cached(store.read(patches)) as matched_products,
        # A sort-merge join distributes the changed products evenly across partitions, regardless of storage layout.
        cached(
            updates.apply_patches(matched_products, patches.hint("merge"))
        ) as changed,
    ):
        is_preprocessed = not set(PREPROCESSED_FIELDS.values()).isdisjoint(
            changed.columns
        )
        if is_preprocessed and stop_words is None:
            raise ValueError(
                f"{store.path} keeps stop-word-free texts, so updating it needs the stop words"
            )
        if on_change is not None:
            on_change(changed)
        documents = (
            with_preprocessed_text(changed, stop_words) if is_preprocessed else changed
        )
        rejected = {
            REJECTED_MESSAGES: updates.rejected_messages(parsed, matched_products)
        }
        store.upsert(
            documents.drop("earlier"),
            previous=changed.select("item_id", "earlier.*"),
            also=rejected,
        )


def follow_updates(
    messages: DataFrame,
    store: DocumentStore,
    progress: str,
    stop_words: Collection[str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates into a product store or text index. Products are updated, never inserted."""
    return start_foreach_batch(
        messages,
        lambda batch: apply_updates(batch, store, stop_words),
        [store],
        progress,
        interval,
    )


def stream_updates_with_vectors(
    messages: DataFrame,
    store: DocumentStore,
    vectors: RecordStore,
    progress: str,
    load_encoder: EncoderLoader = HashingEncoder,
    namespace: str = DEFAULT_NAMESPACE,
    stop_words: Collection[str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates like :func:`follow_updates`, and re-encode only the products whose description changed.

    Fails before the stream starts if the encoder differs from the one used to build ``vectors``.
    """
    vectors.require_encoder(load_encoder)

    def update_vectors(changed: DataFrame) -> None:
        to_encode = changed.filter(
            null_to_empty("product_description")
            != null_to_empty("earlier.product_description")
        )
        index_vectors(to_encode, vectors, load_encoder, namespace)

    def process_batch(batch: DataFrame) -> None:
        apply_updates(batch, store, stop_words, on_change=update_vectors)

    return start_foreach_batch(
        messages, process_batch, [store, vectors], progress, interval
    )


def index_and_stream_updates(
    pattern: str,
    messages: DataFrame,
    target: str,
    progress: str,
    stop_words: Collection[str],
    locale: str = DEFAULT_LOCALE,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the listing files into the store at ``target``, then stream updates from ``messages``.

    The initial load is a single commit, so an existing store is always fully loaded. A restart skips the load and
    preserves the updates already applied.
    """
    spark = messages.sparkSession
    store = DocumentStore(spark, target)
    if not store.exists():
        batch_index(spark, pattern, target, stop_words, locale)
    return follow_updates(messages, store, progress, stop_words, interval)
