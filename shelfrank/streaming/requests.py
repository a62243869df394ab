"""Process a stream of search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.indexes.text import TextIndexStore
from shelfrank.plans.request_log import SEARCH_RESULTS, run_search_requests
from shelfrank.schema import DEFAULT_TEXT_K
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.batches import start_foreach_batch
from shelfrank.workspace import cached

# Ids of all processed requests, including those with no hits.
PROCESSED_REQUESTS = Table("answered")


def process_request_batch(
    requests: DataFrame, index: TextIndexStore, store: Store, k: int = DEFAULT_TEXT_K
) -> None:
    """Append the hits for unprocessed requests to ``store``, and mark the requests as processed in the same commit."""
    pending = requests.select("request_id", "requested_at", "query_text").distinct()
    if store.exists():
        # Request ids increase over time, so filtering on the batch's id range skips most of the table's files.
        min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
        processed = (
            store.snapshot()
            .read(PROCESSED_REQUESTS)
            .filter(F.col("request_id").between(min_id, max_id))
        )
        pending = pending.join(processed, "request_id", "left_anti")
    with cached(pending):
        store.commit(
            append={
                SEARCH_RESULTS: run_search_requests(index.open(), pending, k),
                PROCESSED_REQUESTS: pending.select("request_id"),
            }
        )


def process_request_stream(
    requests: DataFrame,
    index: TextIndexStore,
    store: Store,
    progress: str,
    k: int = DEFAULT_TEXT_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Process each request exactly once against the latest index snapshot, even if it is duplicated or late."""
    return start_foreach_batch(
        requests,
        lambda batch: process_request_batch(batch, index, store, k),
        [store],
        progress,
        interval,
    )
