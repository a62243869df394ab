"""Streaming ingestion of vector records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfrank.indexes.vectors import RecordStore
from shelfrank.streaming.batches import start_foreach_batch


def stream_vector_upserts(
    writes: DataFrame, store: RecordStore, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of writes. The store tracks each record's ``write_no``, so stale writes are ignored."""
    return start_foreach_batch(writes, store.apply_writes, [store], progress, interval)
