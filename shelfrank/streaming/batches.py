"""Helpers for starting checkpointed streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.sources.store import Store

log = logging.getLogger(__name__)

# Each micro-batch adds a directory to a table. Read performance degrades above this threshold.
MAX_FOLDERS = 500


def start(
    writer: DataStreamWriter, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with a processing-time trigger of ``interval``, or an available-now trigger if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    stores: Sequence[Store],
    progress: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` on every micro-batch, and warn when the ``stores`` it appends to need compaction.

    Compaction rewrites a whole store, so it runs as a separate job and never inside a micro-batch. Spark replays
    interrupted batches, so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        batch_handler(batch)
        for store in stores:
            if any(
                len(entry["folders"]) > MAX_FOLDERS
                for entry in store.snapshot().tables.values()
            ):
                log.warning(
                    "%s has piled up over %d changes; compact it between two runs",
                    store.path,
                    MAX_FOLDERS,
                )

    return start(stream.writeStream.foreachBatch(process_batch), progress, interval)
