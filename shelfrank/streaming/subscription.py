"""Consume an archived topic from given offsets, for sources without native support for starting offsets."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.indexes.documents import DocumentStore
from shelfrank.operators.partitioning import broadcast_if_small
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.products import follow_updates

STARTING_OFFSETS = Table("starting_offsets")


def get_offsets_for_timestamp(messages: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's earliest offset sent at or after ``timestamp``, if any, as ``first_offset``."""
    recent_messages = messages.filter(F.col("sent_at") >= timestamp)
    return recent_messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first_offset")
    )


def subscribe(offsets: DataFrame, progress: str) -> DataFrame:
    """Return the starting offsets saved under ``progress``. ``offsets`` is evaluated and saved on the first run only."""
    offset_store = Store(offsets.sparkSession, f"{progress}/subscription")
    if not offset_store.exists():
        offset_store.start({STARTING_OFFSETS: offsets})
    return offset_store.snapshot().read(STARTING_OFFSETS)


def stream_updates_from_offsets(
    messages: DataFrame,
    offsets: DataFrame,
    store: DocumentStore,
    progress: str,
    stop_words: Collection[str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream updates into ``store`` from ``offsets``, skipping earlier messages and partitions with no starting offset.

    The offsets are fixed on the first run, so a restart also applies messages that arrived while the job was stopped.
    """
    starting_offsets = broadcast_if_small(subscribe(offsets, progress))
    filtered_messages = messages.join(starting_offsets, "msg_partition").filter(
        "msg_offset >= first_offset"
    )
    return follow_updates(filtered_messages, store, progress, stop_words, interval)
