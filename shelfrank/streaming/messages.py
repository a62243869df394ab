"""Streaming jobs that preprocess update messages, record rejected messages and compute hourly counts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators import updates
from shelfrank.operators.catalog import with_preprocessed_text
from shelfrank.operators.partitioning import broadcast_if_small, key_filter
from shelfrank.sources.store import Store, Table
from shelfrank.streaming.batches import start_foreach_batch, start
from shelfrank.streaming.products import REJECTED_MESSAGES
from shelfrank.workspace import cached

_HOURLY_KEY = ("msg_partition", "hour_start")

HOURLY_COUNTS = Table("hourly_counts", key=_HOURLY_KEY)

# Bitmaps of counted messages: one bit per offset, 64 consecutive offsets per row.
_SEEN_OFFSETS = Table("seen_offsets")
_BLOCK_BITS = 6


def preprocess_messages(
    messages: DataFrame,
    target: str,
    progress: str,
    stop_words: Collection[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Append each message's id and text, with and without stop words, to the Parquet table ``target`` exactly once."""
    parsed = updates.parse_messages(
        messages.select(*updates.MESSAGE_KEY, "payload")
    ).drop("payload", "is_malformed")
    writer = (
        with_preprocessed_text(parsed, stop_words)
        .writeStream.format("parquet")
        .option("path", target)
    )
    return start(writer, progress, interval)


def _get_referenced_product_ids(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ids of the products referenced by a batch, without shuffling the catalog."""
    product_ids = products.select("item_id")
    id_filter = key_filter(parsed, "item_id")
    if id_filter is None:
        return product_ids.join(
            broadcast_if_small(parsed.select("item_id").distinct()),
            "item_id",
            "left_semi",
        )
    return product_ids.filter(id_filter)


def write_rejected_messages(
    messages: DataFrame,
    products: DataFrame,
    store: Store,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write messages that can't be applied to ``products`` to the store's dead-letter table, without duplicates."""

    def process_batch(batch: DataFrame) -> None:
        with (
            cached(updates.parse_messages(batch)) as parsed,
            cached(_get_referenced_product_ids(parsed, products)) as matched_ids,
        ):
            store.commit(
                append={
                    REJECTED_MESSAGES: updates.rejected_messages(parsed, matched_ids)
                }
            )

    return start_foreach_batch(messages, process_batch, [store], progress, interval)


def _merge_offset_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy(*_HOURLY_KEY, "block").agg(
        F.bit_or("seen").alias("seen"),
        F.bit_or("accepted").alias("accepted"),
        F.max("last_offset").alias("last_offset"),
    )


def _build_offset_bitmaps(validated_messages: DataFrame) -> DataFrame:
    epoch_seconds = F.unix_seconds("sent_at")
    offset_mask = F.expr(f"shiftleft(1L, int(pmod(msg_offset, {1 << _BLOCK_BITS})))")
    bitmaps = validated_messages.select(
        "msg_partition",
        F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(3600))).alias(
            "hour_start"
        ),
        F.shiftright("msg_offset", _BLOCK_BITS).alias("block"),
        offset_mask.alias("seen"),
        F.when(F.isnull("reason"), offset_mask).otherwise(0).alias("accepted"),
        F.col("msg_offset").alias("last_offset"),
    )
    return _merge_offset_bitmaps(bitmaps)


def update_hourly_counts(batch: DataFrame, products: DataFrame, store: Store) -> None:
    """Merge a micro-batch into :data:`HOURLY_COUNTS`.

    Messages can be redelivered arbitrarily late, so a watermark cannot bound the deduplication state. Instead, each
    message sets one bit in an offset bitmap, which is idempotent, and the affected hours are recounted from the bitmaps.
    """
    required_columns = [*updates.MESSAGE_KEY, "sent_at", "item_id", "is_malformed"]
    with (
        cached(updates.parse_messages(batch).select(*required_columns)) as parsed,
        cached(_get_referenced_product_ids(parsed, products)) as matched_ids,
        cached(
            _build_offset_bitmaps(updates.with_reject_reason(parsed, matched_ids))
        ) as new_bitmaps,
    ):
        bitmaps = new_bitmaps
        if store.exists():
            affected_hours = broadcast_if_small(
                new_bitmaps.select(*_HOURLY_KEY).distinct()
            )
            bitmaps = _merge_offset_bitmaps(
                new_bitmaps.unionByName(
                    store.snapshot().read(_SEEN_OFFSETS, affected_hours)
                )
            )
        n_messages = F.sum(F.bit_count("seen"))
        n_accepted = F.sum(F.bit_count("accepted"))
        counts = bitmaps.groupBy(*_HOURLY_KEY).agg(
            n_messages.alias("n_messages"),
            n_accepted.alias("n_accepted"),
            (n_messages - n_accepted).alias("n_rejected"),
            F.max("last_offset").alias("last_offset"),
        )
        store.commit(append={_SEEN_OFFSETS: new_bitmaps, HOURLY_COUNTS: counts})


def stream_hourly_counts(
    messages: DataFrame,
    products: DataFrame,
    store: Store,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain distinct accepted and rejected message counts per partition and UTC hour in :data:`HOURLY_COUNTS`."""
    return start_foreach_batch(
        messages,
        lambda batch: update_hourly_counts(batch, products, store),
        [store],
        progress,
        interval,
    )
