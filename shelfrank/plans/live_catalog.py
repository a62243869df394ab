"""End-to-end search pipeline for a catalog with streaming updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfrank.models.lexical import HashingEncoder
from shelfrank.operators.inference import EncoderLoader
from shelfrank.plans.indexing import Indexes, build_indexes
from shelfrank.plans.search import encode_queries, fused_products, text_hits
from shelfrank.schema import DEFAULT_LOCALE
from shelfrank.streaming.products import stream_updates_with_vectors


def index_update_and_search(
    source: str,
    messages: DataFrame,
    queries: DataFrame,
    target: str,
    checkpoint_dir: str,
    locale: str = DEFAULT_LOCALE,
    load_encoder: EncoderLoader = HashingEncoder,
    recall: float = 0.96,
) -> DataFrame:
    """Update the indexes at ``target`` and return fused product hits for ``(query_id, query_text)`` rows.

    The first call builds a text index and an approximate vector index from the listing files at ``source``. Every
    call applies the ``messages`` received since the previous call, updating only the affected products.
    The vector index cells are never retrained.

    Args:
        checkpoint_dir: The checkpoint directory for the streaming query.
        recall: The target recall used to calibrate the vector index at build time.
    """
    spark = queries.sparkSession
    if not Indexes(spark, target).text.exists():
        build_indexes(spark, source, target, locale, load_encoder, recall=recall)
    indexes = Indexes(spark, target)
    stream_updates_with_vectors(
        messages, indexes.text, indexes.vectors, checkpoint_dir, load_encoder
    ).awaitTermination()

    text_index = indexes.text.open()
    embedded_queries = encode_queries(indexes.vectors, queries, load_encoder)
    return fused_products(
        text_index.documents,
        indexes.vectors.open().search(embedded_queries),
        text_hits(text_index, embedded_queries),
    )
