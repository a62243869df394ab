"""Shared helpers for normalizing document DataFrames and applying vectorized functions to their text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_offsets, chunk_segments
from shelfrank.operators.partitioning import broadcast_if_small, fits_broadcast
from shelfrank.workspace import materialize

# Vectorized code is fastest on slices whose intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_ROW_BYTES = 64


def quoted(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 for null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def row_struct(df: DataFrame) -> Column:
    """Wrap all columns of ``df`` in a struct to avoid column name collisions."""
    return F.struct(*map(quoted, df.columns))


def _deduplicate_by_max_text(docs: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    row = row_struct(docs)
    return (
        docs.groupBy(*key_columns)
        .agg(F.max_by(row, F.struct("text", F.to_json(row))).alias("_row"))
        .select("_row.*")
    )


def deduplicate_documents(
    docs: DataFrame, key_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Drop rows with a null key and deduplicate by ``key_columns``, keeping the lexicographically greatest text.

    Duplicate keys are identified first. Only their texts are shuffled, unless there are too many keys to broadcast.
    """
    keys = list(key_columns)
    docs = docs.dropna(subset=keys)
    duplicate_keys = (
        docs.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*keys)
    )
    if not duplicate_keys.count():
        return docs
    duplicate_keys = materialize(duplicate_keys)
    if not fits_broadcast(duplicate_keys):
        return _deduplicate_by_max_text(docs, keys)
    unique_docs, duplicate_docs = (
        docs.join(F.broadcast(duplicate_keys), keys, how).select(
            *map(quoted, docs.columns)
        )
        for how in ("anti", "semi")
    )
    return unique_docs.union(
        materialize(_deduplicate_by_max_text(duplicate_docs, keys))
    )


def utf8_text() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and binary ``text``, with one row per document."""
    return deduplicate_documents(docs.select(F.col("doc_id").cast("long"), utf8_text()))


def corpus_bytes(texts: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return texts.agg(F.sum(text_bytes())).first()[0] or 0


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` isn't in ``rejected``, preserving all columns."""
    rejected_ids = broadcast_if_small(materialize(rejected.select("doc_id")))
    return (
        deduplicate_documents(docs)
        .join(rejected_ids, "doc_id", "left_anti")
        .select(*map(quoted, docs.columns))
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices with about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in chunk_segments(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES),
            target_bytes,
        ):
            yield batch[row_slice]


def map_texts(
    texts: DataFrame, map_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each slice of ``texts`` without a shuffle. It must return ``schema``'s columns by name."""
    return texts.mapInArrow(
        lambda batches: (
            pa.record_batch(map_fn(batch)) for batch in slice_batches(batches)
        ),
        schema,
    )
