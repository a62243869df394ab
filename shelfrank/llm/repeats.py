"""Shared logic for the two exact deduplication operators: find the windows that duplicate an earlier window.

A detector splits texts into excerpts of consecutive windows, keyed so that identical windows get the same key, and
finds the duplicates in each bucket. An excerpt is a record of ``key``, ``doc_id``, ``start``, ``length`` and ``text``.

Two steps prevent bucket skew from very common passages. Identical excerpts are deduplicated before the shuffle: only
the earliest keeps its text, and the others are reduced to spans. Excerpts with a frequent key are also split into
single windows, each keyed by its full content.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import mix, run_offsets
from shelfrank.llm.buckets import reduce_in_buckets
from shelfrank.llm.corpus import corpus_bytes, map_texts
from shelfrank.llm.spans import SPAN_SCHEMA
from shelfrank.llm.texts import TextBatch

# These only affect how windows are routed to buckets, never whether duplicates are found.
FREQUENT_KEY_COUNT = 2_000
MAX_FREQUENT_KEYS = 1_000_000


@dataclass(frozen=True)
class ExcerptSpans:
    """Excerpt positions for a batch of texts, within each text (in the detector's unit) and the batch (in bytes)."""

    keys: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray


class RepeatDetector(Protocol):
    """A strategy for finding repeated windows."""

    memory_per_byte: int

    def cut(self, texts: TextBatch, singly: bool = False) -> ExcerptSpans:
        """Assign every window to exactly one excerpt. If ``singly`` is set, only identical windows share a key."""

    def precedence(self, excerpts: pa.Table) -> np.ndarray:
        """Rank the excerpts. A window is a duplicate if it also occurs in an excerpt with a smaller rank."""

    def judge(
        self, texts: TextBatch, precedence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a bucket's repeated windows in order, as excerpt indices and start and end offsets within them."""


def merge_adjacent_spans(
    owner: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive spans with the same ``owner`` that overlap or touch. The spans must be sorted."""
    is_run_start = np.ones(len(owner), bool)
    is_run_start[1:] = (owner[1:] != owner[:-1]) | (starts[1:] > ends[:-1])
    run_starts = np.flatnonzero(is_run_start)
    return owner[run_starts], starts[run_starts], np.maximum.reduceat(ends, run_starts)


def excerpts_to_spans(excerpts: pa.Table) -> pa.Table:
    """Return the merged spans covered by ``excerpts``."""
    doc_ids, starts, lengths = (
        excerpts[name].to_numpy().astype(np.int64)
        for name in ("doc_id", "start", "length")
    )
    order = np.lexsort((starts, doc_ids))
    spans = merge_adjacent_spans(
        doc_ids[order], starts[order], (starts + lengths)[order]
    )
    return pa.table(list(spans), ["doc_id", "start", "end"])


def build_excerpt_table(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    texts: pa.Array,
) -> pa.Table:
    """Build an Arrow table of excerpts from column arrays."""
    columns = [keys, doc_ids, starts.astype(np.int32), lengths.astype(np.int32), texts]
    return pa.table(columns, ["key", "doc_id", "start", "length", "text"])


def to_resolved_excerpts(excerpts: pa.Table) -> pa.Table:
    """Convert already resolved excerpts to merged spans with a null ``text``, which can be routed to any bucket."""
    doc_ids, starts, ends = (
        column.to_numpy() for column in excerpts_to_spans(excerpts).columns
    )
    return build_excerpt_table(
        mix(doc_ids),
        doc_ids,
        starts,
        ends - starts,
        pa.nulls(len(starts), excerpts["text"].type),
    )


def _resolve_duplicates(excerpts: pa.Table, method: RepeatDetector) -> pa.Table:
    text_ids = (
        excerpts["text"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    precedence = method.precedence(excerpts)
    min_precedence = np.full(len(excerpts) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_precedence, text_ids, precedence)
    is_resolved = (text_ids < 0) | (precedence > min_precedence[text_ids])
    return pa.concat_tables(
        [
            excerpts.filter(~is_resolved),
            to_resolved_excerpts(excerpts.filter(is_resolved)),
        ]
    )


def _extract_excerpts(
    chunks: pa.RecordBatch | pa.Table, method: RepeatDetector, singly: bool = False
) -> pa.Table:
    texts = TextBatch.of(chunks["text"])
    spans = method.cut(texts, singly)
    doc_ids, base_offsets = (
        chunks[name].to_numpy()[spans.owner] for name in ("doc_id", "start")
    )
    content = texts.excerpts(spans.first_bytes, spans.end_bytes)
    return build_excerpt_table(
        spans.keys, doc_ids, base_offsets + spans.starts, spans.lengths, content
    )


def _find_frequent_keys(
    chunks: DataFrame, method: RepeatDetector
) -> Broadcast[np.ndarray]:
    """Broadcast the sorted keys that would skew a bucket.

    Such keys recur within a batch, so keys that occur only once in a batch are not counted.
    """

    def count_keys(batch: pa.RecordBatch) -> dict:
        keys = np.sort(method.cut(TextBatch.of(batch["text"])).keys)
        run_bounds = run_offsets(keys)
        counts = np.diff(run_bounds)
        return {
            "key": keys[run_bounds[:-1][counts > 1]].view(np.int64),
            "n": counts[counts > 1],
        }

    counts = (
        map_texts(chunks.select("text"), count_keys, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    frequent = (
        counts.filter(F.col("n") >= FREQUENT_KEY_COUNT)
        .orderBy(F.desc("n"), "key")
        .limit(MAX_FREQUENT_KEYS)
    )
    return chunks.sparkSession.sparkContext.broadcast(
        np.sort(frequent.toArrow()["key"].to_numpy().view(np.uint64))
    )


def find_repeated_spans(chunks: DataFrame, method: RepeatDetector) -> DataFrame:
    """Return unmerged spans covering exactly the repeated windows in ``chunks`` (``doc_id``, ``start``, ``text``)."""
    frequent_keys = _find_frequent_keys(chunks, method)

    def map_batch(batch: pa.RecordBatch) -> pa.Table:
        excerpts = _extract_excerpts(batch, method)
        keys = excerpts["key"].to_numpy()
        is_frequent = np.searchsorted(frequent_keys.value, keys) < np.searchsorted(
            frequent_keys.value, keys, "right"
        )
        if not is_frequent.any():
            return excerpts
        skewed = _resolve_duplicates(excerpts.filter(is_frequent), method)
        windows = _extract_excerpts(skewed.drop_null(), method, singly=True)
        return pa.concat_tables(
            [
                excerpts.filter(~is_frequent),
                skewed.filter(skewed["text"].is_null()),
                windows,
            ]
        )

    def reduce_bucket(excerpts: pa.Table) -> pa.Table:
        unresolved = excerpts.drop_null()
        owner, starts, ends = merge_adjacent_spans(
            *method.judge(
                TextBatch.of(unresolved["text"]), method.precedence(unresolved)
            )
        )
        doc_ids, base_offsets = (
            unresolved[name].to_numpy()[owner] for name in ("doc_id", "start")
        )
        repeated_spans = pa.table(
            {
                "doc_id": doc_ids,
                "start": base_offsets + starts,
                "end": base_offsets + ends,
            }
        )
        return pa.concat_tables(
            [
                repeated_spans,
                excerpts_to_spans(excerpts.filter(excerpts["text"].is_null())),
            ]
        )

    memory_bytes = corpus_bytes(chunks) * method.memory_per_byte
    return reduce_in_buckets(
        chunks,
        map_batch,
        lambda excerpts: _resolve_duplicates(excerpts, method),
        reduce_bucket,
        SPAN_SCHEMA,
        memory_bytes,
    )
