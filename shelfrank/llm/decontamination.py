"""Detect benchmark contamination in training documents using winnowing (Schleimer et al. 2003).

Both sides hash their word k-grams and keep the minimum hash of every sliding window as a fingerprint. Two texts that
share a long enough span share a full window, and therefore a fingerprint, so no such span is missed. The fingerprints
are joined, and each match is extended word by word in both directions, so hash collisions can't cause false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    hash_windows,
    chunk_segments,
    concat_ranges,
    sliding_window_reduce,
)
from shelfrank.llm.corpus import document_texts, slice_batches, utf8_text
from shelfrank.llm.spans import merge_spans
from shelfrank.llm.texts import TextBatch, WordSpans, byte_class
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.workspace import materialize

_WORD_BYTE = byte_class(rb"[0-9a-z\x80-\xFF]")
_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "position": pa.int64(),
        "before": pa.list_(pa.binary()),
        "after": pa.list_(pa.binary()),
    }
)
_FINGERPRINT_COLUMN_DDL = f"print {from_arrow_type(_FINGERPRINT_TYPE).simpleString()}"
_FINGERPRINT_BATCH_SIZE = 10_000

# The bitmap is only a pre-join filter for fingerprints that can't match. It is capped at 16 MB, even if saturated.
_BITS_PER_FINGERPRINT = 4096
_MAX_BITMAP_BITS = 1 << 27


def winnow(
    words: WordSpans, hashes: np.ndarray, guarantee: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes such that every ``guarantee`` consecutive words of a text contain one.

    A k-gram is kept if it is the minimum of any window, so ties are handled identically wherever a span occurs.
    """
    k = (guarantee + 1) // 2
    width = guarantee - k + 1
    kgram_hashes = hash_windows(hashes + np.uint64(guarantee), k)
    starts = words.window_starts(guarantee)
    minima = np.zeros(len(kgram_hashes) + width - 1, np.uint64)
    minima[starts + width - 1] = sliding_window_reduce(np.minimum, kgram_hashes, width)[
        starts
    ]
    positions = np.flatnonzero(
        sliding_window_reduce(np.maximum, minima, width) == kgram_hashes
    )
    return positions, kgram_hashes[positions]


def _guarantee_threshold(n_words: int, window: int) -> int:
    """Return an item's winnowing guarantee threshold. Short items round down to a power of two to limit passes."""
    return window if n_words >= window else 1 << n_words.bit_length() >> 1


def _walk(
    words: WordSpans, starts: np.ndarray, lengths: np.ndarray, step: int
) -> pa.ListArray:
    indices = np.repeat(starts, lengths) + step * concat_ranges(0, lengths)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.texts.excerpts(words.starts[indices], words.ends[indices]),
    )


def _iter_fingerprints_with_context(
    words: WordSpans, positions: np.ndarray, hashes: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield batches of text indices and fingerprints, with context words (nearest first) for extending matches."""
    for chunk in chunk_segments(np.arange(len(positions) + 1), _FINGERPRINT_BATCH_SIZE):
        chunk_positions = positions[chunk]
        text_indices = np.searchsorted(words.bounds, chunk_positions, "right") - 1
        positions_in_text = chunk_positions - words.bounds[text_indices]
        before = _walk(
            words, chunk_positions - 1, np.minimum(positions_in_text, window - 1), -1
        )
        after = _walk(
            words,
            chunk_positions,
            np.minimum(words.bounds[text_indices + 1] - chunk_positions, window),
            1,
        )
        yield text_indices, pa.StructArray.from_arrays(
            [hashes[chunk].view(np.int64), positions_in_text, before, after],
            _FINGERPRINT_TYPE.names,
        )


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TextBatch.of(batch["text"]).lower().words(_WORD_BYTE)
            guarantees = np.array(
                [
                    _guarantee_threshold(n_words, window)
                    for n_words in words.counts.tolist()
                ],
                np.int64,
            )
            columns = {
                "item_id": batch["item_id"],
                "guarantee": guarantees,
                "needed": np.minimum(words.counts, window),
            }
            for guarantee in set(guarantees.tolist()) - {0}:
                positions, hashes = winnow(words, words.hashes(), guarantee)
                matches_guarantee = guarantees[words.owner[positions]] == guarantee
                for text_indices, fingerprints in _iter_fingerprints_with_context(
                    words,
                    positions[matches_guarantee],
                    hashes[matches_guarantee],
                    window,
                ):
                    yield pa.record_batch(columns).take(text_indices).append_column(
                        "print", fingerprints
                    )

    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        utf8_text(),
    )
    fingerprints = items.mapInArrow(
        fingerprint_partition,
        f"item_id string, guarantee long, needed long, {_FINGERPRINT_COLUMN_DDL}",
    )
    fingerprints = (
        fingerprints.select("item_id", "guarantee", "needed", "print.*")
        .drop("position")
        .distinct()
    )
    return materialize(
        fingerprints.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        )
    )


def _broadcast_bitmap(
    fingerprints: DataFrame, n_fingerprints: int
) -> Broadcast[np.ndarray]:
    """Broadcast a bitmap of 64-bit blocks, with a bit set for each fingerprint modulo its power-of-two size."""
    n_bits = min(
        1 << (max(n_fingerprints, 1) * _BITS_PER_FINGERPRINT - 1).bit_length(),
        _MAX_BITMAP_BITS,
    )
    grouped_by_block = fingerprints.groupBy(
        F.expr(f"shiftright(fingerprint & {n_bits - 1}, 6) AS cell")
    )
    nonzero_blocks = grouped_by_block.agg(
        F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, window: int
) -> DataFrame:
    """Return an ``n_words`` row per document, plus a ``print`` row per fingerprint that may match a benchmark item."""
    counts_by_guarantee = dict(item_fingerprints.groupBy("guarantee").count().collect())
    bitmap = _broadcast_bitmap(item_fingerprints, sum(counts_by_guarantee.values()))

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TextBatch.of(batch["text"]).lower().words(_WORD_BYTE)
            doc_ids = batch["doc_id"]
            word_hashes = words.hashes()
            bitmap_blocks = bitmap.value
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_words": words.counts,
                    "print": pa.nulls(len(batch), _FINGERPRINT_TYPE),
                }
            )
            for guarantee in counts_by_guarantee:
                positions, hashes = winnow(words, word_hashes, guarantee)
                in_bitmap = (
                    bitmap_blocks[(hashes >> 6) & (len(bitmap_blocks) - 1)]
                    >> (hashes & 63)
                ) & 1 == 1
                for text_indices, fingerprints in _iter_fingerprints_with_context(
                    words, positions[in_bitmap], hashes[in_bitmap], window
                ):
                    null_word_counts = pa.nulls(len(text_indices), pa.int64())
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.take(text_indices),
                            "n_words": null_word_counts,
                            "print": fingerprints,
                        }
                    )

    return materialize(
        document_texts(docs).mapInArrow(
            fingerprint_partition,
            f"doc_id long, n_words long, {_FINGERPRINT_COLUMN_DDL}",
        )
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(matches, False), False) - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Flag every document word in a sequence of ``window`` consecutive words that also occurs in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Items shorter than
    ``window`` must match in full. Null text and text without words match nothing. Items that share an id count as one,
    and a null item id is treated as the empty string. Documents with a null id are dropped, duplicate ids keep the
    lexicographically greatest text, extra columns are ignored, and empty input produces an empty result.

    The documents aren't shuffled: only fingerprints that pass the benchmark's bitmap filter reach the join, which
    is a broadcast join if the benchmark's measured size is small and a salted join otherwise.

    Args:
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        min_percent: Minimum percentage of matched words for a document with matches to be flagged ``contaminated``.

    Returns:
        One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the matched ``item_ids`` as sorted
        strings, and the matched ``spans`` as word positions.
    """
    item_fingerprints = _item_fingerprints(benchmark, window)
    doc_fingerprints = _document_fingerprints(docs, item_fingerprints, window)
    candidates = skew_aware_join(
        doc_fingerprints.dropna(subset="print").select("doc_id", "print.*"),
        item_fingerprints,
        ["fingerprint"],
    )
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("after", "item_after")
    candidate_spans = candidates.select(
        "doc_id", "item_id", "needed", start.alias("start"), end.alias("end")
    )
    matched_spans = materialize(candidate_spans.where("end - start >= needed"))

    matched_items = matched_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    doc_matches = merge_spans(
        matched_spans.select("doc_id", "start", "end").distinct()
    ).join(matched_items, "doc_id")
    report = (
        doc_fingerprints.select("doc_id", "n_words")
        .dropna()
        .join(doc_matches, "doc_id", "left")
    )
    report = report.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    )
    report = report.withColumn(
        "n_hit", F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)")
    )
    is_contaminated = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated"
    )
    return report.select(
        "doc_id", "n_words", "n_hit", is_contaminated, "item_ids", "spans"
    )
