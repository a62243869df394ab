"""Cross-document passage deduplication using super-k-mer partitioning (Li et al. 2013).

The minimiser of a word window is its smallest n-gram hash. Identical windows share a minimiser, and adjacent windows
usually do. Consecutive windows with the same minimiser are therefore shuffled to its bucket as a single string, a
super-k-mer. This shuffles each word about three times, compared with thirteen for individual windows. Each bucket
expands and sorts its windows, comparing the actual words rather than their hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    hash_windows,
    run_offsets,
    sliding_window_reduce,
    sort_windows,
    segment_sums,
)
from shelfrank.llm.corpus import document_texts, map_texts
from shelfrank.llm.repeats import ExcerptSpans, find_repeated_spans
from shelfrank.llm.spans import batch_span_mask, with_spans
from shelfrank.llm.texts import TextBatch

_MINIMISER_WORDS = 4
_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text binary"


@dataclass(frozen=True)
class SuperKmers:
    """Strategy for ``repeats`` that finds ``window``-word sequences also present in a document with a smaller id."""

    window: int
    memory_per_byte = 4

    def cut(self, texts: TextBatch, per_window: bool = False) -> ExcerptSpans:
        """Split ``texts`` into super-k-mers keyed by minimiser."""
        words = texts.words()
        ngram_size = self.window if per_window else min(_MINIMISER_WORDS, self.window)
        starts = words.window_starts(self.window)
        minimisers = sliding_window_reduce(
            np.minimum,
            hash_windows(words.hashes(), ngram_size),
            self.window - ngram_size + 1,
        )[starts]
        runs = run_offsets(minimisers, words.owner[starts])
        start_words = starts[runs[:-1]]
        lengths = np.diff(runs) + self.window - 1
        text_indices = words.owner[start_words]
        start_bytes = words.starts[start_words]
        end_bytes = words.ends[start_words + lengths - 1]
        return ExcerptSpans(
            minimisers[runs[:-1]],
            text_indices,
            start_words - words.bounds[text_indices],
            lengths,
            start_bytes,
            end_bytes,
        )

    def precedence(self, excerpts: pa.Table) -> np.ndarray:
        """Use the document id as precedence, so duplicates within a document are ignored."""
        return excerpts["doc_id"].to_numpy()

    def judge(
        self, texts: TextBatch, precedence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the windows of a bucket's super-k-mers and return those that also occur in an earlier document."""
        words = texts.words()
        starts = words.window_starts(self.window)
        order, runs = sort_windows(words.ids(), starts, self.window)
        doc_ids = precedence[words.owner[starts]][order]
        is_duplicate = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs)
        )
        duplicate_starts = np.sort(starts[order[is_duplicate]])
        text_indices = words.owner[duplicate_starts]
        word_offsets = duplicate_starts - words.bounds[text_indices]
        return text_indices, word_offsets, word_offsets + self.window


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = TextBatch.of(batch["text"]).words()
    is_removed = batch_span_mask(batch["spans"], words.bounds)
    n_removed = segment_sums(is_removed, words.bounds)
    kept_words = words.spellings().filter(~is_removed).cast(pa.binary())
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "spans": batch["spans"],
        "kept_text": pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(words.counts - n_removed), kept_words
            ),
            b" ",
        ),
    }


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected against the
    original input, and duplicates within a single document are kept. Nothing is removed from texts shorter than the
    window, including null and empty ones. Rows with a null id are dropped, duplicate ids keep the lexicographically
    greatest text, and other columns are ignored. Empty input produces an empty result.

    Returns:
        One row per document: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and
        ``kept_text``, the remaining words joined by single spaces.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = document_texts(docs)
    texts_with_spans = with_spans(
        texts,
        find_repeated_spans(texts.withColumn("start", F.lit(0)), SuperKmers(window)),
    )
    return map_texts(texts_with_spans, _remove_spans, _SCHEMA).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )
