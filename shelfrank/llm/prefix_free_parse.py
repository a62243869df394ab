"""Sort corpus suffixes up to the minimum repeat length using prefix-free parsing (Boucher et al. 2019).

A rolling hash marks some short strings as triggers, and a phrase spans from one trigger to the end of the next. Every
corpus suffix is thus a phrase suffix followed by a suffix of the parse (the sequence of phrases). No phrase suffix is
a prefix of another, because each ends at its first trigger. Corpus suffixes can therefore be sorted by phrase suffix,
with ties broken by parse suffix. The dictionary stores each distinct phrase once, so its suffixes are sorted only
once, however often it occurs.

Equal phrase suffixes end in the same trigger, so both suffix arrays are partitioned by that trigger and each bucket is
processed independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    sliding_uint64,
    segment_ids,
    concat_ranges,
    run_offsets,
    sliding_window_reduce,
)
from shelfrank.llm.repeats import ExcerptSpans
from shelfrank.llm.texts import TextBatch

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_FACTOR = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PrefixFreeParse:
    """A ``repeats`` strategy that finds substrings of ``depth`` bytes that also occur earlier in the corpus.

    A trigger is a string whose minimum rolling hash is at its first or last position (a closed syncmer, Edgar 2021).
    Like the usual "hash divisible by p" rule, this depends only on the string, which keeps the parse prefix-free. It
    also guarantees a complete trigger in every window of ``depth`` bytes, so no phrase is too long for one task.
    """

    depth: int
    memory_per_byte = 12

    @property
    def _hashed_bytes(self) -> int:
        return min(8, (self.depth + 3) // 4)

    @property
    def trigger_bytes(self) -> int:
        """The largest trigger length that guarantees a trigger in every window of ``depth`` bytes."""
        return (self.depth + self._hashed_bytes + 1) // 2

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all triggers in ``data``."""
        width = self.trigger_bytes - self._hashed_bytes + 1
        windows = sliding_uint64(data)[: max(len(data) - self._hashed_bytes + 1, 0)]
        hashes = (
            windows * np.uint64((_HASH_FACTOR << 64 - 8 * self._hashed_bytes) % 2**64)
            >> 32
        ).astype(np.uint32)
        minima = sliding_window_reduce(np.minimum, hashes, width)
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[width - 1 :])
        )

    def cut(self, texts: TextBatch, per_suffix: bool = False) -> ExcerptSpans:
        """Split ``texts`` into phrases, each with enough trailing context to compare its suffixes to ``depth`` bytes.

        With ``per_suffix``, emit one excerpt per window of ``depth`` bytes instead.
        """
        if per_suffix:
            counts = np.maximum(np.diff(texts.bounds) - self.depth + 1, 0)
            text_ids = segment_ids(counts)
            starts = concat_ranges(texts.bounds[:-1], counts)
            ends = starts + self.depth
            keys = hash_spans(texts.data, starts, ends)
        else:
            triggers = self.triggers(texts.data)
            text_ids = np.searchsorted(texts.bounds, triggers, "right") - 1
            starts = np.maximum(np.append(0, triggers + 1)[:-1], texts.bounds[text_ids])
            ends = np.minimum(triggers + self.depth, texts.bounds[text_ids + 1])
            is_valid = ends - starts >= self.depth
            triggers = triggers[is_valid]
            text_ids = text_ids[is_valid]
            starts = starts[is_valid]
            ends = ends[is_valid]
            keys = hash_spans(texts.data, triggers, triggers + self.trigger_bytes)
        return ExcerptSpans(
            keys, text_ids, starts - texts.bounds[text_ids], ends - starts, starts, ends
        )

    def precedence(self, excerpts: pa.Table) -> np.ndarray:
        """Rank the excerpts by document id, then start offset."""
        ranks = np.empty(len(excerpts), np.int64)
        ranks[
            np.lexsort((excerpts["start"].to_numpy(), excerpts["doc_id"].to_numpy()))
        ] = np.arange(len(excerpts))
        return ranks

    def judge(
        self, texts: TextBatch, precedence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the spans of duplicate ``depth``-byte substrings, excluding each one's first corpus occurrence."""
        offsets, runs = self.suffix_array(texts)
        text_ids = np.searchsorted(texts.bounds, offsets, "right") - 1
        positions = precedence[text_ids] * self.depth + offsets - texts.bounds[text_ids]
        repeats = np.sort(
            offsets[
                positions
                > np.repeat(np.minimum.reduceat(positions, runs[:-1]), np.diff(runs))
            ]
        )
        text_ids = np.searchsorted(texts.bounds, repeats, "right") - 1
        starts = repeats - texts.bounds[text_ids]
        return text_ids, starts, starts + self.depth

    def suffix_array(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes of at least ``depth`` bytes in the excerpts produced by ``cut``.

        Returns:
            The suffix offsets sorted by ``depth``-byte prefix, and the boundaries of the runs with equal prefixes.
        """
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        starts = texts.bounds[:-1]
        triggers = self.triggers(texts.data)
        end_triggers = triggers[np.searchsorted(triggers, starts)]
        dictionary = texts.excerpts(
            starts, end_triggers + self.trigger_bytes
        ).dictionary_encode()
        phrase_offsets, phrase_suffix_ranks = self._sort_dictionary(
            TextBatch.of(dictionary.dictionary)
        )
        parse_ranks = self._sort_parse(texts, end_triggers)

        counts = np.diff(texts.bounds) - self.depth + 1
        text_ids = segment_ids(counts)
        local_offsets = concat_ranges(0, counts)
        offsets = starts[text_ids] + local_offsets
        dictionary_ranks = phrase_suffix_ranks[
            phrase_offsets[dictionary.indices.to_numpy()][text_ids] + local_offsets
        ]
        ranks = (
            dictionary_ranks * len(texts)
            + parse_ranks[end_triggers[text_ids] - offsets, text_ids]
        )
        order = np.argsort(ranks)
        return offsets[order], run_offsets(ranks[order])

    def _sort_dictionary(self, phrases: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Rank the phrase suffixes that contain their full trigger. Return the per-phrase offsets and the ranks."""
        counts = np.diff(phrases.bounds) - self.trigger_bytes + 1
        suffixes = self._padded(
            phrases,
            concat_ranges(phrases.bounds[:-1], counts),
            np.repeat(phrases.bounds[1:], counts),
        )
        return lengths_to_offsets(counts), pc.rank(
            _to_fixed_size_binary(suffixes), tiebreaker="dense"
        ).to_numpy().astype(np.int64)

    def _sort_parse(self, texts: TextBatch, starts: np.ndarray) -> np.ndarray:
        """Rank the parse suffixes at ``starts``. Row ``n`` holds their dense ranks by the first ``depth - n`` bytes.

        Suffixes are compared as raw bytes. In a prefix-free parse this is equivalent to comparing phrase ranks, and it
        also gives the longest common prefix (LCP) of adjacent suffixes, even when that ends inside a phrase.
        """
        suffixes = self._padded(texts, starts, texts.bounds[1:])
        order = pc.sort_indices(_to_fixed_size_binary(suffixes)).to_numpy()
        differs = suffixes[order[1:]] != suffixes[order[:-1]]
        lcp = np.where(differs.any(axis=1), differs.argmax(axis=1), self.depth)
        prefix_lengths = np.arange(self.depth, self.trigger_bytes - 1, -1)
        ranks = np.zeros((len(prefix_lengths), len(order)), np.int32)
        ranks[:, order[1:]] = np.cumsum(
            lcp < prefix_lengths[:, None], axis=1, dtype=np.int32
        )
        return ranks

    def _padded(
        self, texts: TextBatch, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return spans of at most ``depth`` bytes as the zero-padded rows of a matrix."""
        rows = sliding_window_view(np.pad(texts.data, (0, self.depth)), self.depth)[
            starts
        ]
        rows *= sliding_window_view(
            np.repeat(np.uint8([1, 0]), self.depth), self.depth
        )[self.depth - (ends - starts)]
        return rows


def _to_fixed_size_binary(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix)]
    )
