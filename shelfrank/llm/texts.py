"""Text batches and word spans backed by a single byte buffer, so tasks can avoid per-word Python loops."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    gather,
    hash_spans,
    segment_ids,
    concat_ranges,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps each byte to 1 if it matches ``pattern`` and to 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy Arrow binary array split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, where text ``i`` is ``raw[bounds[i] : bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a batch from a binary or string column, which must not contain nulls."""
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """The raw bytes as a ``uint8`` array."""
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return TextBatch(self.raw.lower(), self.bounds)

    def classify(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte to its value in ``lookup_table``."""
        return np.frombuffer(self.raw.translate(lookup_table), np.uint8)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Copy the given byte spans into a binary array. Spans may overlap."""
        lengths = ends - starts
        return binary_array(
            gather(self.data, starts, lengths), lengths_to_offsets(lengths)
        ).cast(pa.binary())

    def words(self, word_class: bytes = NOT_SPACE) -> WordSpans:
        """Split each text into words, defined as maximal runs of bytes in the byte class ``word_class``."""
        is_word_byte = self.classify(word_class).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        return WordSpans(
            self,
            np.flatnonzero(is_word_byte & ~continues_word[:-1]),
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a text batch, indexed consecutively across the batch."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Word offsets, where text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.counts)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        return binary_array(self.texts.data, offsets).take(
            np.arange(1, 2 * len(self), 2)
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. The ids are only comparable within this batch."""
        return self.spellings().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_spans(self.texts.data, self.starts, self.ends)
