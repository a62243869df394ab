"""Shingle sets and MinHash signatures (Broder 1997) for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    gather,
    hash_windows,
    mix,
    segment_ids,
    chunk_segments,
    concat_ranges,
    run_offsets,
)
from shelfrank.llm.texts import TextBatch

_SKETCH_BITS = 4
_SKETCH_DEVIATIONS = 5.5
_HASH_BATCH_SIZE = 1 << 15
_MULTIPLY_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text. Set ``i`` is ``shingles[bounds[i] : bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build the shingle set of each text.

        A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields an empty set.
        """
        words = TextBatch.of(texts).lower().words()
        gap = shingle_words - 1
        padded = np.zeros(len(words) + gap * len(texts), np.uint64)
        padded[np.arange(len(words)) + gap * words.owner] = words.hashes()
        counts = np.maximum(words.counts - gap, words.counts > 0)
        shingles = hash_windows(padded, shingle_words)[
            concat_ranges(words.bounds[:-1] + gap * np.arange(len(texts)), counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_indices = run_offsets(shingles, segment_ids(counts))[:-1]
        return cls(
            shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set, used to detect identical sets."""
        sets = (
            self.shingles[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )
        return [blake2b(shingles, digest_size=16).digest() for shingles in sets]

    def intersections(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the sets indexed by ``rows`` and ``columns``.

        Entries that compare a set with itself are not meaningful.
        """
        set_ids = np.union1d(rows, columns)
        sizes = self.bounds[set_ids + 1] - self.bounds[set_ids]
        shingles = gather(self.shingles, self.bounds[set_ids], sizes)
        order = np.argsort(shingles)
        doc_freqs = np.diff(run_offsets(shingles[order]))
        postings = segment_ids(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]

        n_shared = np.zeros((len(rows), len(columns)))
        offsets = lengths_to_offsets(doc_freqs)
        for chunk in chunk_segments(np.arange(len(offsets)), _MULTIPLY_BATCH_SIZE):
            incidence = np.zeros((len(set_ids), chunk.stop - chunk.start), np.float32)
            incidence[
                postings[offsets[chunk.start] : offsets[chunk.stop]],
                segment_ids(doc_freqs[chunk]),
            ] = 1
            n_shared += (
                incidence[np.searchsorted(set_ids, rows)]
                @ incidence[np.searchsorted(set_ids, columns)].T
            )
        return n_shared


@dataclass(frozen=True)
class Banding:
    """LSH banding for signatures of ``n_bands * band_rows`` hashes. Two sets are candidates if any whole band matches.

    With the defaults, the false negative rate is 3e-6 at a Jaccard similarity of 0.8 and 2e-9 at 0.85. Sets with a
    similarity of 0.2 become candidates with probability 3e-3.
    """

    n_bands: int = 42
    band_rows: int = 6

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_rows

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have no matching band."""
        return (1 - similarity**self.band_rows) ** self.n_bands

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute each set's MinHash signature using the strongly universal multiply-add-shift hash family."""
        factors, addends = mix(np.arange(2 * self.n_hashes)).reshape(2, -1)
        non_empty = np.flatnonzero(sets.sizes)
        offsets = np.append(sets.bounds[non_empty], len(sets.shingles))
        minima = np.empty((self.n_hashes, len(non_empty)), np.uint64)
        for chunk in chunk_segments(offsets, _HASH_BATCH_SIZE):
            keys = sets.shingles[offsets[chunk.start] : offsets[chunk.stop]] >> 32
            starts = offsets[chunk] - offsets[chunk.start]
            hashed = np.empty_like(keys)
            for factor, addend, row in zip(factors, addends, minima, strict=True):
                np.multiply(keys, factor, out=hashed)
                hashed += addend
                np.minimum.reduceat(hashed, starts, out=row[chunk])
        signatures = np.zeros((len(sets.sizes), self.n_hashes), np.uint64)
        signatures[non_empty] = minima.T >> 32
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of each signature."""
        positional_hashes = mix(
            signatures | np.arange(self.n_hashes, dtype=np.uint64) << 32
        )
        return (
            positional_hashes.reshape(len(signatures), self.n_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return b-bit MinHash sketches (Li and König 2010): each hash's low bits, packed into longs by bit plane."""
        low_bytes = np.pad(
            signatures.astype(np.uint8), ((0, 0), (0, -self.n_hashes % 64))
        )
        return np.hstack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
        ).view(np.int64)

    def may_be_similar(
        self, left: np.ndarray, right: np.ndarray, similarity: float
    ) -> np.ndarray:
        """Return a pairwise mask of the ``left`` and ``right`` sketches whose sets may reach ``similarity``.

        The false negative rate at that similarity is about 1e-7.
        """
        n_longs = left.shape[1] // _SKETCH_BITS
        n_differing = np.zeros((len(left), len(right)), np.int32)
        for i in range(n_longs):
            planes = left.T[i::n_longs, :, None] ^ right.T[i::n_longs, None, :]
            n_differing += np.bitwise_count(
                np.bitwise_or.reduce(planes).view(np.uint64)
            )
        p_differ = (1 - similarity) * (1 - 2**-_SKETCH_BITS)
        threshold = self.n_hashes * p_differ + _SKETCH_DEVIATIONS * math.sqrt(
            self.n_hashes * p_differ * (1 - p_differ)
        )
        return n_differing <= math.ceil(threshold)
