"""Array arithmetic that the operators use inside their tasks: hashes, windows and ragged ranges."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GATHER_CHUNK_SIZE = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit hashes. Different integers get different hashes."""
    mixed = values.astype(np.uint64)
    mixed += _INCREMENT
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For pieces of these lengths laid end to end, the number of the piece that each place belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of every ``range(start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def chunk_segments(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Cut the pieces between ``bounds`` into consecutive groups of about ``size`` in all. No piece is split."""
    cuts = np.searchsorted(bounds, np.arange(bounds[0] + size, bounds[-1], size))
    return (
        slice(*pair) for pair in pairwise(sorted({0, *cuts.tolist(), len(bounds) - 1}))
    )


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[ranges(starts, lengths)]``, without building the whole index."""
    bounds = lengths_to_offsets(lengths)
    gathered = np.empty(bounds[-1], values.dtype)
    for part in chunk_segments(bounds, _GATHER_CHUNK_SIZE):
        gathered[bounds[part.start] : bounds[part.stop]] = values.take(
            concat_ranges(starts[part], lengths[part])
        )
    return gathered


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbouring rows that are equal in all ``columns``."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integer ``values`` between each two neighbouring ``bounds``."""
    return np.diff(lengths_to_offsets(values)[bounds])


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    opened = np.zeros(size + 1, np.int32)
    np.add.at(opened, starts, np.int32(1))
    np.subtract.at(opened, ends, np.int32(1))
    return np.cumsum(opened[:-1], dtype=np.int32) > 0


def sliding_window_reduce(
    extreme: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every window of ``width`` values, in logarithmically many passes."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = extreme(values[:-step], values[step:])
        reach += step
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` on as one little-endian number, with zeros past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of the bytes ``data``, which depends on nothing but its content."""
    lengths = ends - starts
    n_octets = (lengths + 7) >> 3
    bounds = lengths_to_offsets(n_octets)
    places = concat_ranges(0, n_octets)
    values = sliding_uint64(data)[np.repeat(starts, n_octets) + 8 * places]
    values[bounds[1:] - 1] &= _LOW_BYTE_MASKS[((lengths - 1) & 7) + 1]
    running = np.cumsum(mix(values + places.view(np.uint64) * _INCREMENT))[
        bounds[1:] - 1
    ]
    return (
        np.diff(running, prepend=np.uint64(0))
        + lengths.astype(np.uint64) * _FIRST_MULTIPLIER
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` consecutive ``hashes``."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for place in range(1, width):
        combined *= _INCREMENT
        combined += hashes[place : place + n_windows]
    return mix(combined)


def sort_windows(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows ``ids[start : start + width]`` so that equal ones are neighbours.

    The sort key is a hash, but the result is exact: windows with one key are compared id by id, and if any differ
    the sort is repeated with another hash.

    Returns:
        The order of ``starts``, and the bounds of the runs of equal windows in that order.
    """
    if not len(starts):
        return starts, np.zeros(1, np.int64)
    windows = sliding_window_view(ids, width)
    for seed in count():
        keys = hash_windows(mix(ids.astype(np.int64) + (seed << 48)), width)[starts]
        order = np.argsort(keys)
        keys, in_order = keys[order], starts[order]
        tied = np.flatnonzero(keys[1:] == keys[:-1])
        if np.array_equal(windows[in_order[tied]], windows[in_order[tied + 1]]):
            return order, run_offsets(keys)
