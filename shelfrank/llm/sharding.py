"""Partition a shuffled corpus into shards of equal byte size using histogram sort (Kale and Krishnan 1993).

Documents are ordered by a hash key. Candidate boundaries are probed by counting the exact bytes below them, then
refined until each shard boundary is within the tolerance. Only then are the documents shuffled, once.
All per-document work uses DataFrame expressions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.corpus import text_bytes, deduplicate_documents, row_struct
from shelfrank.llm.grouping import prefix_scan, task_count
from shelfrank.workspace import materialize

HEADER_BYTES = 8

_KEY_BITS = 60
_BITS_PER_PROBE = 6


@dataclass(frozen=True)
class _Interval:
    """The key range sharing a ``prefix``, with cumulative bytes at its start and end, and its min and max keys."""

    prefix: int
    below: int
    up_to: int
    first_key: int
    last_key: int


def _split_intervals(
    keys: DataFrame, active_intervals: dict[int, int], shift: int
) -> list[_Interval]:
    """Split each active interval, given as ``{prefix: bytes below it}``, and count the bytes in each subinterval."""
    active_keys = keys.filter(
        F.shiftright("key", shift + _BITS_PER_PROBE).isin(list(active_intervals))
    )
    histogram = active_keys.groupBy(F.shiftright("key", shift)).agg(
        F.sum("size"), F.min("key"), F.max("key")
    )
    cumulative_bytes = dict(active_intervals)
    intervals = []
    for prefix, size, first_key, last_key in sorted(histogram.collect()):
        bytes_below = cumulative_bytes[prefix >> _BITS_PER_PROBE]
        cumulative_bytes[prefix >> _BITS_PER_PROBE] += size
        intervals.append(
            _Interval(prefix, bytes_below, bytes_below + size, first_key, last_key)
        )
    return intervals


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """Return the start key of each shard after the first, given rows with a 60-bit ``key`` and a positive ``size``.

    The byte count below a splitter differs from its target by at most ``tolerance`` times the shard size. If a single
    key holds too many bytes for that, the splitter goes on the nearer side of that key. Each probe returns at most 64
    counts per unresolved splitter.
    """
    shift = _KEY_BITS - _BITS_PER_PROBE
    intervals = _split_intervals(keys, {0: 0}, shift)
    shard_bytes = Fraction(intervals[-1].up_to, n_shards) if intervals else 0
    targets = [shard * shard_bytes for shard in range(1, n_shards) if intervals]
    splitters = []
    while targets:
        active_intervals, unresolved = {}, []
        for target in targets:
            enclosing = intervals[
                bisect_right(intervals, target, key=lambda interval: interval.below) - 1
            ]
            error, key = min(
                (target - enclosing.below, enclosing.first_key),
                (enclosing.up_to - target, enclosing.last_key + 1),
            )
            if (
                error <= tolerance * shard_bytes
                or enclosing.first_key == enclosing.last_key
            ):
                splitters.append(key)
            else:
                active_intervals[enclosing.prefix] = enclosing.below
                unresolved.append(target)
        targets = unresolved
        shift = shift - _BITS_PER_PROBE
        intervals = (
            _split_intervals(keys, active_intervals, shift) if unresolved else []
        )
    return sorted(splitters)


def _shard_for_key(key: Column, splitters: list[int]) -> Column:
    """Return the shard index for ``key``: the number of splitters at or below it, found by binary search."""
    splitter_array = F.from_json(F.lit(str(splitters)), "array<long>")
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(splitters).bit_length() + 1))]
    )

    def advance(shard: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, shard + step - 1) <= key, shard + step
        ).otherwise(shard)

    return F.aggregate(steps, F.lit(0), advance)


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Shuffle the documents and partition them into ``n_shards`` shards of nearly equal byte size.

    The key is a hash of the ``identity`` columns, so a very large source or group of identical texts is spread across
    all shards. A null text counts only its header bytes. Some shards stay empty if there are fewer documents than
    shards or a document is larger than a shard. Rows with a null id are dropped, duplicate ids keep the
    lexicographically greatest text, other columns pass through, and empty input returns an empty result. The result
    is independent of the input partitioning, and each shard is sorted in parallel across tasks.

    Args:
        tolerance: Maximum deviation of a shard boundary from its target, as a fraction of the shard size in bytes.
        identity: Columns that uniquely identify a row. Include the epoch to keep the repeated rows of an upsampled mix.

    Returns:
        The columns of ``docs``, followed by ``size`` (UTF-8 bytes plus ``HEADER_BYTES``), ``shard``, and ``slot`` (the
        zero-based position within the shard). These three replace any input columns with the same names.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = deduplicate_documents(docs, identity).drop("size", "shard", "slot")
    keyed = docs.select(
        row_struct(docs).alias("row"),
        F.struct(*identity).alias("identity"),
        (text_bytes() + HEADER_BYTES).alias("size"),
        F.shiftrightunsigned(F.xxhash64(*identity, F.lit(seed)), 64 - _KEY_BITS).alias(
            "key"
        ),
    )
    splitters = find_splitters(
        materialize(keyed.select("key", "size")), n_shards, tolerance
    )
    segment = F.shiftright(
        "key", _KEY_BITS - 4 - task_count(docs.sparkSession).bit_length()
    )
    sharded = keyed.withColumns(
        {"shard": _shard_for_key(F.col("key"), splitters), "segment": segment}
    )
    indexed = prefix_scan(
        sharded, ["shard"], "segment", ["key", "identity"], {"slot": F.lit(1)}
    )
    return indexed.select("row.*", "size", "shard", "slot")
