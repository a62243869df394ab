"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al. 1996).

Each source's documents are shuffled and concatenated, and that stream is split into equal-size blocks. The mix is a
sequence of slots holding one block each. Block ``j`` of a source with share ``w`` is released at slot ``floor(j / w)``
and due before slot ``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline, so after
any number of slots, every source deviates from its share by less than one block.

Shares are never rounded. Scaled to integers, they sum to the cycle length, after which the schedule repeats. The cycle
is split into periods, each starting from the block counts of the previous one, and one Spark task schedules each
period. The result is identical to a sequential pass over all slots.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import text_bytes, deduplicate_documents, row_struct
from shelfrank.llm.grouping import prefix_scan, task_count
from shelfrank.workspace import materialize

# Number of slots per scheduling period. Limits the work per task without affecting the result.
WEIGHT_RESOLUTION = 1 << 18

# Limits the size of the sources table, which is broadcast.
MAX_SOURCES = 100_000

BLOCK_BYTES = 8192

# A source counts as tiny if its size is at most this fraction of the byte-weighted median source size.
TINY_SOURCE_THRESHOLD = Fraction(1, 100)


def tempered_weights(sizes: Mapping[str, int]) -> dict[str, int]:
    """Weight sources linearly up to the mean size and by square root above it, so that no source dominates.

    Tiny sources keep their full weight but are excluded from the mean. Otherwise, their count alone would determine
    how much the other sources are downsampled.
    """
    ordered = sorted(sizes.values())
    total = sum(sizes.values())
    median = next(
        (
            size
            for size, cumsum in zip(ordered, accumulate(ordered), strict=True)
            if 2 * cumsum >= total
        ),
        0,
    )
    counted = [size for size in ordered if size > TINY_SOURCE_THRESHOLD * median]
    counted_total = sum(counted)
    n_counted = len(counted)
    return {
        source: min(size, math.ceil(math.sqrt(size * counted_total / n_counted)))
        for source, size in sizes.items()
    }


def to_integer_weights(shares: Mapping[str, Fraction]) -> dict[str, int]:
    """Scale ``shares`` to integers with exactly the same proportions. The results may exceed 64 bits."""
    cycle = math.lcm(*(share.denominator for share in shares.values()))
    return {source: int(share * cycle) for source, share in shares.items()}


def _deadline(block: int, weight: int, cycle: int) -> int:
    return -(-(block + 1) * cycle // weight)


def _assign_slots(
    weights: list[int], taken: list[int], slots: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield the (source, block) assigned to each of ``slots``, resuming after each source's ``taken`` blocks."""
    cycle, released = sum(weights), []
    waiting = sorted(
        (taken[i] * cycle // weight, i, taken[i])
        for i, weight in enumerate(weights)
        if weight
    )
    for slot in slots:
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(
                released, (_deadline(block, weights[source], cycle), source, block)
            )
        _, source, block = heapq.heappop(released)
        yield source, block
        heapq.heappush(
            waiting, ((block + 1) * cycle // weights[source], source, block + 1)
        )


def earliest_deadline_first(
    weights: list[int], taken: list[int] | None = None, stop: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield the (source, block) assigned to each slot. Deadline ties are broken by the lowest source index.

    Args:
        taken: The number of blocks already scheduled per source. Defaults to zero.
        stop: The exclusive end slot. Defaults to the cycle length.
    """
    taken = taken or [0] * len(weights)
    return _assign_slots(
        weights, taken, range(sum(taken), sum(weights) if stop is None else stop)
    )


def advance_block_counts(weights: list[int], taken: list[int], stop: int) -> list[int]:
    """Advance the ``taken`` block counts to slot ``stop`` without scheduling every slot in between.

    Blocks due by ``stop`` have priority over all others, and the slots they leave free don't depend on their order.
    Only those free slots, fewer than the number of sources, need to be assigned individually.
    """
    cycle, start = sum(weights), sum(taken)
    due = [
        max(count, stop * weight // cycle)
        for count, weight in zip(taken, weights, strict=True)
    ]
    dtype = np.int64 if stop * cycle < 2**63 else object
    spans = zip(taken, due, weights, strict=True)
    releases = [
        np.arange(first, end, dtype=dtype) * cycle // weight
        for first, end, weight in spans
        if first < end
    ]
    release_offsets = np.maximum(
        np.concatenate([np.empty(0, dtype), *releases]) - start, 0
    ).astype(np.int64)
    shortfall = np.cumsum(1 - np.bincount(release_offsets, minlength=stop - start))
    free_slots = start + np.flatnonzero(
        np.diff(np.maximum.accumulate(np.append(0, shortfall)))
    )
    sources_ahead = {
        source for source, _ in _assign_slots(weights, due, free_slots.tolist())
    }
    return [count + (source in sources_ahead) for source, count in enumerate(due)]


def _iter_periods(
    weights: list[int], n_turns: list[int], end: int
) -> Iterator[tuple[list[int], int]]:
    """Yield (initial block counts, end slot) for each period containing any of a source's first ``n_turns`` blocks."""
    taken = [0] * len(weights)
    for start in range(0, end, WEIGHT_RESOLUTION):
        stop = min(start + WEIGHT_RESOLUTION, end)
        next_taken = advance_block_counts(weights, taken, stop)
        if any(
            before < min(after, limit)
            for before, after, limit in zip(taken, next_taken, n_turns, strict=True)
        ):
            yield taken, stop
        taken = next_taken


def _build_block_schedule(
    spark: SparkSession, weights: list[int], n_turns: list[int], end: int
) -> DataFrame:
    """Compute the release, deadline and slot of each source's first ``n_turns`` blocks, all before slot ``end``."""
    cycle = sum(weights)
    names = ("number", "turn", "release", "deadline", "slot")

    def schedule_periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for period in (period for batch in batches for period in batch.to_pylist()):
            rows = [
                (
                    source,
                    block,
                    block * cycle // weights[source],
                    _deadline(block, weights[source], cycle),
                    slot,
                )
                for slot, (source, block) in enumerate(
                    earliest_deadline_first(weights, **period), sum(period["taken"])
                )
                if block < n_turns[source]
            ]
            yield pa.record_batch(list(np.array(rows, np.int64).T), names=names)

    schema = pa.schema({"taken": pa.list_(pa.int64()), "stop": pa.int64()})
    periods = list(_iter_periods(weights, n_turns, end))
    periods_df = _create_dataframe(spark, schema, periods).repartition(
        max(len(periods), 1)
    )
    # Force a sort-merge join: Spark would estimate the output size from the small periods table and broadcast it.
    return periods_df.mapInArrow(
        schedule_periods, ", ".join(f"{name} long" for name in names)
    ).hint("merge")


def _count_blocks(doc_sizes: DataFrame, block_bytes: int) -> dict[str, int]:
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES} sources; group them into coarser ones"
        )
    return {source: -(-size // block_bytes) for source, size in totals}


def _normalize_weights(
    weights: Mapping[str, float], n_blocks: Mapping[str, int]
) -> dict[str, Fraction]:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    active_weights = {
        source: Fraction(str(weights[source]))
        for source in n_blocks
        if weights.get(source)
    }
    total = sum(active_weights.values())
    return {source: weight / total for source, weight in active_weights.items()}


def _create_dataframe(
    spark: SparkSession, schema: pa.Schema, rows: list[tuple]
) -> DataFrame:
    table = (
        pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)
        if rows
        else schema.empty_table()
    )
    return spark.createDataFrame(table)


def _source_column() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")


def _shuffle_key(seed: int) -> Column:
    """Return the pseudorandom sort key used to shuffle a source's documents. Ties are broken by ``doc_id``."""
    return F.xxhash64("doc_id", F.lit("mix"), F.lit(seed)).alias("draw")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    n_slots: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Assign every document a position in a mix where each ``source`` has its target share of the bytes.

    A document's size is its UTF-8 length plus one terminator byte, so null and empty texts also get a position. It is
    assigned to the block in which it starts, and may extend into later blocks. A null source is treated as ``""``.
    Rows with a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty input
    produces an empty result. The result doesn't depend on partitioning.

    Args:
        weights: The target weight of each source. Defaults to ``tempered_weights``. Sources without a weight aren't
            selected, and the weight of a source without documents is redistributed to the others. Blocks past the end
            of the mix are also scheduled, so a share far below a source's relative size increases the runtime.
        n_slots: The length of the mix. An exhausted source starts another epoch. Defaults to the longest mix that
            repeats no source.

    Returns:
        One row per document, plus one for each later ``epoch`` that selects it: ``doc_id``, ``source``, ``size``,
        ``target_share``, ``epoch``, ``block``, its ``offset`` in the block, the block's ``release``, ``deadline``
        and ``slot``, and ``selected``. The mix consists of the selected rows ordered by ``slot`` and ``offset``.
    """
    deduped = deduplicate_documents(docs.select("doc_id", "text", "source"))
    doc_sizes = materialize(
        deduped.select(
            "doc_id",
            _source_column(),
            (text_bytes() + 1).alias("size"),
            _shuffle_key(seed),
        )
    )
    n_blocks = _count_blocks(doc_sizes, block_bytes)
    shares = _normalize_weights(
        tempered_weights(n_blocks) if weights is None else weights, n_blocks
    )
    quotas = dict.fromkeys(n_blocks, 0) | to_integer_weights(shares)
    cycle = max(sum(quotas.values()), 1)
    if n_slots is None:
        n_slots = min(
            (n_blocks[source] // share for source, share in shares.items()), default=0
        )

    # Only schedule up to the last deadline or the end of one cycle, whichever comes first.
    needed = {
        source: max(n_blocks[source], math.ceil(n_slots * share))
        for source, share in shares.items()
    }
    end = min(
        cycle,
        max(
            (
                _deadline(count - 1, quotas[source], cycle)
                for source, count in needed.items()
            ),
            default=0,
        ),
    )
    n_turns = [min(weight, needed.get(source, 0)) for source, weight in quotas.items()]
    schedule = _build_block_schedule(
        docs.sparkSession, list(quotas.values()), n_turns, end
    )
    int_fields = dict.fromkeys(("number", "n_blocks", "needed", "n_turns"), pa.int64())
    sources = _create_dataframe(
        docs.sparkSession,
        pa.schema({"source": pa.string(), "target_share": pa.float64(), **int_fields}),
        [
            (
                source,
                weight / cycle,
                index,
                n_blocks[source],
                needed.get(source, 1),
                n_turns[index] or None,
            )
            for index, (source, weight) in enumerate(quotas.items())
        ],
    )
    segment = F.shiftright("draw", 62 - task_count(docs.sparkSession).bit_length())
    streams = doc_sizes.withColumn("segment", segment)
    streams = prefix_scan(
        streams, ["source"], "segment", ["draw", "doc_id"], {"position": F.col("size")}
    )
    blocks = (
        streams.join(F.broadcast(sources), "source")
        .withColumn("epoch", F.expr("explode(sequence(0L, (needed - 1) DIV n_blocks))"))
        .withColumn("block", F.expr(f"epoch * n_blocks + position DIV {block_bytes}"))
        .withColumn("turn", F.expr("block % n_turns"))
        .join(schedule, ["number", "turn"], "left")
        .withColumns(
            {
                col: F.expr(f"(block DIV n_turns) * {end} + {col}")
                for col in ("release", "deadline", "slot")
            }
        )
    )
    return blocks.selectExpr(
        "doc_id",
        "source",
        "size",
        "target_share",
        "epoch",
        "block",
        f"position % {block_bytes} AS offset",
        "release",
        "deadline",
        "slot",
        f"coalesce(slot < {n_slots}, false) AS selected",
    ).filter("selected OR epoch = 0")


def select_mixed_documents(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    n_slots: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return the deduplicated rows of ``docs`` that ``mix_sources`` selects, with all their columns.

    A mix selects a prefix of each source's shuffled stream, so rows can be filtered with one broadcast cutoff per
    source. This avoids a Spark shuffle of the text, no matter how many rows are dropped.
    """
    docs = deduplicate_documents(docs)
    sort_key = F.struct(_shuffle_key(seed), "doc_id")
    selected = mix_sources(docs, weights, n_slots, block_bytes, seed).filter("selected")
    cutoffs = materialize(
        selected.groupBy("source").agg(F.max(sort_key).alias("cutoff"))
    )
    keyed_docs = docs.select(
        row_struct(docs).alias("row"), _source_column(), sort_key.alias("place")
    )
    return (
        keyed_docs.join(F.broadcast(cutoffs), "source")
        .filter("place <= cutoff")
        .select("row.*")
    )
