"""Hash-partition billions of tiny records by key, for vectorized processing one bucket at a time.

The overhead of a Spark row would exceed the record itself. Instead, each task pre-aggregates its records and serializes
them into a compressed Arrow payload per bucket, and Spark shuffles the payloads. The number of buckets scales with the
data size, so a bucket always fits in a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from shelfrank.llm.arrays import mix, run_offsets
from shelfrank.llm.corpus import slice_batches
from shelfrank.llm.grouping import task_count

BUCKET_BYTES = 64 << 20

# A full bucket is reduced in this many parts, which keeps the intermediate arrays small.
_PARTS = 32

# With more buckets than this, payloads would be too small, so records are routed through multiple shuffles.
MAX_FAN_OUT = 4096

# A task buffers this many bytes before serializing, or more if needed to fill a payload for every bucket.
_COMBINE_BUFFER_BYTES = 8 << 20
_PAYLOAD_BYTES = 10 << 10

_MAX_TASKS = 1 << 18
_PAYLOAD_SCHEMA = "bucket int, parcel binary"

TableTransform = Callable[[pa.Table], pa.Table]


def _serialize_buckets(records: pa.Table, buckets: np.ndarray) -> pa.Table:
    order = np.argsort(buckets, kind="stable")
    records = records.take(order)
    offsets = run_offsets(buckets[order])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, stop in pairwise(offsets.tolist()):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records[start:stop])
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "bucket": buckets[order[offsets[:-1]]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _concat_tables(tables: list[pa.Table]) -> pa.Table:
    # Arrow's pool would otherwise retain the memory freed while processing earlier records, several times their size.
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(tables).combine_chunks()


def _deserialize_payloads(payloads: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in payloads["parcel"]
    ]
    return _concat_tables(tables)


def _coalesce_tables(
    tables: Iterator[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= target_bytes:
            coalesced = _concat_tables(buffer)
            buffer = []
            buffered_bytes = 0
            yield coalesced
    if buffer:
        yield _concat_tables(buffer)


def reduce_in_buckets(
    text_chunks: DataFrame,
    map_fn: Callable[[pa.RecordBatch], pa.Table],
    combine_fn: TableTransform,
    reduce_fn: TableTransform,
    schema: str,
    size: int,
) -> DataFrame:
    """Map texts to records, shuffle them by key, and reduce each bucket.

    Args:
        text_chunks: Rows of ``doc_id``, ``start`` and ``text``. They are sorted within partitions so that a task
            retried after executor loss produces identical payloads.
        map_fn: Maps a batch of ``text_chunks`` to records with an unsigned 64-bit ``key``.
        combine_fn: Pre-aggregates records before each shuffle. Must be order-independent.
        reduce_fn: Reduces all records for a subset of keys, without the ``key`` column, to rows of ``schema``.
        size: Estimated total in-memory size of the records at reduce time, in bytes.
    """
    target_buckets = max(
        math.ceil(size / BUCKET_BYTES), task_count(text_chunks.sparkSession), 2
    )
    n_shuffles = math.ceil(math.log(target_buckets, MAX_FAN_OUT))
    fan_out = math.ceil(target_buckets ** (1 / n_shuffles))
    n_parts = size * _PARTS // (target_buckets * BUCKET_BYTES) + 1

    def build_payloads(records: pa.Table, source_bucket: int, stage: int) -> pa.Table:
        # A bucket id has one digit per shuffle. Each shuffle shifts out a source digit and shifts in a key hash digit.
        records = combine_fn(records)
        digits = (
            mix(records["key"].to_numpy() + np.uint64(stage)) % np.uint64(fan_out)
        ).astype(np.int32)
        buckets = source_bucket % fan_out ** (n_shuffles - 1) * fan_out + digits
        if stage == n_shuffles - 1:
            part_ids = mix(
                records["key"].to_numpy() + np.uint64(n_shuffles)
            ) % np.uint64(n_parts)
            records = records.drop_columns("key").append_column(
                "part", pa.array(part_ids.astype(np.uint8))
            )
        return _serialize_buckets(records, buckets)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_tables(
            map(map_fn, slice_batches(batches)),
            max(_COMBINE_BUFFER_BYTES, fan_out * _PAYLOAD_BYTES),
        ):
            yield from build_payloads(
                records, int(records["key"].to_numpy().sum()), 0
            ).to_batches()

    def make_rebucket_fn(stage: int) -> TableTransform:
        return lambda payloads: build_payloads(
            _deserialize_payloads(payloads), payloads["bucket"][0].as_py(), stage
        )

    def reduce_bucket(payloads: pa.Table) -> pa.Table:
        records = _deserialize_payloads(payloads)
        part_ids, records = records["part"].to_numpy(), records.drop_columns("part")
        return pa.concat_tables(
            reduce_fn(records.filter(part_ids == part_id)) for part_id in range(n_parts)
        )

    def group_by_bucket(payloads: DataFrame) -> GroupedData:
        return payloads.repartitionById(
            min(fan_out**n_shuffles, _MAX_TASKS), "bucket"
        ).groupBy("bucket")

    payloads = text_chunks.sortWithinPartitions("doc_id", "start").mapInArrow(
        map_partition, _PAYLOAD_SCHEMA
    )
    for stage in range(1, n_shuffles):
        payloads = group_by_bucket(payloads).applyInArrow(
            make_rebucket_fn(stage), _PAYLOAD_SCHEMA
        )
    return group_by_bucket(payloads).applyInArrow(reduce_bucket, schema)
