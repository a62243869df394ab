"""Tests for distributed matrix aggregation in model training."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from shelfrank.operators.training import aggregate_matrix


@pytest.fixture
def batch_sizes(spark, monkeypatch):
    """Accumulate the size in bytes of every Arrow batch passed to a mapInArrow or applyInArrow function."""
    size_accumulator = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))
    empty_df = spark.range(0)
    dataframe_cls = type(empty_df)
    grouped_data_cls = type(empty_df.groupBy())
    map_in_arrow = dataframe_cls.mapInArrow
    apply_in_arrow = grouped_data_cls.applyInArrow

    def track_sizes(batches):
        for batch in batches:
            size_accumulator.add((batch.nbytes,))
            yield batch

    def patched_map_in_arrow(self, func, schema):
        return map_in_arrow(self, lambda batches: func(track_sizes(batches)), schema)

    def patched_apply_in_arrow(self, func, schema):
        def wrapper(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return func(key, track_sizes(batches))

        return apply_in_arrow(self, wrapper, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    monkeypatch.setattr(grouped_data_cls, "applyInArrow", patched_apply_in_arrow)
    return size_accumulator


def test_aggregate_matrix_sums_partitions_in_batches_smaller_than_matrix(
    spark, batch_sizes
):
    matrix = np.arange(128.0 * 64).reshape(128, 64)
    matrix[5] = 0

    def accumulate_batch(acc, batch):
        acc += matrix * batch["id"].to_numpy().sum()

    totals = aggregate_matrix(
        spark.range(1, 101, numPartitions=24), matrix.shape, accumulate_batch
    )
    assert (totals == matrix * 5050).all()
    assert max(batch_sizes.value) < matrix.nbytes
