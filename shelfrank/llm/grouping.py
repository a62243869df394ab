"""Skew-safe running totals and per-group aggregates that never process a whole group in a single task."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large stage in this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def prefix_scan(
    df: DataFrame,
    within: Sequence[str],
    segment: str,
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` over the preceding rows of each group, with 0 for the first row.

    Each segment is scanned independently, then combined with the running aggregates of the preceding segments.

    Args:
        within: The grouping columns. They must not contain nulls.
        segment: A column that splits a group into consecutive ranges, each small enough for one task.
        order: The columns to sort by within a segment.
    """
    scans = {name: (F.sum, operator.add, value) for name, value in sums.items()}
    scans |= {
        name: (F.max, F.greatest, value) for name, value in (maxima or {}).items()
    }
    keys, zero = [*within, segment], F.lit(0)
    preceding_segments = (
        Window.partitionBy(*within)
        .orderBy(segment)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = df.groupBy(*keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, _, value) in scans.items())
    )
    segment_prefixes = totals.withColumns(
        {
            name: F.coalesce(agg_fn(name).over(preceding_segments), zero)
            for name, (agg_fn, _, _) in scans.items()
        }
    )
    return df.join(segment_prefixes.hint("shuffle_hash"), keys).withColumns(
        {
            name: combine_fn(
                F.col(name), F.coalesce(agg_fn(value).over(preceding_rows), zero)
            )
            for name, (agg_fn, combine_fn, value) in scans.items()
        }
    )


def with_group_minimum(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` per ``key_col`` to each row as ``output_col``.

    The join is salted by ``value_col`` to handle skew. Each minimum is replicated only to the salts in its group.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(value_col), F.lit(task_count(df.sparkSession)))
    )
    minima = salted.groupBy(key_col).agg(
        F.min(value_col).alias(output_col), F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        minima.withColumn("_salt", F.explode("_salt")), [key_col, "_salt"]
    ).drop("_salt")
