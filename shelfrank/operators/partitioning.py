"""Joins and rankings for skewed keys and tables that are too large to broadcast.

Two session settings select between the standard and skew-aware execution of an operation. Both return the
same rows.

``spark.shelfrank.broadcastBytes``
    The maximum measured size of a broadcast table.
``spark.shelfrank.heavyKeyRows``
    The row count above which a key is considered heavy (skewed) and split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from shelfrank.functions.text import build_in_predicate
from shelfrank.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.shelfrank.broadcastBytes"
HEAVY_KEY_ROWS_SETTING = "spark.shelfrank.heavyKeyRows"

_DEFAULT_BROADCAST_BYTES = 32 << 20
_DEFAULT_HEAVY_KEY_ROWS = 50_000

# Caps the broadcast list of heavy keys. Any key past the cap has under 0.001% of the rows and is joined unsalted.
_MAX_HEAVY_KEYS = 100_000

_SPLITS_PER_TASK = 4

# Maximum number of keys to inline in a pushdown filter. Larger key sets use a join.
MAX_PUSHDOWN_KEYS = 5_000

# ``monotonically_increasing_id`` stores the row index within a partition in its lower bits.
_ROW_BITS = 33


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _value_bytes(field: StructField) -> str:
    column = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({column})"
    if isinstance(data_type, AtomicType):
        return "0"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"array_size({column}) * 8"
    return f"octet_length(to_json({column}))"


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of ``df`` in bytes."""
    row_bytes = " + ".join(
        f"8L + coalesce({_value_bytes(field)}, 0)" for field in df.schema
    )
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def _estimate_exceeds_broadcast_limit(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df``, which ignores filters, exceeds the broadcast limit."""
    estimate = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return int(str(estimate)) > broadcast_limit(df.sparkSession)


def _is_full_table_scan(df: DataFrame) -> bool:
    """Check whether ``df`` is an unfiltered file scan, in which case its size estimate is reliable."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. This triggers a job, so materialize expensive inputs first.

    The scan is skipped for a table whose files already exceed the limit.
    """
    if _is_full_table_scan(df) and _estimate_exceeds_broadcast_limit(df):
        return False
    return df.agg(total_bytes(df)).first()[0] <= broadcast_limit(df.sparkSession)


def key_filter(df: DataFrame, key: str) -> str | None:
    """Build a SQL ``IN`` predicate from the distinct values of string column ``key``, or ``None`` if there are too many.

    Unlike a join, the predicate is pushed down to the Parquet reader, which skips row groups and pages with no match.
    """
    values = (
        df.select(key)
        .dropna()
        .distinct()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .toArrow()[key]
        .to_pylist()
    )
    return build_in_predicate(key, values) if len(values) <= MAX_PUSHDOWN_KEYS else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the limit."""
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_for_fanout(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, using one partition per core and no fewer than ``at_least``.

    The partition count is explicit because adaptive query execution would size partitions by the small input.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, at_least), *keys
    )


def skew_aware_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``table``.

    ``table`` is broadcast if it is small enough. Otherwise, heavy keys are detected and salted.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    return SkewAwareGrouping.measure(df, *keys).join(df, table, how)


def join_large_table(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Inner-join a typically small ``df`` to a very large ``table`` without shuffling the table.

    Small sets of string keys are also pushed down to the table scan. If ``df`` is too large to broadcast, this falls
    back to a shuffle join with heavy keys salted.

    Args:
        transform: An expensive transformation to apply to ``table`` first. It receives only matching rows, once each.
    """
    df, keys = materialize(df), list(keys)
    can_broadcast = fits_broadcast(df)
    if (
        can_broadcast
        and dict(df.dtypes)[keys[-1]] == "string"
        and _estimate_exceeds_broadcast_limit(table)
    ):
        table = table.filter(key_filter(df, keys[-1]) or "true")
    if transform is not None:
        lookup_keys = (
            F.broadcast(df.select(*keys))
            if can_broadcast
            else df.select(*keys).distinct()
        )
        table = transform(table.join(lookup_keys, keys, "left_semi"))
    return (
        F.broadcast(df).join(table, keys)
        if can_broadcast
        else SkewAwareGrouping.measure(df, *keys).join(df, table)
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in ``order`` without moving all rows to a single partition.

    Rows are range-partitioned and sorted. Each partition's row indices are offset by the sizes of earlier partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _ROW_BITS))

    # Safe to collect: there is one row per partition, regardless of data size.
    partition_sizes = dict(sorted(indexed.groupBy("_range").count().collect()))
    starts = list(accumulate(partition_sizes.values(), initial=1))[:-1]
    offsets = pa.table(
        {
            "_range": pa.array(partition_sizes.keys(), pa.int64()),
            "_start": pa.array(starts, pa.int64()),
        }
    )

    row_number = F.col("_start") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    with_offsets = indexed.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return with_offsets.select(*df.columns, row_number.alias(name))


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. Floats are excluded, as recomputing may alter the last bit."""
    stable_columns = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    )
    return F.xxhash64(*stable_columns)


@dataclass(frozen=True)
class SkewAwareGrouping:
    """A grouping by ``keys`` that tracks heavy keys, whose groups are too large for one task.

    Measure skew once, then reuse the result for the measured DataFrame and any derived from it.
    """

    keys: tuple[str, ...]
    heavy: DataFrame | None = None

    @classmethod
    def small(cls, *keys: str) -> SkewAwareGrouping:
        """Create a grouping whose groups are known to be small, such as the top hits of a query."""
        return cls(keys)

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> SkewAwareGrouping:
        """Count rows per key to detect heavy keys."""
        return cls.counted(
            df.groupBy(*keys).agg(F.count("*").alias("_rows")), keys, "_rows"
        )

    @classmethod
    def counted(
        cls, key_counts: DataFrame, keys: Sequence[str], size: str
    ) -> SkewAwareGrouping:
        """Create a grouping from precomputed row counts, given as one row per key."""
        spark = key_counts.sparkSession
        threshold = int(
            spark.conf.get(HEAVY_KEY_ROWS_SETTING, str(_DEFAULT_HEAVY_KEY_ROWS))
        )
        # More than a few salt buckets per task would only increase replication of the other side of the join.
        n_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        n_buckets = F.expr(
            f"least(ceil({size} / {threshold}), {_SPLITS_PER_TASK * n_tasks}) AS _pieces"
        )
        heavy_df = (
            key_counts.filter(f"{size} > {threshold}")
            .orderBy(F.desc(size))
            .limit(_MAX_HEAVY_KEYS)
            .select(*keys, n_buckets)
        )
        heavy_keys = heavy_df.toArrow()
        return cls(
            tuple(keys),
            (
                spark.createDataFrame(heavy_keys, heavy_df.schema)
                if heavy_keys.num_rows
                else None
            ),
        )

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the keys, replicating heavy-key rows of ``table`` per salt. Right and full joins are unsupported."""
        keys = list(self.keys)
        if self.heavy is None:
            return df.join(table, [*keys, *also_on], how)
        # Null keys never match, but they can still skew an outer join, so they are salted too.
        heavy_keys = F.broadcast(
            self.heavy.toDF(*(f"_heavy_{key}" for key in keys), "_pieces")
        )
        is_heavy = [F.expr(f"{key} <=> _heavy_{key}") for key in keys]
        n_buckets = F.coalesce("_pieces", F.lit(1))
        salt = F.pmod(_row_hash(df), n_buckets)
        all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
        salted = df.join(heavy_keys, is_heavy, "left").select(
            *df.columns, salt.alias("_salt")
        )
        replicated = table.join(heavy_keys, is_heavy, "left").select(
            *table.columns, all_salts.alias("_salt")
        )
        return salted.join(replicated, [*keys, *also_on, "_salt"], how).drop("_salt")

    def without_heavy(self, df: DataFrame) -> DataFrame:
        """Drop rows with heavy keys, using a broadcast anti join to avoid a shuffle."""
        return (
            df
            if self.heavy is None
            else df.join(F.broadcast(self.heavy), list(self.keys), "left_anti")
        )

    def count(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's group size as column ``name``."""
        if self.heavy is None:
            return df.withColumn(
                name, F.count("*").over(Window.partitionBy(*self.keys))
            )
        df = materialize(df)
        return self.join(df, df.groupBy(*self.keys).agg(F.count("*").alias(name)))

    def rank(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        name: str,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add 1-based row numbers in ``order``, partitioned by the grouping keys and the ``within`` columns."""
        partition_cols = [*self.keys, *within]
        if self.heavy is None:
            return df.withColumn(
                name,
                F.row_number().over(
                    Window.partitionBy(*partition_cols).orderBy(*order)
                ),
            )
        numbered = add_row_numbers(
            materialize(df), [*partition_cols, *order], "_number"
        )
        group_starts = numbered.groupBy(*partition_cols).agg(
            F.min("_number").alias("_first")
        )
        ranked = SkewAwareGrouping.measure(numbered, *partition_cols).join(
            numbered, group_starts
        )
        return ranked.select(
            *df.columns,
            (F.col("_number") - F.col("_first") + 1).cast("int").alias(name),
        )
