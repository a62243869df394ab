"""Readers for input tables stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import filesystem
from shelfrank.workspace import materialize

MAX_STOP_WORDS = 100_000

_ROW_GROUP_BYTES = 128 << 20
_MIN_PARTITION_BYTES = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with enough parallelism for expensive per-row processing.

    Each row group is read by a single task, so a table with too few row groups to use half the cores is
    repartitioned first. Larger tables are returned without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = filesystem.get_size_bytes(spark, f"{data_dir}/{name}.parquet")
    n_partitions = min(n_cores, size_bytes // _MIN_PARTITION_BYTES)
    if (
        2 * size_bytes >= n_partitions * _ROW_GROUP_BYTES
        or 2 * len(df.inputFiles()) > n_partitions
    ):
        return df
    return materialize(df.repartition(n_partitions))


def collect_stop_words(words: DataFrame) -> frozenset[str]:
    """Collect the ``word`` column into a set. Stop word lists are small, static and inlined into expressions."""
    rows = words.select("word").dropna().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list may hold at most {MAX_STOP_WORDS} words")
    return frozenset(row.word for row in rows)


def load_english_stop_words() -> frozenset[str]:
    """Load Spark's default English stop words. Requires an active SparkSession."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def read_stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Read the ``stop_words`` table from ``data_dir`` into a set."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))
