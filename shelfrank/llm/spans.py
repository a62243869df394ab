"""Utilities for document spans, represented as rows of ``doc_id``, ``start`` and an exclusive ``end``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.arrays import span_coverage_mask
from shelfrank.operators.partitioning import broadcast_if_small
from shelfrank.workspace import materialize

SPAN_SCHEMA = "doc_id long, start long, end long"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, returning one sorted ``spans`` array per document that has any."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window))
    merged = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately instead of at garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting at creation, so create a new one with select("*").
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's merged ``spans`` to ``texts``, using an empty array if it has none.

    Computing spans can shuffle several times the corpus size. Those shuffle files are released before the join
    shuffles any text.
    """
    joined = texts.join(
        broadcast_if_small(_materialize_and_release(merge_spans(spans))),
        "doc_id",
        "left",
    )
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def batch_span_mask(spans: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of batch positions inside a span. Document ``i`` has ``spans[i]`` and starts at ``bounds[i]``."""
    base_offsets = np.repeat(bounds[:-1], pc.list_value_length(spans).to_numpy())
    starts, ends = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    return span_coverage_mask(bounds[-1], starts, ends)
