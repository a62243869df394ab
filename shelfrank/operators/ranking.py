"""Hit ordering and top-k selection.

Hits are ranked by rounded score with ``item_id`` as the tiebreaker, so results don't depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.partitioning import SkewAwareGrouping
from shelfrank.schema import SCORE_DECIMALS
from shelfrank.workspace import materialize


def hit_sort_order(
    score_col: str = "score", decimals: int = SCORE_DECIMALS
) -> list[Column]:
    """Return the sort expressions for hits: rounded score descending, then ``item_id`` ascending."""
    return [F.rint(F.col(score_col) * 10.0**decimals).desc(), F.col("item_id").asc()]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group according to ``order_by``, with a ``rank`` column.

    Spark's window group limit keeps ``k`` rows per group in each task before the shuffle, so skewed groups are
    safe. That optimization only applies up to a threshold; larger ``k`` values use a distributed sort.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    grouping = (
        SkewAwareGrouping.small(*group_cols)
        if k <= threshold
        else SkewAwareGrouping.measure(df, *group_cols)
    )
    return grouping.rank(df, order_by, "rank").filter(F.col("rank") <= k)


def top_k(hits: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` hits per group, with a ``rank`` column."""
    return top_k_per_group(hits, group_cols, hit_sort_order(), k)


def top_k_with_total(hits: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the IDs, ranks and scores from :func:`top_k`, plus each group's total hit count as ``n_matches``."""
    hits = materialize(hits.select(*group_cols, "item_id", "score"))
    totals = hits.groupBy(*group_cols).agg(F.count("*").alias("n_matches"))
    return (
        top_k(hits, group_cols, k)
        .join(totals, list(group_cols))
        .select(*group_cols, "item_id", "rank", "score", "n_matches")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to the ``order_by`` columns."""
    latest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(column) for column in order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )
