"""Joins and rankings return the same rows with and without skew handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.partitioning import (
    BROADCAST_BYTES_SETTING,
    SkewAwareGrouping,
    join_large_table,
    fits_broadcast,
    skew_aware_join,
    add_row_numbers,
)
from shelfrank.operators.ranking import latest_per_key, top_k, top_k_with_total
from tests.samples import table, collect_sorted_tuples

SKEWED_ROWS = [
    ("hot" if number % 3 else ["cold", None, "stray"][number % 9 // 3], number)
    for number in range(90)
]
LOOKUP_ROWS = [("hot", "x"), ("hot", "y"), ("cold", "z"), ("unused", "w"), (None, "n")]
EXPECTED_JOIN_ROWS = sorted(
    (key, number, name)
    for key, number in SKEWED_ROWS
    for lookup_key, name in LOOKUP_ROWS
    if key and key == lookup_key
)


@pytest.fixture
def rows(spark):
    return table(spark, SKEWED_ROWS, "key string, number int")


@pytest.fixture
def names(spark):
    return table(spark, LOOKUP_ROWS, "key string, name string")


def test_skew_aware_join_matches_standard_join(rows, names, any_size):
    unmatched = [
        (key, number, None) for key, number in SKEWED_ROWS if key in (None, "stray")
    ]
    assert (
        collect_sorted_tuples(skew_aware_join(rows, names, ["key"]))
        == EXPECTED_JOIN_ROWS
    )
    assert Counter(
        collect_sorted_tuples(skew_aware_join(rows, names, ["key"], "left"))
    ) == Counter(EXPECTED_JOIN_ROWS + unmatched)
    assert skew_aware_join(rows, names, ["key"], "left_semi").count() == len(
        SKEWED_ROWS
    ) - len(unmatched)
    assert skew_aware_join(rows, names, ["key"], "left_anti").count() == len(unmatched)


def test_join_large_table_matches_standard_join(rows, names, any_size):
    def assert_prefiltered(filtered_df):
        assert collect_sorted_tuples(filtered_df) == sorted(LOOKUP_ROWS[:3])
        return filtered_df

    assert (
        collect_sorted_tuples(join_large_table(rows, names, ["key"]))
        == collect_sorted_tuples(
            join_large_table(rows, names, ["key"], assert_prefiltered)
        )
        == EXPECTED_JOIN_ROWS
    )


def test_skewed_key_is_joined_across_multiple_partitions(
    spark, rows, names, as_if_huge
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        key_partitions = collect_sorted_tuples(
            skew_aware_join(rows, names, ["key"], "left").select(
                "key", F.spark_partition_id()
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for skewed_key in ("hot", None):
        assert (
            len(
                {
                    partition_id
                    for key, partition_id in key_partitions
                    if key == skewed_key
                }
            )
            > 1
        )


def test_broadcast_size_is_measured_in_bytes(spark):
    large_row_df = table(
        spark, [("x" * 2000, [1.0] * 100)], "text string, vector array<float>"
    )
    spark.conf.set(BROADCAST_BYTES_SETTING, "1000")
    try:
        assert fits_broadcast(large_row_df.select("vector"))
        assert not fits_broadcast(large_row_df)
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)


def test_row_numbers_are_consecutive(rows):
    numbered_df = add_row_numbers(rows, [F.desc("number")], "ordinal")
    assert collect_sorted_tuples(numbered_df, "ordinal", "number") == [
        (i + 1, 89 - i) for i in range(90)
    ]
    assert add_row_numbers(rows.limit(0), ["number"], "ordinal").count() == 0


def test_skew_aware_grouping_ranks_and_counts_rows(rows, any_size):
    rows = rows.dropna()
    grouping = SkewAwareGrouping.measure(rows, "key")
    numbers_by_key = {
        key: sorted(number for row_key, number in SKEWED_ROWS if row_key == key)
        for key in ("cold", "hot", "stray")
    }
    assert collect_sorted_tuples(
        grouping.count(grouping.rank(rows, ["number"], "rank"), "size"),
        "key",
        "number",
        "rank",
        "size",
    ) == [
        (key, number, rank, len(numbers))
        for key, numbers in numbers_by_key.items()
        for rank, number in enumerate(numbers, 1)
    ]


def test_ranking_compares_scores_to_six_decimals(spark):
    scores = [
        (1, "b", 0.5000004),
        (1, "a", 0.5),
        (1, "c", 0.500001),
        (1, "d", 0.1),
        (2, "a", -1.0),
    ]
    hits_df = table(spark, scores, "query_id int, item_id string, score double")
    assert collect_sorted_tuples(
        top_k_with_total(hits_df, ["query_id"], 3),
        "query_id",
        "rank",
        "item_id",
        "n_matches",
    ) == [
        (1, 1, "c", 4),
        (1, 2, "a", 4),
        (1, 3, "b", 4),
        (2, 1, "a", 1),
    ]


def test_top_k_supports_large_k(spark, as_if_huge):
    hits_df = spark.range(3000).selectExpr(
        "1 AS query_id", "id AS item_id", "id / 7 AS score"
    )
    ranked = collect_sorted_tuples(
        top_k(hits_df, ["query_id"], 1500), "rank", "item_id"
    )
    assert ranked == [(rank, 3000 - rank) for rank in range(1, 1501)]


def test_deduplication_keeps_latest_row_per_key(rows):
    assert collect_sorted_tuples(latest_per_key(rows, ["key"], ["number"])) == [
        ("cold", 81),
        ("hot", 89),
        ("stray", 87),
        (None, 84),
    ]
