"""Test that operators scale: they split skewed groups, avoid shuffling text and tolerate executor loss."""

import re
import time
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.corpus import deduplicate_documents
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.grouping import prefix_scan, with_group_minimum
from shelfrank.llm.line_crf import LineModel
from shelfrank.llm.mixing import mix_sources, select_mixed_documents
from shelfrank.llm.quality import FEATURES, score_quality, filter_by_quality
from shelfrank.llm.queries import train_line_model
from shelfrank.llm.sharding import shard_documents
from shelfrank.llm.spans import merge_spans
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.sources.tables import read_table
from tests.comparison import data_dir
from tests.llm.samples import collect_by_doc_id


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def _max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _count_text_shuffles(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    return sum(
        bool(re.search(r"\b(text|row)#", columns)) for columns in exchange_inputs
    )


def _get_shuffle_file_sizes(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for file in (
        file
        for local_dir in disk_manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle_*")
    ):
        with suppress(FileNotFoundError):
            sizes[file.name] = file.stat().st_size
    return sizes


def test_prefix_scan_splits_skewed_group_across_partitions(
    spark, as_if_huge, unmerged_partitions
):
    df = spark.range(4_000).selectExpr(
        "id", "string(id DIV 4000) AS source", "id DIV 50 AS segment"
    )
    result_df = prefix_scan(
        df,
        ["source"],
        "segment",
        ["id"],
        {"total": F.col("id")},
        {"top": F.expr("id % 70")},
    )
    actual = sorted(result_df.select("id", "total", "top").collect())
    assert actual == [
        (n, n * (n - 1) // 2, min(max(n - 1, 0), 69)) for n in range(4_000)
    ]
    assert _max_partition_fraction(result_df) < 0.4


def test_group_minimum_splits_skewed_group_across_partitions(
    spark, as_if_huge, unmerged_partitions
):
    df = spark.range(7, 4_000).selectExpr("id", "id DIV 4000 AS hub")
    result_df = with_group_minimum(df, "hub", "id", "least")
    assert result_df.groupBy("least").count().collect() == [(7, 3_993)]
    assert _max_partition_fraction(result_df) < 0.6


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [
        (1, 0, 10),
        (1, 2, 3),
        (1, 2, 3),
        (1, 5, 12),
        (1, 12, 13),
        (1, 14, 15),
        (2, 0, 1),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "doc_id long, start long, end long")
    )
    assert sorted(merged_df.collect()) == [(1, [(0, 13), (14, 15)]), (2, [(0, 1)])]


def test_text_is_shuffled_once_and_only_by_sharding(spark, as_if_huge, capsys):
    docs, benchmark = (
        read_table(spark, data_dir("sf0.001"), name)
        for name in ("documents", "benchmark")
    )
    scored_dfs = score_quality(
        docs, LineModel((0.0,) * len(FEATURES), 0.0)
    ), find_contamination(docs, benchmark)
    assert [
        _count_text_shuffles(df, capsys) for df in (*scored_dfs, mix_sources(docs))
    ] == [0, 0, 0]
    assert _count_text_shuffles(shard_documents(docs, 24), capsys) == 1


def test_quality_filtering_does_not_shuffle_text(spark, as_if_huge, capsys):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    model = train_line_model(spark, data_dir("sf0.01"))
    filtered_df = filter_by_quality(docs, model)
    rows = collect_by_doc_id(docs)
    assert _count_text_shuffles(filtered_df, capsys) == 0
    assert (
        collect_by_doc_id(filtered_df)
        == {
            doc_id: rows[doc_id]
            for doc_id in collect_by_doc_id(score_quality(docs, model).filter("kept"))
        }
        != rows
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"weights": {"": 5, "b": 1}, "n_slots": 400, "block_bytes": 512, "seed": 3}],
)
def test_mixing_returns_selected_rows_without_shuffling_text(
    spark, as_if_huge, capsys, options
):
    source = F.expr(
        "element_at(array(null, 'a', 'b', 'b', 'b', 'b'), int(doc_id % 6) + 1)"
    )
    docs = read_table(spark, data_dir("sf0.001"), "documents").withColumn(
        "source", source
    )
    mixed_df = select_mixed_documents(docs, **options)
    rows = collect_by_doc_id(docs)
    selected = collect_by_doc_id(
        mix_sources(docs, **options).filter("selected AND epoch = 0")
    )
    assert _count_text_shuffles(mixed_df, capsys) == 0
    assert (
        selected
        and collect_by_doc_id(mixed_df)
        == {doc_id: rows[doc_id] for doc_id in selected}
        != rows
    )


def test_deduplicating_few_ids_does_not_shuffle_text(spark, capsys):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    deduplicated_df = deduplicate_documents(
        docs.union(docs.filter("doc_id < 3").withColumn("text", F.lit("")))
    )
    assert _count_text_shuffles(deduplicated_df, capsys) == 0
    assert collect_by_doc_id(deduplicated_df) == collect_by_doc_id(docs)


def test_deduplicates_when_duplicate_ids_exceed_broadcast_limit(spark, as_if_huge):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    assert collect_by_doc_id(
        deduplicate_documents(
            docs.union(docs).union(docs.withColumn("text", F.lit("")))
        )
    ) == collect_by_doc_id(docs)


def test_passage_dedup_cleans_up_shuffle_files(spark, as_if_huge):
    existing_files = _get_shuffle_file_sizes(spark)
    remove_repeated_passages(read_table(spark, data_dir("sf0.001"), "documents"))
    # Poll because Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while (
        sum(
            size
            for name, size in _get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
        > 50_000
    ):
        assert time.monotonic() < deadline


def test_result_is_unchanged_after_losing_all_shuffle_output(spark, as_if_huge):
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir("sf0.001"), "documents")
    )
    expected = collect_by_doc_id(deduplicated_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_by_doc_id(deduplicated_df) == expected
