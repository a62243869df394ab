"""Test that histogram sort balances shards by byte size, assigns contiguous slots and uses no Python UDFs."""

import random
import re
import zlib
from collections import defaultdict

import pytest

from shelfrank.llm import queries
from shelfrank.llm.sharding import find_splitters, shard_documents
from tests.comparison import data_dir
from tests.llm.samples import create_corpus_df, collect_by_doc_id, read_sample_corpus


def _get_shard_sizes(rows):
    slots, sizes = defaultdict(list), defaultdict(int)
    for size, shard, slot in rows:
        slots[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_splitters_are_optimal_with_zero_tolerance(spark):
    rng = random.Random(0)
    keys = [rng.randrange(1 << 60) for _ in range(200)] + [
        rng.randrange(300) for _ in range(400)
    ]
    rows = [(key, rng.randrange(1, 100)) for key in keys]
    prefix_sums = {
        key: sum(size for other_key, size in rows if other_key < key)
        for key in [*keys, 1 << 60]
    }
    for shard, splitter in enumerate(
        find_splitters(spark.createDataFrame(rows, "key long, size long"), 7, 0), 1
    ):
        target, actual = prefix_sums[1 << 60] * shard / 7, sum(
            size for key, size in rows if key < splitter
        )
        assert abs(actual - target) == min(
            abs(size - target) for size in prefix_sums.values()
        )


def test_shard_sizes_stay_within_tolerance_with_duplicate_texts(spark):
    corpus = {
        doc_id: "same" if doc_id % 3 == 0 else "é" * (doc_id % 20)
        for doc_id in range(30_000)
    } | {-1: None}
    assignments = collect_by_doc_id(
        shard_documents(create_corpus_df(spark, corpus), 10, tolerance=0.002),
        "size",
        "shard",
        "slot",
    )
    sizes = _get_shard_sizes(assignments.values())
    assert sorted(sizes) == list(range(10)) and assignments[-1][0] == 8
    assert all(
        size == pytest.approx(sum(sizes.values()) / 10, rel=0.004)
        for size in sizes.values()
    )
    assert (
        collect_by_doc_id(
            shard_documents(create_corpus_df(spark, corpus, 7), 10, tolerance=0.002),
            "size",
            "shard",
            "slot",
        )
        == assignments
    )


@pytest.mark.parametrize("n_shards", [1, 24])
def test_small_skewed_corpus_allows_empty_shards(spark, n_shards):
    assignments = collect_by_doc_id(
        shard_documents(
            create_corpus_df(spark, {1: "x" * 10**6, 2: "", 3: "y"}), n_shards
        ),
        "size",
        "shard",
        "slot",
    )
    assert len(assignments) == 3 and set(_get_shard_sizes(assignments.values())) <= set(
        range(n_shards)
    )


def test_composite_key_preserves_repeats_across_epochs(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", 0), (1, "a", 1), (1, "a", 1)], "doc_id long, text string, epoch int"
    )
    assert sorted(
        row.epoch
        for row in shard_documents(docs_df, 2, identity=["doc_id", "epoch"]).collect()
    ) == [0, 1]


def test_job_preserves_all_texts_without_python_udfs(spark):
    shards_df = queries.balanced_shards(spark, data_dir("sf0.1"))
    assert not re.search(
        "Python|Pandas|Arrow", shards_df._jdf.queryExecution().executedPlan().toString()
    )
    texts = {
        doc_id: text.encode() for doc_id, text in read_sample_corpus("sf0.1").items()
    }
    assert collect_by_doc_id(shards_df, "size", "text_crc32") == {
        i: (len(text) + 8, zlib.crc32(text)) for i, text in texts.items()
    }
    sizes = _get_shard_sizes(
        collect_by_doc_id(shards_df, "size", "shard", "slot").values()
    ).values()
    assert len(sizes) == 24
    assert all(
        abs(size - sum(sizes) / 24) <= max(map(len, texts.values())) + 8
        for size in sizes
    )
