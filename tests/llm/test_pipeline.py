"""Test the corpus pipeline stages individually and end to end."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.sources.tables import read_table
from tests.comparison import data_dir
from tests.llm import brute_force
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    read_sample_corpus,
    read_sample_table,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [1, 2, 5, 6]),
        ("near_duplicates", [1, 3, 4, 5, 6]),
        ("decontamination", [1, 2, 3, 4, 6]),
        ("mixing", [1, 2, 3, 4, 5, 6]),
        ("sharding", [1, 2, 3, 4, 5, 6]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, expected):
    rng = random.Random(0)
    input_dir = data_dir("sf0.01")
    stage = dict(corpus_pipeline.STAGES)[name]
    words = brute_force.split_words(read_sample_corpus("sf0.001")[0])
    text, long_text = (
        " ".join(rng.choices(words, k=n_words)) + "." for n_words in (80, 150_000)
    )
    item = max(
        (text for (text,) in read_sample_table("sf0.01", "benchmark", "text")), key=len
    )
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, None),
        (4, ""),
        (5, item),
        (6, long_text),
        (None, text),
    ]
    docs = spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))
    result_df = stage(spark, docs, input_dir)
    assert sorted(row.doc_id for row in result_df.collect()) == expected
    assert name == "sharding" or result_df.columns == docs.columns
    assert stage(spark, spark.createDataFrame([], SCHEMA), input_dir).collect() == []


def test_mixing_downsamples_dominant_source(spark):
    rows = [
        (doc_id, "x" * 1_023, "en", "hot" if doc_id < 800 else f"s{doc_id % 4}", 1_023)
        for doc_id in range(960)
    ]
    mixed_df = corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "")
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert counts == {"hot": 392, "s0": 40, "s1": 40, "s2": 40, "s3": 40}


def test_pipeline_output_is_filtered_deduplicated_and_decontaminated(spark):
    input_dir = data_dir("sf0.001")
    sharded_df = corpus_pipeline.run(spark, input_dir)
    assert sharded_df.columns == [
        *read_table(spark, input_dir, "documents").columns,
        "size",
        "shard",
        "slot",
    ]
    output_corpus = {row.doc_id: row.text for row in sharded_df.collect()}
    assert (
        output_corpus.items() < read_sample_corpus("sf0.001").items()
        and len(output_corpus) > 100
    )
    assert not any(
        failed
        for *_, failed in brute_force.compute_base_quality(output_corpus).values()
    )
    assert all(
        is_canonical
        for *_, is_canonical in brute_force.near_duplicates(output_corpus, 5).values()
    )
    overlap = brute_force.compute_contamination(
        output_corpus, read_sample_table("sf0.001", "benchmark", "item_id", "text")
    )
    assert not any(contaminated for _, _, contaminated, _ in overlap.values())
