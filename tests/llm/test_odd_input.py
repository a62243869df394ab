"""Test that every operator handles null ids, duplicate ids, column name conflicts and empty input as documented."""

import random

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_duplicates import group_near_duplicates
from shelfrank.llm.quality import fit_line_model, score_quality
from shelfrank.llm.secret_scan import (
    fit_secret_model,
    extract_pattern_credentials,
    scan_secrets,
)
from shelfrank.llm.sequence_files import read_documents, write_sequences
from shelfrank.llm.sharding import shard_documents
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from shelfrank.workspace import new_work_path
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, collect_by_doc_id, random_text

SCHEMA = "doc_id long, text string, source string"
TEXT = random_text(random.Random(0), 40)
CLEAN_ROWS = [
    (1, TEXT, "a"),
    (2, TEXT, None),
    (3, None, "a"),
    (4, "", "b"),
    (5, "zebra", "b"),
]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    CLEAN_ROWS[2],
    (5, "ant", "a"),
    (5, None, "a"),
    (None, TEXT, "a"),
    (None, None, None),
]


def _round_trip_sequences(docs):
    output_dir = new_work_path(docs.sparkSession, "sequences")
    write_sequences(docs, output_dir, end_id=0)
    return read_documents(docs.sparkSession, output_dir)


def _run_quality(docs):
    labels = docs.sparkSession.createDataFrame(
        [(1, 1), (5, 0)], "doc_id long, quality int"
    )
    return score_quality(docs, fit_line_model(docs, labels))


def _run_decontamination(docs):
    benchmark = docs.sparkSession.createDataFrame(
        [(1, "zebra"), (2, TEXT)], "item_id int, text string"
    )
    return find_contamination(docs, benchmark)


OPERATORS = {
    "quality": _run_quality,
    "sequences": _round_trip_sequences,
    "decontamination": _run_decontamination,
    "mixing": mix_sources,
    "near_duplicates": group_near_duplicates,
    "secrets": lambda df: scan_secrets(
        df, fit_secret_model(extract_pattern_credentials(df), df)
    ),
    "passages": remove_repeated_passages,
    "sharding": lambda df: shard_documents(df, 3).select(
        "doc_id", "text", "source", "size", "shard", "slot"
    ),
    "bytes": remove_repeated_bytes,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_dirty_rows_and_conflicting_columns_do_not_affect_results(spark, name):
    dirty_df = spark.createDataFrame(DIRTY_ROWS, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )
    dirty_df = dirty_df.withColumn("extras", F.create_map(F.lit("key"), F.lit(1)))
    expected = collect_by_doc_id(
        OPERATORS[name](spark.createDataFrame(CLEAN_ROWS, SCHEMA))
    )
    assert sorted(expected) == [1, 2, 3, 4, 5]
    assert collect_by_doc_id(OPERATORS[name](dirty_df)) == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert collect_by_doc_id(OPERATORS[name](spark.createDataFrame([], SCHEMA))) == {}
