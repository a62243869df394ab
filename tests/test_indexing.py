"""Tests for ingesting gzipped listing files into stores and indexes through the Python API and the CLI."""

import json

import pytest

from shelfrank import cli
from shelfrank.indexes.vectors import VectorStore
from shelfrank.models.lexical import HashingEncoder
from shelfrank.operators.profiling import line_counts
from shelfrank.operators.typed_keys import typed_values
from shelfrank.plans import indexing, search
from shelfrank.schema import UPDATE_MESSAGE_SCHEMA
from shelfrank.sources.listing_files import REJECTED_LINES, parse_lines, read_lines
from shelfrank.sources.store import Store
from tests.comparison import data_dir
from tests.samples import (
    STOP_WORDS,
    listing,
    message,
    create_query_df,
    table,
    localized_values,
    collect_sorted_tuples,
    write_gzipped_jsonl,
)

# Synthetic invalid lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "": "blank",
    '{"item_id": "B6"}],"x":[1': "not_a_json_object",
    '{"item_id": "B7", "brand": [': "not_a_json_object",
    '{"item_id": "B8", "brand": "Acme"}': "wrong_schema",
    '{"item_id": "B9", "brand": ["Acme"]}': "wrong_schema",
}


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "delivery 1+"
    write_gzipped_jsonl(
        source_dir / "listings_0.json.gz",
        [listing("B1", "Pine Table"), listing("B2", "Stool"), *BAD_LINES],
    )
    write_gzipped_jsonl(
        source_dir / "listings_1.json.gz",
        [
            listing("B1", "Elm Table"),
            listing("B1", "Oak Table", country="DE", box={"width": 2}),
            listing("B2", "Bar Stool", brand=None),
            listing("B3", "?", bullet_point=localized_values("!")),
            listing(None, "Orphan"),
        ],
    )
    write_gzipped_jsonl(source_dir / "backfill_0.json.gz", [listing("B4", "Lamp")])
    return str(source_dir)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def encode(text):
    return HashingEncoder().encode([text])[0].tolist()


def test_invalid_lines_are_quarantined(spark, source, target):
    listings_df = indexing.scan_listings(spark, f"{source}/listings_*.json.gz", target)
    assert [
        item_id for (item_id,) in collect_sorted_tuples(listings_df, "item_id")
    ] == ["B1", "B1", "B1", "B2", "B2", "B3", None]
    rejected_df = Store(spark, target).snapshot().read(REJECTED_LINES)
    assert collect_sorted_tuples(rejected_df) == [
        ("listings_0.json.gz", line, reason) for line, reason in BAD_LINES.items()
    ]


def test_line_counts_reconcile_with_source_files(spark, source):
    assert collect_sorted_tuples(
        line_counts(parse_lines(read_lines(spark, source)))
    ) == [
        ("backfill_0.json.gz", 1, 0, 0, 1, 1),
        ("listings_0.json.gz", 7, 5, 0, 2, 1),
        ("listings_1.json.gz", 5, 1, 1, 3, 2),
    ]


def test_both_indexes_contain_latest_complete_listing(spark, source, target):
    assert indexing.build_indexes(spark, source, target) == indexing.LoadReport(
        rejected=6, prepared=6, indexed=4
    )
    contents_df = indexing.Indexes(spark, target).contents()
    assert collect_sorted_tuples(
        contents_df, "ordinal", "item_id", "item_name", "n_terms", "embedding"
    ) == [
        (1, "B4", "Lamp", 6, encode("Lamp Solid")),
        (2, "B2", "Stool", 6, encode("Stool Solid")),
        (3, "B1", "Oak Table", 7, encode("Oak Table Solid")),
        (4, "B3", "?", 4, None),
    ]
    with pytest.raises(FileExistsError):
        indexing.build_indexes(spark, source, target)

    assert (
        indexing.build_indexes(spark, source, target, replace=True, limit=2).indexed
        == 2
    )
    indexes = indexing.Indexes(spark, target)
    assert (
        collect_sorted_tuples(indexes.text.read(), "item_id")
        == collect_sorted_tuples(indexes.vectors.records(), "item_id")
        == [("B2",), ("B4",)]
    )


def test_card_index_accepts_incomplete_listings_with_a_name(spark, source, target):
    assert indexing.build_card_index(spark, source, target) == 4
    stool_df = VectorStore(spark, target).records("ns1").filter("item_id = 'B2'")
    card_text = "Product Name: Bar Stool\n- bullet points: Solid"
    assert collect_sorted_tuples(stool_df, "metadata.item_name", "embedding") == [
        ("Bar Stool", encode(card_text))
    ]


def test_batch_index_preserves_unknown_keys_and_is_idempotent(spark, source, target):
    for _ in range(2):
        store = indexing.batch_index(
            spark, f"{source}/listings_*.json.gz", target, STOP_WORDS
        )
        assert collect_sorted_tuples(
            store.read(), "item_id", "item_name", "preprocessed_keywords", "other_keys"
        ) == [
            ("B1", "Oak Table", "furniture", {"country": "DE", "box": '{"width":2}'}),
            ("B2", "Bar Stool", "furniture", {}),
            ("B3", "?", "furniture", {}),
        ]


def test_quarantine_retains_lines_from_previous_loads(spark, source, target, tmp_path):
    write_gzipped_jsonl(tmp_path / "later" / "listings_2.json.gz", ["made-up junk"])
    for source_dir in (source, tmp_path / "later", source):
        indexing.scan_listings(spark, str(source_dir), target)
    rejected_lines = collect_sorted_tuples(
        Store(spark, target).snapshot().read(REJECTED_LINES), "json_line"
    )
    assert rejected_lines == sorted((line,) for line in [*BAD_LINES, "made-up junk"])


def test_build_checkpoints_text_columns_once_after_flattening(
    spark, source, target, monkeypatch
):
    schemas = []
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: schemas.append(df.dtypes) or original_checkpoint(df),
    )
    indexing.build_indexes(spark, source, target)
    assert [
        data_type
        for schema in schemas
        for name, data_type in schema
        if name == "item_name"
    ] == ["string"]


def test_empty_input_builds_empty_indexes(spark, tmp_path, target):
    write_gzipped_jsonl(tmp_path / "empty" / "listings_0.json.gz", [])
    assert indexing.build_indexes(
        spark, str(tmp_path / "empty"), target, recall=0.9
    ) == indexing.LoadReport(0, 0, 0)


def test_infers_column_types_for_extra_keys(spark, tmp_path, target):
    def make_json_line(item_id, extra_fields):
        return json.dumps(listing(item_id, "Table"))[:-1] + f", {extra_fields}}}"

    lines = [
        make_json_line(
            "B1",
            '"n": 1, "size": 2, "mixed": 1.50, "N": true, "box": {"a/b": [1, null, 2], "A/B": "x"}, "e": {}',
        ),
        make_json_line(
            "B2",
            '"n": null, "size": 1e0, "mixed": [1.0, {"k": "é"}], "big": 9223372036854775808, "position": 7',
        ),
        make_json_line(
            "B3",
            '"blank": 5, "rows": [[{"w": 1}], [], [{"w": 2.5}]], "": "x", "commit": false, "none": null',
        ),
        '{"item_id": "unnamed", "blank": ""}',
        '{"n": "a rejected line, made up for this test, has no say"}',
    ]
    write_gzipped_jsonl(tmp_path / "typed" / "listings_0.json.gz", lines)
    stored_df = indexing.load_typed_listings(
        spark, str(tmp_path / "typed"), target
    ).read()
    assert {("size", "double"), ("rows", "array<array<struct<w:double>>>")} <= set(
        stored_df.dtypes
    )
    assert collect_sorted_tuples(typed_values(stored_df)) == [
        ("B1", "/N", "boolean", None, None, True),
        ("B1", "/box/A~1B", "string", "x", None, None),
        ("B1", "/box/a~1b/0", "bigint", None, 1.0, None),
        ("B1", "/box/a~1b/2", "bigint", None, 2.0, None),
        ("B1", "/mixed", "string", "1.50", None, None),
        ("B1", "/n", "bigint", None, 1.0, None),
        ("B1", "/size", "double", None, 2.0, None),
        ("B2", "/big", "double", None, 2.0**63, None),
        ("B2", "/mixed", "string", '[1.0,{"k":"é"}]', None, None),
        ("B2", "/position", "bigint", None, 7.0, None),
        ("B2", "/size", "double", None, 1.0, None),
        ("B3", "/", "string", "x", None, None),
        ("B3", "/blank", "string", "5", None, None),
        ("B3", "/commit", "boolean", None, None, False),
        ("B3", "/rows/0/0/w", "double", None, 1.0, None),
        ("B3", "/rows/2/0/w", "double", None, 2.5, None),
    ]


def test_listings_without_extra_keys_have_no_typed_values(spark, source, target):
    stored_df = indexing.load_typed_listings(
        spark, f"{source}/backfill_*", target
    ).read()
    assert (
        stored_df.count() == 1 and collect_sorted_tuples(typed_values(stored_df)) == []
    )


def test_index_and_search_end_to_end(spark, source, target):
    hits_df = search.index_and_search(
        source, target, create_query_df(spark, ["oak table", "?", None])
    )
    assert collect_sorted_tuples(
        hits_df, "query_id", "rank", "item_id", "score", "vector_rank", "text_rank"
    ) == [
        (0, 1, "B1", 1.0, 1, 1),
        (0, 2, "B2", 0.0, 2, None),
        (0, 3, "B4", 0.0, 3, None),
    ]


def test_cli_builds_updates_and_searches_indexes(
    spark, source, target, tmp_path, capsys
):
    cli.main(["build-indexes", source, target])
    assert "indexed 4" in capsys.readouterr().out

    topic_dir = str(tmp_path / "topic")
    checkpoint_dir = str(tmp_path / "progress")
    table(
        spark,
        [message(1, {"ASIN": "B4", "product_description": "brass"})],
        UPDATE_MESSAGE_SCHEMA,
    ).write.parquet(topic_dir)
    cli.main(
        [
            "follow-updates",
            f"{target}/text",
            checkpoint_dir,
            "--folder",
            topic_dir,
            "--vectors",
            f"{target}/vectors",
        ]
    )
    cli.main(["compact", f"{target}/text"])

    for method in (
        "products",
        "text",
        "query-string",
        "vector",
        "rrf",
        "interleave",
        "rerank",
    ):
        output_dir = str(tmp_path / method)
        cli.main(
            [
                "search",
                target,
                "--query",
                "brass",
                "--method",
                method,
                "--output",
                output_dir,
            ]
        )
        assert collect_sorted_tuples(spark.read.parquet(output_dir), "rank", "item_id")[
            0
        ] == (1, "B4")


def test_cli_runs_predefined_jobs(spark, capsys):
    cli.main(["job", "text.field_stats", data_dir("sf0.001")])
    assert "product_description" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["job", "text.nothing", data_dir("sf0.001")])
