"""Tests for streaming jobs under restarts, failures, late data and replays."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.indexes.documents import DOCUMENTS, DocumentStore
from shelfrank.indexes.text import TextIndexStore
from shelfrank.indexes.vectors import REJECTED_WRITES, VectorStore
from shelfrank.models.lexical import HashingEncoder
from shelfrank.operators import updates
from shelfrank.operators.catalog import with_preprocessed_text
from shelfrank.operators.inference import encoder_name
from shelfrank.operators.text_index import TextScan
from shelfrank.plans.indexing import index_vectors
from shelfrank.plans.request_log import SEARCH_RESULTS
from shelfrank.plans.search import compare_hits
from shelfrank.schema import (
    PREPROCESSED_FIELDS,
    SEARCH_REQUEST,
    UPDATABLE_FIELDS,
    UPDATE_MESSAGE_SCHEMA,
    VECTOR_WRITE_SCHEMA,
)
from shelfrank.sources import filesystem
from shelfrank.sources.store import Store
from shelfrank.sources.topics import to_update_messages, read_parquet_stream
from shelfrank.streaming import (
    batches,
    messages,
    products,
    requests,
    subscription,
    vectors,
)
from tests.comparison import assert_same_rows
from tests.samples import (
    FURNITURE_PRODUCTS,
    PRODUCT_SCHEMA,
    START_TIME,
    STOP_WORDS,
    listing,
    message,
    create_query_df,
    table,
    collect_sorted_tuples,
    write_gzipped_jsonl,
)

# The malformed payloads below are synthetic test data.
EARLY_MESSAGES = [
    message(
        0, {"ASIN": "B1", "item_keywords": "old", "product_description": "the oak desk"}
    ),
    message(2, {"ASIN": "B1", "item_keywords": "desk", "product_description": None}),
    message(3, {"ASIN": "b1", "item_keywords": "ghost"}),
    message(4, b'{"ASIN": "B1", "item_keywords": "cut'),
]
LATE_MESSAGES = [
    message(1, {"ASIN": "B1", "item_keywords": "overtaken"}),
    EARLY_MESSAGES[3],
    message(70, {"ASIN": "B2", "product_description": "a tall stool"}, minute=61),
    message(0, {"ASIN": "B3", "item_keywords": ""}, partition=1),
    message(71, {"ASIN": "B3", "item_keywords": "lower partition"}),
    message(72, {"item_keywords": "orphan"}),
    message(73, b'{"ASIN": "B1", "item_keywords": "\xff"}'),
    message(74, None),
]
EXPECTED_TEXTS = [
    ("B1", "desk", "the oak desk"),
    ("B2", "stool", "a tall stool"),
    ("B3", "", ""),
]
EXPECTED_REJECTIONS = [
    (3, "unknown_key"),
    (4, "malformed"),
    (72, "no_key"),
    (73, "malformed"),
    (74, "malformed"),
]


class FileBackedTopic:
    """A topic backed by a Parquet directory, with one file per micro-batch."""

    def __init__(self, spark, folder, schema=UPDATE_MESSAGE_SCHEMA):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_parquet_stream(spark, self.folder, schema, files_per_batch=1)
        self.progress = f"{folder}-progress"

    def send(self, *micro_batches):
        for rows in micro_batches:
            table(self.spark, rows, self.schema).coalesce(1).write.parquet(
                self.folder, mode="append"
            )

    def run_with_stops(self, start_query, *micro_batches):
        """Restart the streaming query after sending each micro-batch, and wait for it to terminate."""
        for rows in micro_batches:
            self.send(rows)
            start_query().awaitTermination()


@pytest.fixture
def topic(spark, tmp_path):
    return FileBackedTopic(spark, tmp_path / "topic")


@pytest.fixture
def furniture(spark):
    return table(spark, FURNITURE_PRODUCTS, PRODUCT_SCHEMA)


@pytest.fixture
def store(spark, furniture, tmp_path):
    document_store = DocumentStore(spark, str(tmp_path / "store"))
    document_store.create(furniture)
    return document_store


def texts(store):
    return collect_sorted_tuples(store.read(), "item_id", *UPDATABLE_FIELDS)


def rejected(store):
    return collect_sorted_tuples(
        store.snapshot().read(products.REJECTED_MESSAGES), "msg_offset", "reason"
    )


def test_updates_apply_in_offset_order_across_restarts(
    topic, furniture, store, any_size
):
    store.create(with_preprocessed_text(furniture, STOP_WORDS), replace=True)
    topic.run_with_stops(
        lambda: products.follow_updates(
            topic.stream, store, topic.progress, STOP_WORDS
        ),
        EARLY_MESSAGES,
        LATE_MESSAGES,
    )
    assert texts(store) == EXPECTED_TEXTS
    preprocessed = collect_sorted_tuples(store.read(), *PREPROCESSED_FIELDS.values())
    assert preprocessed == [("", ""), ("desk", "oak desk"), ("stool", "tall stool")]
    assert rejected(store) == EXPECTED_REJECTIONS
    assert store.snapshot().commit_no == 4


@pytest.mark.parametrize(
    "is_committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_batch_is_recovered_on_restart(
    spark, topic, furniture, tmp_path, monkeypatch, is_committed
):
    index = TextIndexStore(spark, str(tmp_path / "index"))
    original_publish = filesystem.publish
    index.create(furniture)
    initial_index = index.open()
    topic.send(LATE_MESSAGES, EARLY_MESSAGES)

    def inject_failure(*args):
        if is_committed:
            original_publish(*args)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(filesystem, "publish", inject_failure)
        products.follow_updates(topic.stream, index, topic.progress).awaitTermination()
    assert index.read().count() == len(FURNITURE_PRODUCTS)

    products.follow_updates(topic.stream, index, topic.progress).awaitTermination()
    updated_index = index.open()
    rebuilt_index = TextScan(index.read())
    assert texts(index) == EXPECTED_TEXTS
    assert rejected(index) == EXPECTED_REJECTIONS
    assert_same_rows(updated_index.statistics(), rebuilt_index.statistics())
    assert_same_rows(
        updated_index.postings(),
        rebuilt_index.postings().select(*updated_index.postings().columns),
    )
    changes_df = compare_hits(
        initial_index, updated_index, create_query_df(spark, ["dining", "tall"])
    )
    assert collect_sorted_tuples(
        changes_df, "item_id", "rank_before", "rank_after"
    ) == [("B1", 1, None), ("B2", None, 1)]


def test_out_of_order_batches_match_compacted_log(spark, store):
    rng = random.Random(0)
    values = [None, None, "", "oak", "pine", "elm"]

    def generate_payload():
        item_id = rng.choice(["B1", "B1", "B2", "B9"])
        return {
            "ASIN": item_id,
            **{field: rng.choice(values) for field in UPDATABLE_FIELDS},
        }

    payloads = {
        (partition, offset): generate_payload()
        for partition in range(3)
        for offset in range(15)
    }
    expected = {product[0]: [product[3], product[5]] for product in FURNITURE_PRODUCTS}
    for payload in payloads.values():
        for i, field in enumerate(UPDATABLE_FIELDS):
            if payload["ASIN"] in expected and payload[field] is not None:
                expected[payload["ASIN"]][i] = payload[field]
    expected = [(item_id, *fields) for item_id, fields in expected.items()]

    log = [
        message(offset, payload, partition)
        for (partition, offset), payload in payloads.items()
    ] * 2
    rng.shuffle(log)
    patched_df = updates.apply_patches(
        store.read(), updates.compact_log(table(spark, log, UPDATE_MESSAGE_SCHEMA))
    )
    assert (
        collect_sorted_tuples(patched_df, "item_id", *UPDATABLE_FIELDS) == expected[:2]
    )
    for batch in (log[:10], [], log[10:50], log[50:]):
        products.apply_updates(table(spark, batch, UPDATE_MESSAGE_SCHEMA), store)
    assert texts(store) == expected


def test_json_injection_payloads_are_rejected(spark, store):
    # Synthetic payloads for this test.
    payloads = [
        b'{"ASIN":"B1","item_keywords":"x"}],"x":[1',
        b'{"ASIN":"B1","item_keywords":"x"}],"closed":true} junk',
        b'{"ASIN":"B1"}],"rows":[{"ASIN":"B2","item_keywords":"y"}',
    ]
    initial_texts = texts(store)
    products.apply_updates(
        table(spark, map(message, range(3), payloads), UPDATE_MESSAGE_SCHEMA), store
    )
    assert texts(store) == initial_texts
    assert rejected(store) == [(offset, "malformed") for offset in range(3)]


@pytest.fixture
def bytes_read(spark):
    """Yield a function returning the total bytes read from files. Vectored reads are disabled because they are not counted."""
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    yield lambda: statistics.get("file").getLong("bytesRead")
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_small_batch_avoids_full_scan_and_file_rewrites(
    spark, topic, tmp_path, bytes_read, monkeypatch, caplog
):
    long_text_expr = (
        "array_join(transform(sequence(1, 8), n -> sha2(concat(id, '-', n), 512)), ' ')"
    )
    columns = (
        "concat('P', id) AS item_id",
        "'old' AS item_keywords",
        f"{long_text_expr} AS product_description",
    )
    store = DocumentStore(spark, str(tmp_path / "large"))
    initial_snapshot = store.create(
        spark.range(40_000, numPartitions=80).selectExpr(*columns)
    )
    topic.send(
        [
            message(n, {"ASIN": f"P{n * 3_989}", "item_keywords": "new"})
            for n in range(10)
        ]
    )
    monkeypatch.setattr(batches, "MAX_FOLDERS", 1)

    bytes_before = bytes_read()
    products.follow_updates(topic.stream, store, topic.progress).awaitTermination()
    bytes_after = bytes_read()
    assert [keywords for _, keywords, _ in texts(store)].count("new") == 10
    assert bytes_after - bytes_before < (bytes_read() - bytes_after) / 4
    assert (
        store.snapshot().tables[DOCUMENTS.name]["folders"][:1]
        == initial_snapshot.tables[DOCUMENTS.name]["folders"]
    )
    assert "compact it" in caplog.text


def test_restart_skips_initial_load(spark, topic, tmp_path):
    write_gzipped_jsonl(
        tmp_path / "listings_0.json.gz",
        [listing("B1", "Table"), listing("B5", "Shelf")],
    )
    input_glob = str(tmp_path / "listings_*.json.gz")
    output_path = str(tmp_path / "loaded")
    topic.run_with_stops(
        lambda: products.index_and_stream_updates(
            input_glob, topic.stream, output_path, topic.progress, STOP_WORDS
        ),
        EARLY_MESSAGES,
        LATE_MESSAGES,
    )
    documents_df = (
        DocumentStore(spark, output_path)
        .read()
        .select("item_id", "preprocessed_keywords", updates.was_updated())
    )
    assert collect_sorted_tuples(documents_df) == [
        ("B1", "desk", True),
        ("B5", "furniture", False),
    ]


def test_subscription_skips_only_initial_backlog(spark, topic, store):
    def start_query():
        archive_df = spark.read.parquet(topic.folder)
        latest_timestamp = archive_df.selectExpr("max(sent_at)").first()[0]
        return subscription.stream_updates_from_offsets(
            topic.stream,
            subscription.get_offsets_for_timestamp(archive_df, latest_timestamp),
            store,
            topic.progress,
        )

    backlog = [
        message(1, {"ASIN": "B1", "item_keywords": "backlog"}, partition)
        for partition in (0, 1)
    ]
    first_message = message(2, {"ASIN": "B2", "item_keywords": "first"}, minute=10)
    downtime_messages = [
        message(3, {"ASIN": "B3", "item_keywords": "slow clock"}),
        message(4, {"ASIN": "B3"}, minute=30),
    ]
    topic.run_with_stops(start_query, [*backlog, first_message], downtime_messages)
    assert [keywords for _, keywords, _ in texts(store)] == [
        "table dining",
        "first",
        "slow clock",
    ]


def test_only_products_with_changed_text_are_reembedded(spark, topic, store, tmp_path):
    class NegatingEncoder:
        name = encoder_name(HashingEncoder)

        def encode(self, sentences):
            return -HashingEncoder().encode(sentences)

    store.upsert(
        table(
            spark,
            [("B4", None, None, None, None, "only a description")],
            PRODUCT_SCHEMA,
        )
    )
    index = VectorStore(spark, str(tmp_path / "vectors"))
    index_vectors(store.read(), index)
    topic.send(
        EARLY_MESSAGES
        + LATE_MESSAGES
        + [message(99, {"ASIN": "B4", "product_description": ""})]
    )
    products.stream_updates_with_vectors(
        topic.stream, store, index, topic.progress, NegatingEncoder
    ).awaitTermination()

    updated_texts = [
        "Oak Kitchen Table Seats four Solid oak the oak desk",
        "Kitchen Stool Bar Stool Fits under a table a tall stool",
    ]
    expected = [
        *NegatingEncoder().encode(updated_texts).tolist(),
        *HashingEncoder().encode(["Table Lamp Warm light"]).tolist(),
    ]
    assert collect_sorted_tuples(index.records(), "item_id", "embedding") == list(
        zip(["B1", "B2", "B3"], expected, strict=True)
    )


def test_each_message_is_preprocessed_once(spark, topic, tmp_path):
    output_path = str(tmp_path / "preprocessed")
    topic.run_with_stops(
        lambda: messages.preprocess_messages(
            topic.stream, output_path, topic.progress, STOP_WORDS
        ),
        EARLY_MESSAGES,
        LATE_MESSAGES[1:3],
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path),
        "msg_offset",
        "item_id",
        "preprocessed_description",
    ) == [
        (0, "B1", "oak desk"),
        (2, "B1", None),
        (3, "b1", None),
        (4, None, None),
        (4, None, None),
        (70, "B2", "tall stool"),
    ]


def test_rejected_messages_keep_their_payload(spark, topic, furniture, tmp_path):
    store = Store(spark, str(tmp_path / "rejects"))
    topic.run_with_stops(
        lambda: messages.write_rejected_messages(
            topic.stream, furniture, store, topic.progress
        ),
        EARLY_MESSAGES,
        LATE_MESSAGES,
    )
    assert rejected(store) == EXPECTED_REJECTIONS
    assert (LATE_MESSAGES[6][3],) in collect_sorted_tuples(
        store.snapshot().read(products.REJECTED_MESSAGES), "payload"
    )


def test_hourly_counts_include_late_messages_and_ignore_duplicates(
    spark, topic, furniture, tmp_path
):
    store = Store(spark, str(tmp_path / "counts"))
    topic.run_with_stops(
        lambda: messages.stream_hourly_counts(
            topic.stream, furniture, store, topic.progress
        ),
        LATE_MESSAGES,
        EARLY_MESSAGES,
        LATE_MESSAGES,
    )
    counts = store.snapshot().read(messages.HOURLY_COUNTS).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in counts) == [
        (0, START_TIME, 9, 4, 5, 74),
        (0, START_TIME + timedelta(hours=1), 1, 1, 0, 70),
        (1, START_TIME, 1, 1, 0, 0),
    ]


def test_late_vector_write_does_not_overwrite_newer_record(spark, tmp_path):
    topic = FileBackedTopic(spark, tmp_path / "writes", VECTOR_WRITE_SCHEMA)
    store = VectorStore(spark, str(tmp_path / "vectors"))
    store.create_if_absent(2)
    first_batch = [(5, "A", "ns1", [5.0, 0.0], None), (6, "A", "ns1", None, None)]
    second_batch = [
        *first_batch[1:],
        (4, "A", "ns1", [4.0, 0.0], None),
        (7, "B", "ns1", [7.0, 0.0], None),
    ]
    topic.run_with_stops(
        lambda: vectors.stream_vector_upserts(topic.stream, store, topic.progress),
        first_batch,
        second_batch,
    )
    assert collect_sorted_tuples(store.records(), "item_id", "embedding") == [
        ("A", [5.0, 0.0]),
        ("B", [7.0, 0.0]),
    ]
    assert collect_sorted_tuples(
        store.snapshot().read(REJECTED_WRITES), "write_no", "reason"
    ) == [(6, "no_vector")]


def test_retried_requests_are_deduplicated(spark, furniture, tmp_path):
    topic = FileBackedTopic(spark, tmp_path / "requests", SEARCH_REQUEST)
    store = Store(spark, str(tmp_path / "answers"))
    index = TextIndexStore(spark, str(tmp_path / "index"))
    index.create(furniture)
    lamp_request, stool_request, null_request = [
        (request_id, START_TIME, text, None)
        for request_id, text in [(5, "lamp"), (2, "stool"), (3, None)]
    ]
    topic.run_with_stops(
        lambda: requests.process_request_stream(
            topic.stream, index, store, topic.progress
        ),
        [lamp_request, lamp_request, null_request],
        [stool_request, lamp_request],
    )
    assert collect_sorted_tuples(
        store.snapshot().read(SEARCH_RESULTS), "request_id", "item_id"
    ) == [(2, "B2"), (5, "B3")]


def test_kafka_records_are_converted_to_update_messages(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = table(
        spark, [(b"B1", b"{}", "updates", 3, 7, START_TIME)], kafka_schema
    )
    assert_same_rows(
        to_update_messages(records_df),
        table(spark, [(7, 3, "B1", b"{}", START_TIME)], UPDATE_MESSAGE_SCHEMA),
    )
