"""Predefined corpus jobs over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each job runs one operator on all documents and returns one row per document, with digests in place of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import utf8_text
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.line_crf import LineModel
from shelfrank.llm.mixing import mix_sources
from shelfrank.llm.near_duplicates import group_near_duplicates
from shelfrank.llm.quality import fit_line_model, score_quality
from shelfrank.llm.secret_scan import (
    LEARNED,
    PATTERNS,
    fit_secret_model,
    extract_pattern_credentials,
    scan_secrets,
)
from shelfrank.llm.sequence_files import read_documents, write_sequences
from shelfrank.llm.sharding import shard_documents
from shelfrank.llm.substring_dedup import remove_repeated_passages
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from shelfrank.sources.tables import read_table_parallel, read_table
from shelfrank.workspace import new_work_path

N_SHARDS = 24


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallel(spark, data_dir, "documents")


def train_line_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Train the line classifier on the labelled documents in ``data_dir``."""
    return fit_line_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and mark it as kept if it passes the base rules and is mostly content."""
    return score_quality(
        _load_documents(spark, data_dir), train_line_model(spark, data_dir)
    ).drop("line_labels")


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow files of token sequences, and return each document's offset, length and checksum."""
    output_dir = new_work_path(spark, "sequences")
    write_sequences(read_table(spark, data_dir, "documents"), output_dir, end_id=0)
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and flag documents with at least 5% overlap."""
    return find_contamination(
        _load_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a position in a data mixture that downweights large sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and keep the first of each group."""
    return group_near_duplicates(_load_documents(spark, data_dir), shingle_words=2)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans_of_kind(kind: str) -> Column:
    return (
        F.size(F.filter("spans", lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets using the fixed patterns and the formats learned from their matches."""
    docs = _load_documents(spark, data_dir)
    return scan_secrets(
        docs, fit_secret_model(extract_pattern_credentials(docs), docs)
    ).select(
        "doc_id",
        *map(_count_spans_of_kind, PATTERNS),
        F.sha2(
            _format_spans(F.filter("spans", lambda span: span.kind != LEARNED)), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        _count_spans_of_kind(LEARNED),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also appear in an earlier document."""
    deduped = remove_repeated_passages(_load_documents(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards of nearly equal byte size."""
    return shard_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(utf8_text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 100 or more bytes that also occur at an earlier offset in the corpus."""
    return remove_repeated_bytes(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
