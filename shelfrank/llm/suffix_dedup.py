"""Exact byte-level substring deduplication (Lee et al. 2022) without a full suffix array.

Prefix-free parsing is only efficient on repetitive text, and most of a corpus is not repetitive. A suffix with a unique
trigger cannot start a duplicate, so triggers are counted first and only phrases with duplicate triggers are sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_offsets, run_offsets
from shelfrank.llm.buckets import reduce_in_buckets
from shelfrank.llm.corpus import corpus_bytes, document_texts, map_texts
from shelfrank.llm.prefix_free_parse import PrefixFreeParse
from shelfrank.llm.repeats import (
    build_excerpt_table,
    find_repeated_spans,
    to_resolved_excerpts,
    excerpts_to_spans,
)
from shelfrank.llm.spans import SPAN_SCHEMA, batch_span_mask, with_spans
from shelfrank.llm.texts import TextBatch, binary_array
from shelfrank.workspace import materialize

PIECE_BYTES = 1 << 18

_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"


def _pieces(texts: DataFrame, spans: Column, depth: int) -> DataFrame:
    """Split each text's ``spans`` into bounded-size chunks, with every ``depth``-byte window in exactly one chunk."""
    exploded_spans = texts.select("doc_id", "text", F.inline(spans)).filter(
        f"end - start >= {depth}"
    )
    chunk_starts = exploded_spans.withColumn(
        "start", F.expr(f"explode(sequence(start, end - {depth}, {PIECE_BYTES}))")
    )
    chunk_expr = f"substring(text, int(start) + 1, int(least({PIECE_BYTES + depth - 1}, end - start)))"
    return chunk_starts.selectExpr("doc_id", "start", f"{chunk_expr} AS text")


def _find_duplicate_keys(
    keys: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows with duplicate keys and of the first row per key. ``order`` must sort ``keys``."""
    runs = run_offsets(keys[order])
    run_lengths = np.diff(runs)
    return order[np.repeat(run_lengths > 1, run_lengths)], order[runs[:-1]]


def _find_candidate_spans(texts: DataFrame, parser: PrefixFreeParse) -> DataFrame:
    """Find candidate spans covering every occurrence of every duplicate substring.

    Only a short hash of each trigger is shuffled. A hash collision just adds an extra candidate.
    """

    def extract_phrases(batch: pa.RecordBatch) -> pa.Table:
        phrase_spans = parser.cut(TextBatch.of(batch["text"]))
        doc_ids, chunk_starts = (
            batch[name].to_numpy()[phrase_spans.owner] for name in ("doc_id", "start")
        )
        fingerprints = pa.array(phrase_spans.keys.astype(np.uint32))
        return build_excerpt_table(
            phrase_spans.keys,
            doc_ids,
            chunk_starts + phrase_spans.starts,
            phrase_spans.lengths,
            fingerprints,
        )

    def combine(phrases: pa.Table) -> pa.Table:
        resolved = phrases.filter(phrases["text"].is_null())
        unresolved = phrases.drop_null()
        keys = unresolved["key"].to_numpy()
        is_duplicate = np.zeros(len(keys), bool)
        is_duplicate[_find_duplicate_keys(keys, np.argsort(keys))[0]] = True
        duplicates = unresolved.filter(is_duplicate)
        keys = keys[is_duplicate]
        _, first_indices = _find_duplicate_keys(
            keys, np.lexsort((parser.precedence(duplicates), keys))
        )
        return pa.concat_tables(
            [
                unresolved.filter(~is_duplicate),
                duplicates.take(first_indices),
                to_resolved_excerpts(duplicates),
                resolved,
            ]
        )

    def reduce(phrases: pa.Table) -> pa.Table:
        resolved = phrases.filter(phrases["text"].is_null())
        unresolved = phrases.drop_null()
        fingerprints = unresolved["text"].to_numpy()
        return excerpts_to_spans(
            pa.concat_tables(
                [
                    unresolved.take(
                        _find_duplicate_keys(fingerprints, np.argsort(fingerprints))[0]
                    ),
                    resolved,
                ]
            )
        )

    full_span = F.expr("array(named_struct('start', 0, 'end', octet_length(text)))")
    chunks = _pieces(texts, full_span, parser.depth)
    return reduce_in_buckets(
        chunks,
        extract_phrases,
        combine,
        reduce,
        SPAN_SCHEMA,
        corpus_bytes(texts) * 100 // parser.depth,
    )


def _remove_spans(batch: pa.RecordBatch) -> dict:
    texts = TextBatch.of(batch["text"])
    keep_mask = ~batch_span_mask(batch["spans"], texts.bounds)
    kept_offsets = lengths_to_offsets(keep_mask)[texts.bounds]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(texts.bounds),
        "n_removed": np.diff(texts.bounds - kept_offsets),
        "spans": batch["spans"],
        "kept_bytes": binary_array(texts.data[keep_mask], kept_offsets).cast(
            pa.binary()
        ),
    }


def remove_repeated_bytes(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove every sequence of ``min_length`` UTF-8 bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap but never cross document boundaries, and are detected against the original input. Nothing
    is removed from texts shorter than ``min_length``, including null and empty ones. Rows with a null id are dropped,
    duplicate ids keep the lexicographically greatest text, and other columns are ignored. Empty input produces an
    empty result.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans``, and ``kept_bytes``, which
        is binary because a span may end inside a multi-byte character.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    texts = document_texts(docs)
    parser = PrefixFreeParse(min_length)
    candidate_chunks = _pieces(
        with_spans(texts, _find_candidate_spans(texts, parser)),
        F.col("spans"),
        min_length,
    )
    return map_texts(
        with_spans(texts, find_repeated_spans(materialize(candidate_chunks), parser)),
        _remove_spans,
        _SCHEMA,
    )
