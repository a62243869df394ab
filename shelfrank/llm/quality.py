"""Quality filtering: label each line as content or boilerplate, and keep the documents that are mostly content.

Scoring a document requires only its own text and a small model, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import (
    span_coverage_mask,
    concat_ranges,
    sort_windows,
    segment_sums,
)
from shelfrank.llm.corpus import (
    document_texts,
    map_texts,
    slice_batches,
    deduplicate_documents,
    utf8_text,
)
from shelfrank.llm.line_crf import LineModel, fit_crf
from shelfrank.llm.texts import TextBatch, WordSpans, byte_class

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5

FEATURES = (
    "bias",
    "length",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
    "short_words",
    "stutter",
    "repeats",
    "duplicate",
    "sentence_end",
)

_NOT_LINE_FEED = byte_class(rb"[^\n]")
_CODE_POINT = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_class(rb"[#*$%&|<>]")
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_EXCLAMATION = byte_class(rb"!")
_SENTENCE_ENDS = list(b'.?"')
_SHORT_WORD_BYTES = 3

_RUN_LINES = 4
_CHAIN_LINES = 16

_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, line_labels array<boolean>"
)


@dataclass(frozen=True)
class LineFeatures:
    """Counts and ``FEATURES`` values for each non-blank line in a batch of texts."""

    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _ids_within_text(spans: WordSpans) -> np.ndarray:
    """Assign ids so that two spans share one if and only if they are identical and in the same text."""
    return spans.owner * len(spans) + spans.ids()


def _in_repeated_window(words: WordSpans, word_ids: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    order, run_bounds = sort_windows(word_ids, starts, REPEAT_WINDOW)
    run_lengths = np.diff(run_bounds)
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    return span_coverage_mask(
        len(words), repeated_starts, repeated_starts + REPEAT_WINDOW
    )


def extract_line_features(texts: TextBatch) -> LineFeatures:
    """Split ``texts`` on line feeds and compute per-line features. They use no word lists, so are language-agnostic."""
    words, lines = texts.words(), texts.words(_NOT_LINE_FEED)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    lines = WordSpans(texts, lines.starts[has_word], lines.ends[has_word])
    word_bounds = np.append(np.searchsorted(words.starts, lines.starts), len(words))

    def count_bytes(class_table: bytes) -> np.ndarray:
        return np.add.reduceat(
            texts.classify(class_table), lines.starts, dtype=np.int32
        )

    word_ids = _ids_within_text(words)
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(_ids_within_text(lines), return_index=True)[1]] = False
    n_words = np.diff(word_bounds)
    n_chars = count_bytes(_CODE_POINT)
    n_symbols = count_bytes(_SYMBOL)
    n_repeats = segment_sums(_in_repeated_window(words, word_ids), word_bounds)
    safe_n_chars = np.maximum(n_chars, 1)
    features = {
        "bias": np.ones(len(lines)),
        "length": np.log(np.minimum(n_words, 64)) / 4,
        "symbols": np.minimum(n_symbols / (n_words + 1), 1),
        "capitals": count_bytes(_CAPITAL) / (safe_n_chars + 4),
        "digits": count_bytes(_DIGIT) / safe_n_chars,
        "exclamations": np.minimum(count_bytes(_EXCLAMATION) / (n_words + 1), 1),
        "short_words": segment_sums(
            words.ends - words.starts <= _SHORT_WORD_BYTES, word_bounds
        )
        / n_words,
        "stutter": segment_sums(np.diff(word_ids, prepend=-1) == 0, word_bounds)
        / (n_words + 1),
        "repeats": n_repeats / n_words,
        "duplicate": is_duplicate,
        "sentence_end": np.isin(
            texts.data[words.ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
        ),
    }
    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": is_duplicate,
        "n_repeat_words": n_repeats,
    }
    return LineFeatures(
        lines.bounds, counts, np.column_stack([features[name] for name in FEATURES])
    )


def _line_feature_columns(batch: pa.RecordBatch) -> dict:
    lines = extract_line_features(TextBatch.of(batch["text"]))
    n_lines = np.diff(lines.bounds)
    key_columns = {
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_lines),
        "line": concat_ranges(0, n_lines),
    }
    return key_columns | dict(zip(FEATURES, lines.features.T, strict=True))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 20_000,
) -> LineModel:
    """Train the line classifier from document-level labels.

    Each line inherits its document's label. Short runs of lines from different documents are then concatenated into
    training sequences, so that the model sees transitions between content and boilerplate. Unless both classes are
    present, training is skipped and the model labels every line as content.

    Args:
        labels: ``doc_id`` and ``quality`` (1 for good, 0 for bad). Nulls are ignored. If a document has several
            labels, the lowest is used.
        max_documents: Maximum number of labelled documents, sampled by a hash of the id.
        max_lines: Maximum number of lines from that sample to train on.
    """
    by_doc = (
        labels.select("doc_id", F.col("quality").cast("int")).dropna().groupBy("doc_id")
    )
    sample = (
        by_doc.agg((F.min("quality") > 0).alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample = F.broadcast(
        docs.sparkSession.createDataFrame(sample.toArrow(), sample.schema)
    )
    texts = document_texts(
        docs.select("doc_id", "text").join(sample, "doc_id", "left_semi")
    )
    lines = map_texts(
        texts,
        _line_feature_columns,
        "doc_id long, line long, " + ", ".join(f"{name} double" for name in FEATURES),
    )
    run_hash = F.xxhash64("doc_id", F.floor(F.col("line") / _RUN_LINES))
    train_lines = (
        lines.join(sample, "doc_id")
        .orderBy(run_hash, "line")
        .limit(max_lines)
        .toArrow()
    )

    is_content = train_lines["good"].to_numpy()
    if is_content.all() or not is_content.any():
        return LineModel((0.0,) * len(FEATURES), 0.0)
    sequences = np.resize(
        np.arange(len(train_lines)),
        (-(-len(train_lines) // _CHAIN_LINES), _CHAIN_LINES),
    ).T
    return fit_crf(
        np.column_stack([train_lines[name] for name in FEATURES])[sequences],
        is_content[sequences],
    )


def _score_texts(texts: TextBatch, model: LineModel, min_content_share: float) -> dict:
    lines = extract_line_features(texts)
    is_content = model.decode(lines.features, lines.bounds)
    totals = {
        name: segment_sums(values, lines.bounds)
        for name, values in lines.counts.items()
    }
    n_words = totals["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * totals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    share = segment_sums(
        lines.counts["word_chars"] * is_content, lines.bounds
    ) / np.maximum(totals["word_chars"], 1)
    return totals | {
        "base_failed": base_failed,
        "kept": ~base_failed & (share >= min_content_share),
        "content_share": share,
        "line_labels": pa.ListArray.from_arrays(lines.bounds, is_content),
    }


def score_quality(
    docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Compute quality metrics for each document, label its lines by Viterbi decoding and flag whether to keep it.

    Words are separated by ASCII whitespace. A null, empty or blank text has no words or lines and fails the base
    rules. Rows with a null id are dropped, duplicate ids keep the lexicographically greatest text, other columns are
    ignored, and empty input returns an empty result.

    Returns:
        One row per document, with these columns after ``doc_id``:

        - ``n_words`` and ``word_chars``: the number of words and of code points in them.
        - ``n_symbols``: the number of ``#*$%&|<>`` characters.
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text.
        - ``base_failed``: true if there are fewer than 20 words, or over 30% of them are repeats.
        - ``kept``: true if the base rules pass and ``content_share`` is at least ``min_content_share``.
        - ``content_share``: the fraction of ``word_chars`` in content lines, or 0 if there are no words.
        - ``line_labels``: for each non-blank line, whether it is content.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            **_score_texts(TextBatch.of(batch["text"]), model, min_content_share),
        }

    return map_texts(document_texts(docs), score_batch, _SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: LineModel, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as kept, with all their columns.

    Rows are scored and filtered map-side, so no text is shuffled regardless of how many are rejected.
    """

    @F.arrow_udf("boolean")
    def is_kept(texts: pa.Array) -> pa.Array:
        chunks = (
            TextBatch.of(batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        )
        return pa.array(
            np.concatenate(
                [
                    _score_texts(chunk, model, min_content_share)["kept"]
                    for chunk in chunks
                ]
            )
        )

    return deduplicate_documents(docs).filter(is_kept(utf8_text()))
