"""Detect credentials in documents using fixed patterns and formats learned from labelled credentials.

A candidate is any long run of letters, digits and ``+/_-``. It is reported if it is far more likely under the automaton
for some credential kind than under the corpus's background model. A key once seen after ``token =`` is therefore also
detected without that context.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.arrays import lengths_to_offsets, gather
from shelfrank.llm.automata import END, SYMBOL_OF, Automaton
from shelfrank.llm.corpus import document_texts, map_texts, slice_batches
from shelfrank.llm.texts import TextBatch, WordSpans, byte_class
from shelfrank.operators.partitioning import skew_aware_join
from shelfrank.operators.training import uniform_hash
from shelfrank.workspace import materialize

# Fixed patterns by kind: a regex whose capture group is the secret, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LEARNED = "learned"
KINDS = (*PATTERNS, LEARNED)
MIN_CANDIDATE_LENGTH = 12

_CANDIDATE_BYTE = bytes(symbol != END for symbol in SYMBOL_OF)
_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_SPANS_DDL = (
    "array<struct<kind: string, start: long, end: long, format: string, score: double>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SecretModel:
    """One automaton per credential kind, plus a background automaton for the corpus's non-secret candidates."""

    formats: dict[str, Automaton]
    background: Automaton


def _pattern_matches(column: pa.BinaryArray) -> Iterator[tuple[int, str, re.Match]]:
    """Yield ``(row, kind, match)`` for every fixed-pattern match. A vectorized prefilter skips most texts."""
    has_match = pc.match_substring_regex(
        column, "|".join(pattern for pattern, _ in PATTERNS.values())
    )
    for row in pc.indices_nonzero(has_match).to_pylist():
        text = column[row].as_py().decode(errors="replace")
        for kind, (pattern, min_len) in PATTERNS.items():
            yield from (
                (row, kind, match)
                for match in re.finditer(pattern, text, re.A)
                if len(match[1]) >= min_len
            )


def _find_candidates(texts: TextBatch) -> WordSpans:
    runs = texts.words(_CANDIDATE_BYTE)
    is_long = runs.ends - runs.starts >= MIN_CANDIDATE_LENGTH
    return WordSpans(texts, runs.starts[is_long], runs.ends[is_long])


def extract_pattern_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of each fixed-pattern match, as automatically labelled training data."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        matches = list(_pattern_matches(batch["text"]))
        kinds = [kind for _, kind, _ in matches]
        values = [match[1] for _, _, match in matches]
        return {
            "kind": pa.array(kinds, pa.string()),
            "value": pa.array(values, pa.string()),
        }

    return map_texts(document_texts(docs), extract_batch, "kind string, value string")


def _score_candidates(
    formats: dict[str, Automaton], symbols: np.ndarray, candidates: WordSpans
) -> np.ndarray:
    """Return the log2 likelihood of every candidate, with one row per format."""
    scores = [
        automaton.log_likelihood(symbols, candidates.starts, candidates.ends)
        for automaton in formats.values()
    ]
    return np.reshape(scores, (len(formats), len(candidates)))


def _fit_background_model(texts: DataFrame, formats: dict[str, Automaton]) -> Automaton:
    """Fit a Markov chain on the candidates that are less likely under every format than under a uniform model."""
    n_symbols = END + 1

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_symbols**2, np.int64)
        for batch in slice_batches(batches):
            candidates = _find_candidates(TextBatch.of(batch["text"]))
            symbols = candidates.texts.classify(SYMBOL_OF)
            lengths = candidates.ends - candidates.starts
            is_background = (
                _score_candidates(formats, symbols, candidates)
                < -(lengths + 1) * np.log2(n_symbols)
            ).all(axis=0)
            starts = candidates.starts[is_background]
            lengths = lengths[is_background]
            symbols = np.insert(
                gather(symbols, starts, lengths), lengths_to_offsets(lengths), END
            ).astype(np.int64)
            counts += np.bincount(
                symbols[:-1] * n_symbols + symbols[1:], minlength=len(counts)
            )
        yield pa.record_batch(
            {"bigram": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_bigrams, "bigram long, n long")
        .groupBy("bigram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(n_symbols**2)
    counts[totals["bigram"].to_numpy()] = totals["n"].to_numpy()
    return Automaton.of_bigrams(counts.reshape(n_symbols, n_symbols))


def fit_secret_model(
    credentials: DataFrame,
    docs: DataFrame,
    max_per_kind: int = 1_000,
    max_examples: int = 20_000,
    max_length: int = 256,
) -> SecretModel:
    """Learn the format of each credential kind, and fit the background model on all of ``docs``.

    Args:
        credentials: ``kind`` and ``value``. Nulls and duplicates are ignored. If empty, only the fixed patterns apply.
        max_per_kind: Approximate maximum number of training values per kind, sampled by hash.
        max_examples: Maximum number of training values across all kinds.
        max_length: Maximum length of a training value. Candidates of any length are scored.
    """
    valid = materialize(
        credentials.select("kind", "value")
        .dropna()
        .filter(F.length("value") <= max_length)
        .distinct()
    )
    # A uniform hash times the kind's row count approximates a value's rank, which avoids sorting each kind.
    ranked = skew_aware_join(
        valid, materialize(valid.groupBy("kind").count()), ["kind"]
    )
    ranked = ranked.withColumn("draw", uniform_hash("value") * F.col("count")).filter(
        F.col("draw") <= max_per_kind
    )
    sample = ranked.orderBy("draw", "kind").limit(max_examples).toArrow()
    candidates = _find_candidates(TextBatch.of(sample["value"]))
    examples = defaultdict(list)
    for kind, value in zip(
        sample["kind"].take(candidates.owner).to_pylist(),
        candidates.spellings().to_pylist(),
        strict=True,
    ):
        examples[kind].append(value)
    formats = {kind: Automaton.infer(examples[kind]) for kind in sorted(examples)}
    return SecretModel(formats, _fit_background_model(document_texts(docs), formats))


def _learned_matches(
    texts: TextBatch, model: SecretModel, min_score: float
) -> Iterator[tuple[int, tuple]]:
    """Yield ``(row, span)`` for candidates whose best format scores at least ``min_score`` bits above background."""
    candidates = _find_candidates(texts)
    symbols = texts.classify(SYMBOL_OF)
    format_names = list(model.formats)
    scores = _score_candidates(model.formats, symbols, candidates)
    scores -= model.background.log_likelihood(
        symbols, candidates.starts, candidates.ends
    )
    continuation_offsets = np.flatnonzero(texts.classify(_CONTINUATION).view(bool))
    for hit in np.flatnonzero((scores >= min_score).any(axis=0)):
        row = candidates.owner[hit]
        best_format = scores[:, hit].argmax()
        byte_offsets = np.array(
            [texts.bounds[row], candidates.starts[hit], candidates.ends[hit]]
        )
        doc_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()
        yield row, (
            LEARNED,
            start - doc_start,
            end - doc_start,
            format_names[best_format],
            scores[best_format, hit],
        )


def scan_secrets(
    docs: DataFrame, model: SecretModel, min_score: float = 20.0
) -> DataFrame:
    """Scan every document for secrets, without a shuffle.

    A null or empty text yields no spans. Rows with a null id are dropped, duplicate ids keep the lexicographically
    greatest text, other columns are ignored, and empty input returns an empty result.

    Args:
        min_score: Minimum log2 likelihood ratio for reporting a candidate; 20 is about a million to one.

    Returns:
        ``doc_id`` and ``spans``, sorted by start and then in ``KINDS`` order. Each span has a ``kind``, plus ``start``
        and exclusive ``end`` offsets in code points. ``learned`` spans also have their best ``format`` and ``score``.
        A fixed pattern's span is its whole match, so an ``assign`` span runs from the keyword to the end of the value.
        Spans of different kinds may overlap. The secret values are not included in the result.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans = [[] for _ in range(len(batch))]
        for row, kind, match in _pattern_matches(batch["text"]):
            spans[row].append((kind, *match.span(), None, None))
        for row, span in _learned_matches(
            TextBatch.of(batch["text"]), model, min_score
        ):
            spans[row].append(span)
        sorted_spans = [
            sorted(doc_spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for doc_spans in spans
        ]
        return {
            "doc_id": batch["doc_id"],
            "spans": pa.array(sorted_spans, pa.list_(_SPAN_TYPE)),
        }

    return map_texts(
        document_texts(docs), scan_batch, f"doc_id long, spans {_SPANS_DDL}"
    )
