"""Test passage and byte deduplication against a brute-force reference that tracks every window seen."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import buckets, queries, repeats, suffix_dedup
from shelfrank.llm.corpus import document_texts
from shelfrank.llm.prefix_free_parse import PrefixFreeParse
from shelfrank.llm.substring_dedup import SuperKmers, remove_repeated_passages
from shelfrank.llm.suffix_dedup import remove_repeated_bytes
from shelfrank.llm.texts import TextBatch
from tests.comparison import data_dir
from tests.llm import brute_force
from tests.llm.samples import (
    create_corpus_df,
    collect_by_doc_id,
    make_overlapping_corpus,
    random_text,
    read_sample_corpus,
)


@pytest.fixture(params=["small", "huge"])
def any_corpus(request, monkeypatch):
    """Also exercise the large-corpus code paths: multiple shuffles, frequent keys, chunked texts and no broadcast."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(buckets, "MAX_FAN_OUT", 2)
        monkeypatch.setattr(repeats, "FREQUENT_KEY_COUNT", 10)
        monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 150)


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 5_000), (13, 2), (3, 12)])
def test_passage_dedup_matches_brute_force(spark, any_corpus, window, vocabulary):
    long_text = random_text(random.Random(0), 100_000)
    corpus = make_overlapping_corpus(5, vocabulary=vocabulary) | {
        2**62: long_text,
        -(2**62): long_text[-3_000:],
    }
    actual = collect_by_doc_id(
        remove_repeated_passages(create_corpus_df(spark, corpus), window),
        "n_words",
        "n_removed",
        "kept_text",
    )
    assert actual == brute_force.deduplicate_passages(corpus, window)


@pytest.mark.parametrize(("length", "vocabulary"), [(100, 5_000), (31, 2)])
def test_byte_dedup_matches_brute_force(spark, any_corpus, length, vocabulary):
    long_text = random_text(random.Random(0), 50_000)
    corpus = make_overlapping_corpus(6, vocabulary=vocabulary) | {
        2**62: long_text + long_text[:900],
        -(2**62): long_text[-3_000:],
    }
    deduplicated_df = remove_repeated_bytes(create_corpus_df(spark, corpus), length)
    actual = collect_by_doc_id(
        deduplicated_df, "n_bytes", "n_removed", F.size("spans"), "kept_bytes"
    )
    assert actual == brute_force.deduplicate_byte_spans(corpus, length)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\x00", max_size=120), min_size=1, max_size=4),
    st.integers(1, 40),
)
def test_prefix_free_parse_suffix_array_matches_sorted_windows(texts, depth):
    parse = PrefixFreeParse(depth)
    corpus = TextBatch.of(pa.array(texts))
    segments = parse.cut(corpus)
    excerpts = TextBatch.of(corpus.excerpts(segments.first_bytes, segments.end_bytes))
    positions, run_offsets = parse.suffix_array(excerpts)
    expected = sorted(
        window
        for text in texts
        for window in brute_force.sliding_windows(text.encode(), depth)
    )
    assert [
        excerpts.raw[position : position + depth] for position in positions
    ] == expected
    assert [expected[run_start] for run_start in run_offsets[:-1]] == sorted(
        set(expected)
    )


def test_super_kmers_replicate_each_word_about_three_times():
    segments = SuperKmers(13).cut(
        TextBatch.of(pa.array([random_text(random.Random(0), 20_000)]))
    )
    assert np.sum(segments.lengths - 12) == 20_000 - 12
    assert segments.lengths.sum() < 3.4 * 20_000


def test_detects_frequent_keys_for_repeated_line(spark):
    rng = random.Random(0)
    line = random_text(rng, 12)
    docs = create_corpus_df(
        spark,
        {
            doc_id: f"{random_text(rng, 9)} {line} {random_text(rng, 9)}"
            for doc_id in range(4_000)
        },
    )
    frequent_keys = repeats._find_frequent_keys(
        document_texts(docs), SuperKmers(13)
    ).value
    assert 1 <= len(frequent_keys) <= 9


def test_jobs_match_brute_force(spark):
    input_dir = data_dir("sf0.001")
    corpus = read_sample_corpus("sf0.001")
    for job, expected in (
        (queries.passage_dedup, brute_force.deduplicate_passages(corpus)),
        (queries.byte_dedup, brute_force.deduplicate_byte_spans(corpus)),
    ):
        digests = {
            doc_id: (*counts, brute_force.sha256(content))
            for doc_id, (*counts, content) in expected.items()
        }
        assert collect_by_doc_id(job(spark, input_dir)) == digests
